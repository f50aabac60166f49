"""Spelling variants against a comparison of all words; the words are made up for the tests."""

import random
import re
from collections import Counter

from cabcast.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def expected(texts):
    runs = [w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = {w: c for w, c in Counter(r.translate(lower) for r in runs).items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n)


def found(spark, texts):
    docs = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n int, word string")
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted((tuple(r) for r in got.collect()))


def test_variants_equal_brute_force(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(7, 9))) for _ in range(150)]
    words += [w * 9 for w in words[:5]] + [(w * 9)[:-1] for w in words[:5]] + ["x" + w for w in words[:20]]
    texts = [" ".join(draw.choices(words, weights=[1 + 60 * (i % 17 == 0) for i in range(len(words))], k=400)) for _ in range(8)]
    assert found(spark, texts) == expected(texts)


def test_chains_of_forms_ties_and_odd_texts(spark):
    texts = ["Spellinx " * 2, "SPELLING, " * 20 + "spelling", "spellings " * 300, None, "", "12 short", "a" * 5000 + " " + "a" * 5000, "b" + "a" * 4999 + "-" + "b" + "a" * 4999]
    texts += ["tiedword tiedwore " * 20 + "tiedworx tiedworx Étranger Étranger étranger étranger"]
    got = {r[0]: r for r in found(spark, texts)}
    assert sorted(got.values()) == expected(texts)
    assert got["spellinx"][1:3] == ("spelling", "spellings") and got["tiedworx"][1] == "tiedword"
    assert found(spark, [None]) == []
