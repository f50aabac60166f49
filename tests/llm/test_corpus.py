"""Corpus operators against plain Python on small texts, all made up for the tests."""

import contextlib
import hashlib
import io
import os
import re
from collections import defaultdict

import pytest

from cabcast.llm import licenses, toxicity
from cabcast.llm.byte_pairs import PIECES, encoded, read_ranks
from cabcast.llm.exact_duplicates import exact_duplicates
from cabcast.llm.features import held_out
from cabcast.llm.fingerprints import edit_report
from cabcast.llm.licenses import license_report
from cabcast.llm.near_duplicates import near_duplicates
from cabcast.llm.packing import packed, plan_sequences
from cabcast.llm.privacy import masked, private_spans, privacy_report
from cabcast.llm.quality import PAIRS, preference_pairs, quality_scores
from cabcast.llm.repeats import repeated_passages
from cabcast.llm.toxicity import toxicity_scores
from cabcast.session import new_work_path

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
TEXTS = [
    (1, LONG),
    (2, LONG),
    (3, " ".join([*WORDS[:200], "changed", *WORDS[201:]])),
    (4, "Other start. " + " ".join(WORDS[100:160]) + " other end"),
    (5, None),
    (6, ""),
    (7, "two words"),
    (8, "TWO words"),
    (9, "a " * 120),
    (10, "b " + "a " * 90),
    (11, "Licensed under CC BY-NC 4.0. All rights reserved. GNU General Public License, version 3; all RIGHTS reserved"),
    (12, "Mail a@b.com_x@y.org, 10.0.0.1 or 1.2.3.456, call +1 (017) 555-7713, pay 4111 1111 1111 1111. é😀 z@q.de"),
    (13, "x" * 3000 + " <|endoftext|>  \n\n don't １２ 日本"),
]


def ranks(name):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use themselves."""
    rows = [(k, t, "x", 1.5, k) for k, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, k string, score double, n long")


def by_key(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for k, t in TEXTS:
        groups[ascii_lower(t)].append(k)
    got = by_key(exact_duplicates(docs))
    for k, t in TEXTS:
        same = groups[ascii_lower(t)]
        assert tuple(got[k])[1:] == (max(same), len(same), k == max(same), sha(ascii_lower(t)))


def test_repeated_passages(docs):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in TEXTS}
    first = {}
    for k, w in words.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), k)
    got = by_key(repeated_passages(docs))
    for k, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < k for j in range(i, i + 50)}
        assert tuple(got[k])[1:] == (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))


def stripped(texts, window=50):
    """What ``repeated_passages`` returns of ``(key, text)`` rows, by comparing all windows."""
    words = [(k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in texts]
    first, out = {}, []
    for k, w in words:
        for i in range(len(w) - window + 1):
            at = tuple(w[i : i + window])
            first[at] = min(first.get(at, k), k)
    for k, w in words:
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i : i + window])] < k for j in range(i, i + window)}
        out.append((k, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return sorted(out)


def test_repeated_passages_of_rows_that_share_a_key(spark):
    """One key with two texts, copies that differ in white space only, and a passage in every document."""
    shared = " ".join(WORDS[:70])
    texts = [(1, f"{shared} one"), (1, f"two {shared} {LONG}"), (2, LONG), (2, f"{shared}  one"), (2, f"{shared} one"), (3, f"{LONG} {shared}")]
    texts += [(i, f"own{i} {shared} {i}own " + " ".join(WORDS[i : i + 60])) for i in range(10, 60)]
    got = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == stripped(texts)


def test_long_words_of_two_letters_keep_apart(spark):
    """Words whose letters follow a made-up doubling pattern have equal polynomial hashes modulo powers of two."""
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    texts = [(1, " ".join([*WORDS[:49], a])), (2, " ".join([*WORDS[:49], b])), (3, " ".join([*WORDS[:49], b, "end"]))]
    got = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == stripped(texts) and [r["n_removed"] for r in sorted(got)] == [0, 0, 50]


@pytest.mark.parametrize(("score", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_scores_depend_on_the_text_alone(spark, score, label):
    """The same made-up text after rows that end in a letter, in a mark, or not at all."""
    rows = [(i, f"{WORDS[i]} {'vile' if i % 2 else 'kind'} w{i}rd {'!?' * (i % 2)}") for i in range(200)]
    rows += [(300, "ends in a letter"), (301, "1st word here"), (302, "ends so."), (303, "1st word here"), (304, ""), (305, "1st word here"), (306, "begins")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = score(docs, docs.where("doc_id < 200").selectExpr("doc_id", f"doc_id % 2 AS {label}"))
    assert len({r["score"] for r in got.where("doc_id IN (301, 303, 305)").collect()}) == 1


def test_near_duplicates(docs):
    got = {k: tuple(r)[1:] for k, r in by_key(near_duplicates(docs)).items()}
    assert got[1] == (1, 1, 1) and got[2] == (1, 1, 1) and got[3] == (1, 3, 1)
    assert got[5] == got[6] == (5, 5, 0) and got[7] == got[8] == (7, 7, 0)
    assert got[4] == (4, 4, 0) and got[11] == (11, 11, 0)


def test_near_duplicates_in_large_buckets(spark):
    """More members than a block holds: every pair counts once."""
    rows = [(i, " ".join([*WORDS[:100], f"own{i}"])) for i in range(700)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("class_id", "n_links").distinct().collect()
    assert [tuple(r) for r in got] == [(0, 699)]


def test_near_duplicates_that_share_a_common_passage(spark):
    """A passage in every text puts all of them into large buckets; each must still find its one near copy."""
    rows = []
    for i in range(700):
        own = [f"own{i}x{j}" for j in range(60)]
        rows += [(2 * i, " ".join(WORDS[:40] + own)), (2 * i + 1, " ".join([*WORDS[:40], *own[:20], "new", *own[21:40], "new", *own[41:]]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("class_id = doc_id - doc_id % 2 AND n_links = 1")
    assert got.count() == len(rows)


def test_near_duplicates_of_texts_without_words(spark):
    rows = [(1, ""), (2, "-----"), (3, "+--+--+"), (4, "-----"), (5, None), (6, " ")]
    got = by_key(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: r["class_id"] for k, r in got.items()} == {1: 1, 2: 2, 3: 3, 4: 2, 5: 1, 6: 6}


def test_licenses(docs):
    row = by_key(license_report(docs))[11]
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(dict(TEXTS)[11]))
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), 4, 2, len(words) - 3)
    assert row["base_labels"] == "cc-by,gpl,reserved" and "cc-by-nc" in row["labels"] and 0 < row["score"] <= 1
    empty = by_key(license_report(docs))[5]
    assert tuple(empty)[1:] == (0, 0, None, None, "", "", 0.0)


def test_licence_texts_get_their_own_labels(spark):
    """Openings that are alike, versions, and the whole MIT text with and without its end."""
    texts = {
        "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "": "See the Mozilla Public License.",
        "mit": f"{licenses.GRANT} {licenses.MIT_TEXT}",
        "bsl-1.0": f"{licenses.GRANT.title()} {licenses.BOOST_TEXT}",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    }
    rows = [(i, t) for i, t in enumerate(texts.values())] + [(10, texts["mit"][:200])]
    got = by_key(license_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(len(texts))] == list(texts)
    assert got[3]["score"] == pytest.approx(1) and got[10]["score"] < 0.5 and got[10]["labels"] == "mit"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_base_evidence_equals_brute_force(spark, folder):
    """Licence phrases and personal data of every document, by plain loops over all places."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    found, private = by_key(license_report(docs)), by_key(privacy_report(docs))
    for k, text in docs.select("doc_id", "text").collect():
        text = text or ""
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        places = [(i, label) for i in range(len(words)) for label, p in phrases.items() if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(found[k])[1:6] == expected
        spans = plain_entities(text)
        assert private[k]["base_sha256"] == sha(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans))


def plain_entities(text):
    def luhn(digits):
        return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (p, right) in patterns.items() for m in re.finditer(p, text) if right(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data(docs):
    row = by_key(privacy_report(docs))[12]
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (3, 1, 1, 1)
    text = dict(TEXTS)[12]
    assert f"email:{text.index('z@q')}:{len(text)}" in row["spans"].split(",")


def test_words_beside_an_entity_are_removed(spark):
    """A made-up nickname that stands only beside one address gives it away."""
    rows = [(i, f"{WORDS[i]} zorro a@b.com {WORDS[i + 50]}") for i in range(4)] + [(i, " ".join(WORDS[i : i + 9])) for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = private_spans(docs)
    texts = {r[0]: r[1] for r in spans.select("doc_id", masked(spans["text"], spans["spans"])).collect()}
    assert texts[0] == "w0  [EMAIL] w50" and texts[10] == " ".join(WORDS[10:19])


def test_copies_do_not_hide_words_that_give_an_entity_away(spark):
    """The made-up nickname stands only beside the address, however often each text is repeated."""
    rows = [(10 * i + j, f"{WORDS[i]} zorro a@b.com {WORDS[i + 50]}") for i in range(4) for j in range(10)]
    rows += [(i, " ".join(WORDS[i % 50 : i % 50 + 9])) for i in range(100, 500)]
    spans = private_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0] for r in spans.where("doc_id < 10").select(masked(spans["text"], spans["spans"])).collect()} == {"w0  [EMAIL] w50"}


def test_names_far_from_personal_data(spark):
    """The made-up nickname and surname stand far from the addresses; the surname comes with another one each time."""
    filler = lambda i: " ".join(WORDS[(j * (i + 1)) % 41] for j in range(1, 41))
    rows = [(i, f"Zorro {filler(i)} a@b.com {WORDS[i]}") for i in range(4)]
    rows += [(i, f"{WORDS[i]} c{i}@d.com {filler(i)} Mulroy") for i in range(10, 14)]
    near = filler(20).split()
    rows += [(20 + i, " ".join([*near[:i], "edited", *near[i:], "e@f.com Family"])) for i in range(0, 40, 4)]
    rows += [(i, " ".join(WORDS[i % 50 : i % 50 + 9])) for i in range(100, 500)]
    spans = private_spans(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    words = lambda i: {(s["kind"], s["value"]) for s in spans.where(f"doc_id = {i}").first()["spans"]} - {("email", "a@b.com"), ("email", f"c{i}@d.com")}
    assert words(0) == {("removed", "Zorro")} and words(12) == {("general", "Mulroy")}
    assert words(24) == {("email", "e@f.com")}, "near copies say nothing about their words"
    assert spans.where("doc_id >= 100 AND size(spans) > 0").isEmpty()


def test_fingerprints_across_groups(spark, monkeypatch):
    """Neighbours meet wherever the borders between groups fall."""
    monkeypatch.setattr("cabcast.llm.fingerprints.GROUP_ROWS", 20)
    texts = {k * k - 50: f"{k} " + " ".join(WORDS[k % 40 : k % 40 + k % 9]) for k in range(150)}
    got = by_key(edit_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)))
    order = sorted(texts, reverse=True)
    assert len(got) == len(texts)
    for k, after in zip(order, order[1:] + order[:1], strict=True):
        half = len(texts[k]) // 2
        assert got[k]["edited_sha256"] == sha(texts[k][: len(texts[k]) - half] + texts[after][:half])


def test_fingerprints(docs):
    got = by_key(edit_report(docs))
    order = sorted(((k, t or "") for k, t in TEXTS), reverse=True)
    for (k, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        assert got[k]["edited_sha256"] == sha(text[: len(text) - half] + after[:half]) and got[k]["n_chars"] == len(text)
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[2]["near_next"] == 1.0 and got[3]["near_next"] > 0.8
    assert got[11]["near_next"] == 0.0


def test_encoding_equals_the_reference_library(docs):
    import tiktoken

    table = ranks("byte_bpe_multi_50k")
    known = tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=table, special_tokens={})
    for k, row in by_key(encoded(docs, table)).items():
        text = dict(TEXTS)[k] or ""
        ids = known.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(text))


def test_packing_places_every_token_once(docs):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    rows = packed(docs, ranks("byte_bpe_50k"), capacity=256).collect()
    filled = defaultdict(list)
    for r in rows:
        ids = np.array([*known.encode(dict(TEXTS)[r["doc_id"]] or "", add_special_tokens=False).ids, 0], "<u4")
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        assert r["length"] == 256 or r["piece"] == 0
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_plan_is_close_to_the_volume_bound():
    import numpy as np

    counts = np.random.default_rng(3).integers(0, 40, 513)
    counts[0] = 0
    plan = plan_sequences(counts)
    held = np.zeros(513, int)
    for use, times in plan:
        assert sum(size * n for size, n in use) <= 512
        for size, n in use:
            held[size] += n * times
    assert (held == counts).all()
    assert sum(times for _, times in plan) <= 1.01 * (counts * np.arange(513)).sum() / 512 + 1


@pytest.mark.parametrize(("score", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_classifiers_on_held_out_documents(spark, score, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    seen = score(texts, labels).where("held_out").join(labels, "doc_id").select("predicted", label).toPandas()
    assert (seen["predicted"] == seen[label]).mean() > 0.97


def test_every_labelled_text_is_ranked(spark, monkeypatch):
    """Each made-up text has a feature of its own, which is set in every pair that it is in."""
    import numpy as np

    monkeypatch.setattr("cabcast.llm.quality.BUCKET_ROWS", 10)
    for good in (12, 30):
        seen = spark.createDataFrame([(i, [float(i == j) for j in range(42)], i < good) for i in range(42)], "k long, x array<double>, good boolean")
        pairs = preference_pairs(seen).collect()
        met = np.array([r["features"].toArray() * (1 if r["label"] else -1) for r in pairs])
        assert (met[:, :good] >= 0).all() and (met[:, good:] <= 0).all() and {r["label"] for r in pairs} == {0, 1}
        assert len(pairs) == PAIRS * 30 and np.abs(met).sum(axis=0).min() == PAIRS


def test_toxicity_is_calibrated_on_texts_the_trees_have_not_seen(spark, monkeypatch):
    learned = {}
    for model in (toxicity.GBTClassifier, toxicity.IsotonicRegression):
        def fit(self, rows, fit=model.fit, name=model.__name__):
            learned[name] = rows.count()
            return fit(self, rows)

        monkeypatch.setattr(model, "fit", fit)
    docs = spark.createDataFrame([(i, f"{WORDS[i]} {'vile' if i % 2 else 'kind'} words") for i in range(200)], "doc_id long, text string")
    toxicity_scores(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    total = docs.where(~held_out(docs["doc_id"])).count()
    assert sum(learned.values()) == total and 0 < learned["IsotonicRegression"] < total / 2


def test_toxicity_moves_texts_once(spark, monkeypatch):
    """Only one exchange holds texts, however many labels there are."""
    moved = []

    def watch(owner, name, frame):
        call = getattr(owner, name)

        def watched(self, *args, **kwargs):
            with contextlib.redirect_stdout(io.StringIO()) as plan:
                frame(self).explain("formatted")
            moved.extend(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^]]*\b(?:text|first)#", plan.getvalue()))
            return call(self, *args, **kwargs)

        monkeypatch.setattr(owner, name, watched)

    docs = spark.createDataFrame([(i, f"{WORDS[i]} {'vile' if i % 2 else 'kind'} words") for i in range(40)], "doc_id long, text string")
    docs.write.parquet(path := new_work_path(spark, "texts"))
    docs = spark.read.parquet(path)
    watch(type(docs), "toPandas", lambda df: df)
    watch(type(docs), "collect", lambda df: df)
    watch(type(docs.write), "parquet", lambda writer: writer._df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        toxicity_scores(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(moved) == 1


def test_toxicity_features_name_each_word_once(monkeypatch):
    """Words between spaces and lines get names for the style features; the lexicon needs none beyond its terms."""
    import numpy as np

    from cabcast.llm import words

    named, name = [], words.word_names
    monkeypatch.setattr(words, "word_names", lambda *args: named.append(1) or name(*args))
    data = np.frombuffer(b"you vile words\nkind words", np.uint8)
    terms = next(toxicity._terms(data, words.split_words(data, np.array([0, 14, 25]), words.ALPHANUMERIC)))
    found = toxicity._features(data, np.array([0, 14, 25]), terms[1:2], np.ones(1))
    assert len(named) == 2 and found[:, 0].tolist() == [1, 0] and (found[:, 4] > 0).tolist() == [True, False]


def test_distinct_names_of_each_text():
    import numpy as np

    from cabcast.llm.words import distinct, mix

    draw = np.random.default_rng(5)
    row, name = np.sort(draw.integers(0, 9, 2000)), mix(draw.integers(0, 150, 2000).astype(np.uint64))
    one = distinct(row, name, 9)
    pairs = list(zip(row.tolist(), name.tolist(), strict=True))
    assert (np.diff(row[one]) >= 0).all() and len(one) == len(set(pairs)) and {pairs[i] for i in one} == set(pairs)
    assert len(distinct(row[:0], name[:0], 1)) == 0


OPERATORS = {
    "exact": exact_duplicates, "near": near_duplicates, "passages": repeated_passages, "licences": license_report,
    "privacy": privacy_report, "fingerprints": edit_report,
    "encoding": lambda d: encoded(d, ranks("byte_bpe_50k")), "packing": lambda d: packed(d, ranks("byte_bpe_50k")),
    "toxicity": lambda d: toxicity_scores(d, d.selectExpr("doc_id", "1 AS toxic")),
    "quality": lambda d: quality_scores(d, d.selectExpr("doc_id", "CAST(NULL AS INT) AS quality")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    """Empty tables give no rows; repeated rows and null keys come back as often as they went in."""
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert OPERATORS[name](empty).count() == 0
    rows = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "no key"), (None, None), (2, None)], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in OPERATORS[name](rows).collect()) == ["1", "1", "2", "None", "None"]
