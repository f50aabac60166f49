"""Language filters against exact sets and on held-out documents."""

import os

import numpy as np

from cabcast.llm.languages import LanguageFilter, grams, language_scores


def test_grams_of_letters_only():
    """Two rows: words are lower-cased, other characters count as one space, and rows do not meet."""
    data, offsets = np.frombuffer(b"Ab, 1cxy", np.uint8), np.array([0, 6, 8])
    names, rows = grams(data, offsets)
    read = sorted((int(r), n.tobytes().rstrip(b"\0").decode()) for n, r in zip(names, rows))
    expected = [(r, t[i : i + n]) for r, t in enumerate([" ab c ", " xy "]) for n in (2, 3, 4, 5) for i in range(len(t) - n + 1)]
    assert [x for x in read if "  " not in x[1]] == sorted(expected)


def test_counts_are_close_to_exact_sets():
    """Twelve languages: corrected counts of a filter stay near those of exact membership."""
    draw = np.random.default_rng(1)
    names, member = draw.integers(0, 1 << 60, 4000).astype(np.uint64), draw.random((4000, 12)) < 0.3
    model = LanguageFilter.of([f"l{i}" for i in range(12)], names, member)
    asked, rows = np.concatenate([names[:3000], draw.integers(0, 1 << 60, 3000).astype(np.uint64)]), np.arange(6000) % 3
    exact = np.stack([np.bincount(rows[:3000], member[:3000, i], 3) for i in range(12)], axis=1)
    assert np.abs(model.counts(asked, rows, 3) - exact).max() < 30


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    seen = language_scores(docs).where("held_out").join(docs, "doc_id").select("lang", "lang_pred").toPandas()
    assert (seen["lang"] == seen["lang_pred"]).mean() > 0.99


def test_odd_texts(spark):
    """Made-up languages of one word each; no letters, no text, no labels, equal texts and clashing columns."""
    rows = [(i, "uno dos tres" if i % 2 else "eins zwei drei", "es" if i % 2 else "de", 0.5) for i in range(100)]
    rows += [(200, None, None, 0.0), (201, "12 + 3 …", "de", 0.0), (202, "zwei " * 200_000, None, 0.0), (203, "дa", None, 0.0), (None, "uno", "de", 0.0), (None, "uno", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = [tuple(r) for r in language_scores(docs).collect()]
    pred = {r[0]: r[2] for r in got}
    assert len(got) == len(rows) and all(0 <= r[3] <= 1 for r in got)
    assert [pred[i] for i in (0, 1, 200, 201, 202, None)] == ["de", "es", "und", "und", "de", "es"] and pred[203] in ("de", "es")
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert {r["lang_pred"] for r in language_scores(unlabelled).collect()} == {"und"}
    assert language_scores(docs.limit(0)).count() == 0
