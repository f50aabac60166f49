"""The filtering stages on keys that are null or repeated; all texts are made up for the tests."""

import pytest

import corpus_pipeline as pipeline

LONG = [f"w{i}" for i in range(200)]
NEAR = [" ".join(LONG), " ".join([*LONG[:100], "changed", *LONG[101:]])]


def left(stage, spark, rows, folder=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    return sorted((str(r["doc_id"]), r["text"]) for r in got.collect())


def test_copies_are_dropped_by_row(spark):
    rows = [(1, "one"), (1, "two"), (2, "two"), (None, "three"), (None, "THREE"), (None, "one"), (3, "four")]
    got = left(pipeline.drop_copies, spark, rows)
    assert [x for x in got if x[1].lower() != "three"] == [("1", "one"), ("2", "two"), ("3", "four")] and len(got) == 4


def test_near_copies_are_dropped_by_row(spark):
    rows = [(1, NEAR[0]), (2, NEAR[1]), (2, "another text"), (None, "no key"), (None, "no key")]
    assert left(pipeline.drop_near_copies, spark, rows) == [("1", NEAR[0]), ("2", "another text"), ("None", "no key")]


@pytest.mark.parametrize("key", [1000, None])
def test_toxic_texts_are_dropped_by_row(spark, tmp_path, key):
    rows = [(i, f"{LONG[i]} {'vile' if i % 2 else 'kind'} words") for i in range(200)]
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = left(pipeline.drop_toxic, spark, [*rows, (key, "some vile words"), (key, "some kind words")], str(tmp_path))
    assert [x for x in got if x[0] == str(key)] == [(str(key), "some kind words")]


def test_revealing_words_are_masked_without_a_key(spark):
    """The nickname and the address are made up."""
    rows = [(None, f"{LONG[i]} zorro a@b.com {LONG[i + 50]}") for i in range(4)] + [(i, " ".join(LONG[i : i + 9])) for i in range(10, 60)]
    got = left(pipeline.mask_personal_data, spark, rows)
    assert ("None", "w0  [EMAIL] w50") in got and ("10", " ".join(LONG[10:19])) in got


CLASHING = ["row", "_row", "entities", "same_key", "removed", "general", "k", "scan", "n", "spans"]


@pytest.mark.parametrize("stage", [pipeline.drop_copies, pipeline.drop_near_copies, pipeline.mask_personal_data])
def test_stages_return_columns_of_any_name(spark, stage):
    """Columns named like the stages' own come back as they were; so does an empty table, and null and empty texts."""
    rows = [(1, "mail a@b.com"), (2, ""), (3, None), (4, "four"), (4, "other")]
    docs = spark.createDataFrame([(*r, *range(10)) for r in rows], f"doc_id long, text string, {', '.join(f'{c} int' for c in CLASHING)}")
    got = stage(spark, docs, "")
    assert got.columns == docs.columns and {tuple(r)[2:] for r in got.collect()} == {tuple(range(10))}
    kept = {r["doc_id"] for r in got.collect()}
    assert {1, 4} < kept and kept & {2, 3}
    assert stage(spark, docs.limit(0), "").count() == 0
