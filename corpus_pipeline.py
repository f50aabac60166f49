"""From raw documents to packed training sequences.

Each stage reads what the one before has written: toxic documents go, then
exact copies, then near copies; personal data is masked; what remains is
packed.  All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm.exact_duplicates import exact_duplicates
from cabcast.llm.expressions import unused
from cabcast.llm.near_duplicates import near_duplicates
from cabcast.llm.packing import packed
from cabcast.llm.privacy import masked, private_spans
from cabcast.llm.queries import table, vocabulary
from cabcast.llm.toxicity import toxicity_scores
from cabcast.session import new_work_path


def told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that names each row once: the key where it does, or else a number in the order of keys.

    Numbers are written before they are used, so that all who read them see the same.
    """
    row = unused(docs, "row")
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    number = F.monotonically_increasing_id()
    path = new_work_path(docs.sparkSession, "rows")
    docs.withColumn(row, number).orderBy("doc_id", row).withColumn(row, number).write.parquet(path)
    return docs.sparkSession.read.parquet(path), row


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are predicted to be toxic.  Null and empty texts are scored as such, and stay unless labels speak against them."""
    rows, row = told_apart(docs)
    toxic = toxicity_scores(rows, table(spark, folder, "labels"), row=row).where("predicted = 1")
    return rows.join(toxic.select(row), row, "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of equal documents, that with the largest key.  Different texts under one key all stay."""
    rows, row = told_apart(docs)
    copies = exact_duplicates(rows, key=row).where("NOT kept").select(row)
    return rows.join(copies, row, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest key of each class of near duplicates.  Null and empty texts are one class."""
    rows, row = told_apart(docs)
    others = near_duplicates(rows, key=row).where(F.col("class_id") != F.col(row)).select(row)
    return rows.join(others, row, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that give it away, in every text; ``n_chars`` follows.  Null texts stay null."""
    rows, row = told_apart(docs)
    spans = unused(rows, "spans")
    text = masked(F.col("text"), F.col(spans))
    changed = private_spans(rows, key=row, output=spans).withColumn("text", F.when(F.col("text").isNotNull(), text))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens.  Null and empty texts take one token, their end."""
    return packed(docs, vocabulary("byte_bpe_50k"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to shared storage and read again."""
    docs, path = table(spark, folder, "documents"), new_work_path(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
