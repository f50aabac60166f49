"""One function a job over a folder of tables: ``(spark, data_folder)`` to a DataFrame.

``documents`` holds the texts (``doc_id``, ``text``) and ``labels`` what is
known of some of them (``doc_id``, ``quality``, ``toxic``).  Vocabulary files
are read from ``tokenizers``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabcast.llm.byte_pairs import encoded, read_ranks
from cabcast.llm.exact_duplicates import exact_duplicates
from cabcast.llm.fingerprints import edit_report
from cabcast.llm.languages import language_scores
from cabcast.llm.licenses import license_report
from cabcast.llm.near_duplicates import near_duplicates
from cabcast.llm.packing import packed
from cabcast.llm.privacy import privacy_report
from cabcast.llm.quality import quality_scores
from cabcast.llm.repeats import repeated_passages
from cabcast.llm.toxicity import toxicity_scores


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None = None) -> dict[bytes, int]:
    """A rank file of the tokenizer folder."""
    return read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its half-replaced text, with their likeness."""
    return edit_report(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence evidence in every document."""
    return license_report(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packed(table(spark, folder, "documents"), vocabulary("byte_bpe_50k"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return encoded(table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and words that give it away."""
    return privacy_report(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, and which one stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def stripped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return repeated_passages(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes and links of near-duplicate documents."""
    return near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that name it."""
    return language_scores(table(spark, folder, "documents"))
