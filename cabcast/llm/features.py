"""Dense features of whole texts, and the labels that may be learned from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.words import SPACED, Words, byte_class, distinct, split_words

UPPER = byte_class(lambda b: 65 <= b <= 90)
LETTER = byte_class(lambda b: b >= 0x80 or chr(b).isalpha())
DIGIT = byte_class(lambda b: 48 <= b <= 57)
MARK = byte_class(lambda b: 33 <= b < 127 and not chr(b).isalnum())
#: Marks that hardly occur in prose.
ODD = byte_class(lambda b: chr(b) in "#$%&*+/<=>@\\^_`{|}~")
IN_LINE = byte_class(lambda b: b != 10)

STYLE = ("capitals", "digits", "marks", "odd_marks", "shouts", "inside_words", "repeats", "variety", "word_length", "line_repeats")


def style(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    """One row of ``STYLE`` features a text, all rates between 0 and 1, and the texts' words."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1).astype(float)
    filled = np.flatnonzero(np.diff(offsets))

    def rate(hits: np.ndarray) -> np.ndarray:
        total = np.zeros(n)
        total[filled] = np.add.reduceat(hits, offsets[filled], dtype=np.int64)
        return total / size

    letter, mark = LETTER[data], MARK[data]
    inner = np.zeros(len(data), bool)
    inner[1:-1] = letter[:-2] & (mark | DIGIT[data])[1:-1] & letter[2:]
    inner[np.concatenate([offsets[filled], offsets[filled + 1] - 1])] = False  # what stands beside these belongs to another text
    words = split_words(data, offsets, SPACED)
    row, count = words.row, np.maximum(np.diff(words.first), 1).astype(float)
    again = np.zeros(len(row), bool)
    again[1:] = (words.name[1:] == words.name[:-1]) & (row[1:] == row[:-1])
    lines = split_words(data, offsets, IN_LINE)
    n_lines = np.diff(lines.first)
    columns = [
        rate(UPPER[data]), rate(DIGIT[data]), rate(mark), rate(ODD[data]), rate(data == 33), rate(inner),
        np.bincount(row[again], minlength=n) / count,
        np.bincount(row[distinct(row, words.name, n)], minlength=n) / count,
        np.minimum(np.bincount(row, words.end - words.start, n) / count / 20, 1),
        (n_lines - np.bincount(lines.row[distinct(lines.row, lines.name, n)], minlength=n)) / np.maximum(n_lines, 1),
    ]
    return np.stack(columns, axis=1), words


def held_out(key: Column) -> Column:
    """Every fifth document by its key's checksum stays out of training."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def known_labels(labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """``(k, label)`` of all documents that may be learned from.

    Rows with a null key or label, and those held out, are left out; of a key
    that is labelled twice one row stays.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out(F.col(key)))
    return known.select(F.col(key).alias("k"), F.col(label).cast("int").alias("label")).groupBy("k").agg(F.max("label").alias("label"))
