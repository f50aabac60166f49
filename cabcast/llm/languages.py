"""Language of whole texts by filters that answer for all languages at once.

A table of slots holds one bit a language.  An n-gram's slots, combined by AND,
name every language that contains it: one Bloom filter a language, read in one
go.  A text's n-grams are counted a language; what a filter as full as that
language's would answer by chance is taken off, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.features import LETTER, held_out
from cabcast.llm.words import LOWER, mix, slices

#: Lengths of n-grams in bytes; they may span the space between two words.
GRAMS = (2, 3, 4, 5)
#: A language contains an n-gram that is at least RARE of all its n-grams, which bounds its filter,
#: and at least SHARE as frequent as in the language that uses it most.
RARE, SHARE = 1e-5, 0.3
#: Slots a language's n-grams take at most, and the hashes of an n-gram.
FILL, HASHES = 1 / 8, 2
UNKNOWN = "und"


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and rows of the n-grams of each text, with one space for whatever is no letter."""
    letter = LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    keep = letter | np.append(True, letter[:-1]) | edge[:-1]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[keep]
    # One space more on either side lets first and last words show their ends.
    text = np.where(letter, LOWER[data], 32)[keep].astype(np.uint64)
    count = np.bincount(row, minlength=len(offsets) - 1)
    place = np.arange(len(text)) + 2 * row + 1
    padded, rows = np.full(len(text) + 2 * len(count), 32, np.uint64), np.repeat(np.arange(len(count)), count + 2)
    padded[place] = text
    names, found = [], []
    packed = padded.copy()
    for size in range(2, max(GRAMS) + 1):
        packed = packed[:-1] | (padded[size - 1 :] << np.uint64(8 * (size - 1)))
        if size in GRAMS:
            inside = rows[: len(packed)] == rows[size - 1 :]
            names.append(packed[inside])
            found.append(rows[: len(packed)][inside])
    return np.concatenate(names), np.concatenate(found)


@dataclass
class LanguageFilter:
    """Languages, most frequent first, and slots whose bits name them."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def of(cls, languages: list[str], names: np.ndarray, member: np.ndarray) -> LanguageFilter:
        """``member[i, l]`` tells whether language l contains the n-gram ``names[i]``."""
        most = max(int(member.sum(axis=0).max(initial=0)), 1)
        slots = np.zeros((1 << int(np.ceil(np.log2(most * HASHES / FILL))), (len(languages) + 7) // 8), np.uint8)
        bits = np.packbits(member, axis=1, bitorder="little")
        for at in cls.places(names, len(slots)):
            for byte in range(slots.shape[1]):
                np.bitwise_or.at(slots[:, byte], at, bits[:, byte])
        return cls(languages, slots)

    @staticmethod
    def places(names: np.ndarray, slots: int) -> list[np.ndarray]:
        mixed = mix(names)
        return [((mixed >> np.uint64(32 * i)) & np.uint64(slots - 1)).astype(np.int64) for i in range(HASHES)]

    def counts(self, names: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """N-grams of each of ``n`` texts that each language contains, less those expected by chance."""
        first, second = self.places(names, len(self.slots))
        hits, total = np.zeros((n, 8 * self.slots.shape[1])), np.bincount(rows, minlength=n)[:, None]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
        for byte in range(self.slots.shape[1]):
            found = self.slots[first, byte] & self.slots[second, byte]
            hits[:, 8 * byte : 8 * byte + 8] = np.bincount(rows * 256 + found, minlength=n * 256).reshape(n, 256) @ bits
        full = np.unpackbits(self.slots, axis=1, bitorder="little").mean(axis=0)
        chance = (full**HASHES)[: len(self.languages)]
        return np.maximum((hits[:, : len(self.languages)] - chance * total) / (1 - chance), 0)


def learned(docs: DataFrame, rows: int, text: str = "text", key: str = "doc_id", language: str = "lang") -> LanguageFilter | None:
    """The filter of about ``rows`` texts a language, drawn by key; None without labelled texts."""
    known = docs.where(F.col(key).isNotNull() & F.col(language).isNotNull() & ~held_out(F.col(key)))
    known = known.select(F.col(key).alias("k"), F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    counts = known.groupBy("language").count().orderBy(F.desc("count"), "language").collect()
    if not counts:
        return None
    languages = [r["language"] for r in counts]
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["language"], min(rows / r["count"], 1.0))])
    number = F.create_map(*[F.lit(x) for i, r in enumerate(counts) for x in (r["language"], i)])
    draw = F.shiftrightunsigned(F.xxhash64("k"), 11) / F.lit(2.0**53)
    sample = known.where(draw < share[F.col("language")]).select("text", number[F.col("language")].alias("language"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                names, row = grams(data, offsets)
                spoken = part.column(1).to_numpy()[row]
                for one in np.unique(spoken):
                    gram, n = np.unique(names[spoken == one], return_counts=True)
                    yield pa.record_batch({"gram": pa.array(gram.view(np.int64)), "language": pa.array(np.full(len(gram), one, np.int32)), "n": pa.array(n)})

    found = sample.mapInArrow(count, "gram bigint, language int, n bigint").groupBy("gram", "language").agg(F.sum("n").alias("n"))
    found = found.persist()
    try:
        total = {r["language"]: r["n"] for r in found.groupBy("language").agg(F.sum("n").alias("n")).collect()}
        if not total:
            return None
        whole = F.create_map(*[F.lit(x) for pair in total.items() for x in pair])
        rates = found.withColumn("rate", F.col("n") / whole[F.col("language")])
        rates = rates.where(F.col("rate") >= RARE).groupBy("gram").agg(F.collect_list(F.struct("language", "rate")).alias("rates"), F.max("rate").alias("top"))
        kept = rates.select("gram", F.expr(f"transform(filter(rates, x -> x.rate >= {SHARE} * top), x -> x.language)").alias("languages")).toArrow()
    finally:
        found.unpersist()
    column = kept.column("languages").combine_chunks()
    member = np.zeros((len(kept), len(languages)), bool)
    member[np.repeat(np.arange(len(kept)), column.value_lengths().to_numpy()), column.flatten().to_numpy()] = True
    return LanguageFilter.of(languages, kept.column("gram").to_numpy().view(np.uint64), member)


def language_scores(docs: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang", rows: int = 2000) -> DataFrame:
    """Predict every text's language: ``key``, ``held_out``, ``lang_pred``, ``score``.

    Languages are learned from about ``rows`` texts of each, drawn from those
    that are labelled and not held out.  ``score`` is the winner's share of all
    languages' counts.  Texts that are null or have no letter are ``und`` with
    score 0, and so is every text where nothing is labelled.  Ties go to the
    language with more texts.  Equal texts get equal results; other columns are
    ignored.
    """
    model = learned(docs, rows, text, key, language)
    source = docs.select(F.col(key).alias("k"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = source.schema["k"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                counts = model.counts(*grams(data, offsets), len(part))
                best, total = counts.argmax(axis=1), counts.sum(axis=1)
                letters = part.column(2).to_numpy(zero_copy_only=False)
                yield pa.record_batch({
                    "k": part.column(0),
                    "lang_pred": pa.array(np.where(letters, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
                    "score": pa.array(np.where(letters & (total > 0), counts.max(axis=1) / np.maximum(total, 1e-9), 0.0)),
                })

    scored = source.mapInArrow(score, f"k {kind}, lang_pred string, score double") if model else source.select("k", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return scored.select(F.col("k").alias(key), held_out(F.col("k")).alias("held_out"), "lang_pred", "score")
