"""Column expressions shared by the operators that run on built-in functions alone."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Java pattern of what stands between words; words are digits, letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def words_of(text: Column) -> Column:
    """The words of a text in order.  Splitting is several times faster than extracting every match."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.  Text that is all ASCII takes the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_all(text: Column, pattern: str) -> Column:
    """Every match from left to right: ``start`` and ``end`` in code points, and ``value``."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(found: Column) -> Column:
        def positions(gaps: Column) -> Column:
            def step(done: Column, i: Column) -> Column:
                start = done["at"] + F.length(gaps[i])
                end = start + F.length(found[i])
                return F.struct(end.alias("at"), F.concat(done["out"], F.array(F.struct(start.alias("start"), end.alias("end"), found[i].alias("value")))).alias("out"))

            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), none.alias("out")), step)["out"]

        return F.when(F.size(found) > 0, bind(F.split(text, pattern, -1), positions)).otherwise(none)

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
