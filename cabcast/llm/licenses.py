"""Licence scan by a positional index of rare words.

Licence templates are indexed by the two rarest words of the phrase that they
must contain; how rare is counted over the whole corpus.  A place is looked at
where both stand at the right distance, and counts if the whole phrase is
there.  All of it runs on built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.expressions import ascii_lower, bind, unused, words_of


@dataclass(frozen=True)
class Template:
    """A licence text: its label, the phrase that must be there, and words that usually stand before and after it."""

    label: str
    phrase: str
    before: str = ""
    after: str = ""


#: Phrases that count as licence evidence by themselves.
BASE = (
    Template("cc-by", "cc by", "licensed under"),
    Template("gpl", "general public license", "licensed under the gnu", "version 3"),
    Template("reserved", "all rights reserved"),
)
# Texts of short licences from their grant on, as words.
MIT_TEXT = """
to any person obtaining a copy of this software and associated documentation files the software to deal in the software
without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or
sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following
conditions the above copyright notice and this permission notice shall be included in all copies or substantial portions
of the software the software is provided as is without warranty of any kind express or implied including but not limited
to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or
copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise
arising from out of or in connection with the software or the use or other dealings in the software
"""
BOOST_TEXT = """
to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the
software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the
software and to permit third parties to whom the software is furnished to do so all subject to the following
"""
BSD_TEXT = """
with or without modification are permitted provided that the following conditions are met 1 redistributions of source code
must retain the above copyright notice this list of conditions and the following disclaimer 2 redistributions in binary
form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation
and or other materials provided with the distribution
"""
ISC_TEXT = """
for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice
appear in all copies the software is provided as is and the author disclaims all warranties with regard to this software
including all implied warranties of merchantability and fitness
"""

GRANT = "permission is hereby granted free of charge"
#: Further licences.  Where versions differ, the phrase names the version; where openings are alike, it goes on until they part.
MORE = (
    Template("apache-2.0", "apache license version 2 0", "licensed under the", "the license you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms", "", BSD_TEXT),
    Template("bsl-1.0", f"{GRANT} to any person or organization", "", BOOST_TEXT.split("organization", 1)[1]),
    Template("cc-by-nc", "cc by nc", "licensed under"),
    Template("cc-by-sa", "cc by sa", "licensed under"),
    Template("gpl-2.0", "gnu general public license version 2", "under the terms of the", "as published by the free software foundation"),
    Template("gpl-3.0", "gnu general public license version 3", "licensed under the"),
    Template("isc", "permission to use copy modify and or distribute this software", "", ISC_TEXT),
    Template("lgpl", "gnu lesser general public license", "licensed under the"),
    Template("mit", f"{GRANT} to any person obtaining a copy of this software", "", MIT_TEXT.split("this software", 1)[1]),
    Template("mit", "mit license", "released under the"),
    Template("mpl-1.1", "mozilla public license version 1 1", "the contents of this file are subject to the"),
    Template("mpl-2.0", "mozilla public license version 2 0", "subject to the terms of the"),
    Template("mpl-2.0", "mozilla public license v 2 0", "subject to the terms of the"),
)


def _strings(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")


def word_idf(docs: DataFrame, words: list[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of some words over all documents; the result has a row a word."""
    found = F.array_distinct(F.transform(F.filter(words_of(F.col(text)), lambda w: F.lower(w).isin(words)), ascii_lower))
    rows = docs.select(F.explode(F.concat(found, F.array(F.lit("")))).alias("w")).groupBy("w").count().where(F.col("w").isin([*words, ""])).collect()
    count = {r["w"]: r["count"] for r in rows}
    return {w: math.log((count.get("", 0) + 1) / (count.get(w, 0) + 1)) for w in words}


def _positions(hits: Column, word: str, offset: int) -> Column:
    """Where a phrase would start if a rare word's hits stood at ``offset`` in it."""
    return F.transform(F.filter(hits, lambda h: h["w"] == word), lambda h: h["i"] - offset)


def _places(hits: Column, words: Column, template: Template, base: bool, rare: list[tuple[str, int]], idf: dict[str, float]) -> Column:
    """Places of one template: its rare words agree on the start, and the whole phrase is there."""
    phrase, before, after = template.phrase.split(), template.before.split(), template.after.split()
    own = sum(idf[w] for w in phrase) + 1e-9
    total = own + sum(idf[w] for w in before + after)
    follows = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(idf[w]).alias("idf")) for w in after])
    starts = _positions(hits, *rare[0])
    for other in rare[1:]:
        starts = F.array_intersect(starts, _positions(hits, *other))

    def whole(start: Column) -> Column:
        there = F.slice(words, F.greatest(start, F.lit(0)) + 1, len(phrase))
        return (start >= 0) & (F.transform(there, ascii_lower) == _strings(phrase))

    def match(start: Column) -> Column:
        seen = F.lit(own)
        for i, word in enumerate(before, -len(before)):
            at = F.when(start + i >= 0, F.get(words, start + i))
            seen = seen + F.when(F.lower(at) == word, idf[word]).otherwise(0.0)
        if after:
            there = F.slice(words, F.greatest(start, F.lit(0)) + len(phrase) + 1, len(after))
            weights = F.zip_with(there, follows, lambda w, f: F.when(F.lower(w) == f["w"], f["idf"]).otherwise(0.0))
            seen = seen + F.aggregate(weights, F.lit(0.0), lambda total, x: total + x)
        return F.struct(F.lit(template.label).alias("label"), start.alias("start"), F.lit(base).alias("base"), F.least(seen / total, F.lit(1.0)).alias("score"))

    return F.transform(F.filter(starts, whole), match)


def license_matches(docs: DataFrame, text: str = "text", base: tuple[Template, ...] = BASE, more: tuple[Template, ...] = MORE) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``license_score`` to documents.

    Words are runs of digits, letters and characters beyond ASCII, after
    A-Z are lower-cased.  ``matches`` lists every place of a template's
    phrase: ``label``, ``start`` (in words, from 0), ``base``, and ``score``,
    the share of the template's words around the phrase that are there too,
    weighted by rarity.  ``license_score`` is the best match's score, or 0.

    Null and empty texts have no words and no matches.  Every row is judged
    by itself; other columns stay, and those named like the new ones are
    replaced.
    """
    templates = [(t, True) for t in base] + [(t, False) for t in more]
    idf = word_idf(docs, sorted({w for t, _ in templates for w in f"{t.before} {t.phrase} {t.after}".split()}), text)
    indexed = {}
    for t, _ in templates:
        words = t.phrase.split()
        places = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:2]
        indexed[t] = [(words[i], i) for i in places]
    rare = sorted({w for places in indexed.values() for w, _ in places})
    kind = "array<struct<label:string,start:int,base:boolean,score:double>>"

    def scan(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.when(F.lower(w).isin(rare), F.struct(ascii_lower(w).alias("w"), i.alias("i")))), lambda h: h.isNotNull())

        def matches(h: Column) -> Column:
            found = [_places(h, words, t, is_base, indexed[t], idf) for t, is_base in templates]
            return F.when(F.size(h) > 0, F.concat(*found)).otherwise(F.array().cast(kind))

        return F.struct(F.size(words).cast("bigint").alias("n"), bind(hits, matches).cast(kind).alias("m"))

    # A generator keeps later projections from repeating the scan.
    scanned = unused(docs, "scan")
    seen = docs.drop("n_words", "matches", "license_score").select("*", F.explode(F.array(bind(words_of(F.col(text)), scan))).alias(scanned))
    return seen.withColumns({
        "n_words": F.col(f"{scanned}.n"),
        "matches": F.col(f"{scanned}.m"),
        "license_score": F.coalesce(F.array_max(F.col(f"{scanned}.m.score")), F.lit(0.0)),
    }).drop(scanned)


def license_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row a document: ``key``, word count, places of base phrases, and the distinct labels found."""
    base = F.filter("matches", lambda m: m["base"])
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(m["label"])), ",")
    return license_matches(docs.select(key, text), text).select(
        key,
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base["start"]).cast("bigint").alias("first_word"),
        F.array_max(base["start"]).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.col("license_score").alias("score"),
    )
