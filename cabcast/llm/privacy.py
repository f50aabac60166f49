"""Information-theoretic sanitisation of personal data.

Patterns find the protected entities: mail and IP addresses, card and phone
numbers.  Words that keep appearing in the same documents as one of them can
give it away even when it is masked, so the corpus tells how much of an
entity's information each word carries.  Words above one threshold are
generalised, those above a higher one removed.  All of it runs on built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.expressions import ascii_lower, bind, find_all, unused, words_of
from cabcast.session import new_work_path

# Each pattern starts a match only where a run of its first characters starts (or the last match ended), and keeps
# what it has taken, so that long texts without a match cost one pass.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"

#: A word must share so many independent documents with an entity; copies and near copies do not make up for them.
SUPPORT = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    n = F.length(digits)

    def step(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), step) % 10 == 0


def entity_spans(text: Column) -> Column:
    """Personal data in a text by kind, then position: kind, start, end (code points, exclusive) and value.

    Matches of each kind are taken from left to right without overlap; those
    that fail their check (address parts up to 255, 16 to 19 card digits with
    a valid check digit, 8 to 15 phone digits) are dropped.
    """
    checks = {
        "email": (EMAIL, "@", lambda v: F.lit(True)),
        "ip": (IP, "[0-9]", lambda v: F.forall(F.split(v, r"\."), lambda x: x.cast("double") <= 255)),
        "card": (CARD, "[0-9]", lambda v: bind(_digits(v), lambda d: F.length(d).between(16, 19) & luhn(d))),
        "phone": (PHONE, r"\+", lambda v: F.length(_digits(v)).between(8, 15)),
    }
    found = []
    for kind in KINDS:
        pattern, needs, right = checks[kind]
        spans = _of_kind(F.filter(find_all(text, pattern), _checked(right)), kind)
        found.append(F.when(text.rlike(needs), spans).otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


def _checked(right):
    return lambda m: right(m["value"])


def _of_kind(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))).cast(SPANS)


def _sketch(words: Column) -> Column:
    """The smallest hash of three consecutive words, which near copies mostly share and other texts do not."""
    return bind(words, lambda w: F.array_min(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))))


def revealing_words(texts: DataFrame, remove: float, generalise: float) -> DataFrame:
    """``(word, removed)`` for each word that gives away personal data, from rows of ``text`` without nulls.

    A word's disclosure is the share of an entity's information that is known
    once the word is: ``1 - log P(entity | word) / log P(entity)``, both taken
    over whole documents, copies included.  Documents with both must be as
    varied as ``SUPPORT`` equally frequent, independent ones: the square of
    their number over the sum of squares for each sketch.

    A word also gives away a kind of entity if no document has the word
    without one, as with a customer's name that only ever comes with card
    numbers.  Such words are generalised; documents without personal data
    have none of them.
    """
    spark, path = texts.sparkSession, new_work_path(texts.sparkSession, "revealing")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    outside = words_of(ascii_lower(masked(F.col("text"), F.transform("spans", lambda s: s.withField("kind", F.lit("removed"))))))
    secret = lambda value, is_kind: F.struct(value.alias("secret"), F.lit(is_kind).alias("is_kind"))
    private = texts.select("text", F.explode(F.array(entity_spans(F.col("text")))).alias("spans")).where(F.size("spans") > 0).select(
        F.xxhash64("text").alias("place"),
        F.struct(
            _sketch(outside).alias("sketch"),
            F.array_distinct(outside).alias("words"),
            F.array_distinct(F.flatten(F.transform("spans", lambda s: F.array(secret(ascii_lower(s["value"]), False), secret(s["kind"], True))))).alias("secrets"),
        ).alias("found"),
    )
    private = written(private.groupBy("place").agg(F.count("*").alias("copies"), F.first("found").alias("found")).select("place", "copies", "found.*"), "texts")

    secrets = private.select("place", "sketch", "copies", F.inline("secrets"))
    often = secrets.groupBy("secret", "is_kind", "sketch").agg(F.sum("copies").alias("n")).groupBy("secret", "is_kind").agg(F.sum("n").alias("n_secret"), F.count("*").alias("sketches"))
    secrets = secrets.join(written(often.where(F.col("sketches") >= SUPPORT).drop("sketches"), "secrets"), ["secret", "is_kind"])

    pairs = private.select("place", F.explode("words").alias("word")).join(secrets, "place")
    pairs = pairs.groupBy("secret", "is_kind", "n_secret", "word", "sketch").agg(F.sum("copies").alias("n"))
    pairs = pairs.groupBy("secret", "is_kind", "n_secret", "word").agg(F.sum("n").alias("together"), F.sum(F.pow("n", F.lit(2))).alias("squares"))
    pairs = pairs.where(F.pow("together", F.lit(2)) >= SUPPORT * F.col("squares"))

    seen = texts.select(F.explode(F.array_distinct(words_of(ascii_lower(F.col("text"))))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    # An entity that every document has is no information.
    alone, given = F.col("n_secret") / F.lit(float(max(texts.count(), 1))), F.col("together") / F.col("n_word")
    share = F.when(alone < 1, 1 - F.log(given) / F.log(F.when(alone < 1, alone)))
    found = pairs.join(seen, "word").select("word", "is_kind", share.alias("share")).where(F.col("share") >= F.when(F.col("is_kind"), 1.0).otherwise(generalise))
    return found.groupBy("word").agg(F.max(~F.col("is_kind") & (F.col("share") >= remove)).alias("removed"))


def private_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", remove: float = 0.9, generalise: float = 0.8, output: str = "spans") -> DataFrame:
    """Add ``spans`` (or the column ``output``) to documents: personal data, and words that give it away.

    Spans have a ``kind`` (``email``, ``ip``, ``card``, ``phone``, then
    ``general`` and ``removed`` for words), ``start``, ``end`` and ``value``,
    ordered by kind as listed, then start.  ``remove`` and ``generalise`` are
    the disclosure from which words are removed or replaced.

    Null texts have no spans.  Repeated rows are judged alike.  Rows with a
    null key keep their entity spans but no words.  Other columns stay; one
    named like the output is replaced.
    """
    spark, path = docs.sparkSession, new_work_path(docs.sparkSession, "private")
    docs = docs.drop(output)
    entities, same, general, removed = (unused(docs, name) for name in ("entities", "same_key", "general", "removed"))
    body = F.coalesce(F.col(text), F.lit(""))
    revealing_words(docs.select(body.alias("text")), remove, generalise).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    texts = docs.withColumn(entities, F.explode(F.array(entity_spans(body))))
    if words.isEmpty():
        return texts.withColumnRenamed(entities, output)

    held = docs.select(F.col(key).alias(same), F.explode(words_of(ascii_lower(F.col(text)))).alias("word")).join(words, "word")
    held = held.groupBy(same).agg(*[F.array_join(F.collect_set(F.when(F.col("removed") == gone, F.col("word"))), "|").alias(name) for name, gone in ((general, False), (removed, True))])
    held.write.parquet(f"{path}/held")
    texts = texts.join(spark.read.parquet(f"{path}/held"), F.col(key) == F.col(same), "left")

    def words_in(name: str, kind: str) -> Column:
        # The words hold no special characters; letters and digits beside them make another word.
        edge = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
        pattern = F.concat(F.lit(f"(?i)(?<!{edge})(?:"), F.col(name), F.lit(f")(?!{edge})"))
        return F.when(F.length(name) > 0, _of_kind(find_all(body, pattern), kind)).otherwise(F.array().cast(SPANS))

    def apart(found: Column) -> Column:
        """Leave out words inside an entity, which is masked anyway."""
        return F.filter(found, lambda w: ~F.exists(entities, lambda e: (e["start"] < w["end"]) & (w["start"] < e["end"])))

    spans = F.concat(entities, apart(words_in(general, "general")), apart(words_in(removed, "removed")))
    return texts.withColumn(output, spans).drop(same, general, removed, entities)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced: ``[EMAIL]`` and the like, ``[WORD]`` for generalised words, nothing for removed ones.

    Overlapping spans become one, named for the first.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "removed", "").when(s["kind"] == "general", "[WORD]").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(done["out"], F.array(between, label)).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))
        )

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), step, rest))


def privacy_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row a document: ``key``, entities by kind, a digest of their places, and all spans as ``kind:start:end``."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return private_spans(docs.select(key, text), text, key).select(
        key,
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
