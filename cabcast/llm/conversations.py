"""Repair of conversations whose turns are missing, broken, repeated or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Turns are kept, given another role, deleted
or inserted so that the total cost is least.  The table of best edits is filled
turn by turn; each entry links to the one that it extends, so edit sequences
share their beginnings and no text is held: running digests follow the entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What may follow each last role; nothing has been said at "".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Costs of edits; a kept truncated turn adds TRUNCATED.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


class Edits:
    """A sequence of edit letters: the last letter, and links 1, 2, 4, ... letters back."""

    __slots__ = ("hash", "length", "letter", "up")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_PRIME if before else 0
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def cut(self, length: int) -> Edits:
        """The first ``length`` letters."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def equals(self, other: Edits) -> bool:
        """Equal hashes are not trusted: the letters are compared back to a shared node."""
        if self.hash != other.hash or self.length != other.length:
            return False
        a, b = self, other
        while a is not b:
            if a.letter != b.letter:
                return False
            a, b = a.up[0], b.up[0]
        return True

    def sorts_before(self, other: Edits) -> bool:
        """ASCII order, decided by the letters after the longest common prefix."""
        shorter = min(self.length, other.length)
        a, b = self.cut(shorter), other.cut(shorter)
        if a.equals(b):
            return self.length < other.length
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and not a.up[k].equals(b.up[k]):
                a, b = a.up[k], b.up[k]
        return a.letter < b.letter

    def __str__(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


@dataclass
class Best:
    """The cheapest edits that end with one role, and the digest of what they leave, but for ``unread``."""

    cost: int
    edits: Edits
    digest: hashlib._Hash
    unread: bytes = b""

    def extended(self, cost: int, letter: str, line: bytes = b"") -> Best:
        return Best(self.cost + cost, Edits(self.edits, letter), self.digest, self.unread + line)

    def beats(self, other: Best | None) -> bool:
        return other is None or self.cost < other.cost or (self.cost == other.cost and self.edits.sorts_before(other.edits))

    def read(self) -> Best:
        digest = self.digest
        if self.unread:
            digest = digest.copy()
            digest.update(self.unread)
        return Best(self.cost, self.edits, digest)


class Repair:
    """Reads a conversation's turns in order and keeps, per last role, the cheapest edits so far.

    Of edits that reach the same role after the same turns at the same cost,
    none is the beginning of another (the longer one would have paid for an
    insertion more), so what sorts first stays first whatever follows.
    """

    def __init__(self):
        self.seen, self.before = set(), None
        self.lowest = self.highest = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.settle({"": Best(0, Edits(), hashlib.sha256())})

    def settle(self, table: dict[str, Best]) -> None:
        """Take over new best edits, with inserted turns wherever they reach a role more cheaply."""
        changed = True
        while changed:
            changed = False
            for last, best in list(table.items()):
                role = "a" if last == "u" else "u"
                more = best.extended(INSERT, "I", line(last, ROLES[role], ""))
                if more.beats(table.get(role)):
                    table[role], changed = more, True
        self.best = {role: best.read() for role, best in table.items()}

    def add(self, turn: int | None, role: str, text: str) -> None:
        """The next turn; equal numbers must follow each other."""
        if turn is not None:
            self.numbers += turn != self.highest
            self.lowest, self.highest = turn if self.lowest is None else self.lowest, turn
        name, said = role[:1], text.rstrip(SPACE)
        self.illegal += self.before is not None and self.before + name not in ("su", "ua", "au")
        self.before = name
        known = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        blank, again = not said, bool(said) and known in self.seen
        self.seen.add(known)
        cut = bool(said) and not again and said[-1] not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + again, self.truncated + cut
        table = {last: best.extended(DELETE, "D") for last, best in self.best.items()}
        for last, best in self.best.items():
            for new in FOLLOWS[last] if not blank and not again else "":
                if new == name:
                    found = best.extended(TRUNCATED * cut, "K", line(last, role, text))
                elif new in ROLES:
                    found = best.extended(REROLE + TRUNCATED * cut, "R", line(last, ROLES[new], text))
                else:
                    continue
                if found.beats(table.get(new)):
                    table[new] = found
        self.settle(table)

    def result(self) -> tuple:
        """The values of ``REPORT``."""
        end = self.best[""]
        if self.best["a"].beats(end):
            end = self.best["a"]
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.numbers
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, end.cost, str(end.edits), end.digest.hexdigest()


def line(last: str, role: str, text: str) -> bytes:
    return f"{chr(10) if last else ''}{role}:{text}".encode()


def in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one task, by number (nulls first), then role and text."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return turns.repartition(parts, "conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "said")


def named(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    columns = F.col(conversation).alias("conv"), F.col(turn).cast("bigint").alias("turn")
    return turns.select(*columns, F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("said"))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of every conversation and its cheapest repair, one row each: the conversation's key and ``REPORT``.

    A turn is blank, else a duplicate of an earlier one, else truncated where it
    does not end a sentence.  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles do not alternate.  ``audit`` has a letter an edit:
    Keep, Rerole, Delete (blank and duplicate turns always go) or Insert; of
    equally cheap repairs the first in ASCII order is taken.
    ``repaired_sha256`` covers the repaired ``role:text`` lines.

    Null roles and texts are empty, turns without a number come first, a null
    key is a conversation of its own, and other columns are ignored.  Turns are
    streamed: a task holds a digest and some links a turn, but no texts.
    """
    source = named(turns, conversation, turn, role, text)
    kind = source.schema["conv"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [conversation, *(field.split()[0] for field in REPORT.split(", "))]
        key, state, done, arrow = None, None, [], None

        def packed() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            return pa.record_batch([pa.array(columns[0], arrow), *(pa.array(c) for c in columns[1:])], names)

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal arrow
            for batch in batches:
                arrow = batch.schema.field(0).type
                yield batch

        for conv, number, name, said in rows_of(typed()):
            if state is None or conv != key:
                if state:
                    done.append((key, *state.result()))
                key, state = conv, Repair()
                if len(done) >= 1000:
                    yield packed()
                    done.clear()
            state.add(number, name, said)
        if state:
            done.append((key, *state.result()))
            yield packed()

    return in_order(source).mapInArrow(repair, f"`{conversation}` {kind}, {REPORT}")


def repaired_turns(turns: DataFrame, report: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: key, new turn numbers from 0, role, text and the edit (K, R or I) of every turn.

    ``report`` is that of ``repair_report`` on the same turns.  Its row travels
    ahead of the conversation's turns, so nothing is joined and texts stream by.
    """
    source = named(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    audits = report.select(F.col(conversation).alias("conv"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("said"), "audit")
    kind = source.schema["conv"].dataType.simpleString()
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = source.unionByName(audits).repartition(parts, "conv").sortWithinPartitions("conv", F.desc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "said")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow, out = batch.schema.field(0).type, []
            for conv, _, name, said, audit in rows_of([batch]):
                if audit is not None:
                    state["letters"], state["number"], state["last"] = iter(audit), 0, ""
                    state["next"] = next(state["letters"], None)
                    inserted(conv, out)
                    continue
                letter = state["next"]
                if letter != "D":
                    spoken(conv, name if letter == "K" else ROLES["a" if state["last"] == "u" else "u"], said, letter, out)
                state["next"] = next(state["letters"], None)
                inserted(conv, out)
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = arrow, pa.int64(), pa.string(), pa.string(), pa.string()
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [conversation, turn, role, text, "edit"])

    state: dict = {}

    def spoken(conv: object, name: str, said: str, letter: str, out: list) -> None:
        out.append((conv, state["number"], name, said, letter))
        state["number"], state["last"] = state["number"] + 1, name[:1]

    def inserted(conv: object, out: list) -> None:
        while state["next"] == "I":
            spoken(conv, ROLES["a" if state["last"] == "u" else "u"], "", "I", out)
            state["next"] = next(state["letters"], None)

    return both.mapInArrow(edited, f"`{conversation}` {kind}, `{turn}` bigint, `{role}` string, `{text}` string, edit string")
