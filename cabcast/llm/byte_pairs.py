"""Byte-level BPE encoding and decoding on padded numpy matrices.

The distinct pieces of a batch are grouped by length.  Each group is a matrix
of token ids, one piece a row.  In every round each row merges its leftmost
pair of the smallest rank; a hash table looks up all neighbouring pairs at
once, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.words import mix, slices

#: What is encoded separately: contractions, words, numbers, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A task remembers at most so many pieces.
REMEMBERED = 500_000
#: Pieces from so many bytes on merge every place of their best pair in one round.
LONG = 512
#: Matrices have at most so many cells.
CELLS = 1 << 20

_NONE = np.int64(1 << 40)


class PairTable:
    """Ranks of mergeable pairs in an open-addressing hash table."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(max(1, len(pairs)) * 4))))
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys, self.values, self.reach = np.full(1 << bits, -1, np.int64), np.full(1 << bits, _NONE), 0
        slot, left = self._slot(pairs), np.arange(len(pairs))
        while len(left):
            self.reach += 1
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = pairs[free]  # of several claims on a slot the last holds
            held = free[self.keys[slot[free]] == pairs[free]]
            self.values[slot[held]] = merged[held]
            placed = np.zeros(len(pairs), bool)
            placed[held] = True
            left = left[~placed[left]]
            slot[left] = (slot[left] + 1) & self.mask

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (mix(pairs.astype(np.uint64)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, which is its rank; a large number where there is none."""
        pair = (left << 20) | right
        slot = self._slot(pair)
        out, open_ = np.full(pair.shape, _NONE), np.ones(pair.shape, bool)
        for _ in range(self.reach):
            key = self.keys[slot]
            out = np.where(open_ & (key == pair), self.values[slot], out)
            open_ &= (key != pair) & (key != -1)
            if not open_.any():
                break
            slot = (slot + 1) & self.mask
        return out


class BytePairs:
    """A vocabulary of byte strings by rank, and the pairs that merge into them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = [(ranks[t[:i]] << 20 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 2).T)
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token
        self.known: dict[str, tuple[int, ...]] = {}

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece."""
        out: list[tuple[int, ...]] = [()] * len(pieces)
        size = np.array([len(p) for p in pieces])
        order = np.argsort(size, kind="stable")
        for i in order[size[order] >= LONG]:
            out[i] = self._merge_long(pieces[i])
        order = order[(size[order] > 0) & (size[order] < LONG)]
        at = 0
        while at < len(order):
            # Lengths in a bucket differ by a quarter at most, so little of a matrix is padding.
            width = int(size[order[at]] * 5 // 4)
            stop = min(int(np.searchsorted(size[order], width, side="right")), at + max(1, CELLS // width))
            self._merge([pieces[i] for i in order[at:stop]], order[at:stop], out)
            at = stop
        return out

    def _merge(self, pieces: list[bytes], where: np.ndarray, out: list[tuple[int, ...]]) -> None:
        size = np.array([len(p) for p in pieces])
        width = size.max()
        flat = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(len(pieces), width)
        tokens = self.single[flat]
        column = np.arange(width)
        while True:
            best, first = np.full(len(tokens), _NONE), np.zeros(len(tokens), np.int64)
            if tokens.shape[1] > 1:
                ranks = np.where(column[1 : tokens.shape[1]] < size[:, None], self.pairs.ranks(tokens[:, :-1], tokens[:, 1:]), _NONE)
                first = ranks.argmin(axis=1)
                best = ranks[np.arange(len(ranks)), first]
            done = best == _NONE
            if done.any():
                for i, row, n in zip(where[done].tolist(), tokens[done].tolist(), size[done].tolist(), strict=True):
                    out[i] = tuple(row[:n])
                tokens, size, where, first, best = tokens[~done], size[~done], where[~done], first[~done], best[~done]
                if not len(tokens):
                    return
            row = np.arange(len(tokens))
            tokens[row, first] = best
            keep = column[: tokens.shape[1]] != (first + 1)[:, None]
            tokens = tokens[keep].reshape(len(tokens), -1)
            size = size - 1
            if size.max() < tokens.shape[1]:
                tokens = tokens[:, : size.max()]

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Merge all places of the pair with the smallest rank at once, unless that creates a pair of smaller rank."""
        tokens = self.single[np.frombuffer(piece, np.uint8)]
        while len(tokens) > 1:
            ranks = self.pairs.ranks(tokens[:-1], tokens[1:])
            best = ranks.min()
            if best == _NONE:
                break
            at = np.flatnonzero(ranks == best)
            run = np.concatenate([[True], np.diff(at) > 1])  # where places overlap, every second one counts
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            for places in (at, at[:1]):
                merged = tokens.copy()
                merged[places] = best
                merged = np.delete(merged, places + 1)
                if len(places) == 1 or self.pairs.ranks(merged[:-1], merged[1:]).min(initial=_NONE) > best:
                    break
            tokens = merged
        return tuple(tokens.tolist())

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        split = [_PATTERN.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({p for pieces in split for p in pieces if p not in self.known})
        self.known.update(zip(new, self.encode_pieces([p.encode() for p in new]), strict=True))
        known = self.known
        return [[i for p in pieces for i in known[p]] for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join([self.bytes[i] for i in ids])


_PATTERN = regex.compile(PIECES)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver: a token in base 64 and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


@lru_cache(maxsize=2)
def _vocabulary(lines: tuple[tuple[bytes, int], ...]) -> BytePairs:
    return BytePairs(dict(lines))


def encoded(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every whole text and decode it again.

    One row a document: ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by commas) and ``decoded_sha256`` (of the decoded bytes).  Null
    counts as empty, which has no tokens.  Special tokens in a text are
    ordinary text.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(shared.value)
        decimal = [str(i) for i in range(len(pairs.bytes))]
        for batch in batches:
            for part, _, _ in slices(batch):
                ids = pairs.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.record_batch({
                    "k": part.column(0),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(",".join([decimal[i] for i in x]).encode()).hexdigest() for x in ids]),
                    "decoded_sha256": pa.array([hashlib.sha256(pairs.decode(x)).hexdigest() for x in ids]),
                })

    kind = docs.schema["k"].dataType.simpleString()
    return docs.mapInArrow(scan, f"k {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("k", key)
