"""Byte-level BPE: whole texts to token ids and back, from a file of merge ranks.

A text is split by a pattern, and each part is merged by itself. Parts repeat, so a worker keeps
the ids of short ones. A part that is new is merged with a queue of ranks, which takes time in
proportion to its length, times the logarithm at most: a part may be a whole document.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from drivelake.llm.common import in_slices, texts_of

#: Contractions, words, numbers and signs with the space before them, and other white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Ranks under one bit of the upper bitmap; longest part kept, in characters, and how many are.
SPAN, KEPT_LENGTH, KEPT_PARTS = 256, 48, 300_000
#: Stand for a piece that was joined to the one before it, and for the gap between two parts.
JOINED, GAP = -1, -2


class RankQueue:
    """Positions waiting under their merge rank; the smallest rank leaves first.

    Every rank has a bucket. Two levels of bitmaps tell which buckets hold anything, so the next
    one is found by the first set bit of each level.
    """

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.lower, self.upper = [0] * (ranks // SPAN + 1), 0

    def open(self, rank: int) -> None:
        """Put the bucket of ``rank``, which gets its first position, on the bitmaps."""
        self.lower[rank // SPAN] |= 1 << rank % SPAN
        self.upper |= 1 << rank // SPAN

    def first(self) -> int:
        """The smallest rank that has a position."""
        span = (self.upper & -self.upper).bit_length() - 1
        bits = self.lower[span]
        return span * SPAN + (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> None:
        """Take the empty bucket of ``rank`` off the bitmaps."""
        self.lower[rank // SPAN] &= ~(1 << rank % SPAN)
        if not self.lower[rank // SPAN]:
            self.upper &= ~(1 << rank // SPAN)


def merge_ranks(path: str) -> dict[bytes, int]:
    """The merge rank, which is also the id, of every token in the file at ``path``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs(dict):
    """Ids by part of a text, as little-endian unsigned 32-bit numbers, and the tokens' bytes."""

    def __init__(self, path: str, pattern: str = SPLIT):
        import regex

        super().__init__()
        self.ranks = merge_ranks(path)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pairs = np.full(1 << 16, GAP)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank
        self.queue = RankQueue(len(self.tokens))
        self.split = regex.compile(pattern).findall

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """The ids of every part: neighbours are joined by ascending rank until no two form a token.

        All parts are merged together, with a gap between them. The pieces form a linked list over
        their positions. A join leaves the entries of the pairs that it ends in the queue; they
        are known by a rank that their position no longer waits for.
        """
        data = b"\0".join((b"", *parts, b""))
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        signs = np.frombuffer(data, np.uint8).astype(np.int64)
        gaps = np.concatenate(([0], np.cumsum(sizes)))
        pieces = self.bytes[signs]
        pieces[gaps] = GAP
        pairs = np.append(self.pairs[signs[:-1] << 8 | signs[1:]], GAP)
        pairs[gaps], pairs[gaps[1:] - 1] = GAP, GAP
        order = np.argsort(pairs, kind="stable")
        order = order[np.searchsorted(pairs[order], 0):]
        found, starts = np.unique(pairs[order], return_index=True)
        queue = self.queue
        buckets, opened = queue.buckets, queue.open
        order, starts = order.tolist(), [*starts.tolist(), len(order)]
        for rank, x, y in zip(found.tolist(), starts, starts[1:]):
            opened(rank)
            buckets[rank] = order[x:y]

        ids, waiting, ranks = pieces.tolist(), pairs.tolist(), self.ranks.get
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        while queue.upper:
            rank = queue.first()
            bucket = buckets[rank]
            if len(bucket) > 1:
                bucket.sort(reverse=True)
            least = rank
            while bucket and least >= rank:
                at = bucket.pop()
                if waiting[at] != rank:
                    continue
                gone, last = after[at], before[at]
                end = after[at] = after[gone]
                before[end] = at
                ids[at], ids[gone], waiting[gone] = rank, JOINED, GAP
                if ids[last] != GAP:
                    new = waiting[last] = ranks(data[last:end], GAP)
                    if new >= 0:
                        if not buckets[new]:
                            opened(new)
                        buckets[new].append(last)
                        if new < least:
                            least = new
                if ids[end] != GAP:
                    new = waiting[at] = ranks(data[at:after[end]], GAP)
                    if new >= 0:
                        if not buckets[new]:
                            opened(new)
                        buckets[new].append(at)
                        if new < least:
                            least = new
                else:
                    waiting[at] = GAP
            if not bucket:
                queue.close(rank)
            # A longer token may have a smaller rank than its parts: it is then the next one.
        pieces = np.fromiter(ids, np.int64, len(ids))
        packed = pieces[pieces >= 0].astype("<u4").tobytes()
        ends = (4 * np.cumsum(pieces >= 0)[gaps]).tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text."""
        split = [self.split(t) for t in texts]
        found = set().union(*split)
        new = [part for part in found if part not in self]
        if len(self) + len(new) > KEPT_PARTS:
            # The parts that these texts use again are the most likely ones to come back.
            again = {part: self[part] for part in found if part in self}
            self.clear()
            self.update(again)
        whole = {part: self.ranks.get(part.encode()) for part in new}
        self.update((part, rank.to_bytes(4, "little")) for part, rank in whole.items() if rank is not None)
        rest = [part for part, rank in whole.items() if rank is None]
        self.update(zip(rest, self.merge([part.encode() for part in rest])))
        packed = [b"".join(map(self.__getitem__, parts)) for parts in split]
        for part in rest:
            if len(part) > KEPT_LENGTH:
                del self[part]
        return packed

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def byte_pairs(path: str, pattern: str = SPLIT) -> BytePairs:
    """The encoder of this Python process for the ranks at ``path``."""
    return BytePairs(path, pattern)


def encoded(docs: DataFrame, ranks: str, pattern: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text as little-endian 32-bit numbers.

    ``ranks`` is a file with a token in base64 and its rank on each line, which must have all 256
    single bytes. Special tokens are ordinary text. A NULL or empty text has no ids. Each row is
    encoded by itself, repeated ids too; an empty table gives no rows, and columns besides
    ``doc_id`` and ``text`` are left out.
    """
    def encode(batches):
        encoder = byte_pairs(ranks, pattern)
        for b in in_slices(batches):
            ids = pa.array(encoder.encode(b["text"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([b["doc_id"], ids], ["doc_id", "ids"])

    texts = texts_of(docs)
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary")


def decoded(tokens: DataFrame, ranks: str) -> DataFrame:
    """The rows of :func:`encoded` with ``data``, the bytes that their ids stand for."""

    def decode(batches):
        encoder = byte_pairs(ranks)
        for b in in_slices(batches):
            data = pa.array(map(encoder.decode, b["ids"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["ids"], data], ["doc_id", "ids", "data"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, data binary")
