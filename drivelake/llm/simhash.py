"""SimHash fingerprints of whole documents, and the search for near ones.

Every pair of neighbouring words is a term. Its 128-bit hash votes for or against each bit of
the fingerprint, with a weight that grows with the length of the words. Two fingerprints then
differ in about as large a share of bits as the angle between the texts' term vectors is of a
half turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivelake.llm.common import STEP, mixed, staged, texts_of, word_hashes
from drivelake.llm.components import components

BITS = 128
#: Terms per block of the vote, and the word length from which terms weigh alike.
BLOCK, LONG_WORD = 4096, 12
#: Texts that share four fifths of their five-word runs rarely differ in more bits than this.
NEAR_COPY = 23
#: Blocks of 16 bits in a fingerprint, and the least number and largest size of search shards.
PARTS, SHARDS, SHARD = BITS // 16, 32, 1 << 19
#: Fingerprints that are searched for in one shard at once.
ASKED = 1 << 16


def fingerprint(text: str) -> bytes:
    """The 128 bits of a text; a text without words has none set."""
    words = text.encode().split()
    if not words:
        return bytes(BITS // 8)
    hashes = word_hashes(words)
    sizes = np.minimum(np.fromiter(map(len, words), np.float32, len(words)), LONG_WORD)
    if len(words) > 1:
        hashes, sizes = hashes[:-1] * np.uint64(STEP) + hashes[1:], sizes[:-1] + sizes[1:]
    one = mixed(hashes)
    terms = np.stack([one, mixed(one + np.uint64(STEP))], axis=1).view(np.uint8)
    votes = np.zeros(BITS, np.float64)
    for at in range(0, len(terms), BLOCK):
        votes += sizes[at:at + BLOCK] @ np.unpackbits(terms[at:at + BLOCK], axis=1).astype(np.float32)
    return np.packbits(2 * votes > sizes.sum(dtype=np.float64)).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The estimated cosine of two texts' term vectors, from 0 to 1."""
    apart = (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()
    return max(0.0, float(np.cos(np.pi * apart / BITS)))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


ROWS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, edge string, text string")


def _described(rows: Iterator[tuple[int, str, str]], sha256) -> Iterator[tuple]:
    """The result row of each document, given its text and the next one's."""
    known = (None, b"")
    for doc_id, text, following in rows:
        own = known[1] if known[0] is text else fingerprint(text)
        after = fingerprint(following)
        known = (following, after)
        changed = edited(text, following)
        other = fingerprint(changed)
        yield (doc_id, len(text), sha256(changed.encode()).hexdigest(), own.hex(), other.hex(),
               likeness(own, other), likeness(own, after), None, None)


def _batches(rows: Iterator[tuple], kinds: list[tuple[str, pa.DataType]], size: int = 2000):
    held: list[tuple] = []

    def made():
        columns = list(zip(*held)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds)],
                                          [n for n, _ in kinds])
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield made()
            held.clear()
    yield made()


KINDS = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
         ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
         ("near_next", pa.float64()), ("edge", pa.string()), ("text", pa.string())]


def edit_stability(docs: DataFrame, stage) -> DataFrame:
    """Fingerprints of all texts and of edited ones: how stable they are, and how distinct.

    The edited text is :func:`edited` with the next document by ``doc_id``; the first follows the
    last. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness to the edited text) and ``near_next`` (to
    the next document). NULL texts are empty; rows that repeat a ``doc_id`` follow each other,
    ordered by text. ``stage`` writes a table to the shared folder and gives it back.

    Documents are dealt out by ranges of ``doc_id`` once, and each task walks its range. Only
    the first and last text of each range are joined across tasks.
    """
    def walk(batches):
        from hashlib import sha256

        documents = ((i, t) for b in batches for i, t in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()))
        ends: list[tuple[int, str]] = []

        def pairs():
            last = next(documents, None)
            if last is None:
                return
            ends.append(last)
            for now in documents:
                yield (*last, now[1])
                last = now
            ends.append(last)

        def rows():
            yield from _described(pairs(), sha256)
            for (doc_id, text), edge in zip(ends, ("first", "last")):
                yield (doc_id, *[None] * 6, edge, text)

        yield from _batches(rows(), KINDS)

    def finish(batches):
        from hashlib import sha256

        rows = ((i, t, f) for b in batches for i, t, f in
                zip(b["doc_id"].to_pylist(), b["text"].to_pylist(), b["following"].to_pylist()))
        yield from _batches(_described(rows, sha256), KINDS)

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    walked = stage(ordered.mapInArrow(walk, ROWS), "fingerprints")
    # Two rows per range of documents, so one task can order them.
    line = Window.orderBy("doc_id", "edge")
    around = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seams = walked.where("edge is not null").select(
        "doc_id", "text", "edge", F.coalesce(F.lead("text").over(line), F.first("text").over(around)).alias("following"))
    closed = seams.where("edge = 'last'").select("doc_id", "text", "following").mapInArrow(finish, ROWS)
    return walked.where("edge is null").union(closed).drop("edge", "text")


def _flips(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and changes to them, of which two fingerprints within ``radius`` bits show one.

    If block k differed in more than (radius - k) // PARTS bits, for every k, the whole would
    differ in more than ``radius``.
    """
    flips = [(k, sum(1 << b for b in bits)) for k in range(PARTS)
             for n in range((radius - k) // PARTS + 1) for bits in combinations(range(16), n)]
    return np.array([k for k, _ in flips], np.int64), np.array([f for _, f in flips], np.uint16)


def near_positions(prints: np.ndarray, wanted: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """For each row of ``wanted``, the positions of all rows of ``prints`` within ``radius`` bits.

    Both have two 64-bit numbers a row. ``prints`` is kept once per block of 16 bits, sorted by it.
    """
    n, keys, parts = len(prints), np.arange((1 << 16) + 1), prints.view(np.uint16)
    orders = [np.argsort(parts[:, k], kind="stable") for k in range(PARTS)]
    starts = np.concatenate([k * n + np.searchsorted(parts[o, k].astype(np.int64), keys) for k, o in enumerate(orders)])
    order, (block, flip) = np.concatenate(orders), _flips(radius)
    tables = prints[order]
    offset = block * len(keys)
    for one in wanted:
        at = offset + (one.view(np.uint16)[block] ^ flip)
        first, size = starts[at], starts[at + 1] - starts[at]
        ends = np.cumsum(size)
        if ends[-1] < n:
            some = np.repeat(first - ends + size, size) + np.arange(ends[-1])
            apart = np.bitwise_count(tables[some] ^ one)
            yield np.unique(order[some[apart[:, 0] + apart[:, 1] <= radius]])
        else:
            apart = np.bitwise_count(prints ^ one)
            yield np.flatnonzero(apart[:, 0] + apart[:, 1] <= radius)


def _numbers(fingerprints: list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint64).reshape(-1, 2)


def _forest(found: Iterator[tuple[int, np.ndarray]], n_known: int) -> Iterator[tuple[int, int, bool]]:
    """Links that connect whatever ``found`` connects: at most one per known and per asked position.

    ``found`` gives for each asked position, in order, the known ones near it. Yields the asked
    position, the other end, and whether that is a known one or else an earlier asked one.
    """
    first, parent = np.full(n_known, -1), []

    def root(at: int) -> int:
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    for asked, at in found:
        parent.append(asked)
        new = at[first[at] < 0]
        first[new] = asked
        yield from ((asked, k, True) for k in new.tolist())
        for other in np.unique(first[at]).tolist():
            if root(other) != root(asked):
                parent[root(other)] = root(asked)
                yield asked, other, False


def near_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Near fingerprints of queried rows, exact for every radius; ``NEAR_COPY`` finds near copies.

    ``prints`` has ``fingerprint`` and the flag ``queried``. Two fingerprints are linked if they
    differ in at most ``radius`` bits and a queried row has one of them. Returns, for every
    fingerprint that is queried or linked, ``near_group``, the smallest one reachable over links,
    and ``n_near``: for queried ones the number of other rows within the radius, else NULL.
    An empty table gives an empty result; NULL fingerprints are left out.

    Equal fingerprints are searched once. Both the distinct ones and the queried ones among them
    are dealt into shards by a hash, and each pair of shards is searched by itself, so no task
    holds more than one shard of either. A search passes on only as many links as connect
    what it found, so a large group of near copies gives no more of them than it has members.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be from 0 to {BITS - 1}")
    distinct = staged(prints.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.count("*").alias("n"), F.max("queried").alias("queried")), "distinct")
    n_known, n_asked = distinct.agg(F.count("*"), F.count_if("queried")).first()
    shards, groups = max(SHARDS, -(-n_known // SHARD)), max(1, -(-n_asked // ASKED))

    def dealt(count: int, seed: int):
        return F.pmod(F.xxhash64("fingerprint", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    known = distinct.select("fingerprint", "n", dealt(shards, 0).alias("shard"), every(groups).alias("asked"))
    wanted = distinct.where("queried").select("fingerprint", dealt(groups, 1).alias("asked"), every(shards).alias("shard"))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        names, questions = held["fingerprint"].to_pylist(), asked["fingerprint"].to_pylist()
        copies, counts = held["n"].to_numpy(), []

        def found():
            for k, at in enumerate(near_positions(_numbers(names), _numbers(questions), radius)):
                counts.append(int(copies[at].sum()))
                yield k, at

        links = [(questions[k], names[v] if is_known else questions[v])
                 for k, v, is_known in (_forest(found(), len(names)) if names and questions else ())]
        u, v = zip(*links) if links else ((), ())
        return pa.table({"fingerprint": pa.array([*questions[:len(counts)], *u], pa.string()),
                         "other": pa.array([*[None] * len(counts), *v], pa.string()),
                         "n": pa.array([*counts, *[None] * len(u)], pa.int64())})

    found = staged(known.groupBy("shard", "asked").cogroup(wanted.groupBy("shard", "asked")).applyInArrow(
        search, "fingerprint string, other string, n long"), "near")
    counted = found.where("other is null").groupBy("fingerprint").agg((F.sum("n") - 1).alias("n_near"))
    linked = components(found.where("fingerprint <> other").select(F.col("fingerprint").alias("u"), F.col("other").alias("v")))
    return counted.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "full").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("near_group"), "n_near")
