"""Best-fit packing of documents into fixed-length sequences, planned on length counts.

The plan needs only how many pieces there are of each length, a table of at most
``capacity`` rows, so it is made on the driver whatever the corpus holds. Pieces then take the
planned places by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivelake.llm.common import staged, texts_of
from drivelake.llm.tokens import word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, until_rank long, first_sequence long, offset long"
BLOCKS = 512


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """The documents' token ids with ``end_id`` behind each, cut only where they exceed ``capacity``.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before it),
    ``length`` and ``ids_crc32``. A NULL or empty text is the end id alone.
    """
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches):
        table = word_ids(vocabulary)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()):
                ids = table.of(text) + end
                rows += [(doc_id, k, at // 4, len(part) // 4, zlib.crc32(part))
                         for k, at in enumerate(range(0, len(ids), step)) for part in (ids[at:at + step],)]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_of(docs).mapInArrow(cut, PIECES)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first, each in the fullest
    sequence that has room.

    Sequences that are filled alike are handled together. Each row of the plan places the
    pieces of one length with ranks ``first`` to ``until`` (exclusive) at one offset of
    consecutive sequences: (length, first, until, first sequence, offset).
    """
    plan: list[tuple[int, int, int, int, int]] = []
    rooms: list[int] = []  # the distinct free lengths, ascending
    alike: dict[int, list[tuple[int, int]]] = {}  # free length -> (first sequence, how many)
    used = 0

    def free(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in alike:
                alike[room] = []
                insort(rooms, room)
            alike[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, n = alike[room].pop()
                if not alike[room]:
                    del alike[room], rooms[k]
            else:
                room, first = capacity, used
                n = -(-left // (capacity // length))
                used += n
            each = min(room // length, left)
            taken = min(n, left // each)
            for copy in range(each):
                plan.append((length, rank, rank + taken, first, capacity - room + copy * length))
                rank += taken
            left -= taken * each
            free(room - each * length, first, taken)
            free(room, first + taken, n - taken)
    return plan


def ranked(pieces: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``pieces`` with ``rank``, from 0, among those of equal ``length``.

    Pieces are ranked within blocks of documents, and each block starts behind the counts of
    the blocks before it. So one length may hold most pieces without filling one task.
    """
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    return dealt.withColumn("nth", F.row_number().over(within)).join(starts, ["length", "block"]).withColumn(
        "rank", F.col("before") + F.col("nth") - 1).drop("before", "nth", "block")


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns the rows of :func:`token_pieces` with ``sequence_id`` and ``offset``, the place of
    the piece's first token. A sequence's pieces follow each other without gaps from 0. Rows
    that repeat a ``doc_id`` are packed each. An empty table gives no rows. The plan is
    broadcast: it has a few rows per length, so ``capacity`` bounds its size.
    """
    pieces = staged(token_pieces(docs, vocabulary, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(plan_best_fit(counts, capacity), PLAN)
    placed = ranked(pieces).alias("p").join(F.broadcast(plan.alias("q")), F.expr(
        "p.length = q.length and p.rank >= q.first_rank and p.rank < q.until_rank"))
    return placed.selectExpr("doc_id", "piece", "start", "p.length", "ids_crc32",
                             "first_sequence + rank - first_rank as sequence_id", "offset")
