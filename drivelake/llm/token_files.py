"""Token-id archives that can be read one document at a time.

An archive is a plain ``.zst`` file. Each document's ids (little-endian unsigned 32-bit) are
one independent Zstandard frame. Behind the frames, skippable frames hold the document ids and
the seek table of the seekable Zstandard format: per frame its packed size, its full size and
a checksum. A reader takes the tail of the file, then only the frames it wants; ``zstd -d``
unpacks the whole file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelake.llm.common import shared_files, staged, texts_of
from drivelake.llm.tokens import word_ids
from drivelake.session import scratch_path

#: Magic numbers of the seekable format: of its skippable frame, and of the table's last bytes.
SEEK_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
#: Another skippable frame, for the document ids (signed 64-bit).
ID_FRAME = 0x184D2A5D
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("full", "<u4"), ("check", "<u4")])
FILES = "file string, first_id long, docs long, tokens long"


def write_archive(out, documents: Iterable[tuple[int, bytes]], level: int = 1) -> tuple[int | None, int, int]:
    """Write ``(doc_id, ids)`` pairs in order; gives the first id, the documents and the tokens."""
    pack = zstandard.ZstdCompressor(level=level, write_content_size=True).compress
    ids, table, tokens = [], [], 0
    for doc_id, data in documents:
        frame = pack(data)
        out.write(frame)
        ids.append(doc_id)
        table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        tokens += len(data) // 4
    names = np.array(ids, "<i8").tobytes()
    out.write(struct.pack("<II", ID_FRAME, len(names)) + names)
    seek = np.array(table, ENTRY).tobytes() + struct.pack("<IBI", len(ids), CHECKSUMS, SEEK_TABLE)
    out.write(struct.pack("<II", SEEK_FRAME, len(seek)) + seek)
    return (ids[0] if ids else None), len(ids), tokens


def read_table_of(source, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, seek-table entries and frame offsets of an archive of ``size`` bytes."""
    source.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_TABLE or flags != CHECKSUMS:
        raise ValueError("not a token archive: its seek table is missing")
    source.seek(size - 9 - count * (ENTRY.itemsize + 8) - 8)
    ids = np.frombuffer(source.read(8 * count), "<i8")
    source.read(8)
    table = np.frombuffer(source.read(ENTRY.itemsize * count), ENTRY)
    return ids, table, np.cumsum(table["packed"], dtype=np.int64) - table["packed"]


def read_documents(source, size: int, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """``(doc_id, tokens before it in the file, ids)`` of the wanted documents, or of all.

    Only their frames are read and unpacked. A frame that fails its checksum raises.
    """
    ids, table, offsets = read_table_of(source, size)
    unpack = zstandard.ZstdDecompressor().decompress
    before = (np.cumsum(table["full"], dtype=np.int64) - table["full"]) // 4
    for i, doc_id in enumerate(ids.tolist()):
        if wanted is None or doc_id in wanted:
            source.seek(int(offsets[i]))
            data = unpack(source.read(int(table["packed"][i]))) if table["full"][i] else b""
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table["check"][i]:
                raise ValueError(f"document {doc_id}: its frame fails its checksum")
            yield doc_id, int(before[i]), data


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids to archives in ascending ``doc_id`` order.

    Each range of ids becomes one file under ``folder``, which all machines must share. A
    repeated task writes a new file, and only files in the returned table count. It has one row
    per file, in order: ``file``, ``first_id``, ``docs``, ``tokens`` and ``start``, the number
    of tokens in the files before it. A NULL text is empty; each document ends with ``end_id``.
    Rows that repeat a ``doc_id`` follow each other. An empty table gives no files.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches):
        table = word_ids(vocabulary)
        documents = ((i, table.of(t) + end) for b in batches
                     for i, t in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()))
        first = next(documents, None)
        if first is None:
            return
        files, at = shared_files(folder)
        files.create_dir(at)
        name = f"tokens-{uuid.uuid4().hex}.zst"
        with files.open_output_stream(f"{at}/{name}", compression=None) as out:
            first_id, n, tokens = write_archive(out, (d for some in ((first,), documents) for d in some))
        yield pa.RecordBatch.from_pydict({"file": [name], "first_id": pa.array([first_id], pa.int64()),
                                          "docs": [n], "tokens": [tokens]})

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = staged(ordered.mapInArrow(write, FILES), "token-files").orderBy("first_id").collect()
    start, rows = 0, []
    for r in written:
        rows.append((*r, start))
        start += r["tokens"]
    return docs.sparkSession.createDataFrame(rows, FILES + ", start long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (tokens before it) and ``ids``, its
    tokens as little-endian unsigned 32-bit bytes."""

    def read(batches):
        for b in batches:
            for name, start in zip(b["file"].to_pylist(), b["start"].to_pylist()):
                system, at = shared_files(folder)
                path = f"{at}/{name}"
                with system.open_input_file(path) as source:
                    rows, held = [], 0
                    for doc_id, before, data in read_documents(source, source.size()):
                        rows.append((doc_id, start + before, data))
                        held += len(data)
                        if held > 8 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    n = max(1, files.count())
    return files.select("file", "start").repartition(n, "file").mapInArrow(
        read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
        ["doc_id", "start", "ids"])


def crc32_of(ids: str) -> F.Column:
    """The unsigned CRC-32 of a column of packed ids."""
    return F.crc32(F.col(ids))


def token_file_digest(spark: SparkSession, docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Write the archives of ``docs``, read them back, and describe each document from them."""
    folder = scratch_path(spark, "tokens")
    files = write_token_files(docs, folder, vocabulary, end_id)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32_of("ids").alias("ids_crc32"))
