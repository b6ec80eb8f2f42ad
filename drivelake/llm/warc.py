"""Web archives: write captures as WARC records, and assemble captures from records.

A capture is up to three records: the response (or a revisit of an earlier equal response), the
request, and metadata. Request and metadata name the response in ``WARC-Concurrent-To``, and
may lie in other files, so captures are assembled by joining on that identifier.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.llm.common import shared_files, staged

VERSION = b"WARC/1.1"
RECORD = ("record_id string, type string, concurrent_to string, target_uri string, date string, "
          "refers_to string, payload_digest string, block binary")
FIELDS = {"record_id": "warc-record-id", "type": "warc-type", "concurrent_to": "warc-concurrent-to",
          "target_uri": "warc-target-uri", "date": "warc-date", "refers_to": "warc-refers-to",
          "payload_digest": "warc-payload-digest"}
READ, FLUSH = 1 << 20, 8 << 20
#: Bytes parsed at a time; each record copies what is left of them.
PIECE = 1 << 16


def record(kind: str, record_id: str, block: bytes, content_type: str, **headers: str | None) -> bytes:
    """One record as its own gzip member; headers are given with underscores and may be None."""
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "Content-Type": content_type,
             **{k.replace("_", "-"): v for k, v in headers.items() if v is not None},
             "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items()).encode()
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_uri(page_id: int, part: str) -> str:
    """The identifier of a page's record; ``part`` is response, request or metadata."""
    return f"urn:page:{page_id}:{part}"


def capture_records(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> Iterator[bytes]:
    """The response or revisit of a page, its request and its metadata."""
    uri = re.sub(r"[\s\x00-\x1f]+", "%20", url) if url else None
    main, digest = page_uri(page_id, "response"), sha1_base32(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    common = {"WARC_Date": date, "WARC_Target_URI": uri}
    yield record("response" if original is None else "revisit", main, http + (payload if original is None else b""),
                 "application/http; msgtype=response", WARC_Payload_Digest=f"sha1:{digest}",
                 WARC_Refers_To=None if original is None else f"<{page_uri(original, 'response')}>",
                 WARC_Profile=None if original is None else
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common)
    yield record("request", page_uri(page_id, "request"), f"GET {uri or '/'} HTTP/1.1\r\n\r\n".encode(),
                 "application/http; msgtype=request", WARC_Concurrent_To=f"<{main}>", **common)
    yield record("metadata", page_uri(page_id, "metadata"), f"page-id: {page_id}\r\n".encode(),
                 "application/warc-fields", WARC_Concurrent_To=f"<{main}>", **common)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) to WARC files under the shared ``folder``.

    Of equal payloads of at least ``least_bytes``, the one with the largest ``page_id`` is stored,
    and the others become revisits of it. NULL html is an empty payload and a NULL url leaves
    the header out. Rows that repeat a ``page_id`` are written each, and judged by their own payload.
    An empty table gives no files. Returns one row per file: ``file`` and ``records``. A repeated task writes a
    new file, and only files in the returned table count.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("n"))
    repeated = known.where(F.col("n") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = known.join(repeated, "digest").where("page_id < original").select("page_id", "digest", "original").distinct()

    def write(batches):
        rows = ((i, u, (h or "").encode(), o) for b in batches
                for i, u, h, o in zip(*(b[c].to_pylist() for c in ("page_id", "url", "html", "original"))))
        first = next(rows, None)
        if first is None:
            return
        files, at = shared_files(folder)
        files.create_dir(at)
        name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{at}/{name}", compression=None) as out:
            for some in ((first,), rows):
                for page_id, url, payload, original in some:
                    for data in capture_records(page_id, url, payload, original, date):
                        out.write(data)
                        n += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([n], pa.int64())})

    marked = pages.select("page_id", "url", "html", F.sha1(html).alias("digest")).join(revisits, ["page_id", "digest"], "left")
    return staged(marked.mapInArrow(write, "file string, records long"), "archives")


def parse_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a gzip or plain WARC stream."""
    data, plain, unpack = bytearray(), None, None

    def fill() -> bool:
        nonlocal plain, unpack
        raw = source.read(PIECE)
        if not raw:
            return False
        if plain is None:
            plain = raw[:2] != b"\x1f\x8b"
        while raw and not plain:
            unpack = unpack or zlib.decompressobj(31)
            data.extend(unpack.decompress(raw))
            raw = unpack.unused_data
            if unpack.eof:
                unpack = None
        data.extend(raw)
        return True

    while True:
        while (end := data.find(b"\r\n\r\n", len(data) - len(data.lstrip(b"\r\n")))) < 0:
            if not fill():
                if data.strip():
                    raise ValueError("the archive ends within a record's headers")
                return
        lines = bytes(data[:end]).strip().decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start, size = end + 4, int(headers["content-length"])
        while len(data) < start + size:
            if not fill():
                raise ValueError("the archive ends within a record")
        yield headers, bytes(data[start:start + size])
        del data[:start + size]


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """All records of the archives named in ``files``, one row each, in the columns of ``RECORD``."""

    def read(batches):
        names = [n for n, _ in (x.split(" ") for x in RECORD.split(", "))]

        def batch(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.binary() if n == "block" else pa.string())
                 for i, n in enumerate(names)], names)

        for b in batches:
            for name in b["file"].to_pylist():
                system, at = shared_files(folder)
                rows, held = [], 0
                with system.open_input_stream(f"{at}/{name}", compression=None, buffer_size=READ) as source:
                    for headers, block in parse_records(source):
                        rows.append((*((headers[h].strip("<>") if h in headers else None) for h in FIELDS.values()), block))
                        held += len(block)
                        if held > FLUSH or len(rows) >= 4000:
                            yield batch(rows)
                            rows, held = [], 0
                yield batch(rows)

    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, assembled from its records.

    ``capture_id``, ``record_type`` (response or revisit), ``target_uri``, ``date``, ``refers_to``,
    ``payload_digest`` (as stored, without its algorithm), ``http_headers``, ``payload_bytes`` (a
    revisit's is the length its headers state), ``payload``, ``request`` and ``metadata``, arrays of
    the concurrent records' blocks, empty if there are none. Requests and metadata without a
    response, and records of other types, give no capture.
    """
    split = F.expr("locate('\r\n\r\n', decode(block, 'ISO-8859-1'))")
    main = records.where("type in ('response', 'revisit')").withColumn("end", split).select(
        F.col("record_id").alias("capture_id"), F.col("type").alias("record_type"), "target_uri", "date", "refers_to",
        F.regexp_replace("payload_digest", "^[^:]*:", "").alias("payload_digest"),
        F.expr("decode(substring(block, 1, end - 1), 'UTF-8')").alias("http_headers"),
        F.expr("substring(block, end + 4)").alias("payload"))
    stated = F.regexp_extract("http_headers", r"(?im)^content-length:\s*(\d+)", 1)
    main = main.withColumn("payload_bytes", F.when(
        (F.col("record_type") == "revisit") & (stated != ""), stated.cast("long")).otherwise(F.octet_length("payload").cast("long")))
    beside = records.where("type in ('request', 'metadata') and concurrent_to is not null").groupBy(
        F.col("concurrent_to").alias("capture_id")).agg(
        *[F.collect_list(F.when(F.col("type") == t, F.struct("record_id", F.decode("block", "UTF-8").alias("block")))).alias(t)
          for t in ("request", "metadata")])
    none = F.expr("cast(array() as array<struct<record_id:string,block:string>>)")
    return main.join(beside, "capture_id", "left").withColumns(
        {t: F.coalesce(t, none) for t in ("request", "metadata")})
