"""Near-duplicate documents by circulant MinHash, confirmed on the full sets of shingles.

One permutation scrambles the shingles and a second one, shifted by one place per
coordinate, gives every coordinate of the signature. Documents that agree on all coordinates
of a band are candidates. With 28 bands of 4, a pair at a Jaccard similarity of 0.8 is missed
with a probability under one in a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.llm.common import mixed, staged, texts_of, window_hashes, word_hashes
from drivelake.llm.components import components

BANDS, BAND_ROWS = 28, 4
#: Shingles per block of the signature computation; a block's values fit a core's cache.
BLOCK = 1024
#: Coordinates of the finer sketch, one byte each. At a similarity of 0.8 the share that agrees
#: falls short by SLACK in fewer than one in a million pairs.
SKETCH, SLACK = 512, 0.09
#: Most members of one bucket that are compared with each other in one piece.
PIECE = 2048


def shingles(text: str, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles; a shorter text is one shingle."""
    words = word_hashes(text.encode().lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(values: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a set of 64-bit values."""
    first = (mixed(values) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(first), BLOCK):
        x = first[None, at:at + BLOCK] + shifts
        for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            x ^= x >> np.uint32(bits)
            x *= np.uint32(factor)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band, from the first coordinates of a signature."""
    rows = coordinates[:BANDS * BAND_ROWS].astype("<u4").reshape(BANDS, BAND_ROWS)
    return np.array([xxhash.xxh3_64_intdigest(r.tobytes(), k) for k, r in enumerate(rows)], np.uint64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands``, one hash each."""

    def sign(batches):
        for b in batches:
            out = []
            for text in b["text"].to_pylist():
                values = shingles(text, size)
                bands = band_hashes(signature(values, BANDS * BAND_ROWS)).view(np.int64)
                out.append((len(values), xxhash.xxh3_128_digest(values.tobytes()), bands if len(values) else []))
            n, keys, found = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(found, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return texts_of(docs).mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``items`` (the full set of shingle hashes of each text) and ``sketch``.

    The sketch holds one byte of each of ``SKETCH`` coordinates, then four of each band's hash.
    """

    def sketched(items: np.ndarray) -> bytes:
        coordinates = signature(items, SKETCH)
        return coordinates.astype(np.uint8).tobytes() + band_hashes(coordinates).astype("<u4").tobytes()

    def collect(batches):
        for b in batches:
            sets = [shingles(t, size) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].cast(pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([sketched(s) for s in sets], pa.binary())],
                ["id", "items", "sketch"])

    return texts_of(docs).mapInArrow(collect, "id long, items array<long>, sketch binary")


def likely_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u`` < ``v`` of one bucket but different components whose sketches agree enough.

    ``members`` has ``cell``, ``id``, ``n_shingles``, ``component`` and ``sketch``. A bucket is cut
    into pieces of about ``PIECE`` members, and every two pieces meet in one group, so no task
    holds a large bucket and only likely pairs leave it.
    """
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    met = members.join(sizes, "cell").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        "cell", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own",
        "id", "n_shingles", "component", "sketch")
    agree = SKETCH * (percent / 100 - SLACK)

    keys = ("cell", "a", "b", "own", "id", "n_shingles", "component")

    def pairs(cell, a, b, own, ids, n, part, sketch):
        """The likely pairs of two pieces, or within one, that share no earlier band."""
        found, marks, bands = [], sketch[:, :SKETCH], sketch[:, SKETCH:].copy().view("<u4")
        band = np.argmax(bands[0] == cell[:1].astype(np.uint32))
        for k in range(len(ids)):
            near = (ids > ids[k]) & (part != part[k]) & (
                100 * np.minimum(n, n[k]) >= percent * np.maximum(n, n[k]))
            if a[0] != b[0]:
                near &= own != own[k]
            at = np.flatnonzero(near)
            at = at[np.argmax(bands[at] == bands[k], axis=1) == band]
            at = at[(marks[at] == marks[k]).sum(axis=1) >= agree]
            found += [(int(ids[k]), v) for v in ids[at].tolist()]
        return found

    def compare(batches):
        rest = None
        for b in (*batches, None):
            if b is not None:
                now = [b[c].to_numpy() for c in keys]
                now.append(np.frombuffer(b"".join(b["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH + 4 * BANDS))
                rest = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            if rest is None or not len(rest[0]):
                continue
            new = np.any([c[1:] != c[:-1] for c in rest[:3]], axis=0)
            starts = [0, *(np.flatnonzero(new) + 1).tolist(), len(rest[0])]
            done = len(starts) - (1 if b is None else 2)
            found = [p for x, y in zip(starts[:done], starts[1:]) if y - x > 1 for p in pairs(*[c[x:y] for c in rest])]
            rest = [c[starts[done]:] for c in rest]
            u, v = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    grouped = met.repartition("cell", "a", "b").sortWithinPartitions("cell", "a", "b")
    return grouped.mapInArrow(compare, "u long, v long").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose sets overlap by at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("u"), F.col("items").alias("a"))
    right = sets.select(F.col("id").alias("v"), F.col("items").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return pairs.join(left, "u").join(right, "v").where(
        100 * both >= percent * (F.size("a") + F.size("b") - both)).select("u", "v")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when their sets of ``size``-word shingles (ASCII letters in lower
    case) have a Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the
    smallest id reachable over links, and that document is kept. A text with fewer words is one
    shingle; a NULL or blank text has none and is linked with nothing. Equal sets are handled
    once, whatever their number of copies. Rows that repeat a ``doc_id`` are one document.

    In each bucket all members are first compared with one of them. Members that are then still
    in different components are compared with each other by sketch, and the likely pairs in full.
    """
    signed = staged(signatures(docs, size), "signatures")
    distinct = signed.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min(F.struct("doc_id", "bands")).alias("least")).select(
        "set_key", "n_shingles", F.col("least.doc_id").alias("id"), F.col("least.bands").alias("bands"))
    cells = distinct.select("id", "n_shingles", F.explode("bands").alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    buckets = staged(cells.join(shared.select("cell"), "cell"), "buckets")
    wanted = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = staged(shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id"), size), "shingle-sets")

    hubs = buckets.groupBy("cell").agg(F.min(F.struct("id", "n_shingles")).alias("hub"))
    near = F.expr(f"100 * least(n_u, n_v) >= {percent} * greatest(n_u, n_v)")
    first = buckets.join(hubs, "cell").select(
        F.col("hub.id").alias("u"), F.col("id").alias("v"),
        F.col("hub.n_shingles").alias("n_u"), F.col("n_shingles").alias("n_v"))
    tried = staged(first.where("u < v").where(near).select("u", "v").distinct(), "pairs")
    links = staged(confirmed(tried, sets, percent), "links")
    found = components(links)

    placed = buckets.join(found, "id", "left").select(
        "cell", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    mixed_cells = placed.groupBy("cell").agg(
        F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("cell")
    members = placed.join(mixed_cells, "cell").join(sets.select("id", "sketch"), "id")
    rest = likely_pairs(members, percent)
    late = staged(confirmed(rest.join(tried, ["u", "v"], "left_anti"), sets, percent), "links")
    if not late.isEmpty():
        found = components(links.union(late))

    classes = distinct.join(found, "id", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(classes, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
