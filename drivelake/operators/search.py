"""Similarity search over the segment vector index, and search-request reports.

Cosine similarity is computed in double precision; it is NULL when either vector is NULL
or all zeros, and such rows rank after all others. Ties break by ``vehicle_id``,
``chunk_id`` and ``text_repr``. Repeated index rows each take a rank.

One probe vector is scored inside the JVM with array expressions and ranked with a
top-N; many probes go through :mod:`drivelake.operators.similarity`.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.functions import vectors as vec
from drivelake.operators.encoders import encoder_of
from drivelake.operators.similarity import blocked_search
from drivelake.session import ship_package

DEFAULT_TOP_K = 5
MAX_TOP_K = 50
TIE_BREAK = ["vehicle_id", "chunk_id", "text_repr"]
RESULT_COLUMNS = ["vehicle_id", "chunk_id", "chunk_file", "text_repr", "speed_mean", "speed_std",
                  "num_rows", "start_ts", "end_ts"]


def check_top_k(top_k: int) -> int:
    if not isinstance(top_k, int) or not 1 <= top_k <= MAX_TOP_K:
        raise ValueError(f"top_k must be 1 to {MAX_TOP_K}, got {top_k!r}")
    return top_k


def default_probe(search_log: DataFrame) -> DataFrame:
    """One row, ``probe``: the query vector of the earliest request that has one."""
    return (search_log.where(F.col("query_vec").isNotNull())
            .orderBy("request_id").limit(1).select(F.col("query_vec").alias("probe")))


def cosine_scores(index: DataFrame, probe: DataFrame) -> DataFrame:
    """Every index row, repeats included, with its cosine similarity to the probe.

    ``probe`` holds one row with column ``probe``; it is broadcast (one row is a proven
    bound) and its norm is computed once. A probe of another width than a row's vector
    raises an error.
    """
    p = F.broadcast(probe.limit(1).select("probe", vec.norm("probe").alias("_pnorm")))
    scored = index.join(p, how="inner")
    return scored.withColumn("similarity", vec.cosine("vector", "probe", F.col("_pnorm"))) \
        .drop("probe", "_pnorm")


def _ranked_top(scored: DataFrame, k: int) -> DataFrame:
    order = [F.desc_nulls_last("similarity"), *[F.asc_nulls_last(c) for c in TIE_BREAK]]
    top = scored.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is enough.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def vector_top_k(index: DataFrame, probe: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The exact ``k`` index rows most similar to the probe, ranked from 1."""
    check_top_k(k)
    top = _ranked_top(cosine_scores(index, probe), k)
    return top.select("rank", *RESULT_COLUMNS, "similarity")


def search_segments(index: DataFrame, q: str, encoder, top_k: int = DEFAULT_TOP_K,
                    known_vectors: DataFrame | None = None) -> DataFrame:
    """Free-text search: encode ``q`` as given and return the ``top_k`` nearest segments.

    ``known_vectors`` (columns ``q``, ``query_vec``, for example the search log) acts as an
    embedding cache: a text served before reuses the vector the service computed for it,
    matched exactly. Any other text is encoded on a worker, which needs the encoder whose
    name is recorded on the index vectors; another one raises ``ValueError``.
    """
    check_top_k(top_k)
    probe = None
    if known_vectors is not None:
        # The earliest stored vector for exactly this text; the filter reaches the scan.
        known = (known_vectors.where((F.col("q") == F.lit(q)) & F.col("query_vec").isNotNull())
                 .orderBy(*[c for c in ("request_id",) if c in known_vectors.columns]).limit(1)
                 .select(F.col("query_vec").alias("probe")))
        probe = None if known.isEmpty() else known
    if probe is None:
        if encoder_of(index) != encoder.name:
            raise ValueError(f"the index vectors come from encoder {encoder_of(index)!r}, not {encoder.name!r}")
        text = index.sparkSession.createDataFrame([(q,)], "text string")
        probe = encoder.encode(text, "text", "probe").select("probe")
    return vector_top_k(index, probe, top_k)


def valid_requests(search_log: DataFrame) -> DataFrame:
    """Requests the search service can serve, with ``k`` (NULL ``top_k`` means 5)."""
    k = F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K))
    return (search_log.where(F.col("query_vec").isNotNull() & k.between(1, MAX_TOP_K))
            .withColumn("k", k.cast("int")))


def batch_vector_search(search_log: DataFrame, index: DataFrame) -> DataFrame:
    """For every servable request, its ``top_k`` most similar index rows."""
    reqs = valid_requests(search_log).select("request_id", "query_vec", "k")
    items = index.select("vehicle_id", "chunk_id", "chunk_file", "text_repr", "vector")
    out = blocked_search(reqs, items, ["request_id"], "query_vec",
                         ["vehicle_id", "chunk_id", "chunk_file", "text_repr"], "vector",
                         TIE_BREAK, k_col="k")
    return out.select("request_id", "rank", "vehicle_id", "chunk_id", "chunk_file", "similarity")


def segment_items(index: DataFrame) -> DataFrame:
    """Distinct (vehicle_id, chunk_id) with a usable vector.

    A pair with several vectors uses the one on its row with the smallest ``text_repr``.
    """
    usable = index.where(F.col("vector").isNotNull() & ~vec.is_zero_vector("vector"))
    pick = F.min_by(F.col("vector"), F.struct("text_repr", F.xxhash64("vector")))
    return usable.groupBy("vehicle_id", "chunk_id").agg(pick.alias("vector"))


def similar_segments(index: DataFrame, k: int = 5) -> DataFrame:
    """For every indexed segment, its ``k`` most similar other segments."""
    items = segment_items(index)
    nbrs = items.select(F.col("vehicle_id").alias("nb_vehicle_id"), F.col("chunk_id").alias("nb_chunk_id"),
                        "vector")
    out = blocked_search(items, nbrs, ["vehicle_id", "chunk_id"], "vector",
                         ["nb_vehicle_id", "nb_chunk_id"], "vector", ["nb_vehicle_id", "nb_chunk_id"],
                         k=k, exclude_same=[("vehicle_id", "nb_vehicle_id"), ("chunk_id", "nb_chunk_id")])
    return out.select("vehicle_id", "chunk_id", "rank", "nb_vehicle_id", "nb_chunk_id", "similarity")


def duplicate_vectors(index: DataFrame) -> DataFrame:
    """Pairs of different segments carrying element-wise equal, non-zero vectors.

    Rows are matched on the vector itself (an equi-join on the array), so only segments
    that share a vector ever meet.
    """
    items = (index.where(F.col("vector").isNotNull() & ~vec.is_zero_vector("vector"))
             .select("vehicle_id", "chunk_id", "vector").distinct())
    a, b = items.alias("a"), items.alias("b")
    smaller = (F.col("a.vehicle_id") < F.col("b.vehicle_id")) | (
        (F.col("a.vehicle_id") == F.col("b.vehicle_id")) & (F.col("a.chunk_id") < F.col("b.chunk_id")))
    pairs = a.join(b, (F.col("a.vector") == F.col("b.vector")) & smaller)
    return pairs.select(F.col("a.vehicle_id").alias("a_vehicle_id"), F.col("a.chunk_id").alias("a_chunk_id"),
                        F.col("b.vehicle_id").alias("b_vehicle_id"), F.col("b.chunk_id").alias("b_chunk_id")
                        ).distinct()


def invalid_search_requests(search_log: DataFrame) -> DataFrame:
    """Requests the service could not serve, with the first failing reason."""
    reason = (F.when(F.col("top_k").isNotNull() & ~F.col("top_k").between(1, MAX_TOP_K), F.lit("bad_top_k"))
              .when(F.col("query_vec").isNull(), F.lit("no_vector")))
    return search_log.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


@F.pandas_udf(T.StringType())
def normalize_query_text(q: pd.Series) -> pd.Series:
    """NFKC, lower case, trimmed, runs of white space collapsed to one space."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).lower().split())
    return q.map(one)


def search_volume_by_day(search_log: DataFrame) -> DataFrame:
    """Per calendar day: requests, servable requests and distinct normalised query texts."""
    ship_package(search_log.sparkSession)
    k = F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K))
    ok = F.col("query_vec").isNotNull() & k.between(1, MAX_TOP_K)
    return (search_log.select(F.to_date("requested_at").alias("day"), ok.alias("_ok"),
                              normalize_query_text("q").alias("_q"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_requests"),
                                F.sum(F.when(F.col("_ok"), 1).otherwise(0)).cast("long").alias("n_valid"),
                                F.countDistinct("_q").alias("n_distinct_q")))
