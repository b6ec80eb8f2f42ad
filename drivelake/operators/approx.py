"""Approximate answers: sketches for distinct counts and quantiles, nearest-neighbour search
through stored vector lists (:mod:`drivelake.operators.vector_lists`), and scene clusters."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.functions import vectors as vec
from drivelake.functions.numbers import nan_to_null
from drivelake.operators import search, vector_lists
from drivelake.operators.vector_lists import VectorLists, unit_features
from drivelake.session import scratch_path

#: Relative accuracy parameter of ``percentile_approx``: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def approx_signal_quantiles(can: DataFrame, quantiles=(0.5, 0.95)) -> DataFrame:
    """Per (vehicle, signal): exact value count and approximate p50 and p95.

    ``percentile_approx`` keeps a mergeable sketch per group, combined map-side, with a
    rank error of at most ``1 / QUANTILE_ACCURACY`` of the group size.
    """
    v = nan_to_null("value")
    q = F.percentile_approx(v, list(quantiles), QUANTILE_ACCURACY)
    return (can.groupBy("vehicle_id", "signal")
            .agg(F.count(v).alias("n_values"), q.alias("_q"))
            .select("vehicle_id", "signal", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_daily_active_vehicles(can: DataFrame, gps: DataFrame) -> DataFrame:
    """Per calendar day: estimated distinct vehicles (HyperLogLog++) and exact row count."""
    both = (can.select("ts", "vehicle_id").unionByName(gps.select("ts", "vehicle_id"))
            .select(F.to_date("ts").alias("day"), "vehicle_id"))
    return both.groupBy("day").agg(
        F.approx_count_distinct("vehicle_id", DISTINCT_RSD).alias("n_vehicles"),
        F.count(F.lit(1)).alias("n_rows"))


def segment_lists(index: DataFrame, folder: str, centres: np.ndarray | None = None) -> VectorLists:
    """Store the segments of a vector index in ``folder``, ready for :func:`approx_vector_top_k`.

    When the index has changed, pass the ``centres`` of the earlier lists: then nothing is trained.
    """
    items = index.select("vehicle_id", "chunk_id", "text_repr", "vector").distinct()
    return vector_lists.build(items, "vector", folder, centres=centres)


def approx_vector_top_k(search_log: DataFrame, lists: VectorLists, n_probe: int | None = None) -> DataFrame:
    """Approximate top-k segments for every servable logged request, from :func:`segment_lists`."""
    reqs = search.valid_requests(search_log).select("request_id", "query_vec", "k")
    out = vector_lists.nearest(reqs, lists, ["request_id"], "query_vec", ["vehicle_id", "chunk_id", "text_repr"],
                               "vector", search.TIE_BREAK, k_col="k", n_probe=n_probe)
    return out.select("request_id", "rank", "vehicle_id", "chunk_id", "similarity")


def approx_near_duplicate_segments(index: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Pairs of different segments whose vectors have cosine >= ``threshold``.

    Every returned pair's similarity is exact, so no pair below the threshold appears;
    lists are skipped only when their radius proves they hold no such pair.
    """
    items = search.segment_items(index)
    nbrs = items.select(F.col("vehicle_id").alias("nb_vehicle_id"), F.col("chunk_id").alias("nb_chunk_id"),
                        "vector")
    lists = vector_lists.build(nbrs, "vector", scratch_path(index.sparkSession, "segment-lists"))
    found = vector_lists.nearest(items, lists, ["vehicle_id", "chunk_id"], "vector", ["nb_vehicle_id", "nb_chunk_id"],
                                 "vector", ["nb_vehicle_id", "nb_chunk_id"], threshold=threshold,
                                 exclude_same=[("vehicle_id", "nb_vehicle_id"), ("chunk_id", "nb_chunk_id")])
    a_first = (F.col("vehicle_id") < F.col("nb_vehicle_id")) | (
        (F.col("vehicle_id") == F.col("nb_vehicle_id")) & (F.col("chunk_id") < F.col("nb_chunk_id")))
    pairs = found.select(
        F.when(a_first, F.col("vehicle_id")).otherwise(F.col("nb_vehicle_id")).alias("a_vehicle_id"),
        F.when(a_first, F.col("chunk_id")).otherwise(F.col("nb_chunk_id")).alias("a_chunk_id"),
        F.when(a_first, F.col("nb_vehicle_id")).otherwise(F.col("vehicle_id")).alias("b_vehicle_id"),
        F.when(a_first, F.col("nb_chunk_id")).otherwise(F.col("chunk_id")).alias("b_chunk_id"),
        "similarity")
    return pairs.groupBy("a_vehicle_id", "a_chunk_id", "b_vehicle_id", "b_chunk_id").agg(
        F.max("similarity").alias("similarity"))


def segment_kmeans(index: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Driving-scene clusters: k-means (MLlib, k-means|| start) over unit segment vectors.

    One row per distinct segment with a usable vector: ``vehicle_id``, ``chunk_id``,
    ``cluster`` and ``similarity`` (cosine to its cluster centre).
    """
    items = search.segment_items(index)
    feats = unit_features(items, "vector", ["vehicle_id", "chunk_id", "vector"]).persist(StorageLevel.MEMORY_AND_DISK)
    distinct = feats.select("vector").distinct().count()
    # k-means cannot place more centres than there are distinct points.
    k = max(1, min(k, distinct))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||",
                   predictionCol="cluster").fit(feats)
    centres = np.array(model.clusterCenters(), dtype=np.float64)
    spark = index.sparkSession
    # k centre rows: a fixed, small bound.
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    out = model.transform(feats).withColumn("cluster", F.col("cluster").cast("int"))
    out = out.join(F.broadcast(centre_df), "cluster")
    return out.select("vehicle_id", "chunk_id", "cluster",
                      vec.cosine("vector", "centre", strict_width=False).alias("similarity"))
