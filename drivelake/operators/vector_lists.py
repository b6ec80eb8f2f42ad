"""Vectors stored in lists of near ones, for searches where an exact scan is too expensive.

k-means (Spark MLlib) places a centre for each list, and every vector is stored in the list of its
nearest centre. A query visits only the lists nearest to it, so a search reads a small share of
the vectors at a bounded loss of recall. Lists are a dataset of their own: built once, they
serve any number of searches, and only the folders of visited lists are read. Reported
similarities are always exact cosines.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.functions import vectors as vec
from drivelake.operators.similarity import ITEM_BLOCK, QUERY_BLOCK, _cell_top_k
from drivelake.session import ship_package

#: Most lists, and about how many vectors per list the centres are fitted on.
MAX_LISTS, SAMPLE_PER_LIST = 4096, 64
#: Vectors compared with all centres at once.
ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class VectorLists:
    """Stored vectors with their ``_list``, and per list its centre, radius and number of rows."""

    rows: DataFrame
    centres: np.ndarray
    radius: np.ndarray
    counts: np.ndarray


def unit_features(df: DataFrame, vec_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``features``: the vector as an ML vector scaled to unit length."""
    raw = df.select(*keep, array_to_vector(F.col(vec_col)).alias("_raw"))
    return Normalizer(inputCol="_raw", outputCol="features", p=2.0).transform(raw).drop("_raw")


def fit_centres(items: DataFrame, vec_col: str, n_lists: int | None = None, seed: int = 7,
                max_iter: int = 5) -> np.ndarray:
    """Centres (one unit row per list) of the usable vectors in ``items``; none if there are none.

    ``n_lists`` defaults to the square root of the number of vectors, at most ``MAX_LISTS``. The
    centres are fitted on a sample of about ``SAMPLE_PER_LIST`` vectors per list, chosen by
    their hash, so this cost stays bounded. Lists only steer the search: few iterations are enough.
    """
    usable = items.where(F.col(vec_col).isNotNull() & ~vec.is_zero_vector(vec_col))
    n = usable.count()
    if not n:
        return np.zeros((0, 0))
    n_lists = n_lists or max(1, min(MAX_LISTS, round(math.sqrt(n))))
    share = n_lists * SAMPLE_PER_LIST / n
    sample = usable if share >= 1 else usable.where(
        F.pmod(F.xxhash64(vec_col), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    # k-means scans its input once per iteration: keep it materialised for the fit.
    feats = unit_features(sample, vec_col, []).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if feats.isEmpty():  # many copies of few vectors can all miss the sample
            return fit_centres(items.select(vec_col).distinct(), vec_col, n_lists, seed, max_iter)
        model = KMeans(k=n_lists, seed=seed, maxIter=max_iter, initMode="k-means||").fit(feats)
    finally:
        feats.unpersist()
    centres = np.array(model.clusterCenters(), dtype=np.float64)
    norms = np.linalg.norm(centres, axis=1)
    norms[norms == 0] = 1.0
    return centres / norms[:, None]


def _placed(df: DataFrame, vec_col: str, centres: np.ndarray) -> DataFrame:
    """Add ``_list`` (nearest centre) and ``_cos`` (cosine to it); unusable vectors dropped."""
    bc = df.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("list int, cos double")
    def nearest_centre(vs: pd.Series) -> pd.DataFrame:
        c = bc.value
        lists, cosines = np.full(len(vs), -1, np.int32), np.zeros(len(vs))
        usable = np.array([v is not None and len(v) == c.shape[1] and np.any(v) for v in vs], dtype=bool)
        at = np.flatnonzero(usable) if len(c) else np.array([], int)
        for some in np.array_split(at, len(at) // ROWS_AT_ONCE + 1):
            if len(some):
                x = np.stack(vs.iloc[some].to_list()).astype(np.float64)
                scores = (x / np.linalg.norm(x, axis=1)[:, None]) @ c.T
                lists[some] = scores.argmax(axis=1)
                cosines[some] = scores.max(axis=1)
        return pd.DataFrame({"list": lists, "cos": cosines})

    return (df.withColumn("_a", nearest_centre(F.col(vec_col))).select(*df.columns, "_a.*")
            .withColumnsRenamed({"list": "_list", "cos": "_cos"}).where("_list >= 0"))


def build(items: DataFrame, vec_col: str, folder: str, n_lists: int | None = None,
          centres: np.ndarray | None = None) -> VectorLists:
    """Write all rows of ``items`` with a usable vector to ``folder``, a new one, by list.

    With ``centres`` of earlier lists nothing is trained. Rows without a vector, with a zero
    vector or one of another width are left out.
    """
    spark = items.sparkSession
    ship_package(spark)
    if centres is None:
        centres = fit_centres(items, vec_col, n_lists)
    placed = _placed(items, vec_col, centres)
    # Rebalancing splits a crowded list over several files.
    placed.hint("rebalance", "_list").write.partitionBy("_list").parquet(f"{folder}/rows")
    items.where("false").coalesce(1).write.parquet(f"{folder}/columns")
    model = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "list int, centre array<double>")
    sizes = _stored_rows(spark, folder).groupBy("_list").agg(F.count("*").alias("n"), F.min("_cos").alias("least_cos"))
    model.join(sizes, F.col("list") == F.col("_list"), "left").drop("_list").coalesce(1).write.parquet(f"{folder}/lists")
    return load(spark, folder)


def _stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    columns = spark.read.parquet(f"{folder}/columns").schema
    return spark.read.schema(T.StructType([*columns, T.StructField("_cos", T.DoubleType()),
                                           T.StructField("_list", T.IntegerType())])).parquet(f"{folder}/rows")


def load(spark: SparkSession, folder: str) -> VectorLists:
    """The lists that :func:`build` wrote. Their centres, at most ``MAX_LISTS``, are held here."""
    ship_package(spark)
    model = spark.read.parquet(f"{folder}/lists").orderBy("list").collect()
    # A small allowance keeps the radius safe against rounding in the cosines.
    radius = [math.acos(max(-1.0, min(1.0, r["least_cos"]))) + 1e-6 if r["n"] else 0.0 for r in model]
    centres = np.array([r["centre"] for r in model]) if model else np.zeros((0, 0))
    return VectorLists(_stored_rows(spark, folder).drop("_cos"), centres, np.array(radius),
                       np.array([r["n"] or 0 for r in model]))


#: A request visits lists holding at least this many rows per requested result.
ITEMS_PER_RESULT = 8
#: Rounding allowance when comparing a list's bound with a threshold.
_SLACK = 1e-9


def _visits(df: DataFrame, vec_col: str, lists: VectorLists, n_probe: int, k: F.Column,
            threshold: float | None) -> DataFrame:
    """Add ``_lists``: the lists a query visits.

    Top-k: the ``n_probe`` nearest lists, extended nearest-first until they hold
    ``ITEMS_PER_RESULT * k`` rows. With ``threshold``: every list that may hold a row with
    cosine >= ``threshold``. A list whose centre is at angle ``a`` from the query and whose
    rows lie within angle ``r`` of the centre can hold no row with cosine above
    ``cos(max(0, a - r))``.
    """
    bc = df.sparkSession.sparkContext.broadcast((lists.centres, lists.radius, lists.counts))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def visit(vs: pd.Series, ks: pd.Series) -> pd.Series:
        c, r, n = bc.value
        res = []
        for v, want in zip(vs, ks):
            x = None if v is None else np.asarray(v, dtype=np.float64)
            nx = 0.0 if x is None or len(x) != c.shape[1] else np.linalg.norm(x)
            if nx == 0:
                res.append([])
                continue
            sims = np.clip(c @ (x / nx), -1.0, 1.0)
            if threshold is None:
                order = np.argsort(-sims, kind="stable")
                covering = int(np.searchsorted(np.cumsum(n[order]), ITEMS_PER_RESULT * int(want))) + 1
                res.append(order[:max(n_probe, covering)].tolist())
            else:
                bound = np.cos(np.maximum(0.0, np.arccos(sims) - r))
                res.append(np.nonzero(bound >= threshold - _SLACK)[0].tolist())
        return pd.Series(res)

    return df.withColumn("_lists", visit(F.col(vec_col), k.cast("int")))


def nearest(queries: DataFrame, lists: VectorLists, q_id: list[str], q_vec: str, i_cols: list[str],
            i_vec: str, tie: list[str], k_col: str | None = None, k: int = 5,
            threshold: float | None = None, exclude_same=(), n_probe: int | None = None) -> DataFrame:
    """:func:`drivelake.operators.similarity.blocked_search` through stored lists.

    Top-k visits the ``n_probe`` lists nearest to each query (default: the square root of
    the number of lists), so a near row in an unvisited list can be missed. Threshold
    search visits just the lists that can hold a row at or above the threshold.

    A list's rows are copied only for the queries that visit that list, once per
    ``QUERY_BLOCK`` of them, and lists nobody visits are not read at all.
    """
    if n_probe is None:
        n_probe = math.ceil(math.sqrt(len(lists.centres)))
    q_keep = list(dict.fromkeys([*q_id, *([k_col] if k_col else []), *[a for a, _ in exclude_same]]))
    want = F.col(k_col) if k_col else F.lit(k)
    visiting = _visits(queries.select(*q_keep, q_vec), q_vec, lists, n_probe, want, threshold)
    # Read twice below, to size the cells and to fill them.
    visiting = visiting.withColumn("_list", F.explode("_lists")).drop("_lists").checkpoint()
    # One row per visited list, at most MAX_LISTS.
    visits = visiting.groupBy("_list").agg(F.count("*").alias("n")).collect()
    cells = F.broadcast(queries.sparkSession.createDataFrame(
        [(v["_list"], math.ceil(lists.counts[v["_list"]] / ITEM_BLOCK), math.ceil(v["n"] / QUERY_BLOCK))
         for v in visits], "_list int, _subs int, _qbs int"))
    visited = lists.rows.where(F.col("_list").isin([v["_list"] for v in visits]))
    # Cogroup keys (_list, _sub, _qb) are ints on both sides, so equal keys hash alike.
    keys = ["_list", "_sub", "_qb"]
    placed = (visited.withColumnRenamed(i_vec, "_ivec").join(cells, "_list")
              .withColumn("_sub", F.pmod(F.xxhash64(*i_cols), F.col("_subs")).cast("int"))
              .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_qbs") - 1))).drop("_subs", "_qbs"))
    probes = (visiting.withColumnRenamed(q_vec, "_qvec").join(cells, "_list")
              .withColumn("_qb", F.pmod(F.xxhash64(*q_id), F.col("_qbs")).cast("int"))
              .withColumn("_sub", F.explode(F.sequence(F.lit(0), F.col("_subs") - 1))).drop("_subs", "_qbs"))
    q_fields = {f.name: f for f in queries.schema.fields}
    i_fields = {f.name: f for f in lists.rows.schema.fields}
    schema = T.StructType([*[q_fields[c] for c in q_id], *[i_fields[c] for c in i_cols],
                           T.StructField("similarity", T.DoubleType())])
    excl = list(exclude_same)

    def cell(qpdf: pd.DataFrame, ipdf: pd.DataFrame) -> pd.DataFrame:
        return _cell_top_k(qpdf, ipdf, q_id, i_cols, tie, k_col, k, excl, threshold)

    found = probes.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(cell, schema=schema)
    if threshold is not None:
        return found
    order = Window.partitionBy(*q_id).orderBy(F.desc_nulls_last("similarity"), *[F.asc_nulls_last(c) for c in tie])
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int"))
    return (ranked.join(queries.select(*q_id, want.alias("_k")), q_id)
            .where(F.col("rank") <= F.col("_k")).drop("_k"))
