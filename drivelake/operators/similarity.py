"""Many-to-many cosine similarity without materialising all pairs.

Exact search of many query vectors against many item vectors is a block matrix product.
Queries and items are cut into hash blocks; each (query block, item block) cell is one
group of a ``cogroup``, where numpy multiplies the two blocks and keeps, per query, only
its best ``k`` items (or the items above a threshold). A final ranking over at most
``k`` candidates per query and item block merges the cells. Memory per task is bounded
by the block sizes, whatever the size of the index or of any key.

Ordering follows one rule everywhere: similarity descending with NULL (a NULL or
all-zero vector on either side) last, then the tie-break columns ascending.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.session import ship_package

#: Rows per query block and per item block of one cogroup cell.
QUERY_BLOCK = 1024
ITEM_BLOCK = 4096
#: Items are copied once per query block: beyond this many, the blocks grow, up to ``GROWTH`` times.
QUERY_BLOCKS, GROWTH = 8, 8


def _matrix(series: pd.Series, dim: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Stack vectors into a float64 matrix; second value marks rows of the right width."""
    n = len(series)
    width = dim
    if width is None:
        width = max((len(v) for v in series if v is not None), default=0)
    out = np.zeros((n, width))
    ok = np.zeros(n, dtype=bool)
    for i, v in enumerate(series):
        if v is not None and len(v) == width:
            out[i] = np.asarray(v, dtype=np.float64)
            ok[i] = True
    return out, ok


def _seq_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of two matrices, summed left to right, as SQL engines do.

    Equal inputs always give equal results, so exact ties stay ties.
    """
    acc = np.zeros(a.shape[0])
    for j in range(a.shape[1]):
        acc += a[:, j] * b[:, j]
    return acc


def _seq_norms(m: np.ndarray) -> np.ndarray:
    acc = np.zeros(m.shape[0])
    for j in range(m.shape[1]):
        acc += m[:, j] * m[:, j]
    return np.sqrt(acc)


#: Candidates within this distance of the k-th best approximate score are rescored.
_MARGIN = 1e-9
#: Pairs that are rescored at once.
PAIRS_AT_ONCE = 1024
#: Scores of queries and items that are held at once: equal vectors can make every item a candidate.
SCORES_AT_ONCE = 1 << 19


def _cell_top_k(queries: pd.DataFrame, items: pd.DataFrame, q_id: list[str], i_cols: list[str],
                tie: list[str], k_col: str | None, k: int, exclude_same: list[tuple[str, str]],
                threshold: float | None) -> pd.DataFrame:
    """Best items per query within one cell (or all items at or above ``threshold``).

    A BLAS product of unit rows finds candidates; candidates are rescored with
    left-to-right sums so reported similarities and tie order are exact and repeatable.
    """
    out_cols = [*q_id, *i_cols, "similarity"]
    empty = pd.concat([queries[q_id].iloc[0:0].reset_index(drop=True),
                       items[i_cols].iloc[0:0].reset_index(drop=True)], axis=1)
    empty["similarity"] = pd.Series([], dtype="float64")
    if len(queries) == 0 or len(items) == 0:
        return empty
    items = items.sort_values(tie, kind="stable").reset_index(drop=True)
    qm, qok = _matrix(queries["_qvec"], None)
    im, iok = _matrix(items["_ivec"], qm.shape[1])
    wrong = [len(v) for v in items["_ivec"] if v is not None and len(v) != qm.shape[1]]
    if wrong and qok.any():
        raise ValueError(f"vector width mismatch: {qm.shape[1]} vs {wrong[0]}")
    qn, inorm = _seq_norms(qm), _seq_norms(im)
    qok &= qn > 0
    iok &= inorm > 0
    qu = np.where(qok[:, None], qm / np.where(qn > 0, qn, 1.0)[:, None], 0.0)
    iu = np.where(iok[:, None], im / np.where(inorm > 0, inorm, 1.0)[:, None], 0.0)
    wanted = queries[k_col].to_numpy().astype(np.int64) if k_col else np.full(len(queries), k)

    def best(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of some queries and of their best items, with the exact similarities."""
        approx = qu[rows] @ iu.T
        excluded = np.full(approx.shape, bool(exclude_same))
        for qc, ic in exclude_same:
            excluded &= queries[qc].to_numpy()[rows, None] == items[ic].to_numpy()[None, :]
        # Candidates as pairs of positions; those without a score follow the scored ones.
        found = []
        for at, r in enumerate(rows):
            allowed = ~excluded[at]
            scored = allowed & iok if qok[r] else np.zeros(len(items), dtype=bool)
            cand = np.flatnonzero(scored)
            if threshold is not None:
                cand = cand[approx[at][cand] >= threshold - _MARGIN]
            else:
                kk = wanted[r]
                if len(cand) > kk:
                    kth = np.partition(approx[at][cand], len(cand) - kk)[len(cand) - kk]
                    cand = cand[approx[at][cand] >= kth - _MARGIN]
                cand = np.concatenate([cand, np.flatnonzero(allowed & ~scored)[:max(0, kk - len(cand))]])
            found.append(cand)
        q, i = np.repeat(rows, [len(c) for c in found]), np.concatenate(found)
        exact = np.full(len(q), np.nan)
        scored = np.flatnonzero(qok[q] & iok[i])
        for at in range(0, len(scored), PAIRS_AT_ONCE):
            some = scored[at:at + PAIRS_AT_ONCE]
            exact[some] = _seq_dot(im[i[some]], qm[q[some]]) / (inorm[i[some]] * qn[q[some]])
        if threshold is not None:
            keep = np.flatnonzero(exact >= threshold)
        else:
            order = np.lexsort((i, -exact, q))
            place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            keep = order[place < wanted[q[order]]]
        return q[keep], i[keep], exact[keep]

    step = max(1, SCORES_AT_ONCE // len(items))
    parts = [best(np.arange(at, min(at + step, len(queries)))) for at in range(0, len(queries), step)]
    q, i, exact = map(np.concatenate, zip(*parts))
    out = pd.concat([queries[q_id].iloc[q].reset_index(drop=True),
                     items[i_cols].iloc[i].reset_index(drop=True)], axis=1)
    out["similarity"] = exact
    return out[out_cols]


def _blocks(n_queries: int, n_items: int) -> tuple[int, int]:
    """Numbers of query and item blocks: enough to spread the work, few enough to copy little."""
    queries = max(math.ceil(n_queries / (QUERY_BLOCK * GROWTH)), min(math.ceil(n_queries / QUERY_BLOCK), QUERY_BLOCKS))
    return max(1, queries), max(1, math.ceil(n_items / (2 * ITEM_BLOCK)))


def blocked_search(queries: DataFrame, items: DataFrame, q_id: Sequence[str], q_vec: str,
                   i_cols: Sequence[str], i_vec: str, tie: Sequence[str], k: int = 5,
                   k_col: str | None = None, exclude_same: Sequence[tuple[str, str]] = (),
                   threshold: float | None = None) -> DataFrame:
    """Per query, its top ``k`` items (or its items with similarity >= ``threshold``).

    ``queries`` carry ``q_id`` columns and ``q_vec``; ``items`` carry ``i_cols`` (which
    must include ``tie``) and ``i_vec``. ``k_col`` names a per-query k. Pairs matching on
    every ``exclude_same`` (query column, item column) are never returned. Output: the
    query ids, the item columns, ``similarity`` and, for top-k, ``rank`` from 1.
    """
    q_id, i_cols, tie = list(q_id), list(i_cols), list(tie)
    ship_package(queries.sparkSession)
    n_q, n_i = queries.count(), items.count()
    qb, ib = _blocks(n_q, n_i)
    q_keep = list(dict.fromkeys([*q_id, *([k_col] if k_col else []), *[qc for qc, _ in exclude_same]]))
    q = (queries.select(*q_keep, F.col(q_vec).alias("_qvec"))
         .withColumn("_qb", F.pmod(F.xxhash64(*q_id), F.lit(qb)).cast("int"))
         .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.lit(ib - 1)))))
    i = (items.select(*i_cols, F.col(i_vec).alias("_ivec"))
         .withColumn("_ib", F.pmod(F.xxhash64(*i_cols), F.lit(ib)).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    q_fields = {f.name: f for f in queries.schema.fields}
    i_fields = {f.name: f for f in items.schema.fields}
    schema = T.StructType([*[q_fields[c] for c in q_id], *[i_fields[c] for c in i_cols],
                           T.StructField("similarity", T.DoubleType())])
    excl = list(exclude_same)

    def cell(qpdf: pd.DataFrame, ipdf: pd.DataFrame) -> pd.DataFrame:
        return _cell_top_k(qpdf, ipdf, q_id, i_cols, tie, k_col, k, excl, threshold)

    # Both sides carry int block keys: cogroup matches groups by hashing the key values,
    # so the key types must agree.
    cand = (q.groupBy("_qb", "_ib").cogroup(i.groupBy("_qb", "_ib"))
            .applyInPandas(cell, schema=schema))
    if threshold is not None:
        return cand
    order = Window.partitionBy(*q_id).orderBy(F.desc_nulls_last("similarity"), *[F.asc_nulls_last(c) for c in tie])
    ranked = cand.withColumn("rank", F.row_number().over(order).cast("int"))
    if k_col:
        limits = queries.select(*q_id, F.col(k_col).alias("_k"))
        ranked = ranked.join(limits, q_id).where(F.col("rank") <= F.col("_k")).drop("_k")
    else:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked
