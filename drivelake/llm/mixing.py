"""A corpus mix at target weights, drawn by the cube method.

Every document of a source has the same chance of an extra copy. The cube method moves these
chances to 0 or 1, three documents at a time, along the direction that changes neither the
expected number of documents nor of words. At most two documents per group stay undecided;
they meet those of other groups, and the last few per source land where the word total is
nearest to its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.llm.common import staged, texts_of

WEIGHTS, MOST = (5.0, 2.0, 1.0), 3.0
#: Documents that one task balances at a time.
GROUP = 50_000
#: Documents per source that wait for the landing.
HELD = 14
UNITS = "source string, doc_id long, nth long, size long, chance double"


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def shares(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = WEIGHTS,
           most: float = MOST) -> dict[str | None, float]:
    """Each source's target: its weight's share of all words, at most ``most`` times its own.

    Sources are ordered by code point, NULL last, and take ``weights`` in turn. What a source
    cannot hold goes to the others by weight.
    """
    order = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(order)}
    size = dict(order)
    left, open_, out = float(sum(size.values())), set(size), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in sorted(open_, key=lambda s: (s is None, s or "")) if unit * weight[s] > most * size[s]]
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        for s in full:
            out[s] = most * size[s]
            left -= out[s]
            open_.remove(s)
    return out


def flight(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances after the flight phase: all 0 or 1 but for at most two.

    Units are taken in order, so those still open come from the end.
    """
    p, draws = chance.astype(float).tolist(), iter(rng.random(len(chance) + 3).tolist())
    x, held = size.tolist(), []
    for i in range(len(p)):
        if 0.0 < p[i] < 1.0:
            held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (x[c] - x[b], x[a] - x[c], x[b] - x[a])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - p[k]) / m if m > 0 else p[k] / -m for k, m in zip(held, move) if m)
        down = min(p[k] / m if m > 0 else (1 - p[k]) / -m for k, m in zip(held, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        for k, m in zip(held, move):
            p[k] += step * m
            p[k] = 0.0 if p[k] < 1e-9 else 1.0 if p[k] > 1 - 1e-9 else p[k]
        held = [k for k in held if 0.0 < p[k] < 1.0]
    return np.array(p)


def landing(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round at most 20 open chances: of all ways that keep the number of units to within one of
    what is expected, the one that changes the expected words least."""
    out, still = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))
    ways = (np.arange(1 << len(still))[:, None] >> np.arange(len(still)) & 1).astype(float)
    words = np.abs(ways @ size[still] - chance[still] @ size[still])
    units = np.abs(ways.sum(axis=1) - chance[still].sum())
    out[still] = ways[np.argmin(np.where(units <= 1, words, np.inf))]
    return out


def _balanced(last: bool, seed: int):
    def balance(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id", "nth"], ascending=[False, True, True])
        size, chance = group["size"].to_numpy(), group["chance"].to_numpy().copy()
        rng = np.random.default_rng([seed, len(group), int(group["doc_id"].min()) & 0xFFFFFFFF])
        # The last group of a source holds back a few documents of all sizes to land on.
        held = np.unique(np.linspace(0, len(group) - 1, HELD).astype(int)) if last else np.empty(0, int)
        flown = np.setdiff1d(np.arange(len(group)), held)
        chance[flown] = flight(size[flown], chance[flown], rng)
        return group.assign(chance=landing(size, chance) if last else chance)[["source", "doc_id", "nth", "size", "chance"]]
    return balance


def drawn(units: DataFrame, seed: int) -> DataFrame:
    """The units of :data:`UNITS` with every chance moved to 0 or 1.

    Groups of at most about ``GROUP`` documents are balanced at once, then what they leave
    open, until one group per source is left.
    """
    done, level = None, units
    while True:
        most = level.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        groups = -(-most // GROUP)
        dealt = level.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(max(1, groups))))
        moved = staged(dealt.groupBy("source", "group").applyInPandas(_balanced(groups <= 1, seed), UNITS), "draws")
        closed = moved.where("chance in (0, 1)")
        done = closed if done is None else done.union(closed)
        if groups <= 1:
            return done
        level = moved.where("chance not in (0, 1)")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``.

    Sources get the targets of :func:`shares`. A source whose target is r times its size gives
    every document floor(r) copies, and the balanced draw adds one more to some, so no document
    exceeds ``most`` copies and reruns agree. NULL is a source of its own. Texts without words
    have size 0 and are drawn like all others. Rows that repeat a ``doc_id`` are drawn each.
    The number of sources must fit the driver, as their weights do.
    """
    sized = staged(texts_of(docs, "source").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.monotonically_increasing_id().alias("at")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = shares([(r["source"], r["size"]) for r in totals], weights, most)
    rows = [(r["source"], r["size"], targets[r["source"]], min(most, targets[r["source"]] / r["size"]) if r["size"] else 1.0)
            for r in totals]
    plan = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double, rate double")
    planned = sized.alias("d").join(F.broadcast(plan.alias("p")), F.expr("d.source <=> p.source")).select(
        "d.*", "source_size", "target", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("chance"))
    nth = F.col("at").alias("nth")
    units = planned.select("source", "doc_id", nth, "size", "chance")
    extra = drawn(units, seed).where("chance = 1").select(F.col("nth").alias("at"), F.lit(1).alias("extra"))
    return planned.join(extra, "at", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies"))
