"""A document quality classifier that learns how far to trust each site.

A logistic regression judges each text by its words and its shape. A site's own rate is then
estimated from its documents and shrunk towards the site above it, and at the top towards the
corpus: the fewer documents a site has, the more. How strongly follows from how much the sites
really differ. A document's odds are those of its text, moved by its site's posterior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil, log2
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.llm.common import in_slices, staged, texts_of

#: Most labelled documents that the classifier is fitted on, and hashed features.
LABELLED, FEATURES = 20_000, 1 << 18
#: Passes over these documents, documents per step, and the most terms whose weight a worker keeps.
PASSES, STEP, KEPT_TERMS = 6, 32, 200_000
#: Step size and its start, and the penalties that leave rare and useless terms without a weight.
RATE, START, LASSO, RIDGE = 1.0, 1.0, 6.0, 1.0
LEAST = 1e-6

_terms = re.compile(r"[^\W_]+").findall
_marks = re.compile(r"[^\w\s.,;:'-]").findall


def terms(text: str) -> set[str]:
    """The distinct words of a text, and terms for its shape.

    Shape tells ordinary prose from tables, shouting, symbol noise and repetition. Its terms name
    a property and how common it is, on a scale of powers of two; a space keeps them from words.
    """
    words, found = text.split(), _terms(text)
    per_word = {"capitals": sum(map(str.isupper, found)), "marks": len(_marks(text)), "digits": sum(map(str.isdigit, found)),
                "repeats": sum(map(eq, words, words[1:])), "lines": text.count("\n")}
    size = max(len(words), 1)
    shape = {f"{k} {ceil(log2(1 + 256 * n / size))}" for k, n in per_word.items()}
    return {*map(str.lower, found)} | shape | {"", f"words {ceil(log2(1 + size))}"}


def feature(term: str) -> int:
    return xxhash.xxh3_64_intdigest(term) % FEATURES


def learned(examples: list[tuple[float, np.ndarray]]) -> np.ndarray:
    """Weights of all features in a logistic regression on ``examples``: a label from 0 to 1, and features.

    Follows the regularised leader: each feature has its own step size, which shrinks with what
    the feature has been through, and no weight until the examples agree enough on it.
    """
    total, seen = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at=slice(None)):
        z = total[at]
        return -np.sign(z) * np.maximum(np.abs(z) - LASSO, 0) / ((START + np.sqrt(seen[at])) / RATE + RIDGE)

    for _ in range(PASSES):
        for first in range(0, len(examples), STEP):
            labels, features = zip(*examples[first:first + STEP])
            sizes = np.array([len(f) for f in features])
            at, which = np.unique(np.concatenate(features), return_inverse=True)
            now = weights(at)
            odds = np.add.reduceat(now[which], np.cumsum(sizes) - sizes)
            miss = 1 / (1 + np.exp(-odds)) - labels
            slope = np.bincount(which, np.repeat(miss, sizes), len(at))
            grown = seen[at] + slope ** 2
            total[at] += slope - (np.sqrt(grown) - np.sqrt(seen[at])) / RATE * now
            seen[at] = grown
    return weights()


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> np.ndarray | None:
    """The weights of all features, from at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and the boolean ``good``; rows with a NULL in either are left out.
    The chosen labels are broadcast and their documents' features meet in one task, which
    ``most`` bounds. None if only one class is labelled.
    """
    chosen = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(
        F.min(F.col("good").cast("double")).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def featured(batches):
        for b in in_slices(batches):
            found = [sorted({*map(feature, terms(t))}) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["label"], pa.array(found, pa.list_(pa.int32()))],
                                             ["doc_id", "label", "features"])

    def learn(batches) -> Iterator[pa.RecordBatch]:
        examples = [(label, f.values.to_numpy()) for b in batches for label, f in zip(b["label"].to_pylist(), b["features"])]
        if len({label for label, _ in examples}) == 2:
            weights = learned(examples)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(weights[at])], ["feature", "weight"])

    texts = texts_of(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    known = texts.mapInArrow(featured, f"doc_id {kind}, label double, features array<int>")
    found = known.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "features").mapInArrow(
        learn, "feature int, weight double").toArrow()
    if not found.num_rows:
        return None
    weights = np.zeros(FEATURES)
    weights[found["feature"].to_numpy()] = found["weight"].to_numpy()
    return weights


class TermWeights(dict):
    """Weights by term, kept once they have been looked up."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, term: str) -> float:
        if len(self) >= KEPT_TERMS:
            self.clear()
        self[term] = weight = float(self.weights[feature(term)])
        return weight


def evidence(docs: DataFrame, weights: np.ndarray, levels: tuple[str, ...]) -> DataFrame:
    """``doc_id``, ``levels`` and ``evidence``, how likely each text is a good one by itself."""
    known = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batches):
        table = TermWeights(known.value)
        for b in in_slices(batches):
            odds = np.array([sum(map(table.__getitem__, terms(t))) for t in b["text"].to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(1 / (1 + np.exp(-odds)))],
                                             [*b.schema.names[:-1], "evidence"])

    texts = texts_of(docs, *levels)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.drop("text").schema)
    return texts.mapInArrow(judge, f"{kinds}, evidence double")


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(LEAST)), F.lit(1 - LEAST))
    return F.log(p / (1 - p))


def posteriors(scored: DataFrame, levels: tuple[str, ...]) -> tuple[DataFrame, float]:
    """The shrunken rate of every site of the last level, as ``posterior``, and the corpus's rate.

    ``scored`` has ``evidence`` from 0 to 1. The strength of a level's prior comes from the
    variance between its sites, less what their sizes alone explain.
    """
    sums = (F.count("*").alias("n"), F.sum("evidence").alias("good"), F.sum(F.col("evidence") ** 2).alias("squares"))
    sites = staged(scored.groupBy(*levels).agg(*sums), "sites")
    total = sites.agg(F.sum("n"), F.sum("good")).first()
    prior = total[1] / total[0] if total[0] else 0.5
    above, keys = None, ()
    for k in range(len(levels)):
        keys = levels[:k + 1]
        here = sites.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")])
        if above is None:
            here = here.withColumn("prior", F.lit(prior))
        else:
            up = above.select(*[F.col(c).alias(f"up_{c}") for c in keys[:-1]], F.col("posterior").alias("prior"))
            same = [here[c].eqNullSafe(up[f"up_{c}"]) for c in keys[:-1]]
            here = here.join(up, same).drop(*[f"up_{c}" for c in keys[:-1]])
        mean = F.col("good") / F.col("n")
        spread = here.agg(F.sum(F.col("n") * (mean - F.col("prior")) ** 2) / F.sum("n"),
                          F.sum(F.col("squares") / F.col("n") - mean ** 2) / F.sum("n")).first()
        between = max((spread[0] or 0.0) - (spread[1] or 0.0), 1e-9)
        strength = min(max(prior * (1 - prior) / between - 1, 1.0), 1e6)
        above = here.select(*keys, ((F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)).alias("posterior"))
    return above, prior


def judged(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"),
           threshold: float = 0.5, most: int = LABELLED) -> DataFrame:
    """Each document's ``evidence`` (from its text), ``posterior`` (of its site), ``score`` and ``keep``.

    ``levels`` names the columns that make up a site, widest first, here the host and the part
    of it. NULL is a site of its own and a NULL text is empty. With labels of one class only, or
    none, every document scores 1 and is kept. Rows that repeat a ``doc_id`` are judged each.
    """
    weights = fit(docs, labels, most)
    if weights is None:
        return docs.select("doc_id", *levels, *[F.lit(1.0).alias(c) for c in ("evidence", "posterior", "score")],
                           F.lit(True).alias("keep"))
    scored = staged(evidence(docs, weights, levels), "evidence")
    sites, prior = posteriors(scored, levels)
    sites = sites.select(*[F.col(c).alias(f"site_{c}") for c in levels], "posterior")
    odds = _logit(F.col("evidence")) + _logit(F.col("posterior")) - _logit(F.lit(prior))
    return scored.join(sites, [scored[c].eqNullSafe(sites[f"site_{c}"]) for c in levels], "left").select(
        "doc_id", *levels, "evidence", "posterior", (1 / (1 + F.exp(-odds))).alias("score")).withColumn(
        "keep", F.col("score") >= threshold)
