"""Runs of repeated words: stretches of a text that repeat one passage at least four times over.

A suffix tree of the words, and one of the words in reverse, tell in constant time how far two
places agree to the right and to the left. The passage that a run repeats can be read from a
place where it is a Lyndon word, smaller than all its rotations, in one of the two orders of the
words. So each place has two candidates, and each is extended as far as it goes.

Trees are built only for stretches that can hold a run: in a run, every three neighbouring words
occur three times or more. Ordinary prose has no such stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from drivelake.llm.common import in_slices, mixed, texts_of

#: Fewest words and fewest repetitions of a run, and how often its runs of three words occur.
LEAST_WORDS, LEAST_TIMES, TRIPLES = 6, 4, 3


def suffix_tree(words: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """The inner nodes' edges, by first word, and their depths in words, for a sequence with a unique end.

    An edge leads to an inner node or to ``~i``, the leaf of the suffix at ``i``. The tree grows by
    one word at a time (Ukkonen). ``suffix`` is the first suffix that is no leaf yet; ``node`` is
    the deepest node known on its way.
    """
    edges: list[dict[int, int]] = [{}]
    depth, shorter, place = [0], [0], [0]
    node = suffix = 0
    for at, word in enumerate(words):
        new = 0
        while suffix <= at:
            first = words[suffix + depth[node]]
            child = edges[node].get(first)
            if child is None:
                edges[node][first] = ~suffix
                shorter[new] = node if new else 0
                new = 0
            else:
                if child >= 0 and depth[child] <= at - suffix:
                    node = child
                    continue
                following = words[(place[child] if child >= 0 else ~child) + at - suffix]
                if following == word:
                    shorter[new] = node if new else 0
                    break
                inner = len(edges)
                edges.append({following: child, word: ~suffix})
                depth.append(at - suffix)
                place.append(suffix)
                shorter.append(0)
                edges[node][first] = inner
                shorter[new] = inner if new else 0
                new = inner
            suffix += 1
            node = shorter[node]
    return edges, depth


class Agreement:
    """How many words two places of a sequence have in common from there on.

    A tour of the suffix tree visits the leaves in order. Two places agree as far as the
    lowest node between their leaves is deep, which a table of minima over the tour gives.
    """

    def __init__(self, words: list[int]):
        edges, depth = suffix_tree([*words, -1])
        leaves, turns, tour = [], [], [(0, 0)]
        while tour:
            node, turn = tour.pop()
            if node < 0:
                leaves.append(~node)
                turns.append(turn)
            else:
                below = [child for _, child in sorted(edges[node].items(), reverse=True)]
                tour += [(child, depth[node]) for child in below[:-1]]
                tour.append((below[-1], turn))
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [np.array(turns, np.int32)]
        while 2 << len(self.least) - 1 <= len(leaves):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different places ``a`` and ``b``; the place behind the last word agrees with none."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        out = np.empty(len(low), np.int64)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            least = self.least[k]
            out[at] = np.minimum(least[low[at] + 1], least[high[at] + 1 - (1 << int(k))])
        return out


def next_beyond(rank: list[int], larger: bool) -> np.ndarray:
    """For each place the next one with a smaller rank, or with a larger one; itself if there is none."""
    found, open_places = list(range(len(rank))), []
    for at, value in enumerate(rank):
        while open_places and (rank[open_places[-1]] < value) == larger:
            found[open_places.pop()] = at
        open_places.append(at)
    return np.array(found)


def runs_of(words: list[int]) -> np.ndarray:
    """All runs of a sequence of numbers: rows of start, length and smallest period, in that order."""
    size = len(words)
    ahead, behind = Agreement(words), Agreement(words[::-1])
    rank = ahead.rank.tolist()
    start = np.tile(np.arange(size + 1), 2)
    period = np.concatenate([next_beyond(rank, False), next_beyond(rank, True)]) - start
    likely = (period > 0) & (LEAST_TIMES * period <= size) & (start + period <= size)
    start, period = start[likely], period[likely]
    before = behind(size - start, size - start - period)
    length = before + period + ahead(start, start + period)
    found = np.stack([start - before, length, period], axis=1)
    return np.unique(found[length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)], axis=0)


def stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Where runs can be: starts and ends of all stretches whose triples of words are frequent."""
    if len(words) < LEAST_WORDS:
        return []
    triples = mixed(mixed(mixed(words[:-2]) + words[1:-1]) + words[2:])
    _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
    often = np.concatenate(([False], times[which] >= TRIPLES, [False]))
    starts, ends = np.flatnonzero(often[1:] & ~often[:-1]), np.flatnonzero(often[:-1] & ~often[1:]) + 2
    return [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= LEAST_WORDS]


def repetitions(words: list[bytes]) -> np.ndarray:
    """All runs of a text's words: rows of start, length and smallest period."""
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    found = [runs_of(codes[a:b].tolist()) + (a, 0, 0) for a, b in stretches(codes)]
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words but for the repetitions of each run, which leaves its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


RUNS = "runs array<struct<start: long, length: long, period: long>>"


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs``.

    Words are what stands between ASCII white space. A run is a stretch of at least six words in
    which each word equals the one ``period`` words on, at least four periods long; no neighbouring
    word continues it. ``runs`` has them all with ``start`` (word number from 0), ``length`` and
    the smallest ``period``, ordered by start, then period. ``collapsed`` is the text with each
    run cut to its first period and words joined by one space.

    A NULL, empty or blank text has no runs and collapses to an empty one. Rows that repeat a
    ``doc_id`` are handled each; an empty table gives no rows. Columns besides ``doc_id`` and
    ``text`` are left out.
    """
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def find(batches):
        for b in in_slices(batches):
            runs, texts = [], []
            for text in b["text"].to_pylist():
                words = text.encode().split()
                found = repetitions(words)
                found = found[np.lexsort((found[:, 2], found[:, 0]))]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                texts.append(collapsed(words, found).decode())
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(runs, kind), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    texts = texts_of(docs)
    return texts.mapInArrow(find, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {RUNS}, collapsed string")
