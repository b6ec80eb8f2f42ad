"""Runs of repeated words, against a search that tries every period at every place."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from drivelake.llm import periodic


def tried(words):
    """All runs as (start, length, period), by comparing words one period apart."""
    found, size = [], len(words)
    for period in range(1, size // 4 + 1):
        at = 0
        while at + period < size:
            end = at
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            part = words[at:at + length]
            if length >= max(6, 4 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating(rng):
    letters = "abc"[:rng.randint(1, 3)]
    words = [rng.choice(letters) for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        part, at = [rng.choice(letters) for _ in range(rng.randint(1, 7))], rng.randint(0, len(words))
        words[at:at] = part * rng.randint(2, 7) + part[:rng.randint(0, len(part))]
    return words


def test_runs_equal_trying_every_period():
    rng = random.Random(4)
    found = 0
    for _ in range(2000):
        words = repeating(rng)
        want = tried(words)
        got = sorted(map(tuple, periodic.repetitions([w.encode() for w in words]).tolist()), key=lambda r: (r[0], r[2]))
        assert got == want, words
        found += len(want)
    assert found > 1000


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_places_agree_as_far_as_their_words_do(words):
    agree = periodic.Agreement(words)
    for a in range(len(words)):
        for b in range(a + 1, len(words) + 1):
            same = next((k for k in range(len(words) - b) if words[a + k] != words[b + k]), len(words) - b)
            assert agree([a], [b])[0] == same


def test_documents_collapse_to_first_periods(spark, documents):
    texts = ["well " * 6, "well " * 5, None, "", " \n", "one " + "la la land " * 4 + "end", "x y " * 4 + "x", "so  it\tgoes"]
    got = periodic.periodic_runs(documents(texts, ids=[3, 3, *range(10, 16)])).collect()
    rows = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got]
    assert sorted(rows) == sorted([
        (3, [(0, 6, 1)], "well"), (3, [], "well well well well well"), (10, [], ""), (11, [], ""), (12, [], ""),
        (13, [(1, 12, 3)], "one la la land end"), (14, [(0, 9, 2)], "x y"), (15, [], "so it goes")])
    assert periodic.periodic_runs(documents([])).collect() == []


def test_long_text_of_one_period():
    words = [b"%d" % (i % 5000) for i in range(60_000)]
    assert periodic.repetitions(words).tolist() == [[0, 60_000, 5000]]
