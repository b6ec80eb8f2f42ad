"""Exact copies, near copies, repeated passages and fingerprints against brute force."""

import random
from hashlib import sha256

import numpy as np
import pytest

from drivelake.llm import passages, simhash
from drivelake.llm.exact_dedup import exact_duplicates
from drivelake.llm.minhash import near_duplicates
from drivelake.llm.passages import COVER, PERIOD, repeated_passages

WORDS = [f"w{i}" for i in range(5000)]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: copies, edited copies, shared passages, empty, missing and very long ones."""
    rng = random.Random(3)
    base, passage = prose(rng, 200), prose(rng, 60)
    texts = [base, None, "", " \n", "one", "one two", "one  two", base.replace(" ", "\n"), prose(rng, 20_000)]
    for k in (1, 3, 6, 10):
        words = base.split()
        for at in rng.sample(range(200), k):
            words[at] = "changed"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 31 + k)}" for k in range(4)]
    return texts + [base] * 5 + [prose(rng, 49), prose(rng, 50)]


def test_exact_copies(documents, corpus):
    got = {r["doc_id"]: r for r in exact_duplicates(documents(corpus)).collect()}
    plain = ["" if t is None else " ".join(x for x in [t]).replace("\n", " ").replace("  ", " ") for t in corpus]
    assert len(got) == len(corpus)
    for i, text in enumerate(plain):
        first = plain.index(text)
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (first, plain.count(text), first == i)
        assert got[i]["text_sha256"] == sha256(text.encode()).hexdigest()


def test_near_copies_match_all_pairs(documents, corpus):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in corpus]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: r for r in near_duplicates(documents(corpus), size=4).collect()}
    assert [got[i]["component_id"] for i in range(len(sets))] == group
    assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_cover_has_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_match_all_windows(documents, corpus):
    words = [(t or "").split() for t in corpus]
    owner = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            owner.setdefault(tuple(w[k:k + 50]), i)
    got = {r["doc_id"]: r for r in repeated_passages(documents(corpus)).collect()}
    assert len(got) == len(corpus)
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - 49) if owner[tuple(w[k:k + 50])] < i for j in range(50)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["kept_sha256"] == sha256(kept.encode()).hexdigest()
        assert got[i]["kept_text"] == (kept if gone else None)
    with pytest.raises(ValueError):
        passages.repeated_passages(documents(corpus), window=PERIOD)


def test_fingerprints(documents, corpus):
    from drivelake.llm.common import staged

    got = {r["doc_id"]: r for r in simhash.edit_stability(documents(corpus), staged).collect()}
    texts = [t or "" for t in corpus]
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        changed = simhash.edited(text, texts[(i + 1) % len(texts)])
        assert got[i]["edited_sha256"] == sha256(changed.encode()).hexdigest()
        assert got[i]["fingerprint"] == simhash.fingerprint(text).hex()
    assert got[8]["near_edited"] > 0.5 > got[8]["near_next"]


def test_near_fingerprints_match_all_pairs(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(128) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), k)) for p in prints for k in (0, 1, 2, 3, 4)]
    rows = spark.createDataFrame([(f"{p:032x}", i % 3 == 0) for i, p in enumerate(prints)], "fingerprint string, queried boolean")
    got = {r["fingerprint"]: r["n_near"] for r in simhash.near_groups(rows).collect()}
    for i, p in enumerate(prints):
        if i % 3 == 0:
            assert got[f"{p:032x}"] == sum((p ^ q).bit_count() <= 3 for q in prints) - 1


@pytest.mark.parametrize("asked", [1 << 16, 7])
def test_near_groups_match_a_walk_over_all_links(spark, monkeypatch, asked):
    monkeypatch.setattr(simhash, "ASKED", asked)
    rng = random.Random(7)
    prints = [rng.getrandbits(128) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), k)) for p in prints for k in (0, 11, 22, 23, 24)]
    # A chain: each is near the next one only, and one link is missing as neither end is queried.
    chain = [sum(1 << b for b in range(15 * k)) for k in range(8)]
    asking = {*prints[:30], *(chain[k] for k in (1, 3, 6))}
    prints += chain
    rows = spark.createDataFrame([(f"{p:032x}", p in asking) for p in prints] + [(None, True)],
                                 "fingerprint string, queried boolean")
    got = {r["fingerprint"]: (r["near_group"], r["n_near"]) for r in
           simhash.near_groups(rows, simhash.NEAR_COPY).collect()}
    near = {p: {q for q in prints if (p ^ q).bit_count() <= 23} for p in prints}
    group = {p: p for p in prints}
    for _ in prints:
        for p in asking:
            least = min(group[q] for q in near[p])
            group.update(dict.fromkeys(near[p], least))
    linked = set().union(*(near[p] for p in asking))
    assert got == {f"{p:032x}": (f"{group[p]:032x}", sum(q in near[p] for q in prints) - 1 if p in asking else None)
                   for p in linked}
    assert len({group[p] for p in chain}) == 2


def test_links_of_a_large_group_stay_few():
    everything = ((k, np.arange(500)) for k in range(300))
    assert len(list(simhash._forest(everything, 500))) <= 800


def test_no_fingerprints_have_no_groups(spark):
    none = spark.createDataFrame([], "fingerprint string, queried boolean")
    assert simhash.near_groups(none).count() == 0
    unasked = spark.createDataFrame([("0" * 32, False)], none.schema)
    assert simhash.near_groups(unasked).count() == 0


def test_one_changed_word_stays_a_near_copy():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(2000)]
    for _ in range(50):
        text = rng.choices(words, k=300)
        changed = [*text[:150], "changed", *text[151:]]
        a, b = (int.from_bytes(simhash.fingerprint(" ".join(t)), "big") for t in (text, changed))
        assert (a ^ b).bit_count() <= simhash.NEAR_COPY


def test_empty_tables(documents):
    from drivelake.llm.common import staged

    none = documents(["x"]).limit(0)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == repeated_passages(none).count() == 0
    assert simhash.edit_stability(none, staged).count() == 0


def test_repeated_ids_do_not_multiply_rows(documents):
    docs = documents(["a b c", "a b c", None, "d"], ids=[1, 1, 2, 2])
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == repeated_passages(docs).count() == 4
