"""Byte-level merges, and where the tokens of two tokenizers end together."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.llm import alignment, byte_pairs
from drivelake.llm.queries import ENGLISH, MANY_LANGUAGES, WORD_PIECES, vocabulary

TEXTS = ["The end.", None, "", " ", "a  b\n\n c \t", "ÉTÉ déjà! don't 3.5 ***", "<|endoftext|> <s> x́ ﬁn", "日本語のテキスト 😀😀",
         "x" * 3000, "abcab" * 700, "The end.", "two▁spaces", "it's  we'll\r\n\x00 <0x41>"]

WORDS = ["the", "and", "tokenizers", "alignment", "where", "reading", "unusually", "words", "end,", "together."]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.environ["TOKENIZER_DIR"]


def random_texts(n):
    rng = random.Random(5)
    signs = "etaoin shrdlu ETA.,'\n 123é日"
    return ["".join(rng.choice(signs) for _ in range(rng.randint(1, 80))) for _ in range(n)]


@pytest.mark.parametrize("name", [MANY_LANGUAGES, ENGLISH])
def test_merges_equal_the_reference_library(folder, name):
    import tiktoken

    mine = byte_pairs.BytePairs(vocabulary(folder, name))
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=mine.ranks, special_tokens={})
    texts = [t or "" for t in TEXTS] + random_texts(3000)
    for text, ids in zip(texts, mine.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert mine.decode(ids) == text.encode()


def test_a_longer_token_of_smaller_rank_comes_first(tmp_path):
    """'xyz' ranks before 'xy' here, so it is formed as soon as 'xy' is, before the other 'xy'."""
    import base64

    import tiktoken

    tokens = [bytes([b]) for b in range(256)] + [b"yzx", b"xyz", b"zx", b"xy", b"xx"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    mine = byte_pairs.BytePairs(str(path))
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=mine.ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["".join(rng.choice("xyz") for _ in range(rng.randint(1, 30))) for _ in range(2000)]
    assert [np.frombuffer(i, "<u4").tolist() for i in mine.encode(texts)] == [other.encode_ordinary(t) for t in texts]


def test_full_table_of_parts_starts_afresh(folder, monkeypatch):
    mine = byte_pairs.BytePairs(vocabulary(folder, ENGLISH))
    texts = random_texts(50)
    want = mine.encode(texts)
    monkeypatch.setattr(byte_pairs, "KEPT_PARTS", 20)
    assert [i for t in texts for i in mine.encode([t])] == want


def test_full_table_keeps_the_parts_in_use(tmp_path, monkeypatch):
    import base64

    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)))
    mine = byte_pairs.BytePairs(str(path))
    monkeypatch.setattr(byte_pairs, "KEPT_PARTS", 4)
    merged, merge = [], mine.merge
    monkeypatch.setattr(mine, "merge", lambda parts: merged.extend(parts) or merge(parts))
    for text in ("ab cd ef", "ab gh ij", "ab gh kl"):
        assert np.frombuffer(mine.encode([text])[0], "<u4").tolist() == list(text.encode())
    assert sorted(merged) == [b" cd", b" ef", b" gh", b" ij", b" kl", b"ab"]


def test_round_trip_of_documents(spark, documents, folder):
    ranks = vocabulary(folder, MANY_LANGUAGES)
    docs = documents(TEXTS, ids=[7, 7, *range(2, len(TEXTS))])
    got = byte_pairs.decoded(byte_pairs.encoded(docs, ranks), ranks)
    assert got.columns == ["doc_id", "ids", "data"]
    assert Counter((r["doc_id"], bytes(r["data"]).decode()) for r in got.collect()) == Counter(
        zip([7, 7, *range(2, len(TEXTS))], [t or "" for t in TEXTS]))
    assert byte_pairs.decoded(byte_pairs.encoded(documents([]), ranks), ranks).collect() == []


def aligned_by_hand(folder, text):
    """Groups and links of one text, from the libraries' own tokens and sets of their ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=vocabulary(folder, WORD_PIECES))
    ranks = byte_pairs.byte_pairs(vocabulary(folder, ENGLISH)).tokens
    whole = b" " + text.encode()

    def sides(text):
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        names = [second.id_to_piece(i) for i in b]
        return (a, [ranks[i] for i in a]), (b, [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode()
                                                for i, n in zip(b, names)])

    (a, bytes_a), (b, bytes_b) = sides(text)
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return 0, 0, "", []
    ends_a = dict(zip(np.cumsum([len(x) for x in bytes_a]).tolist(), range(len(a))))
    ends_b = dict(zip(np.cumsum([len(x) for x in bytes_b]).tolist(), range(len(b))))
    groups, links, i, k = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        to_a, to_b = ends_a[end] + 1, ends_b[end] + 1
        groups.append(",".join(map(str, a[i:to_a])) + "|" + ",".join(map(str, b[k:to_b])))
        links.append((a[to_a - 1], b[to_b - 1]))
        i, k = to_a, to_b
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_sets_of_ends(spark, documents, folder):
    texts = TEXTS + random_texts(200)
    links = alignment.aligned(documents(texts), vocabulary(folder, ENGLISH), vocabulary(folder, WORD_PIECES)).cache()
    got = {r["doc_id"]: r for r in alignment.with_support(links).collect()}
    want = [aligned_by_hand(folder, t or "") for t in texts]
    counts, best = Counter(link for w in want for link in w[3]), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (n_a, n_b, groups, linked) in enumerate(want):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_groups"]) == (n_a, n_b, groups, len(linked))
        assert r["count_sum"] == sum(counts[x] for x in linked)
        assert r["n_best"] == sum(counts[x] == best[x[1]] for x in linked)
    links.unpersist()


def test_memory_of_a_batch_stays_small(spark, folder):
    """A batch of texts, made up here, is aligned a few rows at a time."""
    import tracemalloc

    import pyarrow as pa

    class Batches:
        """Stands for a table: runs the function of a task on one batch."""
        schema = {"doc_id": T.StructField("doc_id", T.LongType())}

        def select(self, *columns):
            return self

        def mapInArrow(self, task, kinds):
            return task(iter([batch]))

    rng = random.Random(3)
    texts = [" ".join(rng.choice(WORDS) for _ in range(700)) for _ in range(256)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    files = vocabulary(folder, ENGLISH), vocabulary(folder, WORD_PIECES)
    assert sum(b.num_rows for b in alignment.aligned(Batches(), *files)) == len(texts)
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in alignment.aligned(Batches(), *files)) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30e6, peak


def test_links_take_two_bytes_an_id_if_that_is_enough(folder):
    import pyarrow as pa

    both = alignment.Vocabularies(vocabulary(folder, ENGLISH), vocabulary(folder, WORD_PIECES))
    texts = [f" {t}" for t in random_texts(20)]
    ids = [both.a.encode(t) for t in texts], both.b.encode(texts)
    assert both.link_id == "<u2"
    small = alignment._grouped(both, pa.array(range(20)), *ids)
    both.link_id = "<u4"
    large = alignment._grouped(both, pa.array(range(20)), *ids)
    links = sum(small["n_groups"].to_pylist())
    assert [sum(map(len, b["links"].to_pylist())) for b in (small, large)] == [4 * links, 8 * links]
    assert alignment._links(small).tolist() == alignment._links(large).tolist()
    linked = [x for t in texts for x in aligned_by_hand(folder, t[1:])[3]]
    assert alignment._links(small).tolist() == [a << 32 | b for a, b in linked]


def test_ids_of_a_very_long_stretch_of_spaces(folder):
    """The first tokenizer's library refuses this text, made up here, so it is encoded otherwise."""
    text = "a" + " " * 1_200_000 + "b"
    merges = alignment.Merges(vocabulary(folder, ENGLISH))
    with pytest.raises(ValueError):
        merges.encoding.encode_to_numpy(text)
    ids = merges.encode(text)
    assert merges.sizes[np.frombuffer(ids, "<u4")].sum() == len(text)
    assert ids == byte_pairs.byte_pairs(merges.path).encode([text])[0]


def test_alignment_of_no_documents(documents, folder):
    links = alignment.aligned(documents([]), vocabulary(folder, ENGLISH), vocabulary(folder, WORD_PIECES))
    assert alignment.with_support(links).collect() == []
    empty = alignment.aligned(documents([None, ""]), vocabulary(folder, ENGLISH), vocabulary(folder, WORD_PIECES))
    assert [r["count_sum"] for r in alignment.with_support(empty).where(F.col("groups") == "").collect()] == [0, 0]
