"""Where the tokens of two tokenizers end together, in all documents of a batch at once.

Each tokenizer cuts a text's bytes into tokens. One pointer walks the ends of the first one's
tokens and another those of the second one's. NumPy moves the pointers of all texts by one step
at a time: where both ends are equal, the text is cut there and the two tokens are linked;
otherwise the pointer that is behind moves on. A long text takes several places in this state,
one for each stretch of its bytes, so it doesn't keep the others waiting.
"""

from __future__ import annotations

from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.llm.byte_pairs import SPLIT, byte_pairs, merge_ranks
from drivelake.llm.common import in_slices, texts_of

#: Bytes of a text that one place in the state covers, and texts that are aligned together.
STRETCH, ROWS_AT_ONCE = 512, 64
KEPT_LENGTH, KEPT_WORDS = 48, 100_000
SPACE = "▁"


class Pieces(dict):
    """Piece ids by word, a stretch of spaces and what follows, for a ``sentencepiece`` model.

    No piece may hold a space behind another sign, so no merge crosses from one word to the next.
    """

    def __init__(self, path: str):
        import re

        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("the model's pieces must not reach beyond a word")
        self.tokens = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace(SPACE, " ").encode()
                       for i, n in enumerate(names)]
        self.space = [self.model.piece_to_id(SPACE)]
        self.split = re.compile(" +[^ ]*").findall

    def pieces_of(self, words: list[str]) -> list[bytes | None]:
        """The ids of every word, or None if their bytes aren't the word's."""
        # The model puts a space before each text, but not before an empty one.
        found = [ids or self.space for ids in self.model.encode([w[1:] for w in words], num_threads=1)]
        ids = np.fromiter(chain.from_iterable(found), "<u4")
        ends = np.cumsum([0, *map(len, found)])
        tokens = list(map(self.tokens.__getitem__, ids.tolist()))
        packed, data = ids.tobytes(), b"".join(tokens)
        places = np.cumsum([0, *map(len, tokens)])[ends].tolist()
        ends = (4 * ends).tolist()
        return [packed[a:b] if data[x:y] == word.encode() else None
                for word, a, b, x, y in zip(words, ends, ends[1:], places, places[1:])]

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of every text, empty or with a space first; None if they don't give its bytes back."""
        split = [self.split(t) for t in texts]
        new = list(set().union(*split) - self.keys())
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = list(set().union(*split))
        self.update(zip(new, self.pieces_of(new)))
        found = [list(map(self.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > KEPT_LENGTH:
                del self[word]
        return [None if None in packed else b"".join(packed) for packed in found]


@cache
def pieces(path: str) -> Pieces:
    """The encoder of this Python process for the model at ``path``."""
    return Pieces(path)


class Merges:
    """Ids of whole texts by a file of byte-level merge ranks, with the ``tiktoken`` library.

    It keeps nothing of the texts, so a worker's memory doesn't grow with the words it has seen.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        self.path, ranks = path, merge_ranks(path)
        self.encoding = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
        except ValueError:
            # The library can't split a million white-space signs in a row.
            return byte_pairs(self.path).encode([text])[0]


class Vocabularies:
    """Both encoders, the length of every token in bytes, and every id as it is written in groups."""

    def __init__(self, ranks: str, model: str):
        self.a, self.b = Merges(ranks), pieces(model)
        self.sizes = [self.a.sizes, np.fromiter(map(len, self.b.tokens), np.int64, len(self.b.tokens))]
        # Per tokenizer: the id within a group, then the last id of its side of the group.
        signs = ((",", "|"), (",", ";"))
        self.written = [f"{i}{sign}" for sizes, both in zip(self.sizes, signs) for sign in both for i in range(len(sizes))]
        #: Ids of links take two bytes each if that is enough for all tokens.
        self.link_id = "<u2" if max(map(len, self.sizes)) <= 1 << 16 else "<u4"


@cache
def vocabularies(ranks: str, model: str) -> Vocabularies:
    return Vocabularies(ranks, model)


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in ``a`` and in ``b`` of all values that both have, in order.

    ``a`` and ``b`` ascend. Each place of the state covers the values from ``first`` (exclusive) to
    ``until`` (inclusive); places whose stretch is finished leave the state.
    """
    at_a, at_b = np.searchsorted(a, first, "right"), np.searchsorted(b, first, "right")
    end_a, end_b = np.searchsorted(a, until, "right"), np.searchsorted(b, until, "right")
    links = []
    while True:
        going = (at_a < end_a) & (at_b < end_b)
        if not going.all():
            at_a, at_b, end_a, end_b = at_a[going], at_b[going], end_a[going], end_b[going]
        if not len(at_a):
            break
        here_a, here_b = a[at_a], b[at_b]
        both = here_a == here_b
        links.append((at_a[both], at_b[both]))
        at_a, at_b = at_a + (here_a <= here_b), at_b + (here_b <= here_a)
    found = [np.concatenate(x) if x else np.empty(0, np.int64) for x in zip(*links)] or [np.empty(0, np.int64)] * 2
    return np.sort(found[0]), np.sort(found[1])


ROWS = "n_a long, n_b long, n_groups long, groups string, links binary"


def _grouped(both: Vocabularies, doc_id: pa.Array, first: list[bytes], second: list[bytes]) -> pa.RecordBatch:
    """The result of :func:`aligned` for some texts, from their ids by each tokenizer."""
    ids = [[np.frombuffer(b"".join(x), "<u4").astype(np.int64), np.cumsum([0, *map(len, x)]) // 4] for x in (first, second)]
    (a, of_a), (b, of_b) = ids
    ends_a, ends_b = np.cumsum(both.sizes[0][a]), np.cumsum(both.sizes[1][b])
    # Both sides have the same bytes, so a place may start and end anywhere.
    total = int(ends_a[-1]) if len(a) else 0
    starts = np.arange(0, total, STRETCH)
    cut_a, cut_b = common_ends(ends_a, ends_b, starts, np.append(starts[1:], total))
    links = np.searchsorted(cut_a, of_a)
    # A token's place among all: behind its own side's, and the other side's of earlier groups.
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cut_a], last_b[cut_b] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, cut_b + 1)[group_a]] = a + last_a * len(both.sizes[0])
    order[np.arange(len(b)) + (cut_a + 1)[group_b]] = b + 2 * len(both.sizes[0]) + last_b * len(both.sizes[1])
    names, at = list(map(both.written.__getitem__, order.tolist())), (of_a + of_b).tolist()
    groups = ["".join(names[x:y])[:-1] for x, y in zip(at, at[1:])]
    linked = np.column_stack([a[cut_a], b[cut_b]]).astype(both.link_id)
    packed = [linked[x:y].tobytes() for x, y in zip(links, links[1:])]
    return pa.RecordBatch.from_arrays([
        doc_id, *[pa.array(np.diff(x), pa.int64()) for x in (of_a, of_b, links)], pa.array(groups, pa.string()),
        pa.array(packed, pa.binary())], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def aligned(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Both tokenizers' tokens of every whole text, grouped where they end together.

    ``ranks`` is the first tokenizer's file of byte-level merge ranks, ``model`` the second one's
    ``sentencepiece`` model. Both encode the text with a space before it, without special tokens.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``links``, both ids of every two linked tokens, in order. Two tokens are
    linked if they end at the same byte, so there are ``n_groups`` links. Their ids are little-endian
    unsigned numbers of 16 bits, or of 32 if a vocabulary has more than 65,536 tokens. A text that is
    NULL or empty, or that a tokenizer changes, has no tokens: zeros, an empty string and no links.
    Each row is handled by itself, repeated ids too; an empty table gives no rows. Other columns are
    left out.
    """
    def align(batches):
        both = vocabularies(ranks, model)
        for batch in in_slices(batches):
            texts = [f" {t}" if t else "" for t in batch["text"].to_pylist()]
            second = [s or b"" for s in both.b.encode(texts)]
            for at in range(0, len(texts), ROWS_AT_ONCE):
                some = slice(at, at + ROWS_AT_ONCE)
                first = [both.a.encode(t) if s else b"" for t, s in zip(texts[some], second[some])]
                yield _grouped(both, batch["doc_id"][some], first, second[some])

    texts = texts_of(docs)
    return texts.mapInArrow(align, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {ROWS}")


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The linked id pairs of a batch, each as one number."""
    packed = b"".join(batch["links"].to_pylist())
    n = sum(batch["n_groups"].to_pylist())
    ids = np.frombuffer(packed, f"<u{len(packed) // (2 * n)}" if n else "<u4").astype(np.int64)
    return ids[::2] << 32 | ids[1::2]


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair`` (both ids as one number) and ``count``, over the links of :func:`aligned`.

    Of two tokens that end together, the shorter one is the end of the longer one. So there are no
    more pairs than the vocabularies' tokens have bytes, whatever the corpus holds.
    """
    def count(batches):
        pair, times = np.empty(0, np.int64), np.empty(0, np.int64)
        for b in in_slices(batches):
            new, more = np.unique(_links(b), return_counts=True)
            pair, which = np.unique(np.concatenate([pair, new]), return_inverse=True)
            times = np.bincount(which, np.concatenate([times, more]), len(pair)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int64()), pa.array(times, pa.int64())], ["pair", "count"])

    return links.select("n_groups", "links").mapInArrow(count, "pair long, count long").groupBy("pair").agg(
        F.sum("count").alias("count"))


def with_support(links: DataFrame) -> DataFrame:
    """The rows of ``links`` with ``n_best`` and ``count_sum``: how common their links are in all rows.

    ``n_best`` counts the links whose pair is the most frequent one of its second id, ties
    included. ``count_sum`` adds up the counts of all links' pairs. The table of counts goes to all
    tasks; :func:`pair_counts` tells what bounds it. ``links`` is read twice, so write it first.
    """
    table = pair_counts(links).toArrow().sort_by("pair")
    pair, times = table["pair"].to_numpy(), table["count"].to_numpy()
    best = np.zeros(int((pair & 0xFFFFFFFF).max()) + 1 if len(pair) else 0, np.int64)
    np.maximum.at(best, pair & 0xFFFFFFFF, times)
    known = links.sparkSession.sparkContext.broadcast((pair, times, times == best[pair & 0xFFFFFFFF]))

    def look_up(batches):
        pair, times, best = known.value
        for b in in_slices(batches):
            at = np.searchsorted(pair, _links(b))
            ends = np.append(0, np.cumsum(b["n_groups"].to_numpy()))
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (best, times)]
            found = [pa.array(s[ends[1:]] - s[ends[:-1]], pa.int64()) for s in sums]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *found], [*b.schema.names[:-1], "n_best", "count_sum"])

    rest = links.drop("links")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return links.select(*rest.columns, "links").mapInArrow(look_up, f"{kinds}, n_best long, count_sum long")
