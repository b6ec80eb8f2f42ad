"""Packed pieces and stored token ids, against ids straight from the tokenizer library."""

import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from drivelake.llm import packing, token_files

RNG = random.Random(3)
TEXTS = [None, "", " \n", "One text.", "Ünïcode, and 漢字 too!", "One text.",
         *(" ".join(RNG.choices(["the", "Vehicle", "brakes,", "x1y2", "naïve", "(again)"], k=n)) for n in (9, 40, 500))]


@pytest.fixture(scope="module")
def encoded(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def digest(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_pieces_hold_the_ids_of_their_place(documents, vocabulary, encoded):
    rows = packing.pack(documents(TEXTS), vocabulary, 64, end_id=0).collect()
    want = set()
    for doc_id, ids in enumerate(encoded):
        ids = [*ids, 0]
        want |= {(doc_id, at // 64, at, len(ids[at:at + 64]), digest(ids[at:at + 64])) for at in range(0, len(ids), 64)}
    got = [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows]
    assert len(got) == len(want) and set(got) == want


def test_stored_ids_are_those_of_the_library(spark, documents, vocabulary, encoded):
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in
           token_files.token_file_digest(spark, documents(TEXTS), vocabulary, end_id=1).collect()}
    start, want = 0, {}
    for doc_id, ids in enumerate(encoded):
        want[doc_id] = (start, len(ids) + 1, digest([*ids, 1]))
        start += len(ids) + 1
    assert got == want


def test_empty_table_has_no_pieces_and_no_stored_ids(spark, documents, vocabulary):
    assert packing.pack(documents([]), vocabulary, 64, end_id=0).count() == 0
    assert token_files.token_file_digest(spark, documents([]), vocabulary, end_id=1).count() == 0
