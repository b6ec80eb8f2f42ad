"""Packing, token archives, web archives, mixing, quality and personal data."""

import io
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivelake.llm import mixing, packing, pii, quality, token_files, warc
from drivelake.llm.tokens import word_ids
from drivelake.session import scratch_path

TEXTS = ["The end.", None, "", "ÉTÉ déjà! don't 3.5 ***", "Don'T <|endoftext|> x́ ﬁn", "long " * 5000, "The end."]


def test_word_table_equals_whole_text_encoding(vocabulary):
    table = word_ids(vocabulary)
    rng = random.Random(1)
    texts = [t or "" for t in TEXTS] + [
        " ".join("".join(chr(rng.choice((rng.randint(33, 126), rng.randint(161, 0x2FFF)))) for _ in range(4)) for _ in range(300))]
    for text in texts:
        want = table.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(table.of(text), "<u4").tolist() == want


def test_token_archives_round_trip(spark, documents, vocabulary):
    folder = scratch_path(spark, "tokens")
    files = token_files.write_token_files(documents(TEXTS), folder, vocabulary, end_id=1)
    got = {r["doc_id"]: r for r in token_files.read_token_files(files, folder).collect()}
    start, end = 0, (1).to_bytes(4, "little")
    for i, text in enumerate(TEXTS):
        assert (got[i]["start"], bytes(got[i]["ids"])) == (start, word_ids(vocabulary).of(text or "") + end)
        start += len(got[i]["ids"]) // 4


def test_archive_reads_only_wanted_frames_and_checks_them():
    out = io.BytesIO()
    token_files.write_archive(out, [(7, b"aaaa" * 9), (9, b""), (11, b"bbbb")])
    data = bytearray(out.getvalue())
    assert list(token_files.read_documents(io.BytesIO(data), len(data), {11})) == [(11, 9, b"bbbb")]
    data[-10] ^= 1  # a flipped bit in the last checksum, made for this test
    with pytest.raises(ValueError):
        list(token_files.read_documents(io.BytesIO(data), len(data), {11}))


def test_packing_fills_sequences_without_gaps(documents, vocabulary):
    rows = packing.pack(documents(TEXTS * 3), vocabulary, capacity=64).collect()
    by_doc, by_sequence = Counter(), {}
    for r in rows:
        by_doc[r["doc_id"]] += r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {i: len(word_ids(vocabulary).of(t or "")) // 4 + 1 for i, t in enumerate(TEXTS * 3)}
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_plan_places_every_piece_once():
    rng = random.Random(2)
    counts = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), 60)}
    plan = packing.plan_best_fit(counts, 100)
    placed, used = Counter(), Counter()
    for length, first, until, sequence, offset in plan:
        placed[length] += until - first
        for k in range(until - first):
            used[sequence + k] += length
    assert placed == counts and max(used.values()) <= 100
    assert len(used) <= 1.05 * sum(k * n for k, n in counts.items()) / 100 + 1


def test_targets_stop_at_three_times_a_source():
    got = mixing.shares([("b", 100), ("a", 10), (None, 100)])
    assert got == {"a": 30, "b": pytest.approx(120), None: pytest.approx(60)}


def test_mix_meets_targets(documents):
    rng = random.Random(4)
    texts = ["w " * rng.randint(0, 300) for _ in range(600)] + [None]
    docs = documents(texts, source=[f"s{i % 4}" if i % 5 else None for i in range(601)])
    rows = mixing.mix(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert len(rows) == 601
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in target)
    assert sorted(rows, key=str) == sorted(mixing.mix(docs).collect(), key=str)


def test_flight_keeps_both_totals():
    size, chance = np.arange(1, 501), np.full(500, 0.3)
    after = mixing.flight(size, chance, np.random.default_rng(0))
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert after.sum() == pytest.approx(150) and after @ size == pytest.approx(0.3 * size.sum())


def test_pages_round_trip_through_archives(spark):
    pages = spark.createDataFrame([(1, "http://a", "<p>é</p>"), (2, None, None), (3, "http://b c", "<p>é</p>"), (4, "u", ""),
                                   (5, "u", "x\r\n\r\ny")], "page_id long, url string, html string")
    folder = scratch_path(spark, "warc")
    records = warc.read_records(warc.write_archives(pages, folder), folder)
    got = {int(r["capture_id"].split(":")[2]): r for r in warc.captures(records).collect()}
    assert {i: (r["record_type"], r["payload_bytes"]) for i, r in got.items()} == {
        1: ("revisit", 9), 2: ("revisit", 0), 3: ("response", 9), 4: ("response", 0), 5: ("response", 6)}
    assert bytes(got[5]["payload"]) == b"x\r\n\r\ny" and got[1]["refers_to"] == "urn:page:3:response"
    assert all(len(r["request"]) == len(r["metadata"]) == 1 for r in got.values())
    assert got[3]["payload_digest"] == warc.sha1_base32("<p>é</p>".encode())


def test_pages_that_share_an_id_keep_their_own_payloads(spark):
    rows = [(5, "u", "A"), (5, "u", "B"), (9, "u", "A")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_path(spark, "warc")
    found = warc.captures(warc.read_records(warc.write_archives(pages, folder), folder)).collect()
    digests = {c: warc.sha1_base32(c.encode()) for c in "AB"}
    assert sorted((int(r["capture_id"].split(":")[2]), r["record_type"], r["payload_digest"]) for r in found) == sorted([
        (5, "revisit", digests["A"]), (5, "response", digests["B"]), (9, "response", digests["A"])])
    assert warc.write_archives(pages.limit(0), folder).collect() == []


def test_archived_pages_describe_requests_and_metadata(spark, tmp_path):
    import json
    from hashlib import sha256

    from drivelake.llm.queries import archived_pages

    def digest(page_id, part, block):
        records = [{"record_id": warc.page_uri(page_id, part), "block": block}]
        return sha256(json.dumps(records, separators=(",", ":")).encode()).hexdigest()

    spark.createDataFrame([(1, "http://a", "x"), (2, None, "x")], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: r for r in archived_pages(spark, str(tmp_path)).collect()}
    assert len(got) == 2
    for page_id, uri in ((1, "http://a"), (2, "/")):
        row = got[page_id]
        assert row["n_request"] == row["n_metadata"] == 1
        assert row["request_sha256"] == digest(page_id, "request", f"GET {uri} HTTP/1.1\r\n\r\n")
        assert row["metadata_sha256"] == digest(page_id, "metadata", f"page-id: {page_id}\r\n")


def test_quality_on_held_out_documents(spark, data_root):
    """Half of the labels are hidden from the classifier."""
    from drivelake.llm.queries import usable
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    labels = usable(spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet")))
    known = labels.where(F.xxhash64("doc_id") % 2 == 0)
    judged = quality.judged(docs, known).join(labels.join(known, "doc_id", "left_anti"), "doc_id")
    right = judged.agg(F.avg((F.col("keep") == F.col("good")).cast("int"))).first()[0]
    assert right > 0.9


def test_quality_without_labels_keeps_all(spark, documents):
    none = spark.createDataFrame([], "doc_id long, good boolean")
    assert [r["keep"] for r in quality.judged(documents(["a", None]), none).collect()] == [True, True]


def test_learned_weights_follow_the_labels():
    """Made-up examples: feature 1 decides, 2 is everywhere, and 3 occurs once."""
    examples = [(float(k % 2), np.array([1, 2] if k % 2 else [2])) for k in range(400)] + [(1.0, np.array([2, 3]))]
    weights = quality.learned(examples)
    assert weights[1] + weights[2] > 1 and weights[2] < -1 and weights[3] == 0
    assert np.count_nonzero(weights) == 2


def test_sparse_sites_lean_on_the_corpus(spark):
    rows = [("big", "x", 1.0)] * 300 + [("poor", "x", 0.0)] * 300 + [("tiny", "x", 0.0)]
    sites, prior = quality.posteriors(spark.createDataFrame(rows, "source string, lang string, evidence double"), ("source", "lang"))
    got = {r["source"]: r["posterior"] for r in sites.collect()}
    assert got["poor"] < got["tiny"] < prior < got["big"]


# All addresses and numbers below are made up for these tests.
PERSONAL = ["mail a.b@c.example.com, x_y@d.example.org_z@e.example.com", "at 10.0.0.256 or 1.2.3.4.5 or 007.1.1.1",
            "card 4111-1111 1111 1111 and 4111111111111112", "+1 (555) 555-0100, + 1, +12", None, "", "9" * 50_000, "a" * 50_000 + "@"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_pattern_spans_match_plain_patterns():
    for text in PERSONAL[:4]:
        want = []
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                n = len(re.sub("[^0-9]", "", m[0]))
                fits = {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else False,
                        "card": 13 <= n <= 19 and pii.luhn(re.sub("[^0-9]", "", m[0])), "phone": 9 <= n <= 15}
                if fits[kind]:
                    want.append((kind, *m.span()))
        assert pii.pattern_spans(text) == want


def test_field_finds_other_forms(documents):
    rng = random.Random(6)
    texts = [f"please call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} and ask for the manager of the house, day {rng.randint(1, 31)} of {rng.randint(1990, 2030)} ok"
             for _ in range(150)]
    field = pii.train(documents(texts))
    text = "or dial (212) 555-0199 in 2024 then"
    assert field.spans(text, pii.pattern_spans(text)) == [("phone", 8, 22)]
    assert field.spans("in 2024 there were 12 cases", []) == []
    rows = pii.personal_data(documents(PERSONAL), field).collect()
    assert [r["n_email"] for r in rows][:6] == [3, 0, 0, 0, 0, 0]
    assert pii.personal_data(documents(["x"]).limit(0), pii.train(documents(["x"]).limit(0))).count() == 0


def calls(rng, n):
    """Made-up texts with a phone number each."""
    return [f"please call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} and ask for the manager of the house, "
            f"day {rng.randint(1, 31)} of {rng.randint(1990, 2030)} ok" for _ in range(n)]


def test_field_finds_other_forms_where_they_are_common(documents):
    rng = random.Random(9)
    local = [f"or dial ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} in the morning then" for _ in range(600)]
    field = pii.train(documents(calls(rng, 100) + local))
    text = "or dial (212) 555-0199 in the morning then"
    assert field.spans(text, pii.pattern_spans(text)) == [("phone", 8, 22)]


def test_long_texts_do_not_fill_the_training_sample(documents):
    rng = random.Random(10)
    long = " ".join(f"there were {rng.randint(10, 9999)} cases in the whole of the country and its many islands" for _ in range(2500))
    field = pii.train(documents([long] * 60 + calls(rng, 60)))
    text = "please call (212) 555-0199 and ask for"
    assert field.spans(text, pii.pattern_spans(text)) == [("phone", 12, 26)]


def test_long_tables_of_numbers_take_little_memory():
    import tracemalloc

    form = next(f for f in pii.span_features(pii.ATOM.findall("(212) 555-0199"), 0, 7) if f.startswith("form="))
    field = pii.SpanField({form: [0.0, 0.0, 0.0, 9.0]})
    # A made-up table with phone numbers.
    text = "17 204 3991 58 (212) 555-0199 " * 1000
    tracemalloc.start()
    found = field.spans(text, [("phone", 15, 29)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [("phone", 30 * i + 15, 30 * i + 29) for i in range(1, 1000)]
    assert peak < 8_000_000
    assert pii.examples_of(text) == []
