"""Vector search against brute force, and approximate answers against exact ones."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from drivelake import jobs, schemas
from drivelake.operators import approx, encoders, search
from drivelake.operators import similarity, vector_lists
from drivelake.sources.warehouse import Warehouse


def _index(spark, vectors):
    rows = [(f"v{i % 3}", i, f"chunk_{i}.parquet", f"text {i % 4}", vec, 1.0, 0.5, 0.1, 0.1, 3, None, None)
            for i, vec in enumerate(vectors)]
    return spark.createDataFrame(rows, schemas.SEGMENT_INDEX)


def _cos(a, b):
    if a is None or b is None:
        return None
    na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
    if na == 0 or nb == 0:
        return None
    return sum(x * y for x, y in zip(a, b)) / (na * nb)


def _brute(index_rows, query, k):
    scored = [(_cos(r["vector"], query), r["vehicle_id"], r["chunk_id"], r["text_repr"]) for r in index_rows]
    scored.sort(key=lambda s: (s[0] is None, -(s[0] or 0.0), s[1], s[2], s[3]))
    return [(s[1], s[2]) for s in scored[:k]]


@pytest.fixture(scope="module")
def random_index(spark):
    rng = np.random.default_rng(5)
    vecs = [rng.normal(size=8).astype(np.float32).tolist() for _ in range(60)]
    vecs[10] = vecs[3]                     # an exact tie
    vecs[20] = [0.0] * 8                   # a zero vector ranks last
    vecs[21] = None                        # so does a missing one
    return _index(spark, vecs), vecs


def test_batch_search_matches_brute_force(spark, random_index, monkeypatch):
    monkeypatch.setattr(similarity, "ITEM_BLOCK", 16)
    monkeypatch.setattr(similarity, "QUERY_BLOCK", 4)
    index, vecs = random_index
    rng = np.random.default_rng(9)
    queries = [(i, None, "q", k, rng.normal(size=8).astype(np.float32).tolist())
               for i, k in enumerate([1, 5, 50, None, 7, 0, 51])]
    queries.append((99, None, "q", 3, None))
    log = spark.createDataFrame(queries, schemas.SEARCH_LOG)
    got = {}
    for r in search.batch_vector_search(log, index).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["vehicle_id"], r["chunk_id"]))
    rows = index.collect()
    for rid, _, _, k, q in queries:
        kk = 5 if k is None else k
        if q is None or not 1 <= kk <= 50:
            assert rid not in got
            continue
        assert [(v, c) for _, v, c in sorted(got[rid])] == _brute(rows, q, kk)


def test_vector_top_k_and_errors(spark, random_index):
    index, vecs = random_index
    probe = spark.createDataFrame([(vecs[3],)], "probe array<float>")
    top = search.vector_top_k(index, probe, 3).orderBy("rank").collect()
    assert [(r["vehicle_id"], r["chunk_id"]) for r in top] == _brute(index.collect(), vecs[3], 3)
    assert top[0]["similarity"] == pytest.approx(1.0)
    for bad in (0, 51):
        with pytest.raises(ValueError):
            search.vector_top_k(index, probe, bad)


def test_similar_segments_excludes_itself(spark, random_index, monkeypatch):
    monkeypatch.setattr(similarity, "ITEM_BLOCK", 16)
    index, _ = random_index
    out = search.similar_segments(index).collect()
    assert all((r["vehicle_id"], r["chunk_id"]) != (r["nb_vehicle_id"], r["nb_chunk_id"]) for r in out)
    per = {}
    for r in out:
        per.setdefault((r["vehicle_id"], r["chunk_id"]), []).append(r["rank"])
    assert all(sorted(v) == [1, 2, 3, 4, 5] for v in per.values())
    assert len(per) == 58


def test_duplicate_vectors_finds_the_tie(spark, random_index):
    index, _ = random_index
    pairs = [tuple(r) for r in search.duplicate_vectors(index).collect()]
    assert pairs == [("v0", 3, "v1", 10)]


def test_approximate_top_k_recall_on_odd_tables(spark, tmp_path, monkeypatch):
    folder = data_dir("odd")
    wh = Warehouse(spark, folder)
    exact = jobs.batch_vector_search(spark, folder).collect()
    first = approx.segment_lists(wh.read("segment_index"), str(tmp_path / "lists"))
    # From here on, neither a search nor a changed index may train anything.
    monkeypatch.setattr(vector_lists, "KMeans", None)
    found = approx.approx_vector_top_k(wh.read("search_log"), vector_lists.load(spark, str(tmp_path / "lists"))).collect()
    again = approx.segment_lists(wh.read("segment_index"), str(tmp_path / "again"), centres=first.centres)
    assert sorted(approx.approx_vector_top_k(wh.read("search_log"), again).collect()) == sorted(found)
    assert len({(r["request_id"], r["vehicle_id"], r["chunk_id"]) for r in found}) == len(found)
    want, got = {}, {}
    for r in exact:
        if r["similarity"] is not None:  # rows without a usable vector may be left out
            want.setdefault(r["request_id"], set()).add((r["vehicle_id"], r["chunk_id"]))
    for r in found:
        got.setdefault(r["request_id"], set()).add((r["vehicle_id"], r["chunk_id"]))
    recall = np.mean([len(want[q] & got.get(q, set())) / len(want[q]) for q in want])
    assert recall >= 0.9


def test_lists_hold_every_usable_vector_once(spark, tmp_path):
    rows = [(i, [float(i % 7), 1.0]) for i in range(300)] + [(300, None), (301, [0.0, 0.0])]
    items = spark.createDataFrame(rows, "id int, v array<float>")
    lists = vector_lists.build(items, "v", str(tmp_path / "some"), n_lists=3)
    assert sorted(r["id"] for r in lists.rows.collect()) == list(range(300))
    assert lists.counts.sum() == 300 and len(lists.centres) <= 3
    queries = spark.createDataFrame([(1, [3.0, 1.0])], "q int, w array<float>")
    none = vector_lists.build(items.where("id > 299"), "v", str(tmp_path / "none"))
    assert vector_lists.nearest(queries, none, ["q"], "w", ["id"], "v", ["id"]).count() == 0
    best = vector_lists.nearest(queries, lists, ["q"], "w", ["id"], "v", ["id"], k=3).orderBy("rank").collect()
    assert [r["id"] for r in best] == [3, 10, 17]


def test_near_duplicates_are_above_threshold_and_complete(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    vecs = [b.astype(np.float32).tolist() for b in base]
    vecs += [(b + rng.normal(scale=0.01, size=16)).astype(np.float32).tolist() for b in base[:10]]
    index = _index(spark, vecs)
    pairs = approx.approx_near_duplicate_segments(index).collect()
    items = search.segment_items(index).collect()
    exact = set()
    for i, a in enumerate(items):
        for b in items[i + 1:]:
            if _cos(a["vector"], b["vector"]) >= 0.95:
                x, y = sorted([(a["vehicle_id"], a["chunk_id"]), (b["vehicle_id"], b["chunk_id"])])
                exact.add((*x, *y))
    got = {tuple(r)[:4] for r in pairs}
    assert all(r["similarity"] >= 0.95 for r in pairs)
    assert len(got & exact) >= 0.9 * len(exact) and got <= exact


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    can = Warehouse(spark, folder).read("can_log")
    q = {(r["vehicle_id"], r["signal"]): r for r in approx.approx_signal_quantiles(can).collect()}
    values = {}
    for r in can.collect():
        v = r["value"]
        if v is not None and not math.isnan(v):
            values.setdefault((r["vehicle_id"], r["signal"]), []).append(v)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, col in ((0.5, "p50"), (0.95, "p95")):
            lo = vals.index(q[key][col])
            hi = n - 1 - vals[::-1].index(q[key][col])
            assert lo <= (p + 0.01) * n and hi + 1 >= (p - 0.01) * n


def test_daily_active_vehicles_close_to_exact(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse(spark, folder)
    got = {r["day"]: r["n_vehicles"] for r in jobs.approx_daily_active_vehicles(spark, folder).collect()}
    both = wh.read("can_log").select("ts", "vehicle_id").unionByName(wh.read("gps_log").select("ts", "vehicle_id"))
    exact = {}
    for r in both.collect():
        exact.setdefault(r["ts"].date(), set()).add(r["vehicle_id"])
    for day, vs in exact.items():
        n = len({v for v in vs if v is not None})
        assert abs(got[day] - n) <= 0.05 * n


def test_kmeans_assigns_every_segment(spark):
    folder = data_dir("odd")
    out = jobs.segment_kmeans(spark, folder)
    items = search.segment_items(Warehouse(spark, folder).read("segment_index")).count()
    assert out.count() == items
    assert out.select("cluster").distinct().count() <= 8


def test_hashing_encoder_is_deterministic_and_unit(spark):
    df = spark.createDataFrame([("Speed: mean=1.00.",), ("Speed: mean=1.00.",), ("",), (None,)], "t string")
    vecs = [r["v"] for r in encoders.HashingEncoder().encode(df, "t", "v").collect()]
    assert vecs[0] == vecs[1] and len(vecs[0]) == 384
    assert math.isclose(sum(x * x for x in vecs[0]), 1.0, rel_tol=1e-5)
    assert vecs[3] is None


def test_search_volume_normalises_query_text(spark):
    from datetime import datetime
    day = datetime(2024, 3, 5, 10)
    # Query texts below are made up for the test.
    texts = ["Highway  cruising", " highway cruising ", "ＨＩＧＨＷＡＹ　cruising", "", "渋滞 低速走行"]
    rows = [(i, day, q, k, [1.0, 0.0] if i != 3 else None) for i, (q, k) in
            enumerate(zip(texts, [5, None, 0, 5, 51]))]
    log = spark.createDataFrame(rows, schemas.SEARCH_LOG)
    out = search.search_volume_by_day(log).first()
    assert (out["n_requests"], out["n_valid"], out["n_distinct_q"]) == (5, 2, 3)
    bad = {r["request_id"]: r["reason"] for r in search.invalid_search_requests(log).collect()}
    assert bad == {2: "bad_top_k", 3: "no_vector", 4: "bad_top_k"}


def test_search_reuses_logged_vectors(spark, random_index):
    from datetime import datetime
    index, vecs = random_index
    # Made-up request log: one text with a stored vector, one without.
    log = spark.createDataFrame([(1, datetime(2024, 3, 5), "known text", 5, vecs[7]),
                                 (2, datetime(2024, 3, 5), "other", 5, None)], schemas.SEARCH_LOG)
    top = search.search_segments(index, "known text", encoders.HashingEncoder(), 1, known_vectors=log).first()
    assert (top["vehicle_id"], top["chunk_id"]) == ("v1", 7) and top["similarity"] == pytest.approx(1.0)
    # A text without a stored vector needs the encoder of the index.
    with pytest.raises(ValueError, match="not 'hashing-384'"):
        search.search_segments(index, "other", encoders.HashingEncoder(), 3, known_vectors=log)
    # This index claims that encoder, but its 8-wide vectors do not fit: the width check stops the search.
    claimed = index.withMetadata("vector", {encoders.ENCODER_KEY: "hashing-384"})
    with pytest.raises(Exception, match="width mismatch"):
        search.search_segments(claimed, "other", encoders.HashingEncoder(), 3, known_vectors=log).collect()


def test_model_encoder_mean_pools_and_normalises(tmp_path):
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import Whitespace

    tok = Tokenizer(WordLevel({"[PAD]": 0, "[UNK]": 1, "fast": 2, "slow": 3}, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    tok.enable_padding(pad_id=0, pad_token="[PAD]")

    class Input:
        def __init__(self, name):
            self.name = name

    class TinyModel:
        """Stands in for an exported encoder: token id i has hidden state (i, 1, 0)."""

        def get_inputs(self):
            return [Input("input_ids"), Input("attention_mask")]

        def run(self, _, feed):
            ids = feed["input_ids"].astype(np.float32)
            return [np.stack([ids, np.ones_like(ids), np.zeros_like(ids)], axis=-1)]

    encoders._MODELS[str(tmp_path)] = (TinyModel(), tok)
    out = encoders.encode_texts(["fast", "fast slow", "fast fast"], str(tmp_path))
    assert np.allclose(out[0], np.array([2, 1, 0]) / math.sqrt(5))
    assert np.allclose(out[1], np.array([2.5, 1, 0]) / math.sqrt(7.25))
    assert np.allclose(out[2], out[0])
    assert np.allclose(np.linalg.norm(out, axis=1), 1.0)


def test_equal_vectors_do_not_fill_the_memory():
    """Every item is a candidate of every query, yet only some queries' candidates are held at once."""
    queries = pd.DataFrame({"q": range(512), "_qvec": [np.ones(4)] * 512})
    items = pd.DataFrame({"i": range(4096), "_ivec": [np.ones(4)] * 4096})
    tracemalloc.start()
    out = similarity._cell_top_k(queries, items, ["q"], ["i"], ["i"], None, 2, [], None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert out["i"].tolist() == [0, 1] * 512
    assert peak < 80e6


def test_long_vectors_are_rescored_in_small_slices():
    queries = pd.DataFrame({"q": range(200), "_qvec": [np.ones(384)] * 200})
    items = pd.DataFrame({"i": range(400), "_ivec": [np.ones(384)] * 400})
    tracemalloc.start()
    out = similarity._cell_top_k(queries, items, ["q"], ["i"], ["i"], None, 2, [], None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert out["i"].tolist() == [0, 1] * 200
    assert peak < 30e6


def test_copies_of_vectors_stay_few():
    """Each item is copied once per query block, each query once per item block."""
    for_queries, for_items = similarity._blocks(240_000, 240_000)
    assert for_queries + for_items <= 60
    assert similarity._blocks(4000, 4000) == (4, 1)
