"""Vector searches against brute force, and the training order's round trip.

All rows are made up for the tests.
"""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from abode.llm import graph_search, hamming_search, training_order
from abode.llm.components import components

DDL = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=24).astype(np.float32).tolist()) for i in range(900)]
    rows += [(900 + i, rows[20][1]) for i in range(40)]  # one very common vector
    rows += [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, []),
             (None, rows[0][1]), (3000, [1.0, 2.0]), (3001, [1.0, 3.0])]
    return rows


def brute(rows, distance, every, k=10):
    good = {i: np.array(v, float) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in good if i % every == 0):
        near = sorted((distance(good[q], v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out[q] = near[:k]
    return out


def test_hamming_search_is_exact(spark, vectors, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD", 300)
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors + vectors[:30]], DDL)
    got = {}
    for r in hamming_search.nearest_codes(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    assert got == brute(vectors, lambda a, b: int(((a > 0) != (b > 0)).sum()), 20)


def test_graph_search_recall(spark, vectors, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD", 400)
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], DDL)
    got = {}
    for r in graph_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = brute(vectors, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())), 20)
    assert got.keys() == want.keys() and all(len(got[q]) == len(want[q]) for q in want)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    assert got[20] == [(0.0, i) for i in range(900, 910)] and got[3000] == [(1.0, 3001)]


def test_searches_over_nothing(spark):
    none = spark.createDataFrame([(1, None, 0)], DDL)
    assert graph_search.nearest_vectors(none, F.lit(True)).count() == 0
    assert hamming_search.nearest_codes(none, F.lit(True)).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    table = spark.createDataFrame(links, "a BIGINT, b BIGINT")
    got = {r.node: r.root for r in components(table).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64, 65, 1000])
def test_slots_are_a_permutation(n):
    assert sorted(training_order.permute(np.arange(n), n, 9)) == list(range(n))


def test_training_order_round_trip(spark, tmp_path):
    texts = ["a short text", None, "", "Many words  here\n\n " * 40, "again", "again", "<|endoftext|> it's",
             "a" + " " * 30_000 + "b", "\n" * 20_000, "x" + "\t" * 12_000 + "\x1c y"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    path, ranks = str(tmp_path / "order"), training_order.rank_file()
    listed = training_order.write_in_training_order(table, ranks, path, length=16, per_shard=3).collect()
    written = {r.slot: r.tokens for r in training_order.read_sequences(spark, path).collect()}
    assert sorted(written) == sorted(r.slot for r in listed) == list(range(len(listed)))
    got = Counter(t for r in listed for t in np.frombuffer(written[r.slot], "<u2")[:r.n_tokens].tolist())
    # Another library's encoder for the same vocabulary.
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    want = Counter(t for x in texts for t in [*other.encode(x or "", add_special_tokens=False).ids, 50256])
    assert got == want
    assert sorted(r.slot for r in training_order.read_sequences(spark, path, 4, 5).collect()) == [4, 5, 6, 7, 8]
    shards = {r.shard: r.tokens for r in spark.read.parquet(path).collect()}
    for r in listed:
        assert shards[r.shard][r.byte_offset:r.byte_offset + 32] == written[r.slot]
    assert training_order.write_in_training_order(table.limit(0), ranks, str(tmp_path / "none")).count() == 0
