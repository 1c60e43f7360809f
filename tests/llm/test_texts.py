"""Text operators against brute force and the tokenizers library.

All texts are made up for the tests.
"""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from abode.llm import backoff_scores, bpe, language_id, license_scan, ngram_join, source_mixing, token_counts
from abode.llm.pretokens import tokenizer_spec

DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
ODD_TEXTS = [None, "", " \n\t", "a", "Don't STOP!!", "<|endoftext|>Hi<|startoftext|> there's", "<|ENDOFTEXT|> x",
             "İstanbul ΣΑΣ ﬁne 北京 café KK 😀👍🏽 a\x1cb x\x85y", "́abc", "ba" * 3000, "long words " * 3000]


def docs(spark, texts, first=0):
    rows = [(first + i, t, "en", "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DDL)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_spec())


def test_codec_equals_library(spark, tokenizer):
    table = docs(spark, ODD_TEXTS + ODD_TEXTS[:6]).withColumn("token_ids", F.lit("clash"))
    out = bpe.encode_texts(table, tokenizer_spec(), decoded="decoded").collect()
    counts = {r.doc_id: r for r in token_counts.count_tokens(table, tokenizer_spec()).collect()}
    assert len(out) == len(counts) == len(ODD_TEXTS) + 6
    for r in out:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.token_ids) == np.array(ids, "<u4").tobytes()
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert (counts[r.doc_id].n_tokens, counts[r.doc_id].n_bytes) == (len(ids), len((r.text or "").encode()))


def test_rare_pretokens_are_joined(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 2)
    texts = ["the cat sat on the mat", "the zyzzyva, the the", None, "mat mat"]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs(spark, texts), tokenizer_spec()).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    spec = tokenizer_spec()
    for out in (bpe.encode_texts(none, spec), token_counts.count_tokens(none, spec), ngram_join.near_copies(none),
                license_scan.scan_licenses(none), backoff_scores.backoff_scores(none),
                language_id.predict(none, language_id.fit(none)),
                source_mixing.mix_sources(none, source_mixing.plan_mixture(none, F.length("text")))):
        assert out.count() == 0


def linked_groups(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root, links = list(range(len(texts))), Counter()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
                links.update((i, j))
    return {i: (len(s), find(i), links[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("tile", [ngram_join.TILE_SETS, 3])
def test_near_copies_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE_SETS", tile)
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(400)])
    texts = [None, "", "A b", "a  B", "a b", "one", "x y z", "X y\tz"]
    for size in (8, 11, 12, 17, 20, 21, 23, 40, 150, 700):
        base = list(rng.choice(words, size))
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            # Chains of edits, so that groups hold texts that are not linked directly.
            for at in rng.integers(0, len(base), edits if size > 30 else min(edits, 1)):
                base[at] = rng.choice(words)
            texts.append(" ".join(base))
            texts.append(" ".join(base[edits:]))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.near_copies(docs(spark, texts)).collect()}
    assert got == linked_groups(texts)


def test_one_large_group_of_near_copies(spark):
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:i] + [f"x{i}"] + base[i + 1:]) for i in range(150)] * 2 + ["something else entirely here"]
    got = {r.doc_id: (r.component_id, r.n_links) for r in ngram_join.near_copies(docs(spark, texts)).collect()}
    assert got == {i: (0, 299) for i in range(300)} | {300: (300, 0)}


def test_long_texts_with_a_common_passage_are_told_apart_by_their_sketches(spark, monkeypatch):
    compared, linked = [], ngram_join._linked

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)
    monkeypatch.setattr(ngram_join, "_linked", counted)
    passage = [f"w{i}" for i in range(2500)]
    texts = [" ".join(passage + [f"x{i}-{j}" for j in range(500)]) for i in range(20)]
    # Copies of the first text with edits all over, just similar enough and just not.
    for edits in (52, 53):
        words = texts[0].split()
        for k in range(edits):
            words[10 + 50 * k] = f"e{edits}-{k}"
        texts.append(" ".join(words))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.near_copies(docs(spark, texts)).collect()}
    assert got == linked_groups(texts)
    assert got[20][1:] == (0, 1) and got[21][1:] == (21, 0)
    # Only the three texts that are near copies.
    assert max(compared) <= 3


def test_sets_meet_once_however_many_lists_they_share(spark):
    lists = {1: range(40), 2: range(40), 3: range(25, 40), 4: range(50, 60)}
    rows = [(sig, s, s, 0, 100, 1, [0] * ngram_join.SKETCH_WORDS) for s, sigs in lists.items() for sig in sigs]
    placed = spark.createDataFrame(rows, "sig long, `set` long, root long, part long, n_shingles long, parts long, sketch array<long>")
    assert sorted(map(tuple, ngram_join._meetings(placed, 80).collect())) == [(1, 2), (1, 3), (2, 3)]


def test_license_places(spark):
    texts = ["Copyright. SPDX-License-Identifier: Apache-2.0\nGNU Lesser General Public License v2.1, MIT license; "
             "the GNU General Public License, version 3 or later", "Limit License; permit licensee, mit  LICENSE",
             None, "", "mit license " * 500, "licensed under nothing"]
    wanted = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in license_scan.scan_licenses(docs(spark, texts)).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        assert r.n_words == len(w)
        assert [(d.first, d.label) for d in r.found if d["rank"] == 4] == [
            (i, label) for i in range(len(w)) for phrase, label in wanted.items() if tuple(w[i:i + len(phrase)]) == phrase]
        if r.doc_id == 0:
            assert {d.label for d in r.found if not d.inside} == {"Apache-2.0", "LGPL-2.1", "MIT", "GPL-3.0-or-later"}


def test_backoff_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(backoff_scores, "CHUNK", 7)
    monkeypatch.setattr(backoff_scores, "PARTITION", 5)
    texts = ["a b c a b", None, "b", "", "a b a b c c c", "A B", "new words only", "a b c a b"]
    split = [(t or "").lower().split() for t in texts]
    grams = Counter(tuple(w[i:i + n]) for w in split for n in (1, 2, 3) for i in range(len(w) - n + 1))
    total = sum(map(len, split))

    def score(gram):
        if len(gram) == 1:
            return math.log(grams[gram] / total)
        if grams[gram] >= 2:
            return math.log(grams[gram] / grams[gram[:-1]])
        return math.log(backoff_scores.BACKOFF) + score(gram[1:])
    got = {r.doc_id: r for r in backoff_scores.backoff_scores(docs(spark, texts), order=3).collect()}
    for i, w in enumerate(split):
        want = sum(score(tuple(w[max(0, k - 2):k + 1])) for k in range(len(w)))
        assert got[i].n_words == len(w) and got[i].log_score == pytest.approx(want, abs=1e-9)
        assert (got[i].mean_score is None) == (not w)


def test_common_pairs_in_an_unseen_order_score_low(spark, tmp_path):
    docs(spark, ["a b x"] * 5 + ["c b d"] * 5 + ["a b d"]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.log_score for r in backoff_scores.document_backoff_scores(spark, str(tmp_path)).collect()}
    assert got[5] - got[10] > 1


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and that with from which their would there", "de": "der die und nicht auch eine werden sich über für",
             "fr": "les des une dans pour qui être avec plus leur", "es": "los las una para que con más como pero sus"}
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        lang = list(words)[i % 4]
        rows.append((i, " ".join(rng.choice(words[lang].split(), rng.integers(3, 40))), lang, "s", 0))
    table = spark.createDataFrame(rows, DDL)
    tested = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(table.where(~tested), sample=50)
    out = language_id.predict(table.where(tested), model).collect()
    assert sum(r.lang_pred == r.lang for r in out) >= 0.97 * len(out) and all(0 <= r.score <= 1 for r in out)
    none = language_id.predict(docs(spark, [None, "", "12 34 !?"]), model).collect()
    assert [(r.lang_pred, r.score) for r in none] == [("und", 0.0)] * 3


def test_mixture_meets_its_weights(spark):
    sizes = {"big": 700, "middle": 200, "small": 90, None: 10}
    rows = [(i, "w " * 5, None, s, 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, DDL).withColumns({c: F.lit("clash") for c in ("block", "_source", "of", "cut")})
    plan = source_mixing.plan_mixture(table, source_mixing.count_words(F.col("text")), repeats=3.0)
    got = Counter(r.source for r in source_mixing.mix_sources(table, plan).collect())
    weights = {r.source: r.weight for r in plan.collect()}
    assert sum(weights.values()) == pytest.approx(1, abs=1e-6)
    for source, n in sizes.items():
        assert abs(got[source] - 1000 * weights[source]) <= 1 and got[source] <= 3 * n + 1
    assert got["small"] > 90 and got["big"] < 700
    whole = source_mixing.plan_mixture(table, source_mixing.count_words(F.col("text")), repeats=2.0, passes=None)
    assert source_mixing.mix_sources(table, whole).select("doc_id").distinct().count() == 1000


def test_digest_job_reads_whole_texts(spark, tmp_path, tokenizer):
    docs(spark, ["word " * 5000, None]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in bpe.bpe_round_trip(spark, str(tmp_path)).collect()}
    ids = np.array(tokenizer.encode("word " * 5000, add_special_tokens=False).ids, "<u4").tobytes()
    assert got[0].ids_sha256 == hashlib.sha256(ids).hexdigest() and got[1].n_tokens == 0
