"""Importance resampling, SimHash groups and conversation repair against brute
force.  All texts and conversations are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
import xxhash

from abode.llm import conversation_repair as repair
from abode.llm import importance_resampling as resampling
from abode.llm import simhash_groups as simhash

DDL = "doc_id BIGINT, text STRING, score STRING"
ODD_TEXTS = [None, "", " \n\t", "a", "Don't STOP!! don't", "İstanbul ΣΑΣ 北京 café a\x1cb x\x85y \x00 é", "z" * 65 + " " + "y" * 64,
             "long words " * 4000, "a b c d", "A b c  d"]


def texts(seed, n):
    rng = random.Random(seed)
    return [" ".join(rng.choice(["red", "Blue", "green", "sky", "tree", "of", "the", "42"]) + str(rng.randrange(9))
                     for _ in range(rng.randrange(60))) for _ in range(n)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_resampling_equals_plain_count(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS + texts(1, 80) + texts(1, 5))]
    target = ["Blue1 sky2 tree3", "the sky of the tree1 " * 5, None]
    docs = spark.createDataFrame(rows, DDL).repartition(5)
    weighted = resampling.importance_weights(docs, spark.createDataFrame([(t,) for t in target], "text STRING"))
    got = {r.doc_id: r for r in resampling.draw(weighted, percent=25, min_words=20, seed=7).collect()}

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    s, t = (Counter(b for text in side for b in features(text)[1]) for side in ([r[1] for r in rows], target))
    all_s, all_t, order, expected = sum(s.values()), sum(t.values()), [], {}
    for key, text, _ in rows:
        n_words, buckets = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        expected[key] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if n_words >= 20:
            order.append((-expected[key][2], key))
    for rank, (_, key) in enumerate(sorted(order)[:len(order) * 25 // 100], 1):
        expected[key][3] = rank
    assert {k: [r.n_features, r.weight, r.score, r["rank"]] for k, r in got.items()} == expected


def test_fingerprint_equals_definition():
    for text in ODD_TEXTS[:7] + ODD_TEXTS[8:] + texts(2, 20):
        words = [w for w in re.split("[\x20\x09-\x0D]+", lowered(text)) if w]
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
        assert simhash.fingerprint(text) == sum(bit << b for b, bit in enumerate(bits))


def components(nodes, linked):
    root = {n: n for n in nodes}
    for a, b in itertools.combinations(sorted(nodes), 2):
        if linked(a, b) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_groups_equal_all_pairs(spark, monkeypatch):
    base = texts(3, 12) + [" ".join(texts(4, 30))]
    near = [f"{t} {w}" for t in base for w in ("", "more", "tree1 sky2")] + [base[-1].replace("sky", "SKY", k) for k in range(9)]
    rows = [(100 - i, t, "clash") for i, t in enumerate(ODD_TEXTS + near + near[:4])]
    prints = {key: simhash.fingerprint(text) for key, text, _ in rows}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.similar_documents(spark.createDataFrame(rows, DDL)).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{p:016x}" for k, p in prints.items()}
    assert 1 < len(set(want.values())) < len(set(prints.values()))


@pytest.mark.parametrize("few, tile", [(16, 20_000), (2, 20_000), (2, 3)])
def test_crowded_keys_lose_no_link(spark, monkeypatch, few, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "FEW", few)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for center in list(prints)[:6]:
        prints |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for _ in range(15)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "print BIGINT")).collect()
    pairs = {(a % 2**64, b % 2**64) for a, b in links}
    assert all((a ^ b).bit_count() <= 4 for a, b in pairs)
    joined = components(prints, lambda a, b: (a, b) in pairs or (b, a) in pairs)
    assert joined == components(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def cheapest_of_all(turns):
    """Every way to edit a few turns, with up to two insertions at each place."""
    inserts = [p for n in range(3) for p in itertools.product("ua", repeat=n)]
    options = []
    for initial, fault in turns:
        late = fault == "truncated"
        kept = [] if fault in ("blank", "duplicate") else [("K", late, initial), ("R", 2 + late, "u"), ("R", 2 + late, "a")]
        options += [[("I" * len(p), 2 * len(p), "".join(p)) for p in inserts], kept + [("D", 3, "")]]
    options.append([("I" * len(p), 2 * len(p), "".join(p)) for p in inserts])
    return min((sum(e[1] for e in edits), "".join(e[0] for e in edits)) for edits in itertools.product(*options)
               if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)))


def test_cheapest_edits_of_all_short_conversations():
    kinds = [(r, f) for r in ("s", "u", "a", "t") for f in (None, "truncated", "blank")]
    for n in (1, 2):
        for turns in itertools.product(kinds, repeat=n):
            assert repair.cheapest_edits(list(turns)) == cheapest_of_all(turns), turns
    rng = random.Random(6)
    for _ in range(60):
        turns = rng.choices(kinds[:8], k=3)
        assert repair.cheapest_edits(turns) == cheapest_of_all(turns), turns


def test_repair_in_pieces_and_its_turns(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(None if c == 9 else c, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", None]),
             rng.choice(["Hi.", "Hi.\n", "no end", " \t", "", None, "Well? ", f"{i}!"])) for c in range(10) for i in range(rng.randrange(1, 30))]
    table = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING").coalesce(1)
    every = spark.createDataFrame([(c,) for c in [None, *range(9), 77]], "conv_id BIGINT")
    whole = {r.conv_id: r for r in repair.repair_report(table, every).collect()}
    monkeypatch.setattr(repair, "PIECE", 3)
    assert {r.conv_id: r for r in repair.repair_report(table, every).collect()} == whole
    assert whole[77][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())

    for conv in [None, *range(9)]:
        turns = sorted(((-1 if t is None else t), i, r or " ", x or " ") if x != "" else ((-1 if t is None else t), i, r or " ", "")
                       for i, (c, t, r, x) in enumerate(rows) if c == conv)
        numbers, seen, faults = {t for t, *_ in turns} - {-1}, set(), []
        for _, _, role, text in turns:
            end = text.rstrip(" \t\n\x0b\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
            seen.add((role, text))
        got, letters, left, last = whole[conv], iter(whole[conv].audit), [], ""
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.illegal == sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (got.cost, got.audit) == repair.cheapest_edits([(t[2][0], f) for t, f in zip(turns, faults)])
        turns = iter(turns)
        for letter in letters:
            role, text = next(turns)[2:] if letter != "I" else ("", "")
            if letter in "RI":
                role = "assistant" if last == "u" else "user"
            if letter != "D":
                left.append(f"{role}:{text}")
                last = role[0]
        assert next(turns, None) is None
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in left))
        assert got.repaired_sha256 == hashlib.sha256("\n".join(left).encode()).hexdigest()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DDL)
    assert simhash.similar_documents(none).count() == 0
    assert resampling.draw(resampling.importance_weights(none, none), 25, 20, 7).count() == 0
    turns = spark.createDataFrame([], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    assert repair.repair_report(turns, turns).count() == 0


def test_fingerprint_groups_are_not_copied_whole_to_every_task(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, None)], "doc_id BIGINT, text STRING")
    found = simhash.similar_documents(docs)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
