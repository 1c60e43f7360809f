"""Groups of near copies by SimHash: documents whose 64-bit fingerprints
differ in a few bits.

A fingerprint is cut into a ring of segments, one more than the bits that two
linked fingerprints may differ in.  Somewhere on that ring the differences stay
within a proportional budget all the way: none in the first segment, at most one
in the first two, at most two in the first three, and so on.  The first two
segments of such a chain are join keys; each further segment discards more
candidates before whole fingerprints are compared.

Equal fingerprints are joined once.  Pairs never become rows: a task reports
only the links that connect the fingerprints on its keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm.components import components
from abode.llm.hashing import ODD, mix
from abode.session import materialize, shuffled

BITS = 4
SHINGLE = 4
SEED = 42
# The ring: the bits of each segment, and by length and start those of a chain.
EDGES = np.linspace(0, 64, BITS + 2).astype(int)
SEGMENTS = np.array([(1 << int(b)) - (1 << int(a)) for a, b in zip(EDGES, EDGES[1:])], np.uint64)
CHAINS = [np.bitwise_or.reduce([np.roll(SEGMENTS, -k) for k in range(length)]) for length in range(1, BITS + 2)]
# Keys with more fingerprints are compared in pieces of two tiles, each of about
# so many.  A task takes one such piece, or many small keys.
TILE = 20_000
TASK_ROWS = 500_000
# Keys with no more fingerprints than this are compared all at once.
FEW = 16
CHUNK = 20_000


def fingerprint(text: str | None, n: int = SHINGLE) -> int:
    """SimHash over all ``n``-word shingles, repeats included: a bit is set if
    more than half of the shingles' hashes set it.  Words are separated by
    ASCII white space and compared with A-Z in lower case.  Fewer words than
    ``n`` are one shingle; without words the fingerprint is zero."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(n, len(words)) - 1:]
    first = np.concatenate([[0], ends + 1])[:len(last)]
    votes = np.zeros(64, np.int64)
    for start in range(0, len(last), CHUNK):
        parts = [joined[a:b] for a, b in zip(first[start:start + CHUNK].tolist(), last[start:start + CHUNK].tolist())]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(parts))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view(np.uint64)[0])


def chain_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys on which linked fingerprints meet, and the fingerprint of each.

    A key holds two neighbouring segments and, in its low bits, where the chain
    starts.  Of two values of the second segment that differ in one bit, one has
    an even number of bits set: such fingerprints list it as it is, and those
    with an odd number list it with each bit flipped, so that equal values and
    values one bit apart share a key."""
    keys, owners = [], []
    for start, (pair, first) in enumerate(zip(CHAINS[1], CHAINS[0])):
        second, kept = int(pair & ~first), prints & pair
        odd = (np.bitwise_count(prints & np.uint64(second)) & 1).astype(bool)
        flips = [np.uint64(1 << bit) for bit in range(64) if second >> bit & 1]
        values = np.concatenate([kept[~odd], *(kept[odd] ^ flip for flip in flips)])
        keys.append(mix(values + np.array([start], np.uint64) * ODD) & ~np.uint64(7) | np.uint64(start))
        owners.append(np.concatenate([prints[~odd], np.tile(prints[odd], len(flips))]))
    return np.concatenate(keys), np.concatenate(owners)


def linked(differing: np.ndarray, start: np.ndarray | int) -> np.ndarray:
    """Places of the differences that keep to the budgets of the chain that
    begins at segment ``start``, the last of which is that of whole fingerprints."""
    alive = np.arange(len(differing))
    for budget, masks in enumerate(CHAINS):
        mask = masks[start] if np.isscalar(start) else masks[start[alive]]
        alive = alive[np.bitwise_count(differing[alive] & mask) <= budget]
    return alive


def connect(prints: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all links between them would,
    at most one for each.  What has been reached isn't compared again, so dense
    groups take few comparisons."""
    a, b, rest = [], [], prints
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            some = max(1, 1_000_000 // len(rest))
            block, reached = reached[:some], reached[some:]
            row, column = np.divmod(linked((block[:, None] ^ rest).ravel(), start), len(rest))
            column, at = np.unique(column, return_index=True)
            a.append(block[row[at]])
            b.append(rest[column])
            reached = np.concatenate([reached, rest[column]])
            rest = np.delete(rest, column)
    return np.concatenate(a or [prints[:0]]), np.concatenate(b or [prints[:0]])


def _task_links(table: pa.Table) -> pa.Table:
    """Links among the fingerprints on each key, or piece of a key, of a task."""
    key, piece, prints = (table.column(c).to_numpy() for c in ("key", "piece", "print"))
    order = np.lexsort((piece, key))
    key, piece, prints = key[order], piece[order], prints[order].view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (piece[1:] != piece[:-1])]))
    sizes = np.diff(np.append(starts, len(key)))
    group = np.repeat(np.arange(len(sizes)), sizes)
    a, b = [], []
    small = np.flatnonzero(sizes[group] <= FEW)
    for step in range(1, FEW):
        left = small[:-step]
        left = left[group[left] == group[np.minimum(left + step, len(group) - 1)]]
        left = left[left + step < len(group)]
        near = left[linked(prints[left] ^ prints[left + step], key[left] & 7)]
        a.append(prints[near])
        b.append(prints[near + step])
    for g in np.flatnonzero(sizes > FEW):
        found = connect(prints[starts[g]:starts[g] + sizes[g]], int(key[starts[g]] & 7))
        a.append(found[0])
        b.append(found[1])
    return pa.table({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect a table of distinct fingerprints (``print``)
    as all pairs of at most BITS differing bits would."""
    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = chain_keys(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64))], ["key", "print"])

    listed = prints.select("print").mapInArrow(list_keys, "key long, print long")
    shared = listed.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("n"))
    members = materialize(listed.join(shuffled(shared.where("n > 1").drop("n")), "key"))
    tasks = 1 + members.where("tiles = 1").count() // TASK_ROWS
    # Every two tiles of a crowded key are a piece of work of their own.
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    crowded = (members.where("tiles > 1").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).where("own <> other")
               .withColumn("piece", F.least("own", "other") * F.col("tiles") + F.greatest("own", "other"))
               .select(F.xxhash64("key", "piece").alias("task"), "key", "piece", "print"))
    small = members.where("tiles = 1").select(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"), "key",
                                              F.lit(0).alias("piece"), "print")
    return small.union(crowded).groupBy("task").applyInArrow(_task_links, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of
    every row: the smallest key that a chain of links leads to.

    Null texts and texts without words have the fingerprint zero and are linked
    like any other.  Copies and repeated rows have equal fingerprints and form
    one group, whose id ignores null keys.  Other columns are not looked at, and
    an empty table gives an empty result.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints.view(np.int64))], ["key", "print"])

    kind = docs.schema["key"].dataType.simpleString()
    rows = materialize(docs.mapInArrow(hash_texts, f"key {kind}, print long"))
    prints = materialize(rows.groupBy("print").agg(F.min("key").alias("low")))
    groups = components(fingerprint_links(prints))
    placed = materialize(prints.join(shuffled(groups), prints.print == groups.node, "left")
                         .select("print", "low", F.coalesce("root", "print").alias("root")))
    lowest = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    return (rows.join(shuffled(placed.join(shuffled(lowest), "root").select("print", "component_id")), "print")
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the groups of similar ones."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
