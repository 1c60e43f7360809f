"""Exact Jaccard join of documents on their word shingles: the groups of near
copies it yields, and every document's number of links.

The join treats sets by size.  Small sets list their subsets of the fixed
sizes that a partner must share.  Large sets would have far too many, so they
go into inverted lists: the shingles are split into blocks by hash, one block
more than two linked sets can differ in, and each list holds the sets that
agree on one block.  Two linked sets share at least one subset or one block.
The size at which lists become cheaper than subsets follows from their counts.
A list per single shingle would do as well, but a passage that a third of all
documents share would put them all on one list; whole blocks agree only
between near copies.

Copies are joined once, as one set.  Bit patterns, which give a lower bound of
how much two sets differ, discard most remaining candidates; the others are
compared shingle by shingle.  One pattern can't tell large sets apart, so these
are cut into parts by hash, with a pattern and blocks each.  Linked sets differ in
at least one part by no more than their differences divided by the parts.
"""

from __future__ import annotations

import functools
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.llm.components import components
from abode.llm.hashing import ODD, extend, mix, word_hashes
from abode.session import materialize, shuffled

# A list entry costs about as much as this many subsets, since sets that meet
# on a list still have to be compared.
LIST_COST = 8
# Width ratio of the size ranges that share one way of splitting into blocks.
RANGE = 1.6
SKETCH_WORDS = 4
# With so many blocks and a similarity of at least 80%, two linked sets agree
# only on blocks that both leave empty with a chance below 1e-18, about that of
# two sets having equal hashes.  Empty blocks are then not listed.
# Large sets have a part for every so many blocks.
MANY_BLOCKS = 50
# A signature's last bits name the part it belongs to: the size range and the part.
MOST_PARTS = 1 << 10
PART_BITS = 16
WHOLE = (1 << PART_BITS) - 1
# How many of a set's earlier lists are looked at to tell whether it met another set before.
EARLIER_LISTS = 8
# Size of the bit map that tells which texts may be read again.
FILTER_WORDS = 1 << 18
# Links are counted between tiles of a group, each of about so many sets and
# shingles at most, in matrices of so many columns.
TILE_SETS = 2000
TILE_SHINGLES = 1_000_000
COLUMNS = 4096


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct ``n``-word shingles.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of fewer words has one shingle, the whole sequence; a text
    without words has none.
    """
    words = word_hashes(text)
    k = min(n, len(words))
    if not k:
        return words
    out = words[:len(words) - k + 1] + np.uint64(k)
    for i in range(1, k):
        out = extend(out, words[i:len(words) - k + 1 + i])
    return np.unique(mix(out))


class Signatures:
    """What sets of each size list so that linked sets meet, for a Jaccard
    similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        size = 1
        while self.subsets(size) <= LIST_COST * (1 + 2 * size * (100 - percent) // (100 + percent)):
            size += 1
        self.first_large = size

    def spare(self, size: int) -> int:
        """Elements a set may have beyond those shared with a linked set."""
        return size * (100 - self.percent) // 100

    def subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.spare(size) + 1))

    @functools.lru_cache(maxsize=10_000)
    def ranges(self, size: int) -> list[tuple[int, int, int]]:
        """Size ranges that hold a large set, as (number, parts, blocks of a part).  Each range
        starts where the last one started times RANGE, and reaches far enough
        to hold the largest partner of every size up to the next start."""
        found, k, start = [], 0, max(1, self.first_large * self.percent // 100)
        while start <= size:
            after = max(start + 1, int(start * RANGE))
            end = (after - 1) * 100 // self.percent
            if size <= end:
                differing = (after - 1 + end) * (100 - self.percent) // (100 + self.percent)
                parts = min(max(1, (differing + 1) // MANY_BLOCKS), MOST_PARTS)
                found.append((k, parts, 1 + differing // parts))
            start, k = after, k + 1
        return found

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Signatures of a set given as sorted hashes, the parts they belong to,
        with how many parts the set has in that range, and the parts' sketches."""
        size, values, found = len(hashes), mix(hashes + ODD), []
        if 0 < size < self.first_large:
            left_out = [np.array(c, np.uint64).sum(dtype=np.uint64)
                        for k in range(self.spare(size) + 1) for c in combinations(values, k)]
            listed = mix(values.sum(dtype=np.uint64) - np.array(left_out, np.uint64))
            found.append((_with_part(listed, np.uint64(WHOLE)), [WHOLE], [1], sketch(hashes)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        for number, parts, each in self.ranges(size):
            # The hashes are sorted, so each block is a stretch of them.
            blocks = parts * each
            block = (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            edges = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
            place = np.arange(blocks, dtype=np.uint64) + np.uint64(number << 32) + np.uint64(1)
            listed = _with_part(mix(mix(sums[edges[1:]] - sums[edges[:-1]] + place * ODD)),
                                np.uint64(number * MOST_PARTS) + np.arange(blocks, dtype=np.uint64) // np.uint64(each))
            if each >= MANY_BLOCKS and self.percent >= 80:
                listed = listed[edges[1:] > edges[:-1]]
            found.append((listed, number * MOST_PARTS + np.arange(parts), np.full(parts, parts),
                          sketch(hashes, block // np.uint64(each), parts)))
        if not found:
            return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
        return tuple(np.concatenate(x) for x in zip(*found))


def _with_part(signatures: np.ndarray, part: np.ndarray) -> np.ndarray:
    return signatures >> np.uint64(PART_BITS) << np.uint64(PART_BITS) | part


def sketch(hashes: np.ndarray, part: np.ndarray | int = 0, parts: int = 1) -> np.ndarray:
    """Parities of the elements of each part of a set over hashed places.  Two
    sketches differ in no more places than their parts differ in elements."""
    bits = 64 * SKETCH_WORDS
    places = np.bincount((mix(hashes ^ ODD) % np.uint64(bits)).astype(np.int64) + np.int64(bits) * np.asarray(part, np.int64),
                         minlength=bits * parts)
    return np.packbits((places & 1).astype(bool)).view(np.int64)


def _sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per document: key, size and id of its set, and, where the task
    meets the set for the first time, its signatures, parts and sketches."""
    kind = docs.schema["key"].dataType.simpleString()
    names = ["key", "n_shingles", "set", "signatures", "part", "parts", "sketch"]

    def run(batches):
        signatures, seen = Signatures(percent), set()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sizes, ids, lists = [], [], []
                for value in batch.column("text"):
                    hashes = shingles(value.as_py(), n)
                    sizes.append(len(hashes))
                    own = int(mix(hashes).sum(dtype=np.uint64).astype(np.int64)) if len(hashes) else None
                    new = own is not None and own not in seen
                    ids.append(own)
                    if new:
                        if len(seen) > 1_000_000:
                            seen.clear()
                        seen.add(own)
                    lists.append(signatures.of(hashes) if new else (None,) * 4)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                     *[pa.array([None if x[i] is None else x[i].astype(np.int64) for x in lists], pa.list_(pa.int64()))
                       for i in range(4)]], names)

    return docs.mapInArrow(run, f"key {kind}, n_shingles long, `set` long, signatures array<long>, "
                                "part array<long>, parts array<long>, sketch array<long>")


def _contents(docs: DataFrame, holders: DataFrame, sets: DataFrame, n: int) -> DataFrame:
    """The shingles of some sets.  ``holders`` has the key of one holder of each set.

    A bit map of hashed keys, whose size doesn't grow with the input, keeps most
    texts that aren't needed from being shuffled."""
    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                hashes = [shingles(v.as_py(), n) for v in batch.column("text")]
                ids = [int(mix(h).sum(dtype=np.uint64).astype(np.int64)) for h in hashes]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set"), pa.array(ids, pa.int64()),
                     pa.array([h.view(np.int64) for h in hashes], pa.list_(pa.int64()))],
                    ["set", "found", "shingles"])

    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))
    wanted = materialize(holders.join(shuffled(sets), "set"))
    bits = (wanted.groupBy(F.floor(place("holder") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(holder), 64) as int))")).alias("bits")))
    maybe = (docs.withColumn("word", F.floor(place("key") / 64)).join(F.broadcast(bits), "word")
             .where(F.expr("getbit(bits, cast(pmod(xxhash64(key), 64) as int)) = 1")).select("key", "text"))
    # Other rows may have the same key; only one with the wanted set counts.
    return materialize(maybe.join(shuffled(wanted), maybe.key.eqNullSafe(wanted.holder)).select("set", "text")
                       .mapInArrow(run, "`set` long, found long, shingles array<long>")
                       .where("`set` = found").drop("found").dropDuplicates(["set"]))


def _sketches(rows: DataFrame) -> DataFrame:
    """One row per part of each set."""
    words = F.slice("sketch", F.col("i") * SKETCH_WORDS + 1, SKETCH_WORDS)
    return (rows.where(F.col("signatures").isNotNull()).dropDuplicates(["set"])
            .select("set", "n_shingles", "parts", "sketch", F.posexplode("part").alias("i", "part"))
            .select("set", "part", "n_shingles", F.col("parts")[F.col("i")].alias("parts"), words.alias("sketch")))


def _part() -> Column:
    """The part that a signature belongs to."""
    return F.col("sig").bitwiseAND(F.lit(WHOLE))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False if the sizes of two sets, or the sketches of this part of them, already
    show too many differences for it to be the part that differs least."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS))
    return ((F.least(x, y) * 100 >= F.greatest(x, y) * percent)
            & (differing * F.col(f"{a}.parts") * F.lit(100 + percent) <= (x + y) * F.lit(100 - percent)))


def _meetings(placed: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets on one list that belong to different groups and may be linked.

    Sets that agree on many blocks of a part are on as many lists together.  They
    meet on the first, and not again where both come from a common earlier one."""
    earlier = Window.partitionBy("set", "part").orderBy("sig").rowsBetween(-EARLIER_LISTS, -1)
    placed = materialize(placed.withColumn("earlier", F.collect_list("sig").over(earlier)).drop("part"))
    return (placed.alias("x").join(placed.alias("y"), (F.col("x.sig") == F.col("y.sig")) & (F.col("x.root") < F.col("y.root"))
                                   & _may_link("x", "y", percent) & ~F.arrays_overlap("x.earlier", "y.earlier"))
            .select(F.col("x.set").alias("a"), F.col("y.set").alias("b")))


def _linked(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = contents.select(F.col("set").alias("a"), F.col("shingles").alias("sa"))
    right = contents.select(F.col("set").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(both * 100 >= (F.size("sa") + F.size("sb") - both) * percent).select("a", "b"))


def _common(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # A shingle of one set only is shared by none.
    row, column = row[seen[column] > 1], (np.cumsum(seen > 1) - 1)[column[seen[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(range(len(sets))[left]), len(range(len(sets))[right])), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, width - start)), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        out += has[left] @ has[right].T
    return out.astype(np.int64)


def _link_counts(groups: DataFrame, contents: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """For each set of a group (``set``), the number of documents with another
    set that it is linked to (``linked``).

    Links never leave a group, so all pairs within each group are compared.
    Large groups are cut into tiles, and every pair of tiles is a piece of work
    of its own; pairs of sets never become rows."""
    members = (groups.select(F.col("node").alias("set"), "root").join(contents, "set").join(copies, "set")
               .select("root", "set", "copies", "shingles"))
    tiles = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum(F.size("shingles")) / TILE_SHINGLES)).cast("int").alias("tiles"))
    tiles = materialize(tiles)
    small = 1 + (tiles.where("tiles = 1").count() // 200)
    own = F.pmod(F.xxhash64("set"), F.col("tiles")).cast("int")
    sent = (members.join(tiles, "root").withColumn("tile", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("i", F.least("tile", "other")).withColumn("j", F.greatest("tile", "other"))
            .withColumn("part", F.when(F.col("tiles") > 1, F.xxhash64("root", "i", "j"))
                        .otherwise(F.pmod(F.xxhash64("root"), F.lit(small))))
            .select("part", "root", "i", "j", "tile", "set", "copies", "shingles"))

    def count(table):
        root, i, j, tile, ids, copies = (table.column(c).to_numpy() for c in ("root", "i", "j", "tile", "set", "copies"))
        shingles = table.column("shingles").combine_chunks()
        ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        order = np.lexsort((tile, j, i, root))
        new = np.any([np.diff(x[order]) != 0 for x in (root, i, j)], axis=0)
        linked = np.zeros(len(order), np.int64)
        for rows in np.split(order, np.flatnonzero(new) + 1):
            sets = [values[ends[r]:ends[r + 1]] for r in rows]
            sizes = np.array([len(s) for s in sets])
            same = i[rows[0]] == j[rows[0]]
            cut = np.searchsorted(tile[rows], j[rows[0]])
            left, right = (slice(None), slice(None)) if same else (slice(0, cut), slice(cut, None))
            both = _common(sets, left, right)
            links = both * 100 >= (sizes[left, None] + sizes[None, right] - both) * percent
            if same:
                np.fill_diagonal(links, False)
            else:
                linked[rows[right]] = copies[rows[left]] @ links
            linked[rows[left]] = links @ copies[rows[right]]
        return pa.table({"set": ids, "linked": linked})

    return (sent.groupBy("part").applyInArrow(count, "`set` long, linked long")
            .groupBy("set").agg(F.sum("linked").alias("linked")))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                n: int = 3, percent: int = 90, links: bool = True) -> DataFrame:
    """Size of every document's shingle set, the group it belongs to and its
    number of links: ``key``, ``n_shingles``, ``component_id``, the smallest
    key that a chain of links leads to, and, unless ``links`` is false,
    ``n_links``, the number of other documents it is linked to.

    Documents are linked when their shared shingles make up at least
    ``percent`` of all shingles that either has.  Null texts and texts without
    words have no shingles and no links, so each is its own group.  Copies and
    repeated rows are linked and form one group, whose id ignores null keys.  Other columns
    are not looked at, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = materialize(_sets(docs, n, percent))

    lists = rows.where(F.col("signatures").isNotNull()).select("set", F.explode("signatures").alias("sig"))
    # Dealt once, for both the lists' ends and their members.
    lists = lists.repartition("sig")
    # Lists of one set link nothing.  Of the others, the smallest set is
    # compared with each first, which settles whole groups of near copies.
    firsts = (lists.groupBy("sig").agg(F.min("set").alias("first"), F.max("set").alias("last"))
              .where(F.col("first") < F.col("last")).drop("last"))
    shared = materialize(lists.join(firsts, "sig").dropDuplicates(["sig", "set"]))
    holders = materialize(rows.where(F.col("signatures").isNotNull()).groupBy("set").agg(F.min("key").alias("holder")))

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        contents = _contents(docs, holders, pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), n)
        return _linked(pairs, contents, percent)

    sketches = materialize(_sketches(rows).join(shared.select("set").distinct(), "set", "left_semi"))
    pairs = (shared.where("`set` <> first")
             .select(F.col("first").alias("a"), F.col("set").alias("b"), _part().alias("part")).distinct().alias("p"))
    pairs = (pairs.join(sketches.alias("x"), (F.col("a") == F.col("x.set")) & (F.col("p.part") == F.col("x.part")))
             .join(sketches.alias("y"), (F.col("b") == F.col("y.set")) & (F.col("p.part") == F.col("y.part")))
             .where(_may_link("x", "y", percent)).select("a", "b").distinct())
    groups = components(compared(pairs))

    # What is left are sets on one list that are not yet in one group.  Comparing
    # one set of each group first joins most of these groups, which leaves few
    # sets to compare in full.
    for whole in (False, True):
        placed = shared.join(groups, shared.set == groups.node, "left").select(
            "sig", "set", F.coalesce("root", "set").alias("root"))
        open_lists = (placed.groupBy("sig").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                      .where("low < high").select("sig"))
        placed = placed.join(open_lists, "sig")
        if not whole:
            placed = placed.groupBy("sig", "root").agg(F.min("set").alias("set"))
        pairs = _meetings(placed.withColumn("part", _part()).join(sketches, ["set", "part"]), percent).distinct()
        # The groups so far stand for all links found before.
        groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(compared(pairs)))

    sets = rows.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("key").alias("low"), F.count("*").alias("copies"))
    n_links = F.col("copies") - 1
    if links:
        groups = materialize(groups)
        contents = _contents(docs, holders, groups.select(F.col("node").alias("set")), n)
        counts = materialize(_link_counts(groups, contents, sets.select("set", "copies"), percent))
        sets, n_links = sets.join(counts, "set", "left"), n_links + F.coalesce("linked", F.lit(0))
    sets = (sets.withColumn("n_links", n_links).join(groups, sets.set == groups.node, "left")
            .select("set", "low", "n_links", F.coalesce("root", "set").alias("root")))
    lowest = sets.groupBy("root").agg(F.min("low").alias("component_id"))
    out = (rows.select("key", "n_shingles", "set")
           .join(sets.join(lowest, "root").select("set", "component_id", "n_links"), "set", "left")
           .select(F.col("key").alias(key), "n_shingles",
                   F.when(F.col("set").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
                   F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    return out if links else out.drop("n_links")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of exact and near copies among all documents, and how many others
    each document is linked to."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
