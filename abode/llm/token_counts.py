"""Token counts of whole texts without making their token ids.

Each distinct pre-token is cut into pieces once.  Documents are reduced to
pre-token frequencies and joined to that table, and the products are summed.
The most frequent pre-tokens, a list of fixed length, cover most of any text,
so tasks hold them in memory and only the rare rest goes through a shuffle.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from abode.llm.pretokens import PreTokenizer, pre_tokenizer, spelled, tokenizer_spec
from abode.session import materialize

# Length of the list of frequent pre-tokens, and the longest one it may hold
# (bytes): together they bound what is sent to every task.
FREQUENT = 200_000
FREQUENT_BYTES = 64
# Distinct pre-tokens a task gathers before it passes their counts on.
GATHERED = 500_000


class _Words(dict):
    """For each word met, the number of pieces of its frequent pre-tokens."""

    def __init__(self, splitter: PreTokenizer, known: dict[str, int]):
        self.splitter, self.known = splitter, known
        self.rare: dict[str, list[str]] = {}

    def __missing__(self, word: str) -> int:
        pretokens = self.splitter.pretokens(word)
        if rare := [p for p in pretokens if p not in self.known]:
            self.rare[word] = rare
        n = self[word] = sum(self.known.get(p, 0) for p in pretokens)
        return n

    def reduce(self, text: str) -> tuple[int, list[tuple[str, int]]]:
        """Pieces from frequent pre-tokens, and frequencies of the others."""
        if len(self) > GATHERED:
            self.clear()
            self.rare.clear()
        seen = Counter(self.splitter.words(text))
        total, others = sum(n * self[w] for w, n in seen.items()), Counter()
        for w in seen.keys() & self.rare.keys():
            for p in self.rare[w]:
                others[p] += seen[w]
        return total, list(others.items())


def pretoken_table(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """Every distinct pre-token of the texts with ``n_seen``, how often it
    occurs, and ``n_pieces``, the number of tokens it is cut into."""
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def gather(batches):
        tool, seen = pre_tokenizer(sent.value), Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(tool.words(value.as_py()))
                if len(seen) > GATHERED:
                    yield from counted(tool, seen)
                    seen = Counter()
        yield from counted(tool, seen)

    def counted(tool, words_seen):
        seen = Counter()
        for word, n in words_seen.items():
            for p in tool.pretokens(word):
                seen[p] += n
        words, counts = list(seen), list(seen.values())
        for i in range(0, len(words), 50_000):
            yield pa.RecordBatch.from_pydict({"pretoken": pa.array(words[i:i + 50_000], pa.string()),
                                              "n": pa.array(counts[i:i + 50_000], pa.int64())})

    def pieces(batches):
        specials = pre_tokenizer(sent.value).specials
        cut = Tokenizer.from_str(sent.value).model.tokenize
        for batch in batches:
            lengths = [1 if p in specials else len(cut(spelled(p))) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.int64())],
                                             ["pretoken", "n_seen", "n_pieces"])

    return (docs.where(F.col(text).isNotNull()).select(F.col(text))
            .mapInArrow(gather, "pretoken string, n long")
            .groupBy("pretoken").agg(F.sum("n").alias("n_seen"))
            .mapInArrow(pieces, "pretoken string, n_seen long, n_pieces long"))


def count_tokens(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    Null and empty texts count 0 of each.  Repeated rows, and rows with a null
    or repeated key, are each counted and returned; other columns are ignored,
    whatever their names.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    table = materialize(pretoken_table(docs, spec))
    frequent = (table.where(F.octet_length("pretoken") <= FREQUENT_BYTES)
                .orderBy(F.desc("n_seen"), "pretoken").limit(FREQUENT))
    frequent = frequent.select("pretoken", "n_pieces").toArrow()
    known = dict(zip(*(c.to_pylist() for c in frequent.columns)))
    sent = spark.sparkContext.broadcast((spec, known))

    def reduce(batches):
        spec, known = sent.value
        words = _Words(pre_tokenizer(spec), known)
        for batch in batches:
            sums, rare = [], []
            for value in batch.column("text"):
                n_known, others = words.reduce(value.as_py() or "")
                sums.append(n_known)
                rare.append(others)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), batch.column("n_bytes"), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.map_(pa.string(), pa.int64()))],
                ["row", "key", "n_bytes", "n_known", "rare"])

    kind = docs.schema["key"].dataType.simpleString()
    reduced = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "key",
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
        .mapInArrow(reduce, f"row long, key {kind}, n_bytes long, n_known long, rare map<string,long>"))
    rest = (reduced.select("row", F.explode("rare").alias("pretoken", "n"))
            .join(table, "pretoken")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("n_pieces")).alias("n_rare")))
    total = F.col("n_known") + F.coalesce("n_rare", F.lit(0))
    return (reduced.drop("rare").join(rest, "row", "left")
            .select(F.col("key").alias(key), "n_bytes", total.alias("n_tokens")))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, flagging those longer than a
    model's context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return (count_tokens(docs, tokenizer_spec(tokenizer))
            .withColumn("over_limit", F.col("n_tokens") > limit))
