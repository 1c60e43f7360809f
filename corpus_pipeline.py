"""Prepare a corpus for training: identify languages, keep one document of each
group of near copies, mix the sources, and encode the result.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm import bpe, language_id, ngram_join, source_mixing
from abode.llm.pretokens import tokenizer_spec
from abode.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or
    without a single letter.  The classifier learns from the labelled documents
    of the corpus and labels the others.  Without labelled texts to learn from
    there are no languages to tell apart, and every document that has a letter
    stays."""
    model = language_id.fit(docs)
    judged = language_id.predict(docs, model, lang_pred="_lang", score="_score")
    if model is None:
        return judged.where(F.col("text").rlike(r"\p{L}")).select(*docs.columns)
    judged = judged.where(F.col("_lang") != language_id.UNDETERMINED)
    return judged.withColumn("lang", F.coalesce("lang", "_lang")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares
    four fifths of its five-word shingles.  Rows that repeat a doc_id are one
    document.  Rows without a doc_id can't be told from one another and stay."""
    groups = ngram_join.near_copies(docs, n=5, percent=80, links=False)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
            .union(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Raise the weight of small sources by reading their documents up to twice.
    The largest source is read once, so no document is lost."""
    plan = source_mixing.plan_mixture(source_mixing.token_sizes(docs), F.col("n_tokens"), repeats=2.0, passes=None)
    return source_mixing.mix_sources(docs, plan, block="_block", position="_position").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, packed as little-endian unsigned
    32-bit integers, and their number."""
    coded = bpe.encode_texts(docs, tokenizer_spec(), ids="token_ids")
    return coded.select("doc_id", "lang", "source", "token_ids",
                        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language_id", identify_languages),
    ("near_copies", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written out before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
