"""Stages of the corpus pipeline on small tables.

All texts are made up for the tests.
"""

from collections import Counter

import corpus_pipeline
from abode.llm import source_mixing

DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_copies_with_new_text_appended_are_dropped(spark):
    base = [f"w{i}" for i in range(200)]
    texts = [base, base + [f"new{i}" for i in range(30)], base + [f"other{i}" for i in range(80)]]
    table = spark.createDataFrame([(i, " ".join(t), "en", "s", 0) for i, t in enumerate(texts)], DDL)
    # The second text shares 196 of 226 shingles with the first, the third 196 of 276.
    kept = corpus_pipeline.drop_near_copies(spark, table, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_sources_without_spaces_weigh_by_their_tokens(spark, tmp_path):
    texts = {"spaced": "some words with spaces " * 25, "unspaced": "没有空格的长文本" * 60}
    rows = [(i, texts[s], None, s, 0) for i, s in enumerate(["spaced", "unspaced"] * 20)]
    spark.createDataFrame(rows, DDL).write.parquet(f"{tmp_path}/documents.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    # The texts without spaces are the larger source, so they are not repeated.
    mixed = Counter(r.source for r in source_mixing.source_mixture(spark, str(tmp_path)).collect())
    assert 0 < mixed["unspaced"] <= 20 <= mixed["spaced"]
    staged = Counter(r.source for r in corpus_pipeline.mix_sources(spark, table, "").collect())
    assert staged["unspaced"] == 20 <= staged["spaced"]


def test_missing_languages_are_filled_in(spark):
    texts = {"en": "the of and that with from which", "de": "der die und nicht auch eine werden"}
    rows = [(i, texts[c], c, "s", 0) for i, c in enumerate(["en", "de"] * 5)]
    rows += [(10, texts["de"], None, "s", 0), (11, "12 34", None, "s", 0)]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, DDL), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {i: c for i, c in enumerate(["en", "de"] * 5)} | {10: "de"}


def test_labels_without_letters_do_not_empty_the_corpus(spark):
    rows = [(0, "12 34", "en", "s", 0), (1, "clean words", None, "s", 0), (2, None, None, "s", 0)]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, DDL), "").collect()
    assert [r.doc_id for r in kept] == [1]
