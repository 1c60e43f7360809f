"""License scan: ordered signature rules over whole texts.

A text that contains no license vocabulary is only counted.  The others are
reduced to lower-case words, and of the several hundred rules only those whose
key phrase occurs are matched.  Where detections overlap, one that lies inside
another of the same or a higher precedence is suppressed, so "GNU Lesser
General Public License" doesn't also report the GPL.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.llm.license_rules import ANCHOR, MENTION, MENTIONS, rules
from abode.session import materialize

# A word is a run of letters and digits; every character beyond ASCII counts.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RULE = "array<struct<label:string,rank:int,phrase:string,pattern:string>>"
# How sure a detection of each precedence is.
SURE = {1: 1.0, 2: 0.95, 3: 0.9, 4: 0.5}


def detections(text: Column) -> Column:
    """Every match of every rule in a text, as an array of structs with the
    label, the rank and the first and last word (counted from 0)."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, GAP, " ")), F.lit(" "))
    words = F.translate(words, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in rules()])), RULE)

    # A match is wrapped in two characters that no word holds; the words that
    # carry them are its first and last.
    def places(words, rule):
        pattern = F.concat(F.lit("(?<= )(?:"), rule.pattern, F.lit(")(?= )"))
        marked = F.split(F.trim(F.regexp_replace(words, pattern, F.lit("\x01$0\x02"))), " ")
        starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith("\x01"), i)), lambda i: i.isNotNull())
        ends = F.filter(F.transform(marked, lambda w, i: F.when(w.endswith("\x02"), i)), lambda i: i.isNotNull())
        return F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), lambda p: F.struct(
            rule.label.alias("label"), rule["rank"].alias("rank"),
            p["s"].cast("long").alias("first"), p["e"].cast("long").alias("last")))

    # Wrapped in a one-element array, the reduced text is computed once.
    return F.flatten(F.transform(F.array(words), lambda w: F.flatten(F.transform(
        F.filter(table, lambda r: F.contains(w, r.phrase)), lambda r: places(w, r)))))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``found``: a row's detections in text order,
    each with a flag ``inside`` that marks suppressed ones.

    Null and empty texts have no words and no detections (an empty array).
    Every row is scanned, repeated rows and rows with null keys included; other
    columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(ANCHOR), detections(text)).alias("found")))

    found = rows.select("row", F.explode("found").alias("d")).select("row", "d.*")
    # Longest first at each start: whatever contains a detection precedes it.
    before = (Window.partitionBy("row").orderBy("first", F.desc("last"), "rank", "label")
              .rowsBetween(Window.unboundedPreceding, -1))
    reach = [F.coalesce(F.max(F.when(F.col("rank") <= r, F.col("last"))).over(before) >= F.col("last"), F.lit(False))
             for r in SURE]
    inside = F.coalesce(*[F.when(F.col("rank") == r, covered) for r, covered in zip(SURE, reach)])
    kept = (found.withColumn("inside", inside).groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("first", "last", "rank", "label", "inside"))).alias("kept")))
    none = F.array().cast("array<struct<first:bigint,last:bigint,rank:int,label:string,inside:boolean>>")
    return (rows.drop("found").join(kept, "row", "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("kept", none).alias("found")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document.  The ``base`` columns cover plain
    mentions of the three most common licenses, wherever they stand; ``labels``
    adds what the other rules found."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    base = F.filter("found", lambda d: d["rank"] == MENTION)
    best = F.array_min(F.transform(F.filter("found", lambda d: ~d.inside), lambda d: d["rank"]))
    labels = F.transform(F.filter("found", lambda d: ~d.inside | d.label.isin(*MENTIONS)), lambda d: d.label)

    def joined(values):
        return F.array_join(F.sort_array(F.array_distinct(values)), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d.first)).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d.first)).alias("last_word"),
        joined(F.transform(base, lambda d: d.label)).alias("base_labels"),
        joined(labels).alias("labels"),
        F.coalesce(*[F.when(best == r, F.lit(s)) for r, s in SURE.items()], F.lit(0.0)).alias("score"))
