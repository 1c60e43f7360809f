"""One large JSON array, read as a table of its elements.

Spark reads JSON by lines or as whole files, and a single array is neither.  Here
the file is split after every closing brace, which Spark does in parallel, and the
pieces are put together again: a running count of quotes tells which braces stand
inside a text, and a running count of open braces where an element ends.  Both
are first summed per block of the file, so no task sees more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.functions.json_values import is_single_object
from abode.session import materialize

_SPACE = r"[ \t\r\n]*"


def starts_with_array(spark: SparkSession, path: str) -> bool:
    """Whether the first character of a JSON source opens an array."""
    first = spark.read.option("lineSep", "}").text(path).select(F.regexp_extract("value", rf"^{_SPACE}(.)", 1)).first()
    return first is not None and first[0] == "["


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _before(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all pieces before each one."""
    earlier = Window.unboundedPreceding, -1
    blocks = pieces.groupBy("block").agg(F.sum(value).alias("_sum"))
    starts = blocks.select("block", F.coalesce(F.sum("_sum").over(Window.orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum(value).over(Window.partitionBy("block").orderBy("id").rowsBetween(*earlier)), F.lit(0))
    return pieces.join(F.broadcast(starts), "block").withColumn(name, F.col("_start") + within).drop("_start")


def read_array(spark: SparkSession, path: str) -> DataFrame:
    """``(position, text)``: the objects of the array in the file ``path``, from
    position 0.  Raises ValueError if the file as a whole is not a JSON array of
    objects."""
    # Without its texts, a piece adds so many braces if it begins outside a
    # text, or within one.
    bare = F.regexp_replace("value", r"(?s)\\.", "")
    opened = [_count(F.regexp_replace(F.concat(F.lit(start), bare), '"[^"]*("|$)', ""), "{") for start in ("", '"')]
    pieces = materialize(
        spark.read.option("lineSep", "}").text(path)
        .select("value", F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_size").alias("size"),
                F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("id"))
        .withColumns({"quotes": _count(bare, '"'), "outside": opened[0], "inside": opened[1]}))
    whole = pieces.agg(F.count("*").alias("n"), F.max("size").alias("size"), F.count_distinct("file").alias("files"),
                       F.sum(F.octet_length("value") + 1).alias("bytes"), F.max(F.struct("block", "id")).alias("last")).first()
    # A text that ends in a brace has no piece after it.
    if whole.files != 1 or whole.bytes != whole.size + 1:
        raise ValueError("not one file that ends with an array")

    braced = (F.col("block") != whole.last.block) | (F.col("id") != whole.last.id)
    pieces = _before(pieces, F.col("quotes"), "_quotes")
    closed = (braced & ((F.col("_quotes") + F.col("quotes")) % 2 == 0)).cast("int")
    pieces = pieces.withColumn("change", F.when(F.col("_quotes") % 2 == 0, F.col("outside")).otherwise(F.col("inside")) - closed)
    pieces = _before(pieces.withColumn("closed", closed == 1), F.col("change"), "_depth")
    ended = F.col("closed") & (F.col("_depth") + F.col("change") == 0)
    pieces = _before(pieces.withColumn("ended", ended.cast("int")), F.col("ended"), "position")

    parts = F.array_sort(F.collect_list(F.struct("block", "id", "value")))["value"]
    elements = pieces.groupBy("position").agg(F.array_join(parts, "}").alias("text"), (F.max("ended") == 1).alias("whole"))
    split = F.regexp_extract("text", rf"(?s)^{_SPACE}([\[,])", 1)
    text = F.concat(F.regexp_replace("text", rf"^{_SPACE}[\[,]", ""), F.lit("}"))
    elements = materialize(elements.select("position", "whole", split.alias("split"), F.when(F.col("whole"), text).otherwise(F.col("text")).alias("text")))
    end = F.when(F.col("position") == 0, F.col("text").rlike(rf"^{_SPACE}\[{_SPACE}\]{_SPACE}\z")).otherwise(F.col("text").rlike(rf"^{_SPACE}\]{_SPACE}\z"))
    right = F.when(F.col("whole"), is_single_object(F.col("text")) & (F.col("split") == F.when(F.col("position") == 0, "[").otherwise(","))).otherwise(end)
    wrong = elements.where(~F.coalesce(right, F.lit(False))).count()
    if wrong:
        raise ValueError(f"{wrong} parts of the array are damaged")
    return elements.where("whole").select("position", "text")
