"""Jobs over the chat request log and the model's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.functions.dates import utc_day
from abode.operators import requests as R
from abode.operators import search as S
from abode.operators import spatial
from abode.session import materialize, shuffled
from abode.sources import tables as T


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_requests(T.chat_requests(spark, root))


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.validate_requests(parsed_requests(spark, root))


def model_answers(spark: SparkSession, root: str) -> DataFrame:
    return R.select_model_answers(T.model_outputs(spark, root))


def criteria_from(requests: DataFrame, outputs: DataFrame) -> DataFrame:
    """Decode status and criteria for distinct request rows, materialized
    once because every later step reads them.  Only the model calls made
    for these requests are read."""
    validated = R.validate_requests(R.parse_requests(requests))
    calls = outputs.join(shuffled(requests.select("request_id")), "request_id", "left_semi")
    return materialize(R.decode_criteria(validated, R.select_model_answers(calls)))


def criteria_table(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request with its decode status and typed criteria."""
    return criteria_from(T.chat_requests(spark, root), T.model_outputs(spark, root))


def decoded_criteria(spark: SparkSession, root: str) -> DataFrame:
    return criteria_table(spark, root).where(F.col("status") == "decoded")


def request_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows from the raw request bodies."""
    return parsed_requests(spark, root)


def request_validate(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed message and 'ok' / 'empty_message' status per request."""
    return validated_requests(spark, root).select("request_id", "message", "status")


def model_attempt_select(spark: SparkSession, root: str) -> DataFrame:
    """The answer text each request's search uses."""
    return model_answers(spark, root)


def json_block_extract(spark: SparkSession, root: str) -> DataFrame:
    """The JSON candidate cut out of each selected answer."""
    return R.json_blocks(model_answers(spark, root))


def criteria_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed criteria and decode status for every request."""
    return criteria_table(spark, root).select(
        "request_id", "status", "location", "distance", "price", "age", "size",
        "labels_to_exclude", "labels_to_include")


def condition_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Operator and bound of each decoded price, age and size condition."""
    return R.normalize_conditions(criteria_table(spark, root))


def criteria_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The extraction prompt for each valid request."""
    return R.with_prompt(validated_requests(spark, root))


def batch_search(spark: SparkSession, root: str) -> DataFrame:
    """First ten matches of every decoded request."""
    return S.search_many(T.distinct_listings(spark, root), decoded_criteria(spark, root))


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Results returned per request after the cap, and listings loaded."""
    listings = T.listings(spark, root)
    n_listings = listings.select(F.count_distinct("listing_id")).scalar()
    counts = batch_search(spark, root).groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    return (T.chat_requests(spark, root).select("request_id").join(counts, "request_id", "left")
            .select("request_id", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n_results"),
                    n_listings.alias("n_listings")))


def model_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Requests and successes by number of model calls made."""
    return (model_answers(spark, root).groupBy("attempts")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(F.col("succeeded"), F.lit(1))).alias("n_succeeded")))


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Volume, empty messages and active period per client session."""
    return (validated_requests(spark, root).where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(F.col("status") == "empty_message", F.lit(1))).alias("n_empty"),
                 F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")))


def distinct_messages_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trimmed messages per day among valid requests."""
    return (validated_requests(spark, root).where(F.col("status") == "ok")
            .groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.approx_count_distinct("message", 0.01).alias("n_messages")))


def distinct_sessions_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client sessions per day."""
    return (T.chat_requests(spark, root).where(F.col("session_id").isNotNull())
            .groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.approx_count_distinct("session_id", 0.01).alias("n_sessions")))


def request_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from receiving to logging a request, per UTC day of receipt.

    Percentiles are latencies that occur: the smallest that so many requests
    don't exceed.  They are taken from counts of equal latencies."""
    micros = F.unix_micros("logged_at") - F.unix_micros("received_at")
    counts = (T.chat_requests(spark, root).groupBy(utc_day(F.col("received_at")).alias("day"), micros.alias("micros"))
              .agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy("day").orderBy("micros"))
    ranked = counts.withColumns({"upto": upto, "all": F.sum("n").over(Window.partitionBy("day"))})

    def percentile(percent: int) -> F.Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("micros"))) / 1e6
    return ranked.groupBy("day").agg(F.max("all").alias("n_requests"), percentile(50).alias("p50_seconds"),
                                     percentile(95).alias("p95_seconds"), (F.max("micros") / 1e6).alias("max_seconds"))


def criteria_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct search criteria and how many decoded requests share each."""
    def label_set(name: str) -> F.Column:
        return F.when(F.col(name).isNotNull(),
                      F.array_sort(F.array_distinct(F.filter(F.col(name), lambda x: x.isNotNull()))))
    keyed = decoded_criteria(spark, root).select(
        "location", "distance", "price", "age", "size",
        label_set("labels_to_exclude").alias("labels_to_exclude"),
        label_set("labels_to_include").alias("labels_to_include"))
    return keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n_requests"))


def condition_audit(spark: SparkSession, root: str) -> DataFrame:
    """How often each condition field is applied or ignored, by reason."""
    from abode.functions.conditions import with_condition_parts
    rows = R.stacked_conditions(criteria_table(spark, root))
    present = rows.where(F.col("json_type").isNotNull() & (F.col("json_type") != "VOID"))
    parsed = with_condition_parts(present, "condition", "c")
    reason = F.when(F.col("json_type") != "STRING", F.lit("not_string")).otherwise(F.col("c_reason"))
    return parsed.groupBy("field", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_requests"))


def popular_search_centers(spark: SparkSession, root: str) -> DataFrame:
    """Request counts per 0.01-degree cell of the search center."""
    crit = decoded_criteria(spark, root)
    radius_on = (F.size(F.coalesce(F.col("location"), F.array().cast("array<double>"))) > 0) \
        & F.coalesce(F.col("distance") != 0, F.lit(False))
    return (crit.where(radius_on)
            .groupBy((F.floor(F.col("location")[0] * 100) / 100).alias("cell_lat"),
                     (F.floor(F.col("location")[1] * 100) / 100).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("n_requests")))


def search_radius_levels(spark: SparkSession, root: str) -> DataFrame:
    """Requested radii by power of two, and how many pairs of request and listing
    a grid of cubes as wide as the radius would bring together at each."""
    searches = (decoded_criteria(spark, root)
                .where((F.size("location") > 0) & (F.col("distance") > 0))
                .select(F.col("location")[0].alias("lat"), F.col("location")[1].alias("lon"), "distance",
                        spatial.width_level(F.col("distance")).alias("level")))
    radii = searches.groupBy("level").agg(F.count(F.lit(1)).alias("n_requests"), F.min("distance").alias("min_km"),
                                          F.max("distance").alias("max_km"))
    listings = T.distinct_listings(spark, root).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    pairs = spatial.count_neighbours(searches, listings)
    return radii.join(pairs, "level", "left").select(
        "level", "n_requests", "min_km", "max_km", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"))


def unmatched_include_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels requests demand that no listing carries, with request counts."""
    demanded = (decoded_criteria(spark, root)
                .select("request_id", F.explode(F.array_distinct("labels_to_include")).alias("label"))
                .where(F.col("label").isNotNull()))
    carried = (T.listings(spark, root).select(F.explode("label").alias("label"))
               .where(F.col("label").isNotNull()).distinct())
    return (demanded.join(carried, "label", "left_anti")
            .groupBy("label").agg(F.count(F.lit(1)).alias("n_requests")))


def search_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Listings surviving each cumulative search step, per decoded request."""
    return S.search_funnel(T.distinct_listings(spark, root), decoded_criteria(spark, root))


# Reference SQL (DuckDB dialect) for the jobs whose rules need no JSON parsing.

MODEL_ATTEMPT_SELECT_SQL = """
SELECT request_id, CAST(count(*) AS INTEGER) AS attempts,
       bool_or(http_status = 200) AS succeeded,
       (arg_max({'t': model_text}, attempt) FILTER (WHERE http_status = 200)).t AS model_text
FROM model_outputs GROUP BY request_id
"""

JSON_BLOCK_EXTRACT_SQL = f"""
SELECT request_id,
       CASE WHEN strpos(model_text, '{{') > 0 AND strpos(reverse(model_text), '}}') > 0
                 AND length(model_text) - strpos(reverse(model_text), '}}') + 1 > strpos(model_text, '{{')
            THEN substr(model_text, strpos(model_text, '{{'),
                        length(model_text) - strpos(reverse(model_text), '}}') + 2 - strpos(model_text, '{{'))
       END AS json_text
FROM ({MODEL_ATTEMPT_SELECT_SQL}) a WHERE model_text IS NOT NULL
"""

MODEL_RETRY_STATS_SQL = f"""
SELECT attempts, count(*) AS n_requests, count(*) FILTER (WHERE succeeded) AS n_succeeded
FROM ({MODEL_ATTEMPT_SELECT_SQL}) a GROUP BY attempts
"""

REQUEST_LATENCY_SQL = """
SELECT day, count(*) AS n_requests, quantile_disc(micros, 0.5) / 1e6 AS p50_seconds,
       quantile_disc(micros, 0.95) / 1e6 AS p95_seconds, max(micros) / 1e6 AS max_seconds
FROM (SELECT DISTINCT request_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(logged_at) - epoch_us(received_at) AS micros FROM chat_requests) r
GROUP BY day
"""
