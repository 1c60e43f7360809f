"""Chat search end to end: replies, their JSON records, and related views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.functions.dates import utc_day
from abode.operators import amenities as A
from abode.operators import replies as RP
from abode.operators import search as S
from abode.operators import snapshot as SN
from abode.operators.inference import GenerationSettings, as_model_calls, infer
from abode.plans import amenity_jobs, request_jobs
from abode.session import materialize, shuffled, work_dir
from abode.sources import tables as T


def listing_cards(spark: SparkSession, root: str) -> DataFrame:
    return RP.listing_cards(T.listings(spark, root))


def answer_requests(requests: DataFrame, outputs: DataFrame, listings: DataFrame) -> DataFrame:
    """Replies for distinct request rows against a one-row-per-listing table."""
    criteria = request_jobs.criteria_from(requests, outputs)
    decoded = criteria.where(F.col("status") == "decoded")
    matches = materialize(S.search_many(listings, decoded))
    return RP.assemble_replies(criteria, matches, shown_cards(listings, matches))


def answer_with_model(spark: SparkSession, root: str, model_factory,
                      settings: GenerationSettings = GenerationSettings()) -> DataFrame:
    """One reply per logged request, with the criteria read by a model.

    ``model_factory`` and ``settings`` go to :func:`abode.operators.inference.infer`.
    The answers are saved before they are used, so each request is sent once and
    every later step sees the same answer; a failed call is answered like a
    message that was not understood.  The replies are also written as JSON.
    """
    requests = T.chat_requests(spark, root)
    answers = materialize(infer(request_jobs.criteria_prompts(spark, root), model_factory, settings))
    replies = materialize(answer_requests(requests, as_model_calls(answers), T.distinct_listings(spark, root)))
    RP.write_reply_records(replies, work_dir(spark, "model_reply_records"))
    return replies


def shown_cards(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Cards for the listings some reply shows, not for the whole table."""
    shown = matches.select("listing_id").distinct()
    return RP.listing_cards(listings.join(shuffled(shown), "listing_id", "left_semi"))


def reply_assembly(spark: SparkSession, root: str) -> DataFrame:
    """One reply per request from its status and ranked matches."""
    return answer_requests(T.chat_requests(spark, root), T.model_outputs(spark, root),
                           T.distinct_listings(spark, root))


def chat_reply_batch(spark: SparkSession, root: str) -> DataFrame:
    """Parse, deduplicate, validate, decode, search and reply; write the
    replies (table and JSON records) and per-request result counts."""
    out = work_dir(spark, "chat_reply_batch")
    replies = reply_assembly(spark, root)
    replies.write.mode("overwrite").parquet(f"{out}/replies")
    written = spark.read.parquet(f"{out}/replies")
    RP.write_reply_records(written, f"{out}/reply_records")
    written.select("request_id", "n_results").write.mode("overwrite").parquet(f"{out}/result_counts")
    return written


def reply_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Replies written as JSON records and read back."""
    out = work_dir(spark, "reply_records")
    RP.write_reply_records(reply_assembly(spark, root), out)
    return RP.read_reply_records(spark, out)


def reply_cards_written(spark: SparkSession, root: str) -> DataFrame:
    """The cards shown to users, one row per request and shown listing."""
    listings = T.distinct_listings(spark, root)
    matches = materialize(S.search_many(listings, request_jobs.decoded_criteria(spark, root)))
    return (matches.join(shuffled(shown_cards(listings, matches)), "listing_id")
            .select("request_id", "rank", "listing_id", "price_wan", "card"))


def search_results_with_score(spark: SparkSession, root: str) -> DataFrame:
    """Search results with each listing's rail score alongside."""
    matches = materialize(request_jobs.batch_search(spark, root))
    shown = materialize(matches.select("listing_id").distinct())
    listings = T.listings(spark, root).join(shown, "listing_id", "left_semi")
    counts = A.amenity_counts(listings, amenity_jobs.classified_pois(spark, root))
    scores = A.transit_scores(shown, counts).select("listing_id", "score")
    return (matches.join(scores, "listing_id", "left")
            .select("request_id", "rank", "listing_id",
                    F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score")))


def request_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC day of receipt and reply status."""
    replies = reply_assembly(spark, root)
    days = T.chat_requests(spark, root).select("request_id", utc_day(F.col("received_at")).alias("day"))
    return (days.join(replies.select("request_id", "status"), "request_id")
            .groupBy("day", "status").agg(F.count(F.lit(1)).alias("n_requests")))


def batch_search_current(spark: SparkSession, root: str) -> DataFrame:
    """Batch search against the merged, up-to-date listing snapshot."""
    merged = SN.merge_updates(SN.snapshot(T.listings(spark, root)), T.listing_updates(spark, root))
    return S.search_many(materialize(merged), request_jobs.decoded_criteria(spark, root))


def followup_search(spark: SparkSession, root: str) -> DataFrame:
    """First matches of every decoded request, with criteria that it leaves open
    taken from earlier requests of its session ('something cheaper')."""
    sessions = T.chat_requests(spark, root).select("request_id", "session_id", "received_at")
    completed = materialize(S.with_earlier_criteria(
        request_jobs.decoded_criteria(spark, root).join(shuffled(sessions), "request_id")))
    found = (S.search_many(T.distinct_listings(spark, root), completed).groupBy("request_id")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "listing_id"))),
                              lambda m: m["listing_id"]).alias("found")))
    ids = F.coalesce("found", F.array().cast("array<bigint>"))
    return completed.join(shuffled(found), "request_id", "left").select(
        "request_id", "inherited", F.size(ids).alias("n_results"), ids.alias("listing_ids"))


WIDENING_STEPS = (1, 2, 3, 4)


def radius_widening_search(spark: SparkSession, root: str) -> DataFrame:
    """For radius searches without results, the first doubling of the radius
    (up to four) that finds something, and what it finds."""
    listings = T.distinct_listings(spark, root)
    decoded = request_jobs.decoded_criteria(spark, root)
    radius_on = (F.size(F.coalesce(F.col("location"), F.array().cast("array<double>"))) > 0) \
        & F.coalesce(F.col("distance") > 0, F.lit(False))
    candidates = decoded.where(radius_on)
    found = S.search_many(listings, candidates).select("request_id").distinct()
    empty = materialize(candidates.join(shuffled(found), "request_id", "left_anti"))
    widened = empty.withColumn("k", F.explode(F.array(*[F.lit(k) for k in WIDENING_STEPS]))) \
        .withColumn("distance", F.col("distance") * F.pow(F.lit(2.0), F.col("k"))) \
        .withColumn("search_key", F.struct("request_id", "k"))
    hits = S.search_many(listings, widened, key="search_key")
    per_k = (hits.groupBy("search_key")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "listing_id"))).alias("r"))
             .select(F.col("search_key.request_id").alias("request_id"), F.col("search_key.k").alias("k"), "r"))
    best = per_k.groupBy("request_id").agg(F.min_by(F.struct("k", "r"), F.col("k")).alias("b"))
    out = empty.select("request_id", "distance").join(shuffled(best), "request_id", "left")
    k = F.col("b.k")
    return out.select(
        "request_id", k.cast("int").alias("k"),
        F.when(k.isNotNull(), F.col("distance") * F.pow(F.lit(2.0), k)).alias("radius_km"),
        F.coalesce(F.array_size("b.r"), F.lit(0)).cast("int").alias("n_results"),
        F.coalesce(F.col("b.r.listing_id"), F.array().cast("array<bigint>")).alias("listing_ids"))


def relaxation_advice(spark: SparkSession, root: str) -> DataFrame:
    """For every search that found nothing, the listings that would match if one
    of its criteria were dropped."""
    listings = T.distinct_listings(spark, root)
    decoded = request_jobs.decoded_criteria(spark, root)
    found = S.search_many(listings, decoded).select("request_id").distinct()
    return S.relaxed_matches(listings, materialize(decoded.join(found, "request_id", "left_anti")))


def search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per client session, the listings that match its latest search only since
    the change feed was applied.

    Only listings with a change are searched, as they were and as they are."""
    latest = (request_jobs.decoded_criteria(spark, root)
              .join(T.chat_requests(spark, root).select("request_id", "session_id", "received_at"), "request_id")
              .where(F.col("session_id").isNotNull())
              .groupBy("session_id").agg(F.max_by(F.struct("request_id", *S.CRITERIA_COLUMNS), F.struct("received_at", "request_id")).alias("c"))
              .select("session_id", "c.*"))
    keyed = materialize(S.canonical_criteria(latest))
    now = materialize(SN.winning_updates(T.listing_updates(spark, root)).where("op_norm = 'upsert'").select(*S.MATCH_COLUMNS))
    before = T.distinct_listings(spark, root).select(*S.MATCH_COLUMNS).join(now.select("listing_id"), "listing_id", "left_semi")
    versions = materialize(now.withColumn("is_new", F.lit(True)).unionByName(before.withColumn("is_new", F.lit(False))))
    matches = S.search_pairs(versions, materialize(S.prepared_criteria(keyed)), keep=("is_new",))
    new = materialize(matches.groupBy("criteria_id", "listing_id").agg(F.min("is_new").alias("only_new")).where("only_new"))
    shown = (S.first_per_group(new, "criteria_id", "listing_id").groupBy("criteria_id")
             .agg(F.array_sort(F.collect_list("listing_id")).alias("listing_ids")))
    counts = new.groupBy("criteria_id").agg(F.count(F.lit(1)).alias("n_new"))
    return (keyed.select("session_id", "request_id", "criteria_id").join(counts.join(shown, "criteria_id"), "criteria_id")
            .select("session_id", "request_id", "n_new", "listing_ids"))
