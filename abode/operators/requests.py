"""From logged request bodies and model answers to typed search criteria.

Order of work: parse each body, trim and validate the message, pick the
model answer a request uses, cut the JSON block out of it, decode that block
into criteria with a status, and split the price, age and size conditions
into an operator and a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.functions import json_values as J
from abode.functions.conditions import with_condition_parts
from abode.functions.text import unicode_trim
from abode.session import shuffled

CRITERIA_KEYS = ["location", "distance", "age", "size", "price", "labels_to_exclude", "labels_to_include"]
CONDITION_FIELDS = ["price", "age", "size"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Read raw request bodies: ``body_ok`` when the body is one strict JSON
    object, ``message`` when its 'message' member is a JSON string (escapes
    resolved, nothing trimmed)."""
    body = F.col("body")
    staged = requests.select(
        "request_id", "session_id", "received_at",
        J.is_single_object(body).alias("body_ok"),
        J.decode_members(body, ["message"])["message"].alias("_member"))
    return staged.select("request_id", "session_id", "received_at", "body_ok",
                         F.when(F.col("body_ok"), J.string_value(F.col("_member"))).alias("message"))


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Trim each message; status 'ok' when something is left, else
    'empty_message' (missing, non-string or blank message) with message NULL."""
    trimmed = unicode_trim(F.col("message"))
    ok = F.coalesce(F.length(trimmed) > 0, F.lit(False))
    return parsed.select(
        "*",
        F.when(ok, trimmed).alias("_trimmed"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("empty_message")).alias("status"),
    ).drop("message").withColumnRenamed("_trimmed", "message")


def select_model_answers(outputs: DataFrame) -> DataFrame:
    """One row per request the model was called for: the text of its
    successful (HTTP 200) call with the highest attempt number.

    A single aggregation with partial combine, so a request with many
    retries never gathers its rows in one place.
    """
    success = F.col("http_status") == 200
    return (outputs.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.when(success, F.struct(F.col("model_text").alias("t"))),
                 F.when(success, F.col("attempt"))).alias("_best"),
    ).select("request_id", "attempts",
             F.col("_best").isNotNull().alias("succeeded"),
             F.col("_best")["t"].alias("model_text")))


def extract_json_block(text: F.Column) -> F.Column:
    """Substring from the first '{' through the last '}' of a text, or NULL."""
    first = F.instr(text, "{")
    last = F.length(text) - F.instr(F.reverse(text), "}") + 1
    found = (first > 0) & (F.instr(F.reverse(text), "}") > 0) & (last > first)
    return F.when(found, F.substring(text, first, last - first + 1))


def json_blocks(answers: DataFrame) -> DataFrame:
    """``(request_id, json_text)`` for every selected non-NULL model text."""
    return (answers.where(F.col("model_text").isNotNull())
            .select("request_id", extract_json_block(F.col("model_text")).alias("json_text")))


def decode_criteria(validated: DataFrame, answers: DataFrame) -> DataFrame:
    """Typed criteria and a status for every request.

    status is 'empty_message', then 'not_understood' (failed call, no JSON
    block, not exactly one strict object, or ``{}``), then
    'invalid_criteria' (a radius whose center is not two numbers or whose
    distance is not a number, or a label field that is not a list), else
    'decoded'.  Only decoded rows carry field values.

    The work is staged in separate projections so each text is parsed once:
    Spark does not inline an expensive expression into several consumers.
    """
    joined = validated.select("request_id", "status").join(
        shuffled(answers.select("request_id", "succeeded", "model_text")), "request_id", "left")
    texts = joined.select("request_id", "status", "succeeded",
                          extract_json_block(F.col("model_text")).alias("_text"))
    checked = texts.select("request_id", "status", "succeeded",
                           J.single_object_text(F.col("_text")).alias("_object"))
    parsed = checked.select(
        "request_id", "status",
        (F.coalesce(F.col("succeeded"), F.lit(False))
         & F.coalesce(F.col("_object") != "{}", F.lit(False))).alias("_understood"),
        J.decode_members(F.col("_object"), CRITERIA_KEYS).alias("_m"))
    members = parsed.select(
        "request_id", "status", "_understood",
        *[F.col("_m")[k].alias(f"_v_{k}") for k in CRITERIA_KEYS])
    typed = members.select("*", *[J.json_type(F.col(f"_v_{k}")).alias(f"_ty_{k}") for k in CRITERIA_KEYS])
    v = {k: F.col(f"_v_{k}") for k in CRITERIA_KEYS}
    ty = {k: F.col(f"_ty_{k}") for k in CRITERIA_KEYS}
    flags = typed.select(
        "*",
        *[J.truthy(v[k], ty[k]).alias(f"_t_{k}") for k in
          ("location", "distance", "labels_to_exclude", "labels_to_include")],
        J.is_point(v["location"], ty["location"]).alias("_point"),
        J.is_number(v["distance"], ty["distance"]).alias("_number"),
        J.is_array(v["labels_to_exclude"], ty["labels_to_exclude"]).alias("_ex_list"),
        J.is_array(v["labels_to_include"], ty["labels_to_include"]).alias("_inc_list"))
    radius_bad = F.col("_t_location") & F.col("_t_distance") & (~F.col("_point") | ~F.col("_number"))
    labels_bad = ((F.col("_t_labels_to_exclude") & ~F.col("_ex_list"))
                  | (F.col("_t_labels_to_include") & ~F.col("_inc_list")))
    status = (F.when(F.col("status") == "empty_message", F.lit("empty_message"))
               .when(~F.col("_understood"), F.lit("not_understood"))
               .when(radius_bad | labels_bad, F.lit("invalid_criteria"))
               .otherwise(F.lit("decoded")))
    staged = flags.select("request_id", status.alias("status"),
                          *[F.col(f"_v_{k}") for k in CRITERIA_KEYS], *[F.col(f"_ty_{k}") for k in CRITERIA_KEYS])
    dec = F.col("status") == "decoded"
    return staged.select(
        "request_id", "status",
        F.when(dec, J.numbers_array(v["location"], ty["location"])).alias("location"),
        F.when(dec, J.number_value(v["distance"], ty["distance"])).alias("distance"),
        F.when(dec, J.string_value(v["price"], ty["price"])).alias("price"),
        F.when(dec, J.string_value(v["age"], ty["age"])).alias("age"),
        F.when(dec, J.string_value(v["size"], ty["size"])).alias("size"),
        F.when(dec, J.strings_array(v["labels_to_exclude"], ty["labels_to_exclude"])).alias("labels_to_exclude"),
        F.when(dec, J.strings_array(v["labels_to_include"], ty["labels_to_include"])).alias("labels_to_include"),
        # Raw JSON types of the condition members, for auditing ignored ones.
        *[F.when(dec, ty[f]).alias(f"_{f}_type") for f in CONDITION_FIELDS],
    )


def stacked_conditions(criteria: DataFrame) -> DataFrame:
    """One row per decoded request and condition field: ``request_id,
    field, condition, json_type`` (the member's JSON type, NULL if absent)."""
    return criteria.where(F.col("status") == "decoded").select(
        "request_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("condition"),
                                     F.col(f"_{f}_type").alias("json_type"))
                            for f in CONDITION_FIELDS])).alias("_c")).select("request_id", "_c.*")


def normalize_conditions(criteria: DataFrame) -> DataFrame:
    """One row per decoded request and non-NULL price, age or size condition:
    whether it applies, and its operator and bound when it does."""
    rows = stacked_conditions(criteria).where(F.col("condition").isNotNull())
    parsed = with_condition_parts(rows, "condition", "c")
    return parsed.select("request_id", "field", "condition",
                         (F.col("c_reason") == "applied").alias("applied"),
                         F.col("c_op").alias("op"), F.col("c_bound").alias("bound"))


def with_condition_columns(criteria: DataFrame) -> DataFrame:
    """Add ``<field>_op`` and ``<field>_bound`` for price, age and size, so
    each request's conditions are parsed once rather than per listing."""
    out = criteria
    for f in CONDITION_FIELDS:
        out = with_condition_parts(out, f, f).drop(f"{f}_reason")
    return out


# The model fills in a search form; the request itself comes last, as sent.
PROMPT = (
    "People write to a housing service in their own words. Read the message at the end and fill "
    "in the service's search form.\n\n"
    "Your whole answer is the form: a single JSON object, without markup or remarks around it. "
    "A field that the message leaves open is null.\n\n"
    "price, age, size - comparisons of the asking price in NT dollars, the building's years and "
    "the floor area, each written with the field's name, a sign and a number: \"size >= 30\".\n"
    "labels_to_include, labels_to_exclude - arrays of tags: what must be there and what must not.\n"
    "location - where to look, as an array of latitude and longitude.\n"
    "distance - how far from there, in kilometers. Travel time converts at 1 km for every ten "
    "minutes of commute.\n\n"
    "Message:\n"
)


def with_prompt(validated: DataFrame) -> DataFrame:
    """``(request_id, prompt)`` for every request whose message is valid."""
    return (validated.where(F.col("status") == "ok")
            .select("request_id",
                    F.concat(F.lit(PROMPT), F.col("message")).alias("prompt")))
