"""Readers for the raw input tables.

Every table is read with a declared schema, so a drifting file fails or
reads as NULL instead of silently changing types, and Parquet scans prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_FIELDS = (
    "name STRING, address STRING, latitude DOUBLE, longitude DOUBLE, price DOUBLE, age DOUBLE, "
    "size DOUBLE, bedroom INT, living_room INT, bathroom INT, link STRING, label ARRAY<STRING>"
)
LISTING_COLUMNS = ["listing_id", "name", "address", "latitude", "longitude", "price", "age", "size",
                   "bedroom", "living_room", "bathroom", "link", "label"]

ELEMENT_TYPE = "STRUCT<type: STRING, id: BIGINT, lat: DOUBLE, lon: DOUBLE, tags: MAP<STRING, STRING>>"

SCHEMAS = {
    "listings": f"listing_id BIGINT, {LISTING_FIELDS}",
    "listing_updates": ("update_id BIGINT, listing_id BIGINT, op STRING, changed_at TIMESTAMP, "
                        f"received_at TIMESTAMP, {LISTING_FIELDS}"),
    "map_exports": ("export_id BIGINT, fetched_at TIMESTAMP, center_lat DOUBLE, center_lon DOUBLE, "
                    f"radius_m INT, http_status INT, elements ARRAY<{ELEMENT_TYPE}>"),
    "chat_requests": ("request_id BIGINT, session_id BIGINT, received_at TIMESTAMP, "
                      "logged_at TIMESTAMP, body STRING"),
    "model_outputs": ("request_id BIGINT, attempt INT, called_at TIMESTAMP, http_status INT, "
                      "model_text STRING"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing rows, repeats included."""
    return read_table(spark, root, "listings")


def distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing_id.  Rows sharing a listing_id are identical
    copies of a re-scraped record, so any one of them stands for all."""
    return listings(spark, root).dropDuplicates(["listing_id"])


def chat_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per request_id; retried deliveries are identical copies."""
    return read_table(spark, root, "chat_requests").dropDuplicates(["request_id"])


def model_outputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_outputs")


def map_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "map_exports")


def listing_updates(spark: SparkSession, root: str) -> DataFrame:
    """One row per update_id; double deliveries are identical copies."""
    return read_table(spark, root, "listing_updates").dropDuplicates(["update_id"])


def empty_map() -> "F.Column":
    """A typed empty ``MAP<STRING, STRING>`` literal."""
    return F.create_map().cast("map<string,string>")
