import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[4]").appName("abode-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="abode-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


LISTING_DDL = ("listing_id BIGINT, name STRING, address STRING, latitude DOUBLE, longitude DOUBLE, "
               "price DOUBLE, age DOUBLE, size DOUBLE, bedroom INT, living_room INT, bathroom INT, "
               "link STRING, label ARRAY<STRING>")


def listing(listing_id, lat=25.05, lon=121.52, price=1e7, age=5.0, size=30.0, label=None, **kw):
    """A listing row for tests (all values made up)."""
    row = dict(listing_id=listing_id, name=f"Home {listing_id}", address=f"No. {listing_id}",
               latitude=lat, longitude=lon, price=price, age=age, size=size, bedroom=2,
               living_room=1, bathroom=1, link=f"https://example.com/{listing_id}", label=label)
    row.update(kw)
    return row


def listings_df(spark, rows):
    cols = ["listing_id", "name", "address", "latitude", "longitude", "price", "age", "size",
            "bedroom", "living_room", "bathroom", "link", "label"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], LISTING_DDL)
