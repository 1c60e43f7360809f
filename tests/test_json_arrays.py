"""Listing files that hold one JSON array.  All records are made up for the tests."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from abode.functions.text import number_text
from tests.conftest import listing

TEXTS = ['a "quoted" name', "brace } in {text}", '"}, {"', "back\\slash\\", 'end\\"}', "台北市 １號", "line\nbreak\ttab", "] [ ,", "", None]


def records():
    rng = random.Random(1)
    return [listing(i, name=rng.choice(TEXTS), address=rng.choice(TEXTS), price=rng.choice([None, 1e7, 0.1, 24000000]),
                    label=rng.choice([None, [], ["park", None, "park"], ["}", '"']])) for i in range(300)]


def test_numbers_are_never_written_with_an_exponent(spark):
    values = [1e20, 3e100, 1.2345678901234568e-5, 30.0, 0.0005, -2.5e-7, 12345678.5, 123456789012.25, 0.0, 1.7976931348623157e308, 23.25]
    for value, text in spark.createDataFrame([(v,) for v in values], "v DOUBLE").select("v", number_text(F.col("v"))).collect():
        want = format(Decimal(repr(value)), "f")
        assert text == (want.rstrip("0").rstrip(".") if "." in want else want)
