"""Comparison conditions: grammar, fail-open behavior and NULL rules."""

import pytest
from pyspark.sql import functions as F

from abode.functions.conditions import condition_predicate, parse_condition, passed_values, with_condition_parts

# (condition, value, kept?)
CASES = [
    ("age <= 10", 10.0, True), ("age >= 10", 10.0, True), ("age = 10", 10.0, True),
    ("age<10", 10.0, False), ("age > 10", 10.0, False), ("age != 10", 10.0, False),
    ("屋齡 <= 10", 11.0, False), ("price <= 10", 11.0, False),
    ("age <= １０", 11.0, False),
    ("size > .5", 0.4, False),
    ("age < 10\n", 11.0, False),
    (" age < 10", 11.0, True), ("age < 10 ", 11.0, True), ("age < 10\r\n", 11.0, True),
    ("age == 10", 11.0, True), ("age <> 11", 11.0, True), ("age => 12", 11.0, True),
    ("age < -1", 11.0, True), ("age < 1e1", 11.0, True), ("age < 1,0", 11.0, True),
    ("age < 10年", 11.0, True),
    ("age >= 5 AND age <= 10", 11.0, True), ("<= 10", 11.0, True),
    ("age < 1.2.3", 11.0, True), ("age < .", 11.0, True),
    ("", 11.0, True), (None, 11.0, True),
    ("age < 10", None, True), ("age <= 10", None, True), ("age > 10", None, True),
    ("age >= 10", None, True), ("age != 10", None, True), ("age = 10", None, False),
]


def test_conditions_match_the_rules(spark):
    rows = [(i, c, v) for i, (c, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i INT, cond STRING, v DOUBLE")
    parsed = with_condition_parts(df, "cond", "c")
    kept = parsed.select("i", condition_predicate(F.col("v"), passed_values(F.col("c_op")), F.col("c_bound")).alias("k"))
    got = {r.i: r.k for r in kept.collect()}
    for i, (cond, value, want) in enumerate(CASES):
        assert got[i] == want, (cond, value)


@pytest.mark.parametrize("cond,value,want", CASES)
def test_python_parser_agrees(cond, value, want):
    parsed = parse_condition(cond)
    if parsed is None:
        assert want is True
        return
    op, bound = parsed
    if value is None:
        assert want == (op != "=")
    else:
        assert want == {"<=": value <= bound, ">=": value >= bound, "<": value < bound,
                        ">": value > bound, "=": value == bound, "!=": value != bound}[op]


def test_reasons(spark):
    df = spark.createDataFrame([("",), ("age == 3",), ("age < 1.2.3",), ("size>=30",)], "cond STRING")
    got = [r.c_reason for r in with_condition_parts(df, "cond", "c").collect()]
    assert got == ["empty", "no_match", "bad_number", "applied"]
