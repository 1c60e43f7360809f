"""Comparison conditions such as ``price <= 24000000``.

A condition is one word, one operator and one unsigned decimal.  The word is
never looked at: the criteria key decides the column.  Anything else is
ignored, which means the condition keeps every row (it fails open).  A NULL
value passes every operator except ``=``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.functions.text import ascii_digits

# The accepted operators, and the grammar of a whole condition: a Unicode
# word, an operator run, and ASCII or full-width digits and dots, with at
# most one final line feed.
OPERATORS = ("<=", ">=", "!=", "<", ">", "=")
CONDITION_REGEX = r"(?U)^\w+\s*([<>=!]+)\s*([0-9０-９.]+)\n?\z"
_PY_CONDITION = re.compile(r"\w+\s*([<>=!]+)\s*([0-9０-９.]+)\n?")


def with_condition_parts(df: DataFrame, cond: str, prefix: str) -> DataFrame:
    """Parse the condition column ``cond`` into ``<prefix>_reason``,
    ``<prefix>_op`` and ``<prefix>_bound``.

    reason is 'empty', 'no_match' (grammar or operator rejected),
    'bad_number' (the digits and dots are not one decimal) or 'applied';
    op and bound are set only when applied.  The regular expression runs in
    its own projection so each condition is matched once.
    """
    raw_op, raw_bound, bound = f"{prefix}__op", f"{prefix}__digits", f"{prefix}__num"
    staged = df.withColumns({
        raw_op: F.regexp_extract(F.col(cond), CONDITION_REGEX, 1),
        raw_bound: F.regexp_extract(F.col(cond), CONDITION_REGEX, 2),
    }).withColumn(bound, ascii_digits(F.col(raw_bound)).try_cast("double"))
    reason = (F.when(F.col(cond).isNull(), F.lit(None).cast("string"))
               .when(F.col(cond) == "", F.lit("empty"))
               .when(~F.col(raw_op).isin(*OPERATORS), F.lit("no_match"))
               .when(F.col(bound).isNull(), F.lit("bad_number"))
               .otherwise(F.lit("applied")))
    out = staged.withColumn(f"{prefix}_reason", reason)
    applied = F.col(f"{prefix}_reason") == "applied"
    return (out.withColumns({f"{prefix}_op": F.when(applied, F.col(raw_op)),
                             f"{prefix}_bound": F.when(applied, F.col(bound))})
               .drop(raw_op, raw_bound, bound))


def parse_condition(text: object) -> tuple[str, float] | None:
    """Python form of :func:`with_condition_parts` for a literal condition:
    ``(op, bound)`` when it applies, else None."""
    if not isinstance(text, str) or text == "":
        return None
    m = _PY_CONDITION.fullmatch(text)
    if not m or m.group(1) not in OPERATORS:
        return None
    digits = m.group(2).translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    try:
        return m.group(1), float(digits)
    except ValueError:
        return None


def _compare(value: Column, op: str, bound: Column) -> Column:
    return {"<=": value <= bound, ">=": value >= bound, "<": value < bound,
            ">": value > bound, "=": value == bound, "!=": value != bound}[op]


# What each operator lets through: values below its bound, equal to it, above it,
# and missing ones.
_BELOW, _EQUAL, _ABOVE, _MISSING = 1, 2, 4, 8
_PASSED = {"<": _BELOW | _MISSING, "<=": _BELOW | _EQUAL | _MISSING, ">": _ABOVE | _MISSING,
           ">=": _ABOVE | _EQUAL | _MISSING, "!=": _BELOW | _ABOVE | _MISSING, "=": _EQUAL}
PASS_ALL = 15


def passed_values(op: Column) -> Column:
    """An operator as a number with one bit for each kind of value it lets
    through.  An ignored condition (NULL) lets all through."""
    mask = F.lit(PASS_ALL)
    for name, passed in _PASSED.items():
        mask = F.when(op == name, passed).otherwise(mask)
    return mask


def condition_predicate(value: Column, passed: Column, bound: Column) -> Column:
    """Row filter for a parsed condition held in columns, its operator given by
    :func:`passed_values`.  One short test, since searches run it for each pair."""
    kind = F.when(value.isNull(), _MISSING).when(value < bound, _BELOW).when(value == bound, _EQUAL).otherwise(_ABOVE)
    return passed.bitwiseAND(kind) != 0


def literal_condition_predicate(value: Column, text: object) -> Column | None:
    """Row filter for a literal condition, written so Parquet can take it:
    ``value IS NULL OR value <= bound``.  None when the condition is ignored."""
    parsed = parse_condition(text)
    if parsed is None:
        return None
    op, bound = parsed
    if op == "=":
        return value == F.lit(bound)
    return value.isNull() | _compare(value, op, F.lit(bound))
