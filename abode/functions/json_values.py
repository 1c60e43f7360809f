"""Strict JSON checks and type-aware access to decoded values.

Spark's JSON reader is lenient in two ways that matter here: it stops after
the first complete value, ignoring trailing text, and by default it accepts
single quotes and NaN.  A text is one strict JSON object exactly when it
starts with ``{``, parses as the only element of ``[text]``, and parses as
the value of ``{"v": text}``: trailing text either adds a second array
element, breaks the array, or (when it starts with ``]``) breaks the object.

Decoded members are read as VARIANT so their JSON type stays visible: the
number 3 and the string "3" are different criteria.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def single_object_text(text: Column) -> Column:
    """The text re-serialized compactly when it is exactly one strict JSON
    object, else NULL; an empty object reads as '{}'."""
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    as_member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v string>", STRICT_JSON)
    starts_object = text.rlike(r"^[ \t\r\n]*\{")
    ok = F.coalesce(starts_object & (F.size(as_array) == 1) & as_member["v"].isNotNull(), F.lit(False))
    return F.when(ok, as_array[0])


def is_single_object(text: Column) -> Column:
    """True when the text is exactly one strict JSON object (NULL -> False)."""
    return single_object_text(text).isNotNull()


def decode_members(text: Column, names: list[str]) -> Column:
    """Decode the named members as a struct of VARIANT fields.

    A repeated key keeps its last value; an absent key reads as SQL NULL and
    a JSON null as a variant null.
    """
    schema = "struct<" + ", ".join(f"`{n}` variant" for n in names) + ">"
    return F.from_json(text, schema, STRICT_JSON)


def json_type(v: Column) -> Column:
    """The JSON type of a variant: STRING, BOOLEAN, VOID (null), ARRAY<..>,
    OBJECT<..> or a numeric SQL type name."""
    return F.schema_of_variant(v)


# Each helper below takes the variant and, optionally, its already computed
# type, so a caller can work out the type once per value.

def _t(v: Column, t: Column | None) -> Column:
    return json_type(v) if t is None else t


def is_string(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(_t(v, t) == "STRING", F.lit(False))


def is_array(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(_t(v, t).startswith("ARRAY"), F.lit(False))


def is_number_type_name(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def is_number(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(is_number_type_name(_t(v, t)), F.lit(False))


def as_elements(v: Column) -> Column:
    """A JSON array's elements as ``ARRAY<VARIANT>`` (NULL otherwise)."""
    return F.try_variant_get(v, "$", "array<variant>")


def truthy(v: Column, t: Column | None = None) -> Column:
    """Truthiness of a decoded value: null, false, 0, '', [] and {} are
    false, everything else is true.  An absent member is false."""
    t = _t(v, t)
    return F.coalesce(
        F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
         .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
         .when(t.startswith("ARRAY"), F.size(as_elements(v)) > 0)
         .when(t.startswith("OBJECT"), t != "OBJECT<>")
         .when(is_number_type_name(t), F.try_variant_get(v, "$", "double") != 0)
         .otherwise(F.lit(False)),
        F.lit(False))


def _all_numbers(v: Column) -> Column:
    return F.forall(as_elements(v), lambda e: F.coalesce(is_number_type_name(json_type(e)), F.lit(False)))


def is_point(v: Column, t: Column | None = None) -> Column:
    """An array of exactly two numbers."""
    return F.coalesce(is_array(v, t) & (F.size(as_elements(v)) == 2) & _all_numbers(v), F.lit(False))


def numbers_array(v: Column, t: Column | None = None) -> Column:
    """A JSON array of numbers as ``ARRAY<DOUBLE>``; NULL for anything else."""
    return F.when(is_array(v, t) & _all_numbers(v), F.try_variant_get(v, "$", "array<double>"))


def string_value(v: Column, t: Column | None = None) -> Column:
    """A JSON string's value; NULL for any other type."""
    return F.when(is_string(v, t), F.try_variant_get(v, "$", "string"))


def number_value(v: Column, t: Column | None = None) -> Column:
    return F.when(is_number(v, t), F.try_variant_get(v, "$", "double"))


def strings_array(v: Column, t: Column | None = None) -> Column:
    """A JSON array as ``ARRAY<STRING>``; NULL for any other type."""
    return F.when(is_array(v, t), F.try_variant_get(v, "$", "array<string>"))
