"""Text normalization and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode White_Space character
# (space, tab, CR, LF, U+3000 ideographic space, no-break space, ...).
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# Full-width digits and the ASCII digits they stand for.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def unicode_trim(col: Column) -> Column:
    """Trim every Unicode white space character from both ends.

    Spark's ``trim`` removes only ASCII spaces, which leaves tabs, line
    breaks and U+3000 in place.
    """
    return F.regexp_replace(col, _EDGE_WHITE_SPACE, "")


def ascii_digits(col: Column) -> Column:
    """Read full-width digits as ASCII ones."""
    return F.translate(col, FULL_WIDTH_DIGITS, ASCII_DIGITS)


def normalized_address(col: Column) -> Column:
    """Address as compared for grouping: edges trimmed, digits ASCII."""
    return ascii_digits(unicode_trim(col))


def price_in_wan(price: Column) -> Column:
    """Price in units of 10,000 NT dollars, rounded half to even and
    grouped by thousands (12345000 -> '1,234', 25000 -> '2')."""
    return F.format_number(price / F.lit(1e4), 0)


def number_text(value: Column) -> Column:
    """A number in its shortest decimal form, never with an exponent: 30.0
    gives '30', 5.0E-4 gives '0.0005', 1.0E20 gives a 1 with 20 zeros."""
    # Spark writes the fewest digits that identify the number; where it adds an
    # exponent, the point is moved by that many places.
    text = value.cast("string")
    part = [F.regexp_extract(text, r"^(-?)(\d+)\.(\d+)E(-?\d+)$", i) for i in range(1, 5)]
    digits, places = F.concat(part[1], F.regexp_replace(part[2], "0+$", "")), part[3].try_cast("int")
    after = F.length(digits) - 1
    moved = (F.when(places < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits))
             .when(places >= after, F.rpad(digits, places + 1, "0"))
             .otherwise(F.concat(F.substring(digits, F.lit(1), places + 1), F.lit("."), F.substring(digits, places + 2, after))))
    plain = F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
    return F.when(text.contains("E"), F.concat(part[0], moved)).otherwise(plain)
