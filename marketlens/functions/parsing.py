"""Column expressions that parse the raw text fields of a listing.

All of them are plain built-in expressions, so they stay inside whole-stage
code generation, need no action, and work unchanged on a streaming DataFrame.
Each returns a never-null value unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import as_column, try_cast

# First decimal number in a text: digits, optionally a dot and more digits.
DECIMAL_PATTERN = r"(\d+\.?\d*)"

# Install-tier suffixes and their multipliers, tested in this order.
INSTALL_SUFFIXES = [("k", 1e3), ("m", 1e6), ("b", 1e9)]

# Currency symbols dropped from prices (no conversion).
CURRENCY_SYMBOLS = "$€£"

# Separators between permission names.
PERMISSION_SEPARATORS = r"[,;|]"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def parse_number(c) -> Column:
    """Text read as a double; NULL when it is missing or not a number."""
    return try_cast(as_column(c), "double")


def number_or_zero(c) -> Column:
    """Text read as a double; missing, empty, NaN or unparsable gives 0.0."""
    parsed = parse_number(c)
    return F.coalesce(F.nanvl(parsed, F.lit(None).cast("double")), F.lit(0.0))


def count_or_zero(c) -> Column:
    """Text read as a whole number (truncated); anything unusable gives 0."""
    return F.coalesce(try_cast(number_or_zero(c), "bigint"), F.lit(0).cast("bigint"))


def _finite_or_null(x: Column) -> Column:
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(x)


def installs_count(c) -> Column:
    """Install tier text to a whole number of installs.

    Commas and plus signs go and the rest is lower-cased. A k, m or b suffix
    (tested in that order) scales the number and the product is truncated;
    otherwise the first run of digits is taken. Null or 'Free' gives 0.
    """
    raw = as_column(c)
    rest = F.lower(F.translate(raw, ",+", ""))
    scaled = None
    for letter, factor in INSTALL_SUFFIXES:
        number = _finite_or_null(parse_number(F.replace(rest, F.lit(letter), F.lit(""))) * F.lit(factor))
        value = F.coalesce(try_cast(number, "bigint"), F.lit(0).cast("bigint"))
        cond = rest.contains(letter)
        scaled = F.when(cond, value) if scaled is None else scaled.when(cond, value)
    digits = F.regexp_extract(rest, r"(\d+)", 1)
    plain = F.coalesce(try_cast(digits, "bigint"), F.lit(0).cast("bigint"))
    parsed = scaled.otherwise(plain)
    return (F.when(raw.isNull() | (raw == "Free"), F.lit(0).cast("bigint"))
            .otherwise(parsed))


def price_value(c) -> Column:
    """Price text to a number with currency symbols dropped, not converted.

    A thousands separator ends the number ('$1,299.00' gives 1.0).
    """
    raw = as_column(c)
    cleaned = F.translate(raw, CURRENCY_SYMBOLS, "")
    number = F.coalesce(try_cast(F.regexp_extract(cleaned, DECIMAL_PATTERN, 1), "double"), F.lit(0.0))
    return (F.when(raw.isNull() | raw.isin("Free", "0"), F.lit(0.0))
            .otherwise(number))


def permission_list(c) -> Column:
    """Delimited permission text to an upper-case list; blanks dropped, order and repeats kept."""
    raw = as_column(c)
    pieces = F.split(raw, PERMISSION_SEPARATORS)
    cleaned = F.transform(pieces, lambda p: F.upper(strip_ws(p)))
    kept = F.filter(cleaned, lambda p: p != "")
    empty = F.array().cast("array<string>")
    return F.when(raw.isNull() | (raw == ""), empty).otherwise(kept)


def size_number(c) -> Column:
    """The first number in the size text, unit ignored; NULL when there is none."""
    return try_cast(F.nullif(F.regexp_extract(as_column(c), DECIMAL_PATTERN, 1), F.lit("")), "double")


def description_length(c) -> Column:
    """Number of characters (code points); 0 for a missing description."""
    return F.coalesce(F.length(as_column(c)).cast("bigint"), F.lit(0).cast("bigint"))


def description_word_count(c) -> Column:
    """Number of runs of non-white-space characters; 0 for a missing description."""
    return F.coalesce(F.regexp_count(as_column(c), F.lit(r"\S+")).cast("bigint"),
                      F.lit(0).cast("bigint"))


def normalized_category(c) -> Column:
    """Upper-cased and stripped category code, 'UNKNOWN' when missing."""
    return F.coalesce(strip_ws(F.upper(as_column(c))), F.lit("UNKNOWN"))


def filled_content_rating(c) -> Column:
    return F.coalesce(as_column(c), F.lit("Unknown"))
