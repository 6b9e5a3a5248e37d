"""Raw listing values that cleaning can't use: a rule for each field, and the values that break it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import try_cast
from marketlens.functions.dates import listing_date, trimmed_lower

NUMBER = r"[0-9]+(\.[0-9]+)?"
MISSING = ["", "nan", "unknown"]


def _rating(text: Column) -> Column:
    value = try_cast(F.when(text.rlike(f"^{NUMBER}$"), text), "double")
    return F.coalesce((value == 0) | value.between(1, 5), F.lit(False))


#: For each field, whether its lower-case text without edge white space can be used.
RULES: dict[str, Callable[[Column], Column]] = {
    "rating": _rating,
    "rating_count": lambda text: text.rlike("^[0-9]+$"),
    "installs": lambda text: (text == "free") | F.translate(text, ",+", "").rlike(f"^{NUMBER}[kmb]?$"),
    "price": lambda text: (text == "free") | text.rlike(rf"^[$€£]?{NUMBER}$"),
    "category": lambda text: text.rlike(r"\p{L}"),
    "last_updated": lambda text: listing_date(text).isNotNull(),
}


def rejected_values(unified: DataFrame, rules: dict[str, Callable[[Column], Column]] = RULES) -> DataFrame:
    """(_row_id, field, raw_value) of every value in the unified catalog that breaks its field's rule.

    Null, blank, 'NaN' and 'Unknown' mean that a value is missing; they break no rule.
    """
    def checked(field: str, usable: Callable[[Column], Column]) -> Column:
        text = trimmed_lower(field)
        broken = F.col(field).isNotNull() & ~text.isin(MISSING) & ~usable(text)
        return F.when(broken, F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value")))

    found = F.array_compact(F.array(*[checked(field, usable) for field, usable in rules.items()]))
    return unified.select("_row_id", F.explode(found).alias("found")).select("_row_id", "found.*")
