"""Counter text to 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT_PATTERN = r"^[+-]?\d+\z"


def integer_text(text: Column) -> Column:
    """An optional sign and decimal digits as bigint; null for any other text or overflow."""
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), (text).try_cast("bigint"))


def counter_or_zero(text: Column) -> tuple[Column, Column]:
    """(value, ok): null text gives 0; integer text its value; other text is not ok."""
    value = F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(integer_text(text))
    return value, value.isNotNull()
