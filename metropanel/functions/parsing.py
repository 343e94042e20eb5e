"""Strict parsing of raw string values.

Spark's casts alone are too lenient: they accept ``2024-06`` as a date and ``1d`` or ``NaN`` as numbers.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Dates are yyyy-MM-dd from year 1 on. Numbers are decimals with optional sign, exponent and surrounding spaces.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def strict_date(text: Column) -> Column:
    """Parse ``text`` as a yyyy-MM-dd date. Return null for any other format or an invalid calendar date."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def strict_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number. Return null otherwise, e.g. for the missing-value marker ``.``."""
    return when(text.rlike(NUMBER_PATTERN), finite(text.try_cast("double")))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)
