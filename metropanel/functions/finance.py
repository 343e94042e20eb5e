"""Financial calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1`` as a fraction, or null if either value is null or ``old`` is zero."""
    return try_divide(new, old) - 1


def mortgage_payment(
    principal: Column, annual_rate_pct: Column, years: int = 30
) -> Column:
    """Return the fixed monthly payment that amortizes ``principal``, or null if the rate is not positive."""
    monthly_rate = when(annual_rate_pct > 0, annual_rate_pct / 1200)
    return try_divide(
        principal * monthly_rate, 1 - F.pow(1 + monthly_rate, -12 * years)
    )
