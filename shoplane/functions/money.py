"""Money arithmetic.

Revenue of a line is quantity times the UNIT price. Sums go through a
fixed-point decimal so that the result does not depend on how rows are
split across partitions or in which order they are added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(38,9)"


def line_revenue(quantity: str | Column = "quantity", unit_price: str | Column = "total_price") -> Column:
    """Revenue of one fact row: units times unit price (NULL when the price is)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q * p


def money_sum(c: Column) -> Column:
    """Order-independent SUM of a DOUBLE money column, returned as DOUBLE.

    NULL values are skipped; the sum is NULL when every value is NULL.
    """
    return F.sum(c.cast(MONEY_DECIMAL)).cast("double")
