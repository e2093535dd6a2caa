"""Column expressions shared by the operators; all run inside the JVM."""

from shoplane.functions.parsing import (
    is_blank,
    parse_integer,
    parse_order_date,
    strip_single_quotes,
)
from shoplane.functions.money import line_revenue, money_sum
from shoplane.functions.time import month_start, utc_date, utc_hour

__all__ = [
    "is_blank",
    "parse_integer",
    "parse_order_date",
    "strip_single_quotes",
    "line_revenue",
    "money_sum",
    "month_start",
    "utc_date",
    "utc_hour",
]
