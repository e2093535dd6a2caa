"""Parsing of the text fields of order files.

Integers follow the landing validation rule: white space around the value
is ignored, an optional sign may lead, and the digits may come from any
script (Unicode category Nd), with single underscores allowed between
digits; the value must fit in a signed 64-bit integer.

Order dates have literal single quotes stripped from both ends and must
then be a real calendar date written year-month-day with a four-digit year
and one- or two-digit month and day.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit."""
    chars = []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            chars.append(ch)
    return "".join(chars), "".join(str(unicodedata.decimal(c)) for c in chars)


_OTHER_DIGITS, _ASCII_OF_OTHER_DIGITS = _decimal_digit_tables()

# White space trimmed around integers: Unicode white space plus the ASCII
# information separators, which also count as white space when parsing.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_INTEGER_TEXT = r"^[+-]?[0-9]+(_[0-9]+)*$"
# Plain ASCII integers of at most 18 digits always fit in 64 bits.
_PLAIN_INTEGER = r"^[+-]?[0-9]{1,18}$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-white-space text."""
    c = _col(c)
    return c.isNull() | c.rlike(r"(?U)^[\s\x1c-\x1f]*$")


def parse_integer(c: Column | str) -> Column:
    """Integer value of the text, or NULL when it is not an integer.

    Plain ASCII values take a direct cast; only the rest go through
    white-space trimming, digit translation and the underscore rule.
    """
    c = _col(c)
    ascii_text = F.translate(trim_space(c), _OTHER_DIGITS, _ASCII_OF_OTHER_DIGITS)
    general = F.when(
        ascii_text.rlike(_INTEGER_TEXT),
        F.regexp_replace(ascii_text, "_", "").try_cast("bigint"),
    )
    return F.when(c.rlike(_PLAIN_INTEGER), c.cast("bigint")).otherwise(general)


def strip_single_quotes(c: Column | str) -> Column:
    """Remove all leading and trailing ' characters, nothing else."""
    return F.regexp_replace(_col(c), r"^'+|'+$", "")


def parse_order_date(c: Column | str) -> Column:
    """DATE of an order date text, or NULL when it is blank or not a date."""
    text = strip_single_quotes(c)
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def order_date_is_blank(c: Column | str) -> Column:
    """True when the date text is NULL or blank once quotes are stripped."""
    return is_blank(strip_single_quotes(c))
