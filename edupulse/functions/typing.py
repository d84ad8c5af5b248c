"""Typing of text values: integers, exact decimals and money amounts.

ANSI mode is on in the sessions, so every conversion here is guarded by a pattern
check or a ``try_`` cast and turns bad text into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus, 1-20 integer digits, optional point with 1-18 digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]{1,20}(\.[0-9]{1,18})?\z"
# A money amount: optional minus, at most six integer digits, optional fraction.
MONEY_PATTERN = r"^-?[0-9]{1,6}(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_signed_bigint(c) -> Column:
    """Text of an optionally signed decimal integer that fits 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def strict_bigint(c) -> Column:
    """JSON integer text (as read into a string field) or a quoted digit string, else null.

    A JSON integer may carry a minus sign; floats, exponents, spaces and words give null.
    """
    return strict_signed_bigint(c)


def plain_decimal(c) -> Column:
    """Exact ``decimal(38,18)`` of a plain decimal text; null when the text is anything else."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("decimal(38,18)"))


def money_amount(c) -> Column:
    """Payment text trimmed and rounded half-up to four places as ``decimal(10,4)``.

    Text that is not a plain number, or has more than six integer digits (also once it is
    rounded), is null.
    The amount is rounded before any sum, so two payments of 0.00005 add up to 0.0002.
    """
    t = F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")
    exact = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(MONEY_PATTERN), F.round(exact, 4).try_cast("decimal(10,4)"))


def ratio(num, den) -> Column:
    """Double division that is null instead of failing when the denominator is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
