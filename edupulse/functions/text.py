"""String expressions: masking of personal data, field picking, labels and percent text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_ends(c, head: int, tail: int, fill: str, short_fill: str | None = None) -> Column:
    """The first ``head`` and last ``tail`` characters with ``fill`` between them.

    Characters are Unicode code points; the two ends may overlap on short values.  A
    value shorter than ``head`` becomes ``short_fill`` when one is given.  Null stays
    null.
    """
    c = _col(c)
    masked = F.concat(F.substring(c, 1, head), F.lit(fill),
                      F.substring(c, -tail, tail) if tail else F.lit(""))
    if short_fill is not None:
        masked = F.when(F.length(c) < head, F.lit(short_fill)).otherwise(masked)
    return F.when(c.isNotNull(), masked)


def mask_name(c) -> Column:
    """First character followed by ``**``; empty stays empty, null stays null, no trimming."""
    c = _col(c)
    return F.when(F.length(c) == 0, c).otherwise(F.concat(F.substring(c, 1, 1), F.lit("**")))


def mask_phone(c) -> Column:
    """First three characters, five stars, last three; under three characters gives five stars."""
    return keep_ends(c, 3, 3, "*****", short_fill="*****")


def mask_password(c) -> Column:
    """Always nine stars, whatever the password was (null included)."""
    return F.lit("*********")


def field_at(c, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of a text split on a literal separator, or null."""
    parts = F.split(_col(c), _escape(sep), -1)
    return F.get(parts, index)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch for ch in sep)


def path_label(*cols) -> Column:
    """Underscore-joined label of ids, for display next to the real grouping columns."""
    return F.concat_ws("_", *[_col(c) for c in cols])


def percent_text(num, den) -> Column:
    """Whole-number percent text of ``num / den``: half-even rounding of the double
    ``num / den * 100``, comma thousands separators and a ``%`` sign; ``0%`` when the
    denominator is zero or missing."""
    value = F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)
    text = F.concat(F.format_number(F.bround(value, 0), 0), F.lit("%"))
    return F.coalesce(text, F.lit("0%"))
