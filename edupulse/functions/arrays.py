"""Array expressions for sets of ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_id_sets(a, b) -> Column:
    """Union of two id arrays without repeats, sorted by text."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.array_sort(F.array_distinct(F.array_union(
        F.coalesce(a, F.array().cast("array<string>")), F.coalesce(b, F.array().cast("array<string>")))))


def id_list_text(ids) -> Column:
    """Comma-joined id list, as the serving table's text column shows it."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(ids, ",")
