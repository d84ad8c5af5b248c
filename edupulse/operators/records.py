"""Parsing of landed JSON lines into typed records, with rejects kept aside.

Every field is first read as text with a fixed schema, so that quoted numbers,
numbers and strings are all seen exactly as written.  Integer fields are then typed
by pattern (a JSON integer or a string of digits), score fields by the plain-decimal
rule.  Each line gets a status:

* ``ok``          - a JSON object whose required fields are present after typing,
* ``not_json``    - not a JSON object (broken, empty, ``null``, a byte-order mark...),
* ``missing_id``  - an object whose required fields are null after typing,
* ``bad_score``   - a score field that is null or not a plain decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.functions.typing import plain_decimal, strict_bigint
from edupulse.schemas import RecordSpec
from edupulse.sources.files import json_object

STATUS = "_status"
LANDED_COLUMNS = ["file", "dt", "line"]


def _raw_schema(spec: RecordSpec) -> str:
    return ", ".join(f"`{name}` string" for name in spec.names)


def _typed(raw, name: str, kind: str):
    value = raw.getField(name)
    if kind == "bigint":
        return strict_bigint(value)
    if kind.startswith("decimal"):
        return plain_decimal(value)
    return value


def parse_records(lines: DataFrame, spec: RecordSpec, keep_landed: bool = False,
                  required: tuple[str, ...] | None = None, check_scores: bool = True) -> DataFrame:
    """Typed records of ``spec`` for every landed line, with a status column.

    ``lines`` has columns ``file, dt, line``.  With ``keep_landed`` the file, landing day
    and raw line stay on each row as ``_file``, ``_landed_dt`` and ``_line``.
    ``required`` overrides the fields that must be present; ``check_scores=False``
    accepts lines whose score fields are bad (the score is then null).
    """
    raw = json_object(F.col("line"), _raw_schema(spec))
    parsed = lines.select(F.col("file").alias("_file"), F.col("dt").alias("_landed_dt"),
                          F.col("line").alias("_line"), raw.alias("_raw"))
    typed = [_typed(F.col("_raw"), n, k).alias(n) for n, k in spec.columns]
    df = parsed.select("_file", "_landed_dt", "_line", F.col("_raw").isNull().alias("_not_json"),
                       *typed)
    missing = None
    for name in (required or spec.required):
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    bad_score = None
    for name in (spec.scores if check_scores else ()):
        cond = F.col(name).isNull()
        bad_score = cond if bad_score is None else (bad_score | cond)
    status = F.when(F.col("_not_json"), F.lit("not_json")).when(missing, F.lit("missing_id"))
    if bad_score is not None:
        status = status.when(bad_score, F.lit("bad_score"))
    df = df.withColumn(STATUS, status.otherwise(F.lit("ok"))).drop("_not_json")
    if not keep_landed:
        df = df.drop("_landed_dt", "_line", "_file")
    return df


def good_records(parsed: DataFrame, spec: RecordSpec) -> DataFrame:
    """Accepted records in the spec's column order."""
    return parsed.where(F.col(STATUS) == "ok").select(*spec.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines as landed, with the reason: ``file, dt, line, reason``."""
    return (parsed.where(F.col(STATUS) != "ok")
            .select(F.col("_file").alias("file"), F.col("_landed_dt").alias("dt"),
                    F.col("_line").alias("line"), F.col(STATUS).alias("reason")))
