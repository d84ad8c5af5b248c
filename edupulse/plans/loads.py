"""Raw-to-detail loads: landed JSON lines to typed, cleaned detail tables.

Dated files (members, registrations, payments, quiz catalog and answers) load into
tables partitioned by the record's ``dt`` and ``dn``; reloading a day replaces only its
partitions.  Undated lookups (ads, member sites, VIP levels) keep one row per key, the
one landed last, and never lose a key that a later file omits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse import schemas as S
from edupulse.functions.text import mask_name, mask_password, mask_phone
from edupulse.operators.latest import one_latest_row
from edupulse.operators.merge import upsert
from edupulse.operators.records import (STATUS, good_records, parse_records,
                                        rejected_lines)
from edupulse.sinks.erased import without_erased
from edupulse.sinks.tables import VersionedTable, write_partitions
from edupulse.sources.files import json_object
from edupulse.sources.landing import landed_lines

# Registration source codes and their names; every other value is a WeChat sign-up.
REGSOURCE_NAMES = {"1": "PC", "2": "MOBILE", "3": "APP"}
REGSOURCE_DEFAULT = "WECHAT"


def parsed_lines(spark: SparkSession, tables_dir: str, spec: S.RecordSpec,
                 keep_landed: bool = False) -> DataFrame:
    """Every landed line of the spec's file, parsed, with its status."""
    lines = landed_lines(spark, tables_dir, spec.landing, spec.file)
    return parse_records(lines, spec, keep_landed=keep_landed)


def records(spark: SparkSession, tables_dir: str, spec: S.RecordSpec,
            detail_dir: str | None = None) -> DataFrame:
    """Accepted records of a file, repeats kept, in the detail table's columns.

    They come from the detail table under ``detail_dir`` if given, else from the landed lines.
    """
    if detail_dir:
        return read_detail(spark, detail_dir, spec)
    return finish_records(spec, good_records(parsed_lines(spark, tables_dir, spec), spec))


def read_detail(spark: SparkSession, detail_dir: str, spec: S.RecordSpec) -> DataFrame:
    """A written detail table, with its own column types (``dt`` and ``dn`` stay text)."""
    return spark.read.schema(spec.ddl).parquet(f"{detail_dir.rstrip('/')}/{spec.table}").select(*spec.names)


def finish_records(spec: S.RecordSpec, df: DataFrame) -> DataFrame:
    if spec is S.MEMBER:
        return mask_member(df)
    if spec is S.REGTYPE:
        return decode_regsource(df)
    return df


def mask_member(df: DataFrame) -> DataFrame:
    """Mask name, phone and password; every other column is kept as it is."""
    return df.withColumns({"fullname": mask_name("fullname"), "phone": mask_phone("phone"),
                           "password": mask_password("password")})


def decode_regsource(df: DataFrame) -> DataFrame:
    """Name the registration source; the code is compared exactly as text."""
    name = F.lit(REGSOURCE_DEFAULT)
    for code, label in reversed(list(REGSOURCE_NAMES.items())):
        name = F.when(F.col("regsource") == code, F.lit(label)).otherwise(name)
    return df.withColumn("regsourcename", name)


def lookup(spark: SparkSession, tables_dir: str, spec: S.RecordSpec) -> DataFrame:
    """One row per lookup key: an accepted line of the latest landing day."""
    parsed = parsed_lines(spark, tables_dir, spec, keep_landed=True)
    good = parsed.where(F.col(STATUS) == "ok")
    return one_latest_row(good, list(spec.keys), "_landed_dt").select(*spec.names)


# Queries: one per detail table and lookup.

def load_member_detail(spark, tables_dir):
    return records(spark, tables_dir, S.MEMBER)


def load_regtype_detail(spark, tables_dir):
    return records(spark, tables_dir, S.REGTYPE)


def load_payment_detail(spark, tables_dir):
    return records(spark, tables_dir, S.PAYMENT)


def load_ad_lookup(spark, tables_dir):
    return lookup(spark, tables_dir, S.AD)


def load_website_lookup(spark, tables_dir):
    return lookup(spark, tables_dir, S.WEBSITE)


def load_vip_level_lookup(spark, tables_dir):
    return lookup(spark, tables_dir, S.VIP_LEVEL)


def load_qz_business(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_BUSINESS)


def load_qz_center(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_CENTER)


def load_qz_center_paper(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_CENTER_PAPER)


def load_qz_chapter(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_CHAPTER)


def load_qz_chapter_list(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_CHAPTER_LIST)


def load_qz_course(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_COURSE)


def load_qz_course_edusubject(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_COURSE_EDUSUBJECT)


def load_qz_major(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_MAJOR)


def load_qz_member_paper_question(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_MEMBER_PAPER_QUESTION)


def load_qz_paper(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_PAPER)


def load_qz_paper_view(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_PAPER_VIEW)


def load_qz_point(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_POINT)


def load_qz_point_question(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_POINT_QUESTION)


def load_qz_question(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_QUESTION)


def load_qz_question_type(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_QUESTION_TYPE)


def load_qz_site_course(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_SITE_COURSE)


def load_qz_website(spark, tables_dir):
    return records(spark, tables_dir, S.QZ_WEBSITE)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines no load can accept: not a JSON object, or an object without its id.

    One scan per landing table.  Only the entity id is parsed, with a one-field schema
    chosen by the file name, and each line is parsed once, so the cost is close to
    reading the lines.
    """
    out = None
    for landing in ("ods_log_lines", "ods_catalog_lines"):
        specs = [s for s in S.ALL_SPECS if s.landing == landing]
        lines = landed_lines(spark, tables_dir, landing, spread_out=True)
        # Per line: its id text when the line is an object, "" when the object lacks it,
        # null when the line is not a JSON object.
        probe = None
        for spec in specs:
            parsed = json_object(F.col("line"), f"`{spec.entity_id}` string")
            value = F.when(parsed.isNotNull(),
                           F.coalesce(parsed.getField(spec.entity_id), F.lit("")))
            is_file = F.col("file") == spec.file
            probe = F.when(is_file, value) if probe is None else probe.when(is_file, value)
        # Of files that no load knows, any object passes.
        df = lines.withColumn("_id", probe.otherwise(F.when(json_object("line", "`_` string").isNotNull(), "0")))
        typed = F.when(F.col("_id").rlike(r"^-?[0-9]+\z"), F.col("_id").try_cast("bigint"))
        reason = F.when(F.col("_id").isNull(), F.lit("not_json")).when(typed.isNull(),
                                                                       F.lit("missing_id"))
        df = (df.select("file", "dt", "line", reason.alias("reason"))
              .where(F.col("reason").isNotNull()))
        out = df if out is None else out.unionByName(df)
    return out


# Jobs that write tables.

def run_detail_load(spark: SparkSession, tables_dir: str, spec: S.RecordSpec,
                    warehouse: str) -> DataFrame:
    """Load one dated file into ``<warehouse>/<table>`` and its rejects into
    ``<warehouse>/quarantine/<table>``; returns the written table."""
    parsed = parsed_lines(spark, tables_dir, spec, keep_landed=True)
    parsed = parsed.persist()
    try:
        target = f"{warehouse}/{spec.table}"
        detail = finish_records(spec, good_records(parsed, spec))
        write_partitions(without_erased(detail, warehouse), target, ("dt", "dn"))
        write_partitions(without_erased(rejected_lines(parsed), warehouse),
                         f"{warehouse}/quarantine/{spec.table}", ("dt",))
    finally:
        parsed.unpersist()
    return spark.read.schema(detail.schema).parquet(target)


def run_lookup_load(spark: SparkSession, tables_dir: str, spec: S.RecordSpec,
                    warehouse: str) -> DataFrame:
    """Upsert the newest lines of a lookup into its table: keys of earlier loads stay,
    keys in the new file take the new values.  A rerun leaves the table unchanged."""
    table = VersionedTable(spark, f"{warehouse}/{spec.table}")
    incoming = lookup(spark, tables_dir, spec)
    current = table.read()
    merged = incoming if current is None else upsert(current.select(*spec.names), incoming,
                                                     list(spec.keys))
    table.replace(merged)
    parsed = parsed_lines(spark, tables_dir, spec, keep_landed=True)
    write_partitions(rejected_lines(parsed), f"{warehouse}/quarantine/{spec.table}", ("dt",))
    return table.read()


def load_all_quiz_details(spark: SparkSession, tables_dir: str, warehouse: str,
                          concurrent_loads: int = 4) -> DataFrame:
    """Load the 17 quiz files; one row per written ``(target, dt, dn)`` with its row count.

    The loads are independent, so up to ``concurrent_loads`` of them are submitted at
    once: small catalog files then share the cluster instead of waiting in line.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=concurrent_loads) as pool:
        tables = list(pool.map(lambda spec: run_detail_load(spark, tables_dir, spec, warehouse),
                               S.QUIZ_SPECS))
    out = None
    for spec, written in zip(S.QUIZ_SPECS, tables):
        counts = (written.groupBy("dt", "dn").count()
                  .select(F.lit(spec.table).alias("target"), "dt", "dn",
                          F.col("count").alias("rows")))
        out = counts if out is None else out.unionByName(counts)
    return out


def load_quiz_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the 17 quiz loads into a fresh folder under the shared folder."""
    from edupulse.session import new_run_dir
    return load_all_quiz_details(spark, tables_dir, new_run_dir(spark, "quiz-details"))


# Reference SQL (DuckDB dialect) stating what each load returns, used by the tests.

def _sql_field(name: str, kind: str) -> str:
    text = f"json_extract_string(j, '$.\"{name}\"')"
    if kind == "bigint":
        return (f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') "
                f"THEN try_cast({text} AS BIGINT) END AS \"{name}\"")
    if kind.startswith("decimal"):
        return (f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,20}}(\\.[0-9]{{1,18}})?') "
                f"THEN try_cast({text} AS DECIMAL(38,18)) END AS \"{name}\"")
    return f"{text} AS \"{name}\""


def detail_sql(spec: S.RecordSpec) -> str:
    """SQL of the accepted records of one file, before masking or decoding."""
    fields = ",\n  ".join(_sql_field(n, k) for n, k in spec.columns)
    required = " AND ".join(f'"{n}" IS NOT NULL' for n in spec.required + spec.scores)
    return f"""
WITH src AS (
  SELECT dt AS _landed_dt, try_cast(line AS JSON) AS j
  FROM {spec.landing} WHERE file = '{spec.file}'
), typed AS (
  SELECT _landed_dt,
  {fields}
  FROM src WHERE json_type(j) = 'OBJECT'
)
SELECT * EXCLUDE (_landed_dt) FROM typed WHERE {required}
"""


MEMBER_DETAIL_SQL = f"""
SELECT * REPLACE (
  CASE WHEN fullname IS NULL THEN NULL WHEN length(fullname) = 0 THEN ''
       ELSE substr(fullname, 1, 1) || '**' END AS fullname,
  CASE WHEN phone IS NULL THEN NULL WHEN length(phone) < 3 THEN '*****'
       ELSE substr(phone, 1, 3) || '*****' || right(phone, 3) END AS phone,
  '*********' AS password)
FROM ({detail_sql(S.MEMBER)})
"""

MASK_MEMBER_PII_SQL = f"SELECT uid, fullname, phone, password FROM ({MEMBER_DETAIL_SQL})"

REGTYPE_DETAIL_SQL = f"""
SELECT * REPLACE (
  CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'MOBILE' WHEN '3' THEN 'APP'
       ELSE 'WECHAT' END AS regsourcename)
FROM ({detail_sql(S.REGTYPE)})
"""

PAYMENT_DETAIL_SQL = detail_sql(S.PAYMENT)


def lookup_sql(spec: S.RecordSpec) -> str:
    """SQL of a lookup: one accepted line of the latest landing day per key."""
    fields = ",\n  ".join(_sql_field(n, k) for n, k in spec.columns)
    required = " AND ".join(f'"{n}" IS NOT NULL' for n in spec.required)
    keys = ", ".join(f'"{k}"' for k in spec.keys)
    names = ", ".join(f'"{n}"' for n in spec.names)
    return f"""
WITH src AS (
  SELECT dt AS _landed_dt, try_cast(line AS JSON) AS j
  FROM {spec.landing} WHERE file = '{spec.file}'
), typed AS (
  SELECT _landed_dt, {fields}
  FROM src WHERE json_type(j) = 'OBJECT'
)
SELECT {names} FROM typed WHERE {required}
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY _landed_dt DESC) = 1
"""


AD_LOOKUP_SQL = lookup_sql(S.AD)
WEBSITE_LOOKUP_SQL = lookup_sql(S.WEBSITE)
VIP_LEVEL_LOOKUP_SQL = lookup_sql(S.VIP_LEVEL)

QUIZ_DETAIL_SQL = {spec.table: detail_sql(spec) for spec in S.QUIZ_SPECS}


def _quarantine_sql() -> str:
    parts = []
    for spec in S.ALL_SPECS:
        ident = _sql_field(spec.entity_id, "bigint").rsplit(" AS ", 1)[0]
        parts.append(f"""
SELECT file, dt, line,
  CASE WHEN json_type(try_cast(line AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
       WHEN ({ident.replace('(j,', '(try_cast(line AS JSON),')}) IS NULL THEN 'missing_id' END AS reason
FROM {spec.landing} WHERE file = '{spec.file}'""")
    known = ", ".join(f"'{spec.file}'" for spec in S.ALL_SPECS)
    for landing in ("ods_log_lines", "ods_catalog_lines"):
        parts.append(f"""
SELECT file, dt, line, CASE WHEN json_type(try_cast(line AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'not_json' END AS reason
FROM {landing} WHERE file NOT IN ({known})""")
    return "SELECT * FROM (" + "\nUNION ALL".join(parts) + ") WHERE reason IS NOT NULL"


QUARANTINE_BAD_LINES_SQL = _quarantine_sql()

LOAD_QUIZ_DETAILS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS target, dt, dn, count(*) AS rows FROM ({sql}) GROUP BY ALL"
    for table, sql in QUIZ_DETAIL_SQL.items())


def mask_member_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked name, phone and password of every accepted member record."""
    return records(spark, tables_dir, S.MEMBER).select("uid", "fullname", "phone", "password")
