"""DataFrame examples over the staff and department files: projections, filters,
grouping, joins, row numbers, sorts and limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupulse.functions.typing import strict_signed_bigint
from edupulse.operators.ranking import scalable_row_number
from edupulse.sources.files import json_object
from edupulse.sources.landing import read_table

STAFF_COLUMNS = ["id", "name", "sal", "deptno"]
# Filter of the id example, written as SQL text, and the name of the exact-match example.
ID_PREDICATE = "id < 7839"
NAME_TO_FIND = "云木"
SAMPLE_ROWS = 5
PARTITIONS = 4


def parse_json_lines(lines: DataFrame, fields: dict[str, str]) -> DataFrame:
    """JSON-object lines read with the types Spark infers for them: integers as bigint,
    numbers with a fraction as double (integers widened), text as string.  Lines that are
    not JSON objects are dropped; a missing field is null."""
    schema = ", ".join(f"`{n}` string" for n in fields)
    obj = json_object(F.col("line"), schema)
    typed = []
    for name, kind in fields.items():
        raw = obj.getField(name)
        if kind == "bigint":
            typed.append(strict_signed_bigint(raw).alias(name))
        elif kind == "double":
            typed.append(F.when(raw.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"),
                                raw.try_cast("double")).alias(name))
        else:
            typed.append(raw.alias(name))
    return lines.where(obj.isNotNull()).select(*typed)


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "staff_lines")
    return parse_json_lines(lines, {"id": "bigint", "name": "string", "sal": "double",
                                    "deptno": "bigint"})


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "dept_lines")
    return parse_json_lines(lines, {"deptno": "bigint", "dname": "string", "loc": "string"})


def parse_staff_inferred(spark, tables_dir):
    return staff(spark, tables_dir)


def staff_projection(spark, tables_dir):
    """Select and rename (``id as eid``) and compute with SQL text."""
    return staff(spark, tables_dir).selectExpr(
        "id AS eid", "name AS ename", "sal + 200 AS sal_plus_200", "sal + 100 AS rownum")


def staff_filter_by_id(spark, tables_dir, predicate: str = ID_PREDICATE):
    return staff(spark, tables_dir).where(predicate)


def staff_by_name(spark, tables_dir, name: str = NAME_TO_FIND):
    return staff(spark, tables_dir).where(F.col("name") == F.lit(name))


def staff_pay_by_dept(spark, tables_dir):
    """Sum and mean of salaries per department in one aggregation."""
    return staff(spark, tables_dir).groupBy("deptno").agg(
        F.sum("sal").alias("total_sal"), F.avg("sal").alias("avg_sal"),
        F.count(F.lit(1)).alias("staff"))


def staff_with_dept(spark, tables_dir):
    """Inner equi-join on the department number; the key appears once."""
    return staff(spark, tables_dir).join(departments(spark, tables_dir), ["deptno"], "inner").select(
        "id", "name", "sal", "deptno", "dname", "loc")


def staff_with_dept_on(spark, tables_dir):
    """Inner join on differently named keys (the department's number is called ``id``
    in that file layout); both key columns are kept."""
    s = staff(spark, tables_dir)
    d = departments(spark, tables_dir).withColumnRenamed("deptno", "dept_id")
    return s.join(d, s["deptno"] == d["dept_id"], "inner")


def rank_order():
    """Salary ascending (nulls first), then id, then name."""
    return [F.col("sal").asc_nulls_first(), F.col("id").asc_nulls_first(),
            F.col("name").asc_nulls_first()]


def staff_global_rank(spark, tables_dir):
    """Position of every row by salary, then id and name, over the whole table."""
    return scalable_row_number(staff(spark, tables_dir), rank_order()).select(
        *STAFF_COLUMNS, "rn")


def staff_rank_in_dept(spark, tables_dir):
    """Position by salary, then id and name, within each department."""
    return scalable_row_number(staff(spark, tables_dir), rank_order(), ["deptno"]).select(
        *STAFF_COLUMNS, "rn")


def staff_sorted(spark, tables_dir):
    """Global sort by department ascending and salary descending, with each row's place."""
    order = [F.col("deptno").asc_nulls_first(), F.col("sal").desc_nulls_last(),
             F.col("id").asc_nulls_first()]
    ranked = scalable_row_number(staff(spark, tables_dir), order, name="position")
    return ranked.select("position", *STAFF_COLUMNS)


def staff_sorted_within(spark, tables_dir, partitions: int = PARTITIONS):
    """Spread rows over partitions and sort each one; there is no global order."""
    return (staff(spark, tables_dir).repartition(partitions)
            .sortWithinPartitions(F.col("sal").asc_nulls_first(), F.col("id").asc_nulls_first()))


def staff_any_n(spark, tables_dir, n: int = SAMPLE_ROWS):
    return staff(spark, tables_dir).limit(n)


# Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

STAFF_SQL = r"""
WITH j AS (SELECT try_cast(line AS JSON) AS j FROM staff_lines)
SELECT
  CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+')
       THEN try_cast(json_extract_string(j, '$.id') AS BIGINT) END AS id,
  json_extract_string(j, '$.name') AS name,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.sal'), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
       THEN try_cast(json_extract_string(j, '$.sal') AS DOUBLE) END AS sal,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.deptno'), '-?[0-9]+')
       THEN try_cast(json_extract_string(j, '$.deptno') AS BIGINT) END AS deptno
FROM j WHERE json_type(j) = 'OBJECT'
"""

DEPT_SQL = r"""
WITH j AS (SELECT try_cast(line AS JSON) AS j FROM dept_lines)
SELECT
  CASE WHEN regexp_full_match(json_extract_string(j, '$.deptno'), '-?[0-9]+')
       THEN try_cast(json_extract_string(j, '$.deptno') AS BIGINT) END AS deptno,
  json_extract_string(j, '$.dname') AS dname, json_extract_string(j, '$.loc') AS loc
FROM j WHERE json_type(j) = 'OBJECT'
"""

STAFF_PROJECTION_SQL = f"""
SELECT id AS eid, name AS ename, sal + 200 AS sal_plus_200, sal + 100 AS rownum FROM ({STAFF_SQL})
"""

STAFF_FILTER_BY_ID_SQL = f"SELECT * FROM ({STAFF_SQL}) WHERE {ID_PREDICATE}"

STAFF_BY_NAME_SQL = f"SELECT * FROM ({STAFF_SQL}) WHERE name = '{NAME_TO_FIND}'"

STAFF_PAY_BY_DEPT_SQL = f"""
SELECT deptno, sum(sal) AS total_sal, avg(sal) AS avg_sal, count(*) AS staff
FROM ({STAFF_SQL}) GROUP BY ALL
"""

STAFF_WITH_DEPT_SQL = f"""
SELECT s.id, s.name, s.sal, s.deptno, d.dname, d.loc
FROM ({STAFF_SQL}) s JOIN ({DEPT_SQL}) d ON s.deptno = d.deptno
"""

STAFF_GLOBAL_RANK_SQL = f"""
SELECT *, row_number() OVER (ORDER BY sal ASC NULLS FIRST, id ASC NULLS FIRST,
                                      name ASC NULLS FIRST) AS rn
FROM ({STAFF_SQL})
"""

STAFF_RANK_IN_DEPT_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY deptno ORDER BY sal ASC NULLS FIRST,
                             id ASC NULLS FIRST, name ASC NULLS FIRST) AS rn
FROM ({STAFF_SQL})
"""

STAFF_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY deptno ASC NULLS FIRST, sal DESC NULLS LAST,
                          id ASC NULLS FIRST) AS position, *
FROM ({STAFF_SQL})
"""

STAFF_SORTED_WITHIN_SQL = STAFF_SQL
