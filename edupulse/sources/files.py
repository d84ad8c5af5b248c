"""JSON and text files with schemas inferred by Spark, and JSON text held in a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines file with types inferred by Spark; malformed lines are dropped."""
    df = spark.read.option("mode", "DROPMALFORMED").json(path)
    return df


def json_object(text, schema: str) -> Column:
    """Struct of the JSON object in ``text`` read with ``schema``, or null when the text is
    not one JSON object (malformed, an array, a bare literal, empty, null or more than one).

    The text is read as the only element of an array, as the parser would otherwise ignore
    whatever follows the first object.  A text with a closing bracket could end that array
    early, so it also has to be readable as a field of an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>",
                         {"allowSingleQuotes": "false"})
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", {"allowSingleQuotes": "false"})
    whole = ~F.contains(text, F.lit("]")) | field.getField("v").isNotNull()
    return F.when((F.size(parsed) == 1) & whole, F.get(parsed, 0))
