"""Semicolon-separated export of the schedule.

NULL prints as None, integers in decimal, credits as the shortest decimal
that reads back equal, strings unchanged; a value holding ';', a double
quote, CR or LF is quoted with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from termgrid.schemas import SCHEDULE


def _field(c: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        needs = c.rlike("[;\"\r\n]")
        text = F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = c.cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def export_lines(spark: SparkSession, df: DataFrame, schema=SCHEDULE) -> DataFrame:
    """(line, is_header): the header line, then one record per row.

    The header comes first in partition order (it is the first union
    input), so writing the lines as text puts it in the first file without
    sorting the data.
    """
    names = schema.fieldNames()
    header = spark.createDataFrame([(";".join(names), True)], "line string, is_header boolean")
    body = df.select(
        F.concat_ws(";", *[_field(F.col(f.name), f.dataType) for f in schema.fields]).alias("line"),
        F.lit(False).alias("is_header"),
    )
    return header.unionByName(body)


def write_export(spark: SparkSession, df: DataFrame, path: str, schema=SCHEDULE) -> str:
    """Write the export as text files; the first file starts with the header."""
    export_lines(spark, df, schema).select("line").write.mode("errorifexists").text(path)
    return path
