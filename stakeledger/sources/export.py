"""Export of report rows as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_json_lines(report: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, NULL kept as ``null``, decimals with their scale."""
    # Decimals go as marked text first: as numbers, small ones would be written with an exponent.
    plain = [F.concat(F.lit("\x01"), F.col(c).cast("string"), F.lit("\x01")).alias(c) if t.startswith("decimal") else F.col(c) for c, t in report.dtypes]
    written = F.to_json(F.struct(*plain), {"ignoreNullFields": "false"})
    return report.select(F.regexp_replace(written, r'"\\u0001(-?[0-9.]+)\\u0001"', "$1").alias("json"))


def export_report(report: DataFrame, folder: str) -> DataFrame:
    """Write a report as JSON lines text files into a new folder and return the lines written."""
    lines = as_json_lines(report)
    lines.write.mode("error").text(folder)
    return report.sparkSession.read.text(folder).withColumnRenamed("value", "json")
