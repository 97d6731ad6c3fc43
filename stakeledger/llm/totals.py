"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, key: str, part: str, order: list[Column], value: str, name: str, sums: DataFrame | None = None) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its ``key``, as ``name``.

    ``part`` cuts a key's rows into consecutive stretches: rows are ordered by
    ``part`` first, then by ``order``.  One task sees one stretch or the sums
    of a key's stretches, never all rows of a large key.  ``key`` and ``part``
    must not be null.  ``sums`` gives the sum of ``value`` by ``key`` and
    ``part`` where it is known already.
    """
    stretches = (rows if sums is None else sums).groupBy(key, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(key, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier_parts"))
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(stretches, [key, part])
        .withColumn(name, F.col("_earlier_parts") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_earlier_parts")
    )


def hash_part(of: Column) -> Column:
    """One of 4,096 stretches by the leading bits of a 64-bit hash."""
    return F.shiftright(of, 52)
