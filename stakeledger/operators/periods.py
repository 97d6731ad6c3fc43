"""Pay periods: tumbling windows of ``payperiod`` hours, shifted by ``payoffset`` hours.

A block is labelled with the UTC date of its time shifted back by the offset,
and the slot ``q = 1 + hour div period``.  Periods are computed with integer
arithmetic on unix seconds, so they do not depend on the session time zone.
A period of 0 (payments off) is labelled as 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakeledger.functions.chain_time import utc_day, utc_hour


def _period_hours(period: Column) -> Column:
    return F.when(period == 0, F.lit(24)).otherwise(period)


def period_label(unix: Column, period: Column, offset: Column) -> list[Column]:
    """Columns ``y``, ``m``, ``d`` (zero-padded text) and ``q`` of the period holding ``unix``."""
    shifted = unix - offset.cast("bigint") * 3600
    day = utc_day(shifted)
    return [
        F.date_format(day, "yyyy").alias("y"),
        F.date_format(day, "MM").alias("m"),
        F.date_format(day, "dd").alias("d"),
        (F.call_function("div", utc_hour(shifted), _period_hours(period)) + 1).cast("int").alias("q"),
    ]


def label_text(y: Column, m: Column, d: Column, q: Column) -> Column:
    """The period label ``y-m-d-q``."""
    return F.concat_ws("-", y, m, d, q.cast("string"))


def period_cutoff(now: Column, period: Column, offset: Column) -> Column:
    """Latest period boundary at or before ``now``: midnight UTC + offset + k * period hours."""
    step = _period_hours(period).cast("bigint") * 3600
    return now - F.pmod(now - offset.cast("bigint") * 3600, step)


_LABEL = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})$"


def period_window(period_text: Column, period: Column, offset: Column) -> tuple[Column, Column]:
    """Unix start and end of the period named ``y-m-d-q``; NULL when the text names no valid slot."""
    day = F.to_date(F.try_to_timestamp(F.regexp_extract(period_text, _LABEL, 1), F.lit("yyyy-MM-dd")))
    q = F.regexp_extract(period_text, _LABEL, 2).try_cast("int")
    hours = _period_hours(period).cast("bigint")
    ok = period_text.rlike(_LABEL) & day.isNotNull() & (q >= 1) & (q * hours <= 24)
    start = F.unix_date(day).cast("bigint") * 86400 + offset.cast("bigint") * 3600 + (q - 1) * hours * 3600
    return F.when(ok, start), F.when(ok, start + hours * 3600)
