"""Heights, rounds and chain time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakeledger.config import DEFAULT_PARAMS, ChainParams


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_of(height: Column | str, params: ChainParams = DEFAULT_PARAMS) -> Column:
    """Round of a height: ``(height - 1) div round_size + 1``."""
    return F.call_function("div", _col(height) - 1, F.lit(params.round_size)) + 1


def first_height_of_round(round_: Column | str, params: ChainParams = DEFAULT_PARAMS) -> Column:
    """First height of a round: ``(round - 1) * round_size + 1``."""
    return (_col(round_) - 1) * params.round_size + 1


def unix_time(chain_time: Column | str, params: ChainParams = DEFAULT_PARAMS) -> Column:
    """Chain time (seconds since the chain epoch) as unix seconds."""
    return _col(chain_time) + F.lit(params.epoch)


def utc_day(unix_seconds: Column | str) -> Column:
    """UTC calendar date of unix seconds, computed without the session time zone."""
    sec = _col(unix_seconds)
    return F.date_from_unix_date(F.call_function("div", sec - F.pmod(sec, F.lit(86400)), F.lit(86400)).cast("int"))


def utc_hour(unix_seconds: Column | str) -> Column:
    """UTC hour of day (0-23) of unix seconds."""
    return F.call_function("div", F.pmod(_col(unix_seconds), F.lit(86400)), F.lit(3600)).cast("int")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(unix_seconds: Column | str) -> Column:
    """Unix seconds as UTC text ``YYYY-MM-DD HH:MM:SS``, independent of the session zone."""
    sec = _col(unix_seconds)
    tod = F.pmod(sec, F.lit(86400))
    return F.concat(
        F.date_format(utc_day(sec), "yyyy-MM-dd"),
        F.lit(" "),
        _two(F.call_function("div", tod, F.lit(3600))),
        F.lit(":"),
        _two(F.call_function("div", F.pmod(tod, F.lit(3600)), F.lit(60))),
        F.lit(":"),
        _two(F.pmod(tod, F.lit(60))),
    )
