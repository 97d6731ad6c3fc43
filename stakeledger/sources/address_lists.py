"""Uploaded address lists for bot scans: validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS_LENGTH = 34


def check_address_lists(lists: DataFrame) -> DataFrame:
    """Each list with ``status`` ``ok`` or ``rejected`` and the first reason that applies.

    Reasons: ``not_json``, ``not_array``, ``empty``, ``bad_length`` (an element
    is not exactly 34 characters), ``duplicate``.  ``n_addresses`` counts the
    array's elements.  The parsed array is kept in ``addresses``.
    """
    # The parser ignores text after a value.  Inside an object and inside an array, such text breaks at least one of them.
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("payload"), F.lit("}")))
    in_array = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    is_json = F.coalesce(in_object.isNotNull() & F.try_parse_json(in_array).isNotNull() & (F.json_array_length(in_array) == 1), F.lit(False))
    n = F.json_array_length("payload")
    arr = F.from_json("payload", "array<string>")
    bad_len = F.exists(arr, lambda x: x.isNull() | (F.length(x) != ADDRESS_LENGTH))
    dup = F.size(F.array_distinct(arr)) < F.size(arr)
    reason = (
        F.when(~is_json, "not_json")
        .when(n.isNull() | arr.isNull(), "not_array")
        .when(n == 0, "empty")
        .when(bad_len, "bad_length")
        .when(dup, "duplicate")
    )
    return lists.select(
        "list_name",
        F.when(reason.isNull(), "ok").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(is_json, n).cast("int").alias("n_addresses"),
        F.when(reason.isNull(), arr).alias("addresses"),
    )


def validate_address_lists(lists: DataFrame) -> DataFrame:
    """Per list: status, reason and element count (accepted addresses are in ``accepted_addresses``)."""
    return check_address_lists(lists).drop("addresses")


def accepted_addresses(lists: DataFrame) -> DataFrame:
    """One row per (list_name, address) of every accepted list."""
    return check_address_lists(lists).filter(F.col("status") == "ok").select(
        "list_name", F.explode("addresses").alias("address")
    )


def rejected_lists(lists: DataFrame) -> DataFrame:
    """The quarantined lists with their reason and raw payload."""
    checked = check_address_lists(lists).filter(F.col("status") == "rejected").select("list_name", "reason")
    return checked.join(lists, "list_name")
