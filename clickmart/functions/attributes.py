"""Lookups in the attribute bags (``event_params``, ``user_properties``).

A bag is an array of ``struct<key, value: struct<string_value, int_value>>``.
A lookup returns the chosen slot of the *first* element whose key equals the
requested key exactly; NULL when the bag is NULL or empty, the key is missing,
or that element's slot is NULL (a later element with the same key is never
consulted, and values are not converted between slots).

The lookup is written as ``get(bag.value.<slot>, array_position(bag.key, k) - 1)``
rather than ``filter(bag, lambda)`` or a correlated subquery: it keeps whole-stage
code generation and lets the Parquet reader prune the bag to the two leaf
columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _position(bag: str, key: str) -> Column:
    # 1-based position of the first element with that key; 0 if absent.
    return F.array_position(F.col(bag).getField("key"), F.lit(key))


def bag_string(bag: str, key: str) -> Column:
    """String slot of the first ``key`` entry of ``bag``."""
    values = F.col(bag).getField("value").getField("string_value")
    return F.get(values, (_position(bag, key) - 1).cast("int"))


def bag_int(bag: str, key: str) -> Column:
    """Integer slot of the first ``key`` entry of ``bag``."""
    values = F.col(bag).getField("value").getField("int_value")
    return F.get(values, (_position(bag, key) - 1).cast("int"))


def has_key(bag: str, key: str) -> Column:
    """True when some element of ``bag`` carries ``key`` (FALSE for a NULL bag)."""
    return F.coalesce(F.array_contains(F.col(bag).getField("key"), F.lit(key)), F.lit(False))


def event_param_string(key: str) -> Column:
    return bag_string("event_params", key)


def event_param_int(key: str) -> Column:
    return bag_int("event_params", key)


def user_property(key: str) -> Column:
    return bag_string("user_properties", key)
