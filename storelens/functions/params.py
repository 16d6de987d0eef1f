"""Access to the export's key/value event parameters.

``event_params`` is an array of ``struct<key, value struct<string_value, int_value,
float_value, double_value>>``. When a key occurs more than once the first entry counts.
The lookup is a filter over the (short) array followed by ``try_element_at``, so a row
without the key yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_FIELDS = ("string_value", "int_value", "float_value", "double_value")


def param_entry(key: str, params: str = "event_params") -> Column:
    """The first entry of ``params`` whose key equals ``key`` (NULL when absent)."""
    return F.try_element_at(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), F.lit(1))


def param_value(key: str, field: str = "string_value", params: str = "event_params") -> Column:
    """One typed field of the first entry with ``key``: NULL if the key is absent or the field unset."""
    if field not in VALUE_FIELDS:
        raise ValueError(f"unknown value field {field!r}")
    return param_entry(key, params)["value"][field]


def int_param(key: str, params: str = "event_params") -> Column:
    return param_value(key, "int_value", params)


def string_param(key: str, params: str = "event_params") -> Column:
    return param_value(key, "string_value", params)


def has_param(key: str, params: str = "event_params") -> Column:
    """True when at least one entry carries ``key``."""
    return F.exists(F.col(params), lambda p: p["key"] == F.lit(key))


def value_type(value: Column) -> Column:
    """Name of the one set field of a parameter value; 'none' when none is set, 'mixed' when several are."""
    flags = [value[f].isNotNull().cast("int") for f in VALUE_FIELDS]
    n_set = flags[0] + flags[1] + flags[2] + flags[3]
    chosen = F.when(value["string_value"].isNotNull(), F.lit("string_value"))
    for f in VALUE_FIELDS[1:]:
        chosen = chosen.when(value[f].isNotNull(), F.lit(f))
    return F.when(value.isNull() | (n_set == 0), F.lit("none")).when(n_set > 1, F.lit("mixed")).otherwise(chosen)
