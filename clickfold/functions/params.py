"""Lookups in the per-event parameter bag.

``event_params`` is an array of ``(key, value{string_value, int_value,
double_value})``. A lookup returns the typed field of the entry whose key
matches exactly, or null when the key is absent, the bag is null, or the
entry holds the value in another field.

Lookups use ``array_position`` on the extracted key array and ``get`` on the
extracted value array. Both are code-generated (no lambda), and the Parquet
reader only decodes the key and the one value field a report uses.
A key present twice in one event is ambiguous, so by default the lookup
raises instead of silently picking one entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELDS = {"string": "string_value", "int": "int_value", "double": "double_value"}


def _bag(params: str | Column) -> Column:
    return F.col(params) if isinstance(params, str) else params


def param_count(key: str, params: str | Column = "event_params") -> Column:
    """Number of entries named ``key`` (null when the bag is null)."""
    keys = _bag(params)["key"]
    return F.size(keys) - F.size(F.array_remove(keys, F.lit(key)))


def _position(key: str, params: str | Column) -> Column:
    # 1-based position of the first match, 0 when absent; get() takes 0-based.
    return (F.array_position(_bag(params)["key"], F.lit(key)) - 1).cast("int")


def _guard(value: Column, key: str, params: str | Column, strict: bool) -> Column:
    if not strict:
        return value
    message = F.lit(f"event parameter '{key}' occurs more than once in one event")
    return F.when(param_count(key, params) > 1, F.raise_error(message)).otherwise(value)


def param(key: str, kind: str = "string", params: str | Column = "event_params", strict: bool = True) -> Column:
    """Typed value of parameter ``key``; ``kind`` is ``string``, ``int`` or ``double``."""
    values = _bag(params)["value"][_FIELDS[kind]]
    return _guard(F.get(values, _position(key, params)), key, params, strict)


def param_number(key: str, params: str | Column = "event_params", strict: bool = True) -> Column:
    """``double_value`` of parameter ``key``, else its ``int_value`` as double."""
    pos = _position(key, params)
    bag = _bag(params)
    value = F.coalesce(F.get(bag["value"]["double_value"], pos), F.get(bag["value"]["int_value"], pos).cast("double"))
    return _guard(value, key, params, strict)


def has_param(key: str, kind: str = "int", params: str | Column = "event_params") -> Column:
    """True when some entry named ``key`` holds a non-null value of ``kind``; false on a null bag."""
    field = _FIELDS[kind]
    return F.coalesce(F.exists(_bag(params), lambda p: (p["key"] == F.lit(key)) & p["value"][field].isNotNull()), F.lit(False))


def session_id(params: str | Column = "event_params") -> Column:
    """The export's session id: integer parameter ``ga_session_id``."""
    return param("ga_session_id", "int", params)
