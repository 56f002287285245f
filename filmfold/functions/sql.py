"""Helpers for writing column expressions as Spark SQL text.

The expression builders in this package emit one SQL expression string per
output column and turn it into a Column with a single ``F.expr`` call. A
large expression built node by node from ``pyspark.sql.functions`` costs
one round trip to the JVM per node; as text it costs one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name(col: str) -> str:
    """A column name quoted for SQL (spaces, dots and case kept)."""
    return "`" + col.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw(pattern: str) -> str:
    """A raw string literal, for regular expressions (no escape processing)."""
    if "'" in pattern:
        raise ValueError("raw literals cannot hold a single quote")
    return f"r'{pattern}'"


def key(rec: str, k: str) -> str:
    """The value under key ``k`` of the map expression ``rec``."""
    return f"{rec}[{text(k)}]"


def first_present(rec: str, keys) -> str:
    """The value of the first key of ``keys`` present in the map ``rec``."""
    return f"coalesce({', '.join(key(rec, k) for k in keys)})"


def array_of_texts(values) -> str:
    return f"array({', '.join(text(v) for v in values)})"


def col(expr: str) -> Column:
    return F.expr(expr)
