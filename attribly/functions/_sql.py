"""Building Column expressions from Spark SQL text.

A long CASE chain built with the DataFrame DSL costs one JVM round trip per
node; the same expression parsed from SQL text costs one.  The helpers here
quote column names and literals so the expression modules can state their
rules as SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier (nested fields not supported)."""
    if not isinstance(name, str):
        raise TypeError(f"expected a column name, got {type(name).__name__}")
    return "`" + name.replace("`", "``") + "`"


def lit(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def expr(sql: str) -> Column:
    return F.expr(sql)
