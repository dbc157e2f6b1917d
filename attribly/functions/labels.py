"""Delivery labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed tag: '[' then the shortest run without a line feed up to the next
# ']', plus the spaces, tabs, carriage returns, line feeds and form feeds after it.
TAG_PATTERN = r"\[[^\n]*?\][\t\n\f\r ]*"


def clean_label(col: str) -> Column:
    """Remove every ``[tag]`` and the whitespace after it; nothing else changes."""
    return F.regexp_replace(F.col(col), TAG_PATTERN, "")
