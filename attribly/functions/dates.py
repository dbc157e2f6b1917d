"""Date texts of the source systems and month buckets."""

from __future__ import annotations

from pyspark.sql import Column

from attribly.functions._sql import expr, ident


def month_of_date(col: str) -> Column:
    """First day of the month of a date."""
    return expr(f"trunc({ident(col)}, 'month')")


def _iso_month(c: str) -> str:
    return f"CAST(concat(left({c}, 8), '01') AS DATE)"


def month_of_iso_text(col: str) -> Column:
    """First of the month of a text starting ``yyyy-MM-``: its first eight
    characters followed by ``01``, cast strictly to a date."""
    return expr(_iso_month(ident(col)))


def send_month(col: str) -> Column:
    """Month of a CRM send date text.

    Text with a ``/`` is day/month/year: the month is built from the third and
    second parts, the day ignored; fewer than three parts give NULL.  Any other
    text is read as ISO by :func:`month_of_iso_text`.
    """
    c = ident(col)
    parts = f"split({c}, '/')"
    return expr(
        f"CASE WHEN contains({c}, '/') THEN "
        f"CASE WHEN size({parts}) >= 3 THEN "
        f"CAST(concat(get({parts}, 2), '-', get({parts}, 1), '-01') AS DATE) END "
        f"ELSE {_iso_month(c)} END"
    )


def send_day(col: str) -> Column:
    """Calendar day of a CRM send date text (day/month/year or ISO); NULL when a
    slashed text has fewer than three parts."""
    c = ident(col)
    parts = f"split({c}, '/')"
    return expr(
        f"CASE WHEN contains({c}, '/') THEN "
        f"CASE WHEN size({parts}) >= 3 THEN "
        f"CAST(concat(get({parts}, 2), '-', get({parts}, 1), '-', get({parts}, 0)) AS DATE) END "
        f"ELSE CAST(left({c}, 10) AS DATE) END"
    )


def current_sales_day(col: str) -> Column:
    """Accrual date of the current billing extract, written ``yyyy.MM.dd``."""
    return expr(f"CAST(replace({ident(col)}, '.', '-') AS DATE)")


def archive_sales_day(col: str) -> Column:
    """Date of the archived billing extract: the first ten characters, so a
    time part is ignored."""
    return expr(f"CAST(left({ident(col)}, 10) AS DATE)")
