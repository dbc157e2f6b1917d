"""Column rules on hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from attribly.functions import (
    channel_type_current,
    channel_type_legacy,
    clean_label,
    country_from_affixes,
    country_from_name,
    normalize_code,
    round_to_long,
    send_day,
    send_month,
    transaction_type,
    utm_code,
)

from fixtures import url


def _one(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_normalize_code(spark):
    got = _one(spark, ["_a_b__", "a|b|", "a_b__", "A|b", "||__", None], normalize_code)
    assert got == ["_a_b", "a_b", "a_b", "A_b", "", None]


def test_normalize_code_is_idempotent(spark):
    df = spark.createDataFrame([("x|y__|",), ("__a",), ("a|_|",)], "v string")
    once = df.select(normalize_code("v").alias("v"))
    twice = once.select(normalize_code("v").alias("v"))
    assert once.collect() == twice.collect()


def test_utm_code(spark):
    got = _one(spark, [url("x") + "&utm_content=y", url("a|b"), None], utm_code)
    assert got == ["crm_email_x&utm_content=y", "crm_email_a_b", None]


def test_utm_code_without_source_uses_position_eleven(spark):
    # made-up misspelled source parameter
    link = "https://s.example/?utm_sorce=crm&utm_medium=email&utm_campaign=x"
    got = _one(spark, [link], utm_code)
    assert got == [link[10:link.index("&utm_medium=")] + "_email_x"]


def test_utm_code_malformed_fails_or_gives_null(spark):
    bad = "https://shop.example/?page=1"
    assert _one(spark, [bad], lambda c: utm_code(c, "null")) == [None]
    with pytest.raises(PySparkException):
        _one(spark, [bad], utm_code)


def test_clean_label(spark):
    got = _one(spark, ["[a] Sale [b] UK", "[open", "x [t]\t\n y", "[a\nb] z", None], clean_label)
    assert got == ["Sale UK", "[open", "x y", "[a\nb] z", None]


def test_send_month(spark):
    got = _one(spark, ["5/3/2025", "2025-03-05 10:00:00", "03/2025", "15/07/2024", "2024-08-05", None], send_month)
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 3, 1), None, dt.date(2024, 7, 1), dt.date(2024, 8, 1), None]


def test_send_day(spark):
    got = _one(spark, ["5/3/2025", "2025-03-05 10:00:00", "03/2025"], send_day)
    assert got == [dt.date(2025, 3, 5), dt.date(2025, 3, 5), None]


def test_transaction_type(spark):
    df = spark.createDataFrame([("A", "A"), ("O1", "-"), ("O1", None), ("O1", ""), ("O1", "O0"), (None, "x"), (None, "xyz")], "o string, r string")
    got = [r[0] for r in df.select(transaction_type("o", "r")).collect()]
    assert got == ["Sub first", "Stand alone", "Sub Subsequent", "Stand alone", "Sub Subsequent", "Stand alone", "Sub Subsequent"]


def test_country_from_affixes(spark):
    rows = [("CN_x", "y IT"), ("AUTUMN", "y"), ("it_x", "y uk"), ("GB_a", None), (" US_b", "x"), ("x", "label US"),
            ("x", "lbl GB"), (None, "a DE"), ("x", None)]
    df = spark.createDataFrame(rows, "c string, l string")
    got = [r[0] for r in df.select(country_from_affixes("c", "l")).collect()]
    assert got == ["FR", "AU", "NOT SET", "UK", "US", "US", "UK", "DE", "NOT SET"]


def test_country_from_name(spark):
    rows = [("Germnay", "x"), ("Germany", "x"), ("Germany", "DE_x"), ("Italy", "DE_x"), (None, None), ("United States", None)]
    df = spark.createDataFrame(rows, "c string, k string")
    got = [r[0] for r in df.select(country_from_name("c", "k")).collect()]
    assert got == ["DE", "Not Set", "DE", "IT", "Not Set", "US"]


def test_channel_types(spark):
    assert _one(spark, ["Email", "SMS", "EMAIL", None], channel_type_current) == ["EMAIL", "SMS", "EMAIL", None]
    assert _one(spark, ["MOBILE", "MAIL", None, "mobile"], channel_type_legacy) == ["SMS", "EMAIL", "EMAIL", "EMAIL"]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("-2.5"),), (Decimal("2.4"),)], "v decimal(38,9)")
    assert [r[0] for r in df.select(round_to_long("v")).collect()] == [3, -3, 2]


def test_bad_number_text_fails(spark):
    from attribly.functions import as_measure

    df = spark.createDataFrame([("1,5",)], "v string")
    with pytest.raises(PySparkException):
        df.select(as_measure("v")).collect()
