"""Small input tables built by the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from attribly.sources import Sources
from attribly.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def url(campaign: str) -> str:
    return f"https://shop.example/?utm_source=crm&utm_medium=email&utm_campaign={campaign}"


def frames(spark, **tables):
    """DataFrames for the given tables; absent tables are empty."""
    out = {}
    for name, schema in SCHEMAS.items():
        out[name] = spark.createDataFrame(tables.get(name, []), schema)
    return out


def sources(spark, **tables) -> Sources:
    return Sources.from_frames(spark, frames(spark, **tables))


def line(org, order, invoice, ref, day, netto, qta, segment="C1", item="000010"):
    return (org, order, invoice, item, ref, day, netto, qta, segment, "M1", "EUR", "S1", T(2024, 12, 1))


def hit(code, day, order, visits, unsub, hit_id):
    return (code, day, order, visits, unsub, hit_id, "/landing", T(2024, 12, 1))


def send(campaign, label, day_text, uploaded, link, channel, counters, brand="acme"):
    return (campaign, brand, "oneshot", label, day_text, uploaded, link, channel, *counters)


def legacy(month, campaign, label, code, country, ccode, flag, measures, brand="acme"):
    return (month, campaign, brand, label, code, country, ccode, flag, *measures)


GOLDEN = dict(
    exchange_rates=[("20", "2025", "0.8"), ("20", "2024", "0.5"), ("10", "2025", "1")],
    org_countries=[("010", "IT"), ("020", "UK")],
    customer_segments=[("C1", "Retail", "L1")],
    crm_sends=[
        send("GB_summer", "[v1] Summer sale", "15/07/2024", T(2024, 7, 16), url("summer"), "Email", ("100", "90", "40", "30", "10", "8")),
        send("GB_summer", "[v1] Summer sale", "15/07/2024", T(2024, 7, 17), url("summer"), "Email", ("100", "95", "50", "35", "12", "9")),
        send("IT_promo", "Promo", "2024-08-05", T(2024, 8, 6), url("promo"), "Email", ("210", "200", "80", "60", "20", "15")),
        send("flash", "Flash CN", "2024-09-01", T(2024, 9, 2), url("flash"), "SMS", ("50", "50", "0", "0", "5", "4")),
    ],
    web_tracking=[
        hit("crm|email|summer|", D(2024, 7, 15), "O1", 7, 1, "h1"),
        hit("crm_email_summer", D(2024, 7, 20), "O2", 3, 0, "h2"),
        hit("crm|email|promo", D(2024, 8, 5), "O3", 4, 0, "h3"),
        hit("crm|email|welcome", D(2024, 8, 9), "O4", 2, 0, "h4"),
    ],
    invoice_lines=[
        line("20", "O1", "I1", "O1", "2024.07.16", "80", "1"),
        line("20", "O1", "I9", "O1", "2024.07.18", "-80", "-1"),
        line("20", "O2", "I2", "", "2024.08.02", "40", "1"),
        line("20", "O5", "I3", "O1", "2024.09.16", "16", "1"),
        line("10", "O3", "I4", "", "2024.08.06", "30", "1"),
        line("10", "O4", "I5", "", "2024.08.10", "25", "1"),
        line("10", "O6", "I6", "", "2024.08.11", "99", "1"),
    ],
    invoice_archive=[("20", "O1", "I0", "O1", "2024-06-20 00:00:00", "500", "1", "M1")],
    legacy_campaigns=[
        legacy(D(2024, 5, 1), "welcome", "Welcome", "crm|email|welcome", "United Kingdom", "UK", "MOBILE",
               ("10", "5", "4", "2", "1", "8", "1", "0", "3")),
        legacy(D(2024, 8, 1), "IT_promo", "Promo old", "crm|email|promo_old", "Italy", "IT", "MAIL",
               ("200", "70", "55", "18", "14", "12", "1", "1", "6")),
        legacy(D(2024, 7, 1), "GB_summer", "summer sale", "crm|email|summer", "United Kingdom", "UK", "MAIL",
               ("95", "1", "1", "1", "1", "999", "9", "9", "9")),
    ],
    untracked_conversions=[(D(2024, 7, 1), "GB_SUMMER", "acme", "UK", Decimal("5"), Decimal("4"))],
)
