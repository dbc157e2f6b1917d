"""Report parameters and the fixed business rules the report applies."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql.types import DecimalType

# Every money and counter measure of the report is carried at this precision.
MEASURE_TYPE = DecimalType(38, 9)
MEASURE_DDL = "decimal(38,9)"

# Funnel and business measures, in report order.
FUNNEL_MEASURES = ("delivered", "opened", "unique_opened", "clicked", "unique_click")
BUSINESS_MEASURES = ("revenue", "revenue_local", "orders", "unsubscribe", "visits")
ALL_MEASURES = FUNNEL_MEASURES + BUSINESS_MEASURES

# Dimension columns of a report row, in report order (after ``date``).
REPORT_DIMENSIONS = ("campaign", "brand", "delivery_label", "tracking_code", "country", "type")

# Provenance tags of merged rows: the current CRM/billing stack and the legacy tool.
SOURCE_CURRENT = "BQ"
SOURCE_LEGACY = "OLD"

# Country codes recognised at the start of a CRM campaign name or at the end of
# its delivery label; 'GB' and 'CN' are remapped, ' US' (with a leading space)
# is read as 'US'.
AFFIX_COUNTRIES = ("UK", "IT", "DE", "FR", "US", "AU")
AFFIX_REMAP = (("GB", "UK"), ("CN", "FR"))
AFFIX_SPACED_US = " US"
AFFIX_DEFAULT = "NOT SET"

# Legacy country names and the report country they map to (the misspelling
# 'Germnay' is how the legacy tool stores Germany); then a 'DE' campaign
# prefix; otherwise 'Not Set'.
LEGACY_COUNTRY_NAMES = (
    ("Australia", "AU"),
    ("France", "FR"),
    ("Italy", "IT"),
    ("Germnay", "DE"),
    ("United Kingdom", "UK"),
    ("United States", "US"),
)
LEGACY_CAMPAIGN_PREFIX_COUNTRY = ("DE", "DE")
LEGACY_COUNTRY_DEFAULT = "Not Set"

# Message types: the CRM writes 'Email' for e-mail; the legacy tool flags SMS
# campaigns as 'MOBILE' and everything else is e-mail.
CHANNEL_EMAIL_RAW = "Email"
LEGACY_MOBILE_FLAG = "MOBILE"
TYPE_EMAIL = "EMAIL"
TYPE_SMS = "SMS"

# Transaction types of a sale, by how its reference relates to its order number.
TX_FIRST = "Sub first"
TX_STANDALONE = "Stand alone"
TX_SUBSEQUENT = "Sub Subsequent"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run.

    ``cutover`` is the first day on which the current CRM, web and billing
    systems are authoritative; it must be the first of a month.  ``fx_year`` is
    the year whose exchange rates convert every month's revenue.
    """

    cutover: _dt.date = _dt.date(2024, 7, 1)
    fx_year: int = 2025
    # Joins whose small side is proven to hold at most this many rows may be
    # broadcast; anything bigger is shuffled.
    broadcast_row_limit: int = 1_000_000

    def __post_init__(self) -> None:
        if isinstance(self.cutover, str):
            object.__setattr__(self, "cutover", _dt.date.fromisoformat(self.cutover))
        if self.cutover.day != 1:
            raise ValueError(f"cutover must be the first of a month, got {self.cutover}")

    @property
    def cutover_str(self) -> str:
        return self.cutover.isoformat()


DEFAULT_CONFIG = ReportConfig()
