"""Column expressions shared by the operators.

Every function here takes and returns :class:`pyspark.sql.Column` objects built
from Spark SQL built-ins, so they stay inside whole-stage code generation.
"""

from attribly.functions.codes import legacy_join_code, normalize_code, utm_code
from attribly.functions.dates import (
    archive_sales_day,
    current_sales_day,
    month_of_date,
    month_of_iso_text,
    send_day,
    send_month,
)
from attribly.functions.labels import clean_label
from attribly.functions.numbers import as_measure, average_rate, convert_to_euro, round_to_long
from attribly.functions.rules import (
    channel_type_current,
    channel_type_legacy,
    country_from_affixes,
    country_from_name,
    transaction_type,
)

__all__ = [
    "archive_sales_day",
    "as_measure",
    "average_rate",
    "channel_type_current",
    "channel_type_legacy",
    "clean_label",
    "convert_to_euro",
    "country_from_affixes",
    "country_from_name",
    "current_sales_day",
    "legacy_join_code",
    "month_of_date",
    "month_of_iso_text",
    "normalize_code",
    "round_to_long",
    "send_day",
    "send_month",
    "transaction_type",
    "utm_code",
]
