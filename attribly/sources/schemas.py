"""Declared schemas of the raw inputs.

Measures that the source systems export as text stay text here; the operators
cast them strictly (ANSI mode) at the point of use, so unparseable numbers or
dates fail the job instead of silently turning into NULL.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "date": DateType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def ddl_schema(ddl: str) -> StructType:
    """A flat schema from ``name type, ...`` text (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_text = part.strip().split(None, 1)
        type_text = type_text.strip().lower()
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", type_text)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_text]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

SCHEMA_DDL = {
    "invoice_lines": (
        "org_cod string, customer_purchase_order_number string, invoice_doc_no string, "
        "line_item string, your_reference string, accrual_dt string, netto string, qta string, "
        "customer_analysis string, material string, currency string, sold_to string, "
        "extracted_at timestamp_ntz"
    ),
    "invoice_archive": (
        "org_cod string, customer_purchase_order_number string, invoice_doc_no_c string, "
        "your_reference string, data string, netto_euro_c string, qta_c string, material_c string"
    ),
    "exchange_rates": "org_cod string, anno string, cambio string",
    "org_countries": "org_code string, sigla_country string",
    "customer_segments": "customer_analysis string, customer_analysys_des string, cust_lev_cod_3 string",
    "web_tracking": (
        "tracking_code string, date date, order_id_string string, visits bigint, unsubscribe bigint, "
        "hit_id string, landing_page string, exported_at timestamp_ntz"
    ),
    "crm_sends": (
        "nome_campagna string, brand string, execution_type string, label_padre string, "
        "data_invio string, data_upload timestamp_ntz, url string, channel string, sent string, "
        "delivered string, totalopen string, uniqueopen string, totalclick string, uniqueclick string"
    ),
    "legacy_campaigns": (
        "month date, campaign string, brand string, delivery_label string, tracking_code string, "
        "country string, country_code string, flag_campaign string, adobe_campaign_delivered string, "
        "adobe_campaign_opened string, adobe_campaign_unique_open string, adobe_campaign_clicked string, "
        "adobe_campaign_unique_click string, revenue string, orders string, unsubscribe string, visits string"
    ),
    "untracked_conversions": (
        "first_day_of_month date, campaign string, brand string, country string, "
        "revenue decimal(38,9), revenue_local decimal(38,9)"
    ),
}

TABLES = tuple(SCHEMA_DDL)

SCHEMAS: dict[str, StructType] = {name: ddl_schema(ddl) for name, ddl in SCHEMA_DDL.items()}

#: When a row arrived, for the tables that record it.
ARRIVAL_COLUMNS = {"invoice_lines": "extracted_at", "web_tracking": "exported_at", "crm_sends": "data_upload"}
