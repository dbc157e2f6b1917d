r"""Column rules and source diagnostics stated directly in SQL (DuckDB dialect).

These statements say what each query returns over views named like the raw
tables, with the default FX year 2025.  The Spark jobs compute the same results with plans built for scale;
the tests run both and compare.  Each constant is named for what it computes.
"""

from attribly import config as cfg

# --- shared fragments ------------------------------------------------------
_FX_YEAR = "2025"

_CLEAN_LABEL = r"regexp_replace(label_padre, '\[[^\n]*?\][\t\n\f\r ]*', '', 'g')"
_SEND_MONTH = (
    "CASE WHEN contains(data_invio, '/') THEN CASE WHEN len(string_split(data_invio, '/')) >= 3 THEN "
    "make_date(CAST(string_split(data_invio, '/')[3] AS INT), CAST(string_split(data_invio, '/')[2] AS INT), 1) END "
    "ELSE CAST(left(data_invio, 8) || '01' AS DATE) END"
)
_WEB_CODE = "rtrim(replace(tracking_code, '|', '_'), '_')"
_DEC = "DECIMAL(38,9)"


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _name_country(country: str, campaign: str) -> str:
    whens = [f"WHEN {country} = {_q(name)} THEN {_q(code)}" for name, code in cfg.LEGACY_COUNTRY_NAMES]
    prefix, code = cfg.LEGACY_CAMPAIGN_PREFIX_COUNTRY
    whens.append(f"WHEN left({campaign}, {len(prefix)}) = {_q(prefix)} THEN {_q(code)}")
    return "CASE " + " ".join(whens) + f" ELSE {_q(cfg.LEGACY_COUNTRY_DEFAULT)} END"


# --- one statement per query ----------------------------------------------
LOAD_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("invoice_lines", "invoice_archive", "exchange_rates", "org_countries", "customer_segments",
              "web_tracking", "crm_sends", "legacy_campaigns", "untracked_conversions")
)
CLEAN_DELIVERY_LABEL_SQL = f"SELECT label_padre, {_CLEAN_LABEL} AS delivery_label FROM (SELECT DISTINCT label_padre FROM crm_sends)"
PARSE_SEND_MONTH_SQL = f"SELECT data_invio, {_SEND_MONTH} AS month FROM (SELECT DISTINCT data_invio FROM crm_sends)"
NORMALIZE_CHANNEL_SQL = (
    "SELECT 'current' AS style, channel AS raw, CASE WHEN channel = 'Email' THEN 'EMAIL' ELSE channel END AS type "
    "FROM (SELECT DISTINCT channel FROM crm_sends) UNION ALL "
    "SELECT 'legacy', flag_campaign, CASE WHEN flag_campaign = 'MOBILE' THEN 'SMS' ELSE 'EMAIL' END "
    "FROM (SELECT DISTINCT flag_campaign FROM legacy_campaigns)"
)
COUNTRY_FROM_NAME_SQL = (
    f"SELECT country, campaign, {_name_country('country', 'campaign')} AS report_country "
    "FROM (SELECT DISTINCT country, campaign FROM legacy_campaigns)"
)
NORMALIZE_TRACKING_CODE_SQL = f"SELECT tracking_code, {_WEB_CODE} AS code FROM (SELECT DISTINCT tracking_code FROM web_tracking)"
PARSE_SALES_DATE_SQL = (
    "SELECT 'current' AS source, accrual_dt AS raw, CAST(replace(accrual_dt, '.', '-') AS DATE) AS day "
    "FROM (SELECT DISTINCT accrual_dt FROM invoice_lines) UNION ALL "
    "SELECT 'archive', data, CAST(left(data, 10) AS DATE) FROM (SELECT DISTINCT data FROM invoice_archive)"
)

FX_RATE_ANOMALIES_SQL = (
    "WITH orgs AS (SELECT org_cod FROM invoice_lines UNION SELECT org_cod FROM exchange_rates) "
    "SELECT o.org_cod, o.org_cod IN (SELECT org_cod FROM invoice_lines) AS in_sales, "
    f"(SELECT count(*) FROM exchange_rates r WHERE r.org_cod = o.org_cod AND CAST(r.anno AS INT) = {_FX_YEAR}) AS rate_rows, "
    f"(SELECT count(DISTINCT CAST(r.cambio AS {_DEC})) FROM exchange_rates r WHERE r.org_cod = o.org_cod AND CAST(r.anno AS INT) = {_FX_YEAR}) AS distinct_rates, "
    f"coalesce((SELECT bool_or(CAST(r.cambio AS {_DEC}) = 1) FROM exchange_rates r WHERE r.org_cod = o.org_cod AND CAST(r.anno AS INT) = {_FX_YEAR}), false) AS has_unit_rate, "
    "(SELECT count(DISTINCT c.sigla_country) FROM org_countries c WHERE CAST(c.org_code AS BIGINT) = CAST(o.org_cod AS BIGINT)) AS countries "
    "FROM orgs o"
)
SEGMENT_CONFLICTS_SQL = (
    "SELECT g.customer_analysis, g.variants, (SELECT count(*) FROM customer_segments s WHERE s.customer_analysis = g.customer_analysis) AS rows, "
    "(SELECT count(*) FROM invoice_lines l WHERE l.customer_analysis = g.customer_analysis) AS current_lines FROM ("
    "SELECT customer_analysis, count(*) AS variants FROM (SELECT DISTINCT customer_analysis, customer_analysys_des, cust_lev_cod_3 "
    "FROM customer_segments) GROUP BY 1 HAVING count(*) > 1) g"
)
ORPHAN_WEB_ORDERS_SQL = (
    f"SELECT order_id_string, min(date) AS first_date, max(date) AS last_date, count(*) AS hits, count(DISTINCT {_WEB_CODE}) AS codes "
    "FROM web_tracking w WHERE order_id_string IS NOT NULL AND NOT EXISTS ("
    "SELECT 1 FROM invoice_lines l WHERE l.customer_purchase_order_number = w.order_id_string OR l.your_reference = w.order_id_string) "
    "AND NOT EXISTS (SELECT 1 FROM invoice_archive a WHERE a.customer_purchase_order_number = w.order_id_string OR a.your_reference = w.order_id_string) "
    "GROUP BY order_id_string"
)
_INVOICE_LINE_COLUMNS = (
    "org_cod", "customer_purchase_order_number", "invoice_doc_no", "line_item", "your_reference", "accrual_dt",
    "netto", "qta", "customer_analysis", "material", "currency", "sold_to", "extracted_at",
)
DUPLICATE_INVOICE_LINES_SQL = (
    "SELECT invoice_doc_no, line_item, count(*) AS copies, count(DISTINCT struct_pack("
    + ", ".join(f"{c} := {c}" for c in _INVOICE_LINE_COLUMNS)
    + ")) = 1 AS identical FROM invoice_lines GROUP BY 1, 2 HAVING count(*) > 1"
)
LATE_ARRIVAL_PROFILE_SQL = (
    "SELECT source, month, count(*) AS rows, count(*) FILTER (WHERE delay > 7) AS late_rows, CAST(max(delay) AS INT) AS max_delay FROM ("
    "SELECT 'web' AS source, CAST(date_trunc('month', date) AS DATE) AS month, date_diff('day', date, CAST(exported_at AS DATE)) AS delay "
    "FROM web_tracking WHERE date IS NOT NULL UNION ALL "
    f"SELECT 'crm', {_SEND_MONTH}, date_diff('day', CASE WHEN contains(data_invio, '/') THEN make_date("
    "CAST(string_split(data_invio, '/')[3] AS INT), CAST(string_split(data_invio, '/')[2] AS INT), CAST(string_split(data_invio, '/')[1] AS INT)) "
    "ELSE CAST(left(data_invio, 10) AS DATE) END, CAST(data_upload AS DATE)) FROM crm_sends "
    f"WHERE {_SEND_MONTH} IS NOT NULL) GROUP BY source, month"
)
WEB_HITS_DEDUP_SQL = "SELECT DISTINCT ON (hit_id) * FROM web_tracking"


def _valid_ymd(text: str) -> str:
    return f"(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND TRY_CAST({text} AS DATE) IS NOT NULL)"


def _bad_check(kind: str, c: str) -> str:
    if kind == "int":
        return f"NOT regexp_full_match({c}, '-?[0-9]+')"
    if kind == "dec":
        return f"NOT regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?')"
    if kind == "dotted_date":
        return f"NOT {_valid_ymd(f'replace({c}, {chr(39)}.{chr(39)}, {chr(39)}-{chr(39)})')}"
    if kind == "date10":
        return f"NOT {_valid_ymd(f'left({c}, 10)')}"
    if kind == "send_date":
        parts = f"string_split({c}, '/')"
        slashed = _valid_ymd(f"{parts}[3] || '-' || {parts}[2] || '-1'")
        return (
            f"CASE WHEN contains({c}, '/') THEN (len({parts}) >= 3 AND NOT {slashed}) "
            f"ELSE NOT {_valid_ymd(f'left({c}, 8) || {chr(39)}01{chr(39)}')} END"
        )
    if kind == "url":
        return (
            f"(strpos({c}, 'utm_medium=') = 0 OR strpos({c}, 'utm_campaign=') = 0 "
            f"OR strpos({c}, 'utm_campaign=') < strpos({c}, 'utm_medium='))"
        )
    raise ValueError(kind)


def _validation_sql() -> str:
    from attribly.sources.validation import CHECKS

    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_bad_check(k, c)})) AS bad_rows FROM {t}"
        for t, c, k in CHECKS
    ]
    return " UNION ALL ".join(parts)


VALIDATE_SOURCES_SQL = _validation_sql()

SUBSCRIPTION_CHAIN_ROOTS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT customer_purchase_order_number AS o, your_reference AS r FROM invoice_lines
  UNION ALL
  SELECT customer_purchase_order_number, your_reference FROM invoice_archive),
orders AS (SELECT DISTINCT o FROM pairs WHERE o IS NOT NULL),
links AS (
  SELECT DISTINCT p.o AS a, p.r AS b FROM pairs p JOIN orders ON orders.o = p.r
  WHERE p.o IS NOT NULL AND p.o <> p.r),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
  SELECT o, o FROM orders
  UNION
  SELECT reach.node, edges.b FROM reach JOIN edges ON edges.a = reach.other)
SELECT node AS order_number, min(other) AS root_order, count(DISTINCT other) AS group_size
FROM reach GROUP BY node
"""
