"""Dimension rules: countries, message types and transaction types."""

from __future__ import annotations

from pyspark.sql import Column

from attribly import config as cfg
from attribly.functions._sql import expr, ident, lit


def _in(values) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


def country_from_affixes(campaign: str, label: str) -> Column:
    """Country of a current-CRM campaign from the start of its name, else from
    the end of its label.  Case-sensitive; NULL parts match nothing."""
    whens = []
    for side, col in (("left", ident(campaign)), ("right", ident(label))):
        two, three = f"{side}({col}, 2)", f"{side}({col}, 3)"
        whens += [f"WHEN {two} = {lit(raw)} THEN {lit(mapped)}" for raw, mapped in cfg.AFFIX_REMAP]
        whens.append(f"WHEN {three} = {lit(cfg.AFFIX_SPACED_US)} THEN 'US'")
        whens.append(f"WHEN {two} IN {_in(cfg.AFFIX_COUNTRIES)} THEN {two}")
    return expr("CASE " + " ".join(whens) + f" ELSE {lit(cfg.AFFIX_DEFAULT)} END")


def country_from_name(country: str, campaign: str) -> Column:
    """Country of a legacy row from its country name, then a campaign prefix."""
    c = ident(country)
    whens = [f"WHEN {c} = {lit(name)} THEN {lit(code)}" for name, code in cfg.LEGACY_COUNTRY_NAMES]
    prefix, code = cfg.LEGACY_CAMPAIGN_PREFIX_COUNTRY
    whens.append(f"WHEN left({ident(campaign)}, {len(prefix)}) = {lit(prefix)} THEN {lit(code)}")
    return expr("CASE " + " ".join(whens) + f" ELSE {lit(cfg.LEGACY_COUNTRY_DEFAULT)} END")


def channel_type_current(channel: str) -> Column:
    """CRM channel to report type: 'Email' becomes 'EMAIL', the rest unchanged."""
    ch = ident(channel)
    return expr(f"CASE WHEN {ch} = {lit(cfg.CHANNEL_EMAIL_RAW)} THEN {lit(cfg.TYPE_EMAIL)} ELSE {ch} END")


def channel_type_legacy(flag: str) -> Column:
    """Legacy campaign flag to report type: 'MOBILE' is SMS, anything else
    (NULL included) e-mail."""
    return expr(
        f"CASE WHEN {ident(flag)} = {lit(cfg.LEGACY_MOBILE_FLAG)} THEN {lit(cfg.TYPE_SMS)} "
        f"ELSE {lit(cfg.TYPE_EMAIL)} END"
    )


def transaction_type(order_no: str, reference: str) -> Column:
    """First purchase, stand-alone purchase or subsequent subscription purchase."""
    o, r = ident(order_no), ident(reference)
    return expr(
        f"CASE WHEN {r} = {o} THEN {lit(cfg.TX_FIRST)} "
        f"WHEN length({r}) < 2 THEN {lit(cfg.TX_STANDALONE)} "
        f"ELSE {lit(cfg.TX_SUBSEQUENT)} END"
    )
