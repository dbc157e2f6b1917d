"""Learned country for campaigns the country rules leave unresolved.

Rows whose country the rules resolve (current-CRM affixes, legacy country
names) train a multinomial naive Bayes model over word tokens of the campaign
name, delivery label and tracking code.  Training is a token count per
(token, country); scoring joins each unresolved row's tokens to those counts.
Everything is Spark aggregation and joins; the only driver-side data is the
per-country prior table, whose size is bounded by the number of countries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribly.config import AFFIX_DEFAULT, AFFIX_REMAP, LEGACY_COUNTRY_DEFAULT
from attribly.functions import country_from_affixes, country_from_name, legacy_join_code

UNRESOLVED = (AFFIX_DEFAULT, LEGACY_COUNTRY_DEFAULT)
ROW_KEY = ("source", "campaign", "delivery_label", "tracking_code")


def campaign_rows(crm_monthly: DataFrame, legacy_campaigns: DataFrame) -> DataFrame:
    """Distinct campaign rows of both tools, spelled as in the report, with the
    country their rules give and the code as stored."""
    crm = crm_monthly.select(
        F.lit("crm").alias("source"),
        F.upper("campaign").alias("campaign"),
        F.upper("delivery_label").alias("delivery_label"),
        F.col("code").alias("tracking_code"),
        F.col("code").alias("stored_code"),
        country_from_affixes("campaign", "delivery_label").alias("rule_country"),
    )
    legacy = legacy_campaigns.select(
        F.lit("legacy").alias("source"),
        F.upper("campaign").alias("campaign"),
        F.upper("delivery_label").alias("delivery_label"),
        legacy_join_code("tracking_code").alias("tracking_code"),
        F.col("tracking_code").alias("stored_code"),
        country_from_name("country", "campaign").alias("rule_country"),
    )
    return crm.unionByName(legacy).distinct()


def tokens(*cols: str) -> Column:
    """Distinct upper-cased alphanumeric tokens of the given text columns, the
    spellings of a country code read as one."""
    text = F.upper(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols]))

    def one_spelling(token: Column) -> Column:
        for raw, country in AFFIX_REMAP:
            token = F.when(token == raw, country).otherwise(token)
        return token

    return F.array_distinct(F.transform(F.filter(F.split(text, "[^A-Z0-9]+"), lambda t: t != ""), one_spelling))


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Token counts per country and per-country totals (documents, tokens)."""
    tok = labelled.select(F.col("rule_country").alias("country"), F.explode(tokens("campaign", "delivery_label", "tracking_code")).alias("token"))
    token_counts = tok.groupBy("token", "country").agg(F.count(F.lit(1)).alias("n"))
    docs = labelled.groupBy(F.col("rule_country").alias("country")).agg(F.count(F.lit(1)).alias("docs"))
    tok_tot = tok.groupBy("country").agg(F.count(F.lit(1)).alias("tokens"))
    priors = docs.join(tok_tot, "country", "left").fillna(0, ["tokens"])
    return token_counts, priors


def predict(rows: DataFrame, token_counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Most probable country per row, with its posterior probability; no rows
    when the model was trained on none."""
    prior_rows = priors.collect()  # one row per country: bounded by the country list
    vocab = token_counts.select("token").distinct().count()
    total_docs = sum(r["docs"] for r in prior_rows) or 1
    base = F.array(*[
        F.struct(
            F.lit(r["country"]).alias("country"),
            F.lit(math.log(r["docs"] / total_docs)).alias("log_prior"),
            F.lit(-math.log(r["tokens"] + vocab + 1)).alias("log_unseen"),
        )
        for r in prior_rows
    ]).cast("array<struct<country:string,log_prior:double,log_unseen:double>>")
    keyed = rows.select(*ROW_KEY, tokens("campaign", "delivery_label", "tracking_code").alias("_tokens"))
    per_country = keyed.select(*ROW_KEY, F.size("_tokens").alias("_ntok"), F.explode(base).alias("c")).select(
        *ROW_KEY,
        F.col("c.country").alias("country"),
        (F.col("c.log_prior") + F.col("_ntok") * F.col("c.log_unseen")).alias("base_score"),
    )
    seen = (
        keyed.select(*ROW_KEY, F.explode("_tokens").alias("token"))
        .join(token_counts, "token")
        .groupBy(*[F.col(k).alias(k) for k in ROW_KEY], "country")
        .agg(F.sum(F.log1p(F.col("n").cast("double"))).alias("seen_score"))
    )
    cond = [per_country[k].eqNullSafe(seen[k]) for k in ROW_KEY] + [per_country["country"] == seen["country"]]
    scored = per_country.join(seen, cond, "left").select(
        *[per_country[k] for k in ROW_KEY],
        per_country["country"],
        (F.col("base_score") + F.coalesce(F.col("seen_score"), F.lit(0.0))).alias("score"),
    )
    w = Window.partitionBy(*ROW_KEY)
    ranked = scored.select(
        "*",
        F.row_number().over(w.orderBy(F.col("score").desc(), F.col("country"))).alias("_r"),
        F.max("score").over(w).alias("_best"),
    ).withColumn("_p", F.exp(F.col("score") - F.col("_best")))
    return (
        ranked.groupBy(*ROW_KEY)
        .agg(
            F.max_by("country", F.when(F.col("_r") == 1, F.lit(1)).otherwise(F.lit(0))).alias("predicted_country"),
            (F.lit(1.0) / F.sum("_p")).alias("confidence"),
        )
    )


def country_inference(crm_monthly: DataFrame, legacy_campaigns: DataFrame) -> DataFrame:
    """Predicted country of every campaign row the rules leave unresolved, keyed
    by the report's campaign, label and code.  The report shows legacy codes both
    as stored and in their join form, so both are listed."""
    rows = campaign_rows(crm_monthly, legacy_campaigns)
    labelled = rows.where(~F.col("rule_country").isin(*UNRESOLVED))
    unresolved = rows.where(F.col("rule_country").isin(*UNRESOLVED)).withColumn(
        "tracking_code", F.explode(F.array_distinct(F.array("tracking_code", "stored_code")))
    ).select(*ROW_KEY).distinct()
    token_counts, priors = train(labelled)
    return predict(unresolved, token_counts, priors)


def holdout_accuracy(crm_monthly: DataFrame, legacy_campaigns: DataFrame, test_share: float = 0.2) -> float:
    """Accuracy on a deterministic hash split of the rule-resolved rows."""
    labelled = campaign_rows(crm_monthly, legacy_campaigns).where(~F.col("rule_country").isin(*UNRESOLVED))
    bucket = F.pmod(F.xxhash64(*ROW_KEY), F.lit(1000)) < F.lit(int(test_share * 1000))
    train_rows, test_rows = labelled.where(~bucket), labelled.where(bucket)
    token_counts, priors = train(train_rows)
    pred = predict(test_rows, token_counts, priors)
    cond = [pred[k].eqNullSafe(test_rows[k]) for k in ROW_KEY]
    j = pred.join(test_rows, cond)
    row = j.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("predicted_country") == F.col("rule_country"), 1)).alias("ok")).first()
    return row["ok"] / row["n"] if row["n"] else float("nan")
