"""A stored report that takes in newly arrived rows by rewriting only the months they change.

Beside the report lies what it was computed from: monthly funnels, revenue and
traffic per tracking code, exchange rates and conflict keys, all far smaller than
the raw tables.  An update compares them with those of the new inputs and
follows each changed code, label and campaign to the report months it reaches.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attribly.config import ALL_MEASURES, DEFAULT_CONFIG, ReportConfig
from attribly.functions import legacy_join_code
from attribly.operators import attribution, crm, reconcile
from attribly.plans.pipeline import ReportPipeline
from attribly.plans.storage import materialize, table_path
from attribly.plans.store import SnapshotTable, source_tag
from attribly.plans.stored import report_months, report_table
from attribly.sources.schemas import ddl_schema

#: Intermediates of the pipeline that tell which months have changed.
STATE = ("crm_monthly", "revenue_monthly", "revenue_by_type", "web_monthly", "fx_rates")


def differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one side has more often than the other."""
    return before.exceptAll(after).unionByName(after.exceptAll(before))


def touched_months(before: dict[str, DataFrame], after: dict[str, DataFrame], legacy_campaigns: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> set[dt.date] | None:
    """Report months that may differ between two states of the inputs, or None if any may."""
    changed = {name: materialize(differing(before[name], after[name]), f"changed_{name}") for name in STATE}
    if changed["fx_rates"].limit(1).count():
        return None
    either = {name: before[name].unionByName(after[name]) for name in STATE}
    sends, changed_sends = either["crm_monthly"], changed["crm_monthly"]
    cut = F.lit(config.cutover)
    legacy = legacy_campaigns.withColumn("code", legacy_join_code("tracking_code"))

    labels = [crm.known_labels(state["crm_monthly"]) for state in (before, after)]
    facts = [side.agg(F.count(F.lit(1)) > 0, F.coalesce(F.max(F.col("delivery_label").isNull()), F.lit(False))).first() for side in labels]
    after_cutover = legacy.where(F.col("month") >= cut).select("month", F.upper("delivery_label").alias("delivery_label"))
    if facts[0] == facts[1]:  # else NOT IN changes for every label
        after_cutover = after_cutover.join(differing(*labels), "delivery_label", "left_semi")

    sent_codes = differing(*(state["crm_monthly"].select("code").distinct() for state in (before, after)))
    revenue = either["revenue_monthly"].select("code", "month")
    moved = changed["revenue_monthly"].select("code", "month")
    months = [
        changed_sends.select("month"),
        moved.unionByName(changed["web_monthly"].select("code", "month")).join(sends, ["code", "month"], "left_semi").select("month"),
        moved.unionByName(revenue.join(sent_codes, "code", "left_semi")).join(legacy, "code", "left_semi").select("month"),
        attribution.attribute_deferred(changed_sends, either["revenue_by_type"], config).select("date"),
        attribution.attribute_deferred(sends, changed["revenue_by_type"], config).select("date"),
        after_cutover.select("month"),
    ]
    return {r[0] for r in reduce(DataFrame.union, months).distinct().collect()}


class StoredReport:
    """The report at ``root`` with the state that its next update needs."""

    def __init__(self, spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG):
        self.spark, self.root, self.config = spark, root, config
        self.table = report_table(spark, os.path.join(root, "report"))

    def _state(self, name: str, schema: StructType) -> SnapshotTable:
        return SnapshotTable(self.spark, os.path.join(self.root, "state", name), schema)

    def update(self, pipeline: ReportPipeline) -> list[dt.date | None]:
        """Make the stored report that of ``pipeline``; returns the months written.

        Invoices, web hits and sends may have changed since the last update, the other tables not.
        The report changes before the state does: if a run stops in between,
        the next one finds the same months again.
        """
        now = {name: materialize(getattr(pipeline, name), name) for name in STATE}
        stored = {name: self._state(name, df.schema) for name, df in now.items()}
        stored_keys = self._state("conflict_keys", ddl_schema("date date, campaign string, key string"))
        months = None
        if self.table.folders() and stored_keys.latest_version():
            months = touched_months({name: t.read() for name, t in stored.items()}, now, pipeline.sources["legacy_campaigns"], self.config)
        if months is not None:
            if not months:
                return []
            touched = F.col("date").isin([m for m in months if m is not None]) | (F.col("date").isNull() & F.lit(None in months))
            merged = materialize(pipeline.merge_sources.where(touched), "merged_rows")
            old = stored_keys.read()
            keys = materialize(old.where(~F.coalesce(touched, F.lit(False))).unionByName(reconcile.conflict_keys(merged)), "conflict_keys")
            if _key_facts(old) != _key_facts(keys):
                months = None  # whether keys exist at all, or one is NULL, decides over every row
        if months is None:
            keys = materialize(reconcile.conflict_keys(pipeline.merged_materialized), "conflict_keys")
            report = pipeline.campaign_report
            self.table.write(report)
            months = report_months(self.table.read())
        else:
            resolved = reconcile.project_report(reconcile.resolve_conflicts(merged, keys))
            untracked = reconcile.untracked_rows(pipeline.sources["untracked_conversions"]).where(touched)
            self.table.write(resolved.unionByName(untracked), months)
        for name, table in stored.items():
            table.write(now[name])
        stored_keys.write(keys)
        return sorted(months, key=str)


def _key_facts(keys: DataFrame) -> tuple[bool, bool]:
    return tuple(keys.agg(F.count(F.lit(1)) > 0, F.count_if(F.col("key").isNull()) > 0).first())


def month_changes(before: DataFrame, after: DataFrame, rewritten: list[dt.date | None]) -> DataFrame:
    """Per month: its rows in two states of the report, whether they differ, measures
    compared to the cent, and whether the month was written anew."""
    sides = [report.withColumns({m: F.round(m, 2) for m in ALL_MEASURES}).withColumn("_after", F.lit(side)) for side, report in ((0, before), (1, after))]
    rows = sides[0].unionByName(sides[1])
    equal = rows.groupBy(*before.columns).agg(F.sum("_after").alias("_new"), F.count(F.lit(1)).alias("_all"))
    written = F.col("date").isin([m for m in rewritten if m is not None]) | (F.col("date").isNull() & F.lit(None in rewritten))
    return equal.groupBy("date").agg(
        F.sum(F.col("_all") - F.col("_new")).alias("rows_before"), F.sum("_new").alias("rows_after"), F.max(F.col("_all") != 2 * F.col("_new")).alias("changed")
    ).withColumn("rewritten", F.coalesce(written, F.lit(False)))


def report_incremental_update_job(
    spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG, as_of: dt.datetime = dt.datetime(2025, 8, 1)
) -> DataFrame:
    """Store the report as it was at ``as_of``, take in all rows that arrived later, and
    say which months that changed."""
    now = ReportPipeline.from_dir(spark, source_dir, config)
    root = table_path(spark, "tables", f"report_incremental-{source_tag(now.sources.fingerprint(), config.cutover_str, str(config.fx_year), str(as_of))}")
    report = StoredReport(spark, root, config)
    report.update(ReportPipeline(now.sources.as_of(as_of), config))
    before = materialize(report.table.read(), "report_before")
    written = report.update(now)
    return month_changes(before, report.table.read(), written)
