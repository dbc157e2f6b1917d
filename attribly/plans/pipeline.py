"""The report pipeline: every intermediate of the report, built once per run.

:class:`ReportPipeline` wires the operators together in the report's data flow::

    crm_sends -> latest_upload -> crm_monthly -> known_labels
    web_tracking -> web_monthly ; web_tracking -> order_code_map
    invoice_lines, exchange_rates, org_countries -> fx_rates
    invoice_lines, invoice_archive, customer_segments -> stitch_sales
        -> match_orders(web order codes) -> rates attached -> invoice_revenue
        -> revenue_monthly ; revenue_by_type
    same-month, legacy, recurring and deferred branches -> merge_sources
        -> conflict_keys -> resolved rows -> report (+ untracked conversions)

Each attribute is a lazily built DataFrame.  The three intermediates that
several branches read (``crm_monthly``, ``invoice_revenue`` and the merged
rows) are written once under the shared checkpoint folder when
``share_intermediates`` is on, which runs the plan up to them at the moment
the attribute is first used; everything else runs only on an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribly.config import DEFAULT_CONFIG, ReportConfig
from attribly.operators import attribution, crm, legacy, reconcile, sales, web
from attribly.plans.storage import materialize
from attribly.sources import Sources, load_sources


class ReportPipeline:
    """The report's intermediates over one set of inputs.

    ``share_intermediates`` writes the intermediates that several branches
    read (the monthly CRM funnel, the invoice-level revenue and the merged
    rows) once under the shared checkpoint folder; turn it off when only one
    intermediate is wanted, so nothing is written on its behalf.
    """

    def __init__(
        self,
        sources: Sources,
        config: ReportConfig = DEFAULT_CONFIG,
        on_malformed_url: str = "error",
        share_intermediates: bool = True,
    ):
        self.sources = sources
        self.config = config
        self.on_malformed_url = on_malformed_url
        self.share_intermediates = share_intermediates

    @classmethod
    def from_dir(
        cls,
        spark: SparkSession,
        source_dir: str,
        config: ReportConfig = DEFAULT_CONFIG,
        share_intermediates: bool = True,
    ) -> "ReportPipeline":
        return cls(load_sources(spark, source_dir), config, share_intermediates=share_intermediates)

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.share_intermediates else df

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    # --- size bounds of the fixed lookup tables (counted from Parquet footers)
    @cached_property
    def exchange_rate_rows(self) -> int:
        return self.sources.rows("exchange_rates")

    @cached_property
    def segment_rows(self) -> int:
        return self.sources.rows("customer_segments")

    @cached_property
    def country_rows(self) -> int:
        return self.sources.rows("org_countries")

    @property
    def fx_row_bound(self) -> int:
        # fx_rates is a distinct projection of rate rows joined to the countries
        # of their org: at most one output row per (rate row, country row).
        return self.exchange_rate_rows * max(self.country_rows, 1)

    # --- CRM
    @cached_property
    def latest_upload(self) -> DataFrame:
        return crm.latest_upload(self.sources["crm_sends"], self.on_malformed_url)

    @cached_property
    def crm_monthly(self) -> DataFrame:
        """Written once: the three attribution branches and the label set all
        read it, each with its own filters."""
        return self._shared(crm.crm_monthly(self.latest_upload), "crm_monthly")

    @cached_property
    def known_labels(self) -> DataFrame:
        return crm.known_labels(self.crm_monthly)

    # --- web
    @cached_property
    def web_monthly(self) -> DataFrame:
        return web.web_monthly(self.sources["web_tracking"])

    @cached_property
    def order_code_map(self) -> DataFrame:
        return web.order_code_map(self.sources["web_tracking"])

    # --- billing
    @cached_property
    def fx_rates(self) -> DataFrame:
        return sales.fx_rates(
            self.sources["invoice_lines"],
            self.sources["exchange_rates"],
            self.sources["org_countries"],
            self.config,
            rates_row_bound=self.exchange_rate_rows,
        )

    @cached_property
    def stitch_sales(self) -> DataFrame:
        return sales.stitch_sales(
            self.sources["invoice_lines"],
            self.sources["invoice_archive"],
            self.sources["customer_segments"],
            self.config,
            segments_row_bound=self.segment_rows,
        )

    @cached_property
    def frequent_order_ids(self) -> list[str]:
        """Read from the raw extracts, which costs less than summing up the invoices for it."""
        return sales.frequent_order_ids(self.sources["invoice_lines"], self.sources["invoice_archive"])

    @cached_property
    def match_orders(self) -> DataFrame:
        # The raw (order, code) pairs: the match builds each order's code set
        # in one aggregation instead of a distinct followed by a grouping.
        return sales.match_orders(self.stitch_sales, web.order_code_pairs(self.sources["web_tracking"]), self.frequent_order_ids)

    @cached_property
    def rated_sales(self) -> DataFrame:
        return sales.attach_rates(
            self.match_orders, self.fx_rates, self.config.broadcast_row_limit, self.fx_row_bound
        )

    @cached_property
    def invoice_revenue(self) -> DataFrame:
        """Written once: both revenue aggregates, and through them three
        branches, read it, so the invoice extracts are scanned once."""
        return self._shared(sales.invoice_revenue(self.rated_sales), "invoice_revenue")

    @cached_property
    def revenue_monthly(self) -> DataFrame:
        return sales.revenue_monthly(self.invoice_revenue)

    @cached_property
    def revenue_by_type(self) -> DataFrame:
        return sales.revenue_by_type(self.invoice_revenue)

    # --- branches
    @cached_property
    def attribute_same_month(self) -> DataFrame:
        return attribution.attribute_same_month(self.crm_monthly, self.revenue_monthly, self.web_monthly, self.config)

    @cached_property
    def attribute_deferred(self) -> DataFrame:
        return attribution.attribute_deferred(self.crm_monthly, self.revenue_by_type, self.config)

    @cached_property
    def attribute_recurring(self) -> DataFrame:
        return attribution.attribute_recurring(
            self.crm_monthly, self.revenue_monthly, self.sources["legacy_campaigns"], self.config
        )

    @cached_property
    def exclude_migrated(self) -> DataFrame:
        return legacy.exclude_migrated(self.sources["legacy_campaigns"], self.known_labels, self.config)

    @cached_property
    def legacy_monthly(self) -> DataFrame:
        return legacy.legacy_monthly(self.exclude_migrated, self.fx_rates, self.config, self.fx_row_bound)

    # --- reconciliation
    @cached_property
    def merge_sources(self) -> DataFrame:
        return reconcile.merge_sources(
            self.attribute_same_month, self.legacy_monthly, self.attribute_recurring, self.attribute_deferred
        )

    @cached_property
    def conflict_keys(self) -> DataFrame:
        return reconcile.conflict_keys(self.merge_sources)

    @cached_property
    def merged_materialized(self) -> DataFrame:
        """The merged rows written once, since the conflict keys and the
        resolution pass both read them."""
        return self._shared(self.merge_sources, "merged_rows")

    @cached_property
    def report_with_origin(self) -> DataFrame:
        """Report rows plus ``untracked``: true for the appended cookieless
        conversions."""
        merged = self.merged_materialized
        resolved = reconcile.project_report(reconcile.resolve_conflicts(merged, reconcile.conflict_keys(merged)))
        untracked = reconcile.untracked_rows(self.sources["untracked_conversions"])
        return resolved.withColumn("untracked", F.lit(False)).unionByName(
            untracked.withColumn("untracked", F.lit(True))
        )

    @cached_property
    def campaign_report(self) -> DataFrame:
        return self.report_with_origin.drop("untracked")
