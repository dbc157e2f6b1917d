"""End-to-end plans: the report pipeline, per-query jobs and stored tables."""

from attribly.plans.pipeline import ReportPipeline

__all__ = ["ReportPipeline"]
