"""Queries on what margins came from, what was taken back, and what is still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import audits, default_risk, extract, returns, tiers
from tierwise.plans import breakeven
from tierwise.plans.pipeline import BreakEven
from tierwise.sources.tables import load_sources
from tierwise.storage import cut_lineage, new_table_path


def margin_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """What moved each segment's net margin per loan from month to month."""
    return returns.margin_bridge(BreakEven(spark, source_dir).segment_panels)


def matured_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projected final profit of each month's leads, at every past month and now."""
    vintages = cut_lineage(breakeven.vintage_profit(spark, source_dir), "vintages")
    return returns.matured_profit(vintages, BreakEven(spark, source_dir).params.sale_end.date().replace(day=1))


def reversal_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The break-even panel net of reversed payments, with loans whose first payment bounced."""
    job = BreakEven(spark, source_dir)
    return returns.reversal_report(job.ranked, job.sources.loans, job.sources.payments)


def lead_spend_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where all money paid for leads went, accepted or not."""
    src = load_sources(spark, source_dir)
    return audits.lead_spend_audit(src.leads, src.lead_sales, src.responses)


def expected_defaults(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each funded loan's risk of first-payment default; the model's weights are stored under ``out_dir``."""
    job = BreakEven(spark, source_dir)
    defaults = extract.first_payment_defaults(job.sources.loans, job.sources.payment_schedule, job.params)
    ranked = tiers.cost_deciles(tiers.clean_leads(job.fact).select("lead_id", "acquisition_cost", "LoanID", "fundedAmount", "is_originated",
                                                                   *default_risk.TRAITS[1:]), job.params.deciles)
    rows = cut_lineage(default_risk.with_outcomes(ranked.filter("is_originated = 1"), defaults, job.params), "funded-rows")
    scored, weights = default_risk.fit_default_risk(rows)
    weights.write.mode("overwrite").parquet(f"{out_dir or new_table_path(spark, 'default_risk')}/weights")
    return scored.select("lead_id", "LoanID", "fundedAmount", "outcome", "default_risk", "expected_loss")
