"""Data-quality, funnel and approximate-summary queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import approx, audits
from tierwise.plans.pipeline import BreakEven
from tierwise.sources.tables import load_sources
from tierwise.storage import cut_lineage


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.source_key_audit(load_sources(spark, source_dir))


def lead_funnel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.lead_funnel_monthly(load_sources(spark, source_dir))


def segment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.segment_mix(BreakEven(spark, source_dir).clean)


def fact_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.fact_grain_check(BreakEven(spark, source_dir).fact)


def sale_window_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.sale_window_misses(BreakEven(spark, source_dir).fact)


def cost_deciles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate cost deciles from monthly sketches, for which the extract runs once."""
    return approx.cost_deciles_approx(cut_lineage(approx.cost_sketches(BreakEven(spark, source_dir).clean), "cost-sketches"))


def provider_cost_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.provider_cost_quantiles_approx(BreakEven(spark, source_dir).clean)


def distinct_leads_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.distinct_leads_approx(BreakEven(spark, source_dir).tiered())


def store_code_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.store_code_variants(load_sources(spark, source_dir).leads)
