"""Planning queries: volume bins, optimal volume, calendar MOIC targets,
seasonal break-even and the break-even histogram, for one or all segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators import planning, reports
from tierwise.plans.pipeline import BreakEven

BIN_COLUMNS = ["tier", "month", "originations", "ROI", "conversion_rate", "conversion_trend",
               "net_bad_debt_per_loan", "vol_decile"]
OPTIMAL_COLUMNS = ["tier", "vol_decile", "optimal_loans", "ROI", "avg_bad_debt_per_loan",
                   "avg_conv_trend", "avg_conv_rate"]
TARGET_COLUMNS = ["tier", "month_num", "month_of_year", "avg_funded_per_loan",
                  "profit_target", "loans_to_MOIC", "funding_to_MOIC"]


def volume_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.volume_bins(BreakEven(spark, source_dir).panel()).select(*BIN_COLUMNS)


def volume_bin_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.volume_bin_stats(planning.volume_bins(BreakEven(spark, source_dir).panel()))


def optimal_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    stats = planning.volume_bin_stats(planning.volume_bins(job.panel()))
    return planning.optimal_volume(stats, moic=job.params.moic).select(*OPTIMAL_COLUMNS)


def segment_optimal_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    by = ["segment"]
    stats = planning.volume_bin_stats(planning.volume_bins(job.segment_panels, by), by)
    return planning.optimal_volume(stats, by, moic=job.params.moic).select(
        "segment", *OPTIMAL_COLUMNS)


def volume_plan_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the advised volume of each month so far compares with the month that followed."""
    job = BreakEven(spark, source_dir)
    last = job.panel().agg(F.max("month")).first()[0]
    return planning.volume_plan_backtest(job.panel(), last, job.params.moic)


def calendar_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.calendar_profile(BreakEven(spark, source_dir).panel())


def moic_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    return planning.moic_targets(job.panel(), moic=job.params.moic).select(*TARGET_COLUMNS)


def segment_moic_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    return planning.moic_targets(job.segment_panels, ["segment"], moic=job.params.moic).select(
        "segment", *TARGET_COLUMNS)


def target_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    targets = planning.moic_targets(job.panel(), moic=job.params.moic)
    return planning.target_matrices(targets, job.tier_labels())


def default_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.default_quartiles(BreakEven(spark, source_dir).panel()).select(
        "tier", "month", "default_rate", "default_rate_quartile")


def seasonal_break_even(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seasonal_break_even(BreakEven(spark, source_dir).panel())


def portfolio_break_even(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.portfolio_break_even(BreakEven(spark, source_dir).panel())


def break_even_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.break_even_histogram(BreakEven(spark, source_dir).panel())


def lead_volume_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.lead_volume_panel(BreakEven(spark, source_dir).panel())


def weekly_lead_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_lead_cost(BreakEven(spark, source_dir).tiered())
