"""Seasonality and margin-driver queries: STL of volumes, spline features,
month-on-month changes and the two ridge models, per tier or per group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions import safe_div
from tierwise.operators import checks, drivers, economics, reports, seasonality
from tierwise.params import DEFAULT
from tierwise.plans.pipeline import BreakEven
from tierwise.sources.tables import read_table
from tierwise.storage import cut_lineage, new_table_path

STL_COLUMNS = ["month", "observed", "trend", "seasonal", "residual", "short_series"]


def _origination_stl(panel: DataFrame, keys: list[str], min_rows: int = 1) -> DataFrame:
    return seasonality.decompose(panel, keys, "month", "originations", period=12,
                                 min_rows=min_rows)


def lead_volume_stl(spark: SparkSession, source_dir: str) -> DataFrame:
    vol = reports.lead_volume_panel(BreakEven(spark, source_dir).panel())
    return seasonality.decompose(vol, ["tier"], "month", "leads", period=13).select(
        "tier", *STL_COLUMNS)


def origination_stl(spark: SparkSession, source_dir: str) -> DataFrame:
    return _origination_stl(BreakEven(spark, source_dir).panel(), ["tier"]).select(
        "tier", *STL_COLUMNS)


def spline_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    stl = _origination_stl(BreakEven(spark, source_dir).panel(), ["tier"])
    return seasonality.spline_basis(stl, ["tier"]).select(
        "tier", "month", "seasonal", *drivers.SPLINE_FEATURES)


def model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    return drivers.model_rows(job.panel(), min_rows=job.params.min_model_rows)


def margin_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    rows = drivers.model_rows(job.panel(), min_rows=job.params.min_model_rows)
    return drivers.margin_drivers(rows, alphas=job.params.ridge_alphas)


def _aligned(job: BreakEven) -> DataFrame:
    panel = job.panel()
    rows = drivers.model_rows(panel, min_rows=job.params.min_model_rows)
    splines = seasonality.spline_basis(_origination_stl(panel, ["tier"]), ["tier"])
    return drivers.aligned_design(rows, splines)


def aligned_design(spark: SparkSession, source_dir: str) -> DataFrame:
    return _aligned(BreakEven(spark, source_dir))


def seasonal_margin_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    return drivers.seasonal_margin_drivers(_aligned(job), alphas=job.params.ridge_alphas)


def coefficient_table(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    rows = drivers.model_rows(job.panel(), min_rows=job.params.min_model_rows)
    ridge = drivers.margin_drivers(rows, alphas=job.params.ridge_alphas)
    spline = drivers.seasonal_margin_drivers(_aligned(job), alphas=job.params.ridge_alphas)
    return drivers.coefficient_table({"ridge": ridge, "spline": spline})


def weekly_cost_stl(spark: SparkSession, source_dir: str) -> DataFrame:
    weekly = reports.weekly_lead_cost(BreakEven(spark, source_dir).tiered())
    weekly = weekly.withColumn("_series", F.lit(1))
    return seasonality.decompose(weekly, ["_series"], "week_end", "lead_cost", period=52,
                                 seasonal=13, robust=False).select(
        "week_end", "observed", "trend", "seasonal", "residual", "short_series")


def segment_margin_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    rows = drivers.model_rows(job.segment_panels, ["segment"], job.params.min_model_rows)
    return drivers.margin_drivers(rows, ["segment"], alphas=job.params.ridge_alphas)


def _group_unit(job: BreakEven, group: str) -> DataFrame:
    """Unit economics of every (group, tier, month) of the chosen segment."""
    panel = economics.tier_month(job.tiered(), by=[group])
    unit = economics.unit_economics(panel)
    return cut_lineage(economics.conversion_trend(unit, by=[group]))


def provider_origination_stl(spark: SparkSession, source_dir: str) -> DataFrame:
    unit = _group_unit(BreakEven(spark, source_dir), "LeadProvider")
    return _origination_stl(unit, ["LeadProvider", "tier"], min_rows=3).select(
        "LeadProvider", "tier", *STL_COLUMNS)


def provider_margin_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    job = BreakEven(spark, source_dir)
    rows = drivers.model_rows(_group_unit(job, "LeadProvider"), ["LeadProvider"],
                              job.params.min_model_rows)
    return drivers.margin_drivers(rows, ["LeadProvider"], alphas=job.params.ridge_alphas)


def affiliate_margin_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The margin-driver ridge model per affiliate and tier: which suppliers'
    margins move with their volume. One affiliate may deliver a large share of
    leads; its panel is still one row per tier and month, so each fit is small."""
    job = BreakEven(spark, source_dir)
    rows = drivers.model_rows(_group_unit(job, "affiliateID"), ["affiliateID"],
                              job.params.min_model_rows)
    return drivers.margin_drivers(rows, ["affiliateID"], alphas=job.params.ridge_alphas)


def loaded_driver_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """What moves each tier's margin once the cost of checking applications is included.

    Stores the tier-month panel with both check costs, then fits the changes, with that of
    the underwriting cost, and the seasonal features of the same month.
    """
    job = BreakEven(spark, source_dir)
    costed = checks.with_check_costs(job.tiered(), read_table(spark, source_dir, "application_costs"))
    unit = economics.loaded_unit_economics(costed, checks.CHECK_COSTS)
    path = f"{out_dir or new_table_path(spark, 'loaded_driver_report')}/tier_month_panel"
    unit.withColumns({f"{c}_per_loan": safe_div(c, "originations") for c in checks.CHECK_COSTS}).write.mode(
        "overwrite").parquet(path)
    panel = spark.read.parquet(path)
    rows = drivers.model_rows(panel, min_rows=job.params.min_model_rows, extra={"d_uw_cost": "uw_cost_per_loan"})
    splines = seasonality.spline_basis(_origination_stl(panel, ["tier"]), ["tier"])
    return drivers.seasonal_margin_drivers(
        drivers.aligned_design(rows, splines, align="month"), alphas=job.params.ridge_alphas,
        features=[*drivers.DELTA_FEATURES[:-1], "d_uw_cost", drivers.DELTA_FEATURES[-1]])


HISTORY_START = dt.datetime(2022, 3, 1)


def long_run_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend and season of leads and originations per segment and tier since the first sales."""
    params = DEFAULT.with_(sale_start=HISTORY_START)
    series = ["segment", "tier"]
    panel = seasonality.fill_months(BreakEven(spark, source_dir, params).segment_panels, series,
                                    ["leads", "originations"], params.sale_start.date(), params.sale_end.date())
    parts = [seasonality.decompose(panel, series, "month", measure, period).select(
        *series, F.lit(measure).alias("measure"), "month", *seasonality.COMPONENTS)
        for measure, period in (("leads", 13), ("originations", 12))]
    return parts[0].unionByName(parts[1])
