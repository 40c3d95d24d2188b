"""Jobs that store their results as tables in the shared folder.

Each writes Parquet under a fresh folder of the cluster's shared checkpoint
location (``spark.checkpoint.dir``), or under ``out_dir`` when given, and
returns the stored result as read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators import drivers, extract, planning, reports, seasonality
from tierwise.operators.economics import PANEL_MEASURES, UNIT_ECONOMICS_COLUMNS
from tierwise.plans.pipeline import BreakEven
from tierwise.sources.colocated import LeadBuckets
from tierwise.sources.files import write_month_partitions
from tierwise.sources.tables import load_sources
from tierwise.storage import cut_lineage, new_table_path

REPORT_COLUMNS = ["tier", "month", *PANEL_MEASURES,
                  *[c for c in UNIT_ECONOMICS_COLUMNS
                    if c not in ("tier", "month", "leads", "originations", "bad_principal",
                                 "lead_cost_per_loan", "cost_per_loan",
                                 "total_variable_cost")]]
REPORT_COLUMNS.insert(REPORT_COLUMNS.index("net_margin_per_loan"), "conversion_trend")


def write_fact_table(fact: DataFrame, path: str) -> DataFrame:
    """Store the fact, sorted by lead id descending (a range-partitioned sort).

    A row hash breaks ties, so the many rows of one lead (repeated child rows
    multiply them) can span several tasks instead of one.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    fact.orderBy(F.col("lead_id").desc(), row_hash).write.mode("overwrite").parquet(path)
    return fact.sparkSession.read.parquet(path)


def lead_fact(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the lead fact from the nine tables and store it as a table."""
    job = BreakEven(spark, source_dir)
    return write_fact_table(job.fact, out_dir or new_table_path(spark, "lead_fact"))


def collated_lead_fact(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the lead fact as a database that ignores letter case would return it."""
    fact = extract.lead_fact(load_sources(spark, source_dir).preload(), ignore_case=True)
    return write_fact_table(fact, out_dir or new_table_path(spark, "collated_lead_fact"))


def colocated_lead_fact(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the lead-keyed tables by lead id, then build the lead fact from them without shuffling them again."""
    base = out_dir or new_table_path(spark, "colocated_lead_fact")
    src = load_sources(spark, source_dir).preload()
    stored = LeadBuckets(f"{base}/sources", int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored.store(src)
    return write_fact_table(extract.lead_fact(stored.open(spark, src)), f"{base}/lead_fact")


def break_even_report(spark: SparkSession, source_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Source tables -> stored fact -> clean rows -> segment panel with unit
    economics and conversion trend, stored for the planning and model jobs."""
    base = out_dir or new_table_path(spark, "break_even_report")
    job = BreakEven(spark, source_dir)
    stored = write_fact_table(job.fact, f"{base}/lead_fact")
    job = BreakEven(spark, source_dir, params=job.params, sources=job.sources, fact=stored)
    # The stored panel has all columns that the planning and model jobs read.
    job.panel().write.mode("overwrite").parquet(f"{base}/tier_month_panel")
    return spark.read.parquet(f"{base}/tier_month_panel").select(*REPORT_COLUMNS)


def fact_month_partitions(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Store the clean fact partitioned by lead month (dynamic overwrite)."""
    path = out_dir or new_table_path(spark, "fact_by_month")
    clean = BreakEven(spark, source_dir).clean.select(
        "lead_id", "LoanID", "NC_flg", "Store_Type", "acquisition_cost", "lead_date",
        "is_originated", "first_payment_default", "month")
    write_month_partitions(clean, path)
    return spark.read.parquet(path).select(*clean.columns)


def _store_all(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each table under ``base`` and return (table_name, path, rows) read back."""
    parts = []
    for name, df in tables.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def planning_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Optimal volume, calendar MOIC targets and matrices, seasonal break-even,
    portfolio break-even and the histogram, stored side by side."""
    base = out_dir or new_table_path(spark, "planning_report")
    job = BreakEven(spark, source_dir)
    panel = job.panel()
    targets = planning.moic_targets(panel, moic=job.params.moic)
    stats = planning.volume_bin_stats(planning.volume_bins(panel))
    tables = {
        "optimal_volume": planning.optimal_volume(stats, moic=job.params.moic),
        "volume_bin_stats": stats,
        "moic_targets": targets,
        "target_matrices": planning.target_matrices(targets, job.tier_labels()),
        "seasonal_break_even": reports.seasonal_break_even(panel),
        "portfolio_break_even": reports.portfolio_break_even(panel),
        "break_even_histogram": reports.break_even_histogram(panel),
    }
    return _store_all(spark, tables, base)


def margin_driver_report(spark: SparkSession, source_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Decompose volumes, build changes and spline features, fit both ridge
    models per tier and store them with the long coefficient table."""
    base = out_dir or new_table_path(spark, "margin_driver_report")
    job = BreakEven(spark, source_dir)
    panel = job.panel()
    volume = reports.lead_volume_panel(panel)
    lead_stl = seasonality.decompose(volume, ["tier"], "month", "leads", period=13)
    # Each decomposition and fit is stored once and read by the later steps.
    orig_stl = cut_lineage(
        seasonality.decompose(panel, ["tier"], "month", "originations", period=12),
        "origination_stl")
    rows = drivers.model_rows(panel, min_rows=job.params.min_model_rows)
    splines = seasonality.spline_basis(orig_stl, ["tier"])
    design = drivers.aligned_design(rows, splines)
    ridge = cut_lineage(drivers.margin_drivers(rows, alphas=job.params.ridge_alphas),
                        "margin_drivers")
    spline = cut_lineage(drivers.seasonal_margin_drivers(design, alphas=job.params.ridge_alphas),
                         "seasonal_margin_drivers")
    tables = {
        "lead_volume_stl": lead_stl,
        "origination_stl": orig_stl,
        "margin_drivers": ridge,
        "seasonal_margin_drivers": spline,
        "coefficient_table": drivers.coefficient_table({"ridge": ridge, "spline": spline}),
    }
    _store_all(spark, tables, base)
    return spark.read.parquet(f"{base}/coefficient_table")
