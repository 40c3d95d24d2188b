"""Break-even queries over the operational tables stored under one folder.

Each function takes (spark, source_dir), reads the nine tables there and
returns the named result with the default parameters (sale window 2024-05-01
to 2025-05-30 midnight, as-of 2025-06-01, segment vip_peak, MOIC 1.4).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators import checks, economics, extract, tiers
from tierwise.operators.economics import PANEL_MEASURES, UNIT_ECONOMICS_COLUMNS
from tierwise.plans.pipeline import BreakEven
from tierwise.sources.tables import load_sources, read_table
from tierwise.storage import cut_lineage

CLEAN_COLUMNS = ["lead_id", "NC_flg", "Store_Type", "acquisition_cost", "lead_date",
                 "fundedAmount", "first_payment_default", "is_originated",
                 "total_principal_paid", "total_interest_paid", "total_fees_paid", "LoanID",
                 "LeadProvider", "campaign", "month"]


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.payment_totals(load_sources(spark, source_dir).payments)


def first_payment_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return extract.first_payment_defaults(src.loans, src.payment_schedule)


def clean_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return BreakEven(spark, source_dir).clean.select(*CLEAN_COLUMNS)


def cost_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    return BreakEven(spark, source_dir).ranked.select(
        "lead_id", "LoanID", "acquisition_cost", "cost_rank", "tier_decile_rank")


def segment_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return tiers.segment_leads(BreakEven(spark, source_dir).ranked).select(
        "segment", "lead_id", "LoanID", "acquisition_cost", "tier_decile_rank", "month")


def decile_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return tiers.decile_bounds(BreakEven(spark, source_dir).segment())


def tiered_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return BreakEven(spark, source_dir).tiered().select(
        "lead_id", "LoanID", "acquisition_cost", "tier_decile_rank", "decile_min",
        "decile_max", "tier", "month", "fpd_funded")


def tier_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return tiers.tier_catalog(BreakEven(spark, source_dir).tiered())


def tier_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return tiers.tier_preview(BreakEven(spark, source_dir).tiered()).select(
        "position", "lead_id", "acquisition_cost", "tier_decile_rank", "decile_min",
        "decile_max", "tier")


def fixed_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return tiers.fixed_tiers(BreakEven(spark, source_dir).clean).select(
        "lead_id", "LoanID", "acquisition_cost", "cost_band")


def tier_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return BreakEven(spark, source_dir).panel().select("tier", "month", *PANEL_MEASURES)


def unit_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    return BreakEven(spark, source_dir).panel().select(*UNIT_ECONOMICS_COLUMNS)


def conversion_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return BreakEven(spark, source_dir).panel().select(
        "tier", "month", "conversion_rate", "conversion_trend")


def required_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return economics.required_conversion(BreakEven(spark, source_dir).panel()).select(
        "tier", "month", "conversion_rate", "required_conversion_rate", "conversion_gap")


def _group_economics(spark, source_dir, group, posted=False):
    tiered = BreakEven(spark, source_dir).tiered()
    return economics.group_economics(tiered, group, posted_cost=posted)


def provider_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _group_economics(spark, source_dir, "LeadProvider").select(
        "LeadProvider", "tier", "month", "leads", "originations", "cost", "net",
        "conversion_rate", "ROI", "break_even_leads")


def campaign_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _group_economics(spark, source_dir, "campaign", posted=True).select(
        "campaign", "tier", "month", "leads", "originations", "cost", "posted_cost", "net",
        "conversion_rate", "ROI", "break_even_leads")


def affiliate_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _group_economics(spark, source_dir, "affiliateID").select(
        "affiliateID", "tier", "month", "leads", "originations", "cost", "net",
        "conversion_rate", "ROI", "break_even_leads")


def segment_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    return BreakEven(spark, source_dir).segment_panels.select(
        "segment", "tier", "month", "leads", "originations", "cost", "conversion_rate",
        "net_margin_per_loan", "ROI", "break_even_leads", "break_even_conversion")


def provider_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months until each provider's leads in a tier pay back their cost."""
    return economics.group_payback(_group_economics(spark, source_dir, "LeadProvider"),
                                   "LeadProvider")


def loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money lost to defaults and write-offs, per segment, tier and month."""
    return economics.loss_report(BreakEven(spark, source_dir).all_segments)


def bid_ceilings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest mean price per lead that would have paid back, per segment and campaign."""
    job = BreakEven(spark, source_dir)
    return economics.bid_ceilings(job.clean, job.params.moic)


def one_row_per_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lead fact without the repeats that repeated source rows cause."""
    return extract.one_row_per_lead(BreakEven(spark, source_dir).fact)


def loaded_cost_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit economics that also carry what checking the loan applications cost."""
    costed = checks.with_check_costs(BreakEven(spark, source_dir).tiered(),
                                     read_table(spark, source_dir, "application_costs"))
    return economics.loaded_unit_economics(costed, checks.CHECK_COSTS)


def vintage_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash profit of each month's bought leads as their loans age."""
    job = BreakEven(spark, source_dir)
    loans = cut_lineage(job.tiered().filter(F.col("LoanID").isNotNull()).groupBy("tier", "month", "LoanID")
                        .agg(F.count(F.lit(1)).alias("rows")), "bought-loans")
    return checks.vintage_profit(job.panel(), loans, job.sources.payments,
                                 read_table(spark, source_dir, "application_costs"),
                                 job.params.sale_end.date().replace(day=1))
