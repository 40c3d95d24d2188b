"""Laws that tie queries together, on the sf0.01 tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierwise.plans import breakeven, jobs, models, planning, quality
from tierwise.plans.pipeline import BreakEven
from tierwise.sources.files import write_month_partitions


@pytest.fixture(scope="module")
def path():
    return data_dir("sf0.01")


def _bag(df, cols, digits=6):
    def norm(v):
        return round(v, digits) if isinstance(v, float) else v
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def test_vip_peak_rows_of_segment_jobs_equal_single_segment(spark, path):
    cols = ["tier", "month", "leads", "originations", "cost", "ROI", "break_even_leads"]
    seg = breakeven.segment_economics(spark, path).filter(F.col("segment") == "vip_peak")
    assert _bag(seg, cols) == _bag(breakeven.unit_economics(spark, path).join(
        breakeven.tier_month(spark, path).select("tier", "month", "cost"), ["tier", "month"]),
        cols)
    opt_cols = ["tier", "vol_decile", "optimal_loans", "ROI"]
    seg_opt = planning.segment_optimal_volume(spark, path).filter(F.col("segment") == "vip_peak")
    assert _bag(seg_opt, opt_cols) == _bag(planning.optimal_volume(spark, path), opt_cols)
    tcols = ["tier", "month_num", "loans_to_MOIC", "funding_to_MOIC"]
    seg_t = planning.segment_moic_targets(spark, path).filter(F.col("segment") == "vip_peak")
    assert _bag(seg_t, tcols) == _bag(planning.moic_targets(spark, path), tcols)
    mcols = ["tier", "n_rows", "alpha", "R2_ridge", "ridge_coef_d_originations"]
    seg_m = models.segment_margin_drivers(spark, path).filter(F.col("segment") == "vip_peak")
    assert _bag(seg_m, mcols) == _bag(models.margin_drivers(spark, path), mcols)


@pytest.mark.parametrize("query,group", [(breakeven.provider_economics, "LeadProvider"),
                                         (breakeven.campaign_economics, "campaign"),
                                         (breakeven.affiliate_economics, "affiliateID")])
def test_group_sums_equal_panel(spark, path, query, group):
    sums = query(spark, path).groupBy("tier", "month").agg(
        F.sum("leads").alias("leads"), F.sum("originations").alias("originations"),
        F.sum("cost").alias("cost"))
    panel = breakeven.tier_month(spark, path)
    cols = ["tier", "month", "leads", "originations", "cost"]
    assert _bag(sums, cols) == _bag(panel, cols)


def test_fact_grain_law(spark, path):
    fact = jobs.lead_fact(spark, path)
    grain = quality.fact_grain_check(spark, path)
    extra = grain.agg(F.sum("fact_rows") - F.count("*")).first()[0] or 0
    assert extra == fact.count() - fact.select("lead_id").distinct().count()


def test_sale_window_law_and_funnel_order(spark, path):
    in_window = quality.sale_window_misses(spark, path).agg(F.sum("in_window")).first()[0]
    assert in_window == breakeven.clean_leads(spark, path).count()
    for r in quality.lead_funnel_monthly(spark, path).collect():
        assert r["offered"] >= r["sold"] >= r["accepted"] >= r["with_loan"] >= r["funded"] >= r["fpd"]


def test_cost_deciles_approx_close_to_exact(spark, path):
    exact = breakeven.cost_deciles(spark, path).filter(F.col("cost_rank").isNotNull())
    n = exact.count()
    sizes = dict(exact.groupBy("tier_decile_rank").count().collect())
    approx = {r["tier_decile_rank"]: r for r in quality.cost_deciles_approx(spark, path).collect()}
    assert sum(r["rows"] for r in approx.values()) == n
    for d, r in approx.items():
        assert abs(r["rows"] - sizes[d]) <= 0.01 * n
    ordered = [approx[d] for d in sorted(approx)]
    for a, b in zip(ordered, ordered[1:]):
        assert a["last_cost"] <= b["first_cost"]


def test_provider_quantiles_and_distinct_leads(spark, path):
    for r in quality.provider_cost_quantiles_approx(spark, path).collect():
        assert r["p10"] <= r["p50"] <= r["p90"]
    tiered = BreakEven(spark, path).tiered()
    exact = {(r[0], r[1]): r[2] for r in tiered.groupBy("tier", "month").agg(
        F.countDistinct("lead_id")).collect()}
    for r in quality.distinct_leads_approx(spark, path).collect():
        d = exact[(r["tier"], r["month"])]
        assert abs(r["distinct_leads"] - d) <= 0.05 * d and r["distinct_leads"] <= r["fact_rows"]


def test_month_partitions_rewrite_only_their_month(spark, path, tmp_path):
    target = str(tmp_path / "by_month")
    clean = BreakEven(spark, path).clean.select("lead_id", "acquisition_cost", "month")
    write_month_partitions(clean, target)
    write_month_partitions(clean, target)
    assert spark.read.parquet(target).count() == clean.count()
    one = clean.agg(F.min("month")).first()[0]
    write_month_partitions(clean.filter(F.col("month") == one).limit(1), target)
    back = spark.read.parquet(target)
    assert back.filter(F.col("month") == one).count() == 1
    assert back.filter(F.col("month") != one).count() == clean.filter(F.col("month") != one).count()


def test_provider_payback_totals_equal_provider_economics(spark, path):
    econ = breakeven.provider_economics(spark, path).groupBy("LeadProvider", "tier").agg(
        F.sum("cost").alias("total_cost"), F.sum("net").alias("total_net"),
        F.count("month").alias("months_observed"))
    cols = ["LeadProvider", "tier", "total_cost", "total_net", "months_observed"]
    payback = breakeven.provider_payback(spark, path)
    assert _bag(payback, cols) == _bag(econ, cols)
    for r in payback.filter(F.col("payback_month").isNotNull()).collect():
        assert 1 <= r["months_to_payback"] and r["first_month"] <= r["payback_month"]


def test_affiliate_fits_equal_one_group_fits(spark):
    from tierwise.operators import drivers, economics

    # Few affiliate series reach five complete months below sf0.1.
    path = data_dir("sf0.1")
    job = BreakEven(spark, path)
    unit = economics.conversion_trend(
        economics.unit_economics(economics.tier_month(job.tiered(), by=["affiliateID"])),
        by=["affiliateID"])
    fits = models.affiliate_margin_drivers(spark, path)
    got = fits.collect()
    assert got, "expected at least one affiliate and tier with enough months"
    cols = ["tier", "n_rows", "alpha", "R2_ridge", "ridge_coef_d_originations"]
    for aff in sorted({r["affiliateID"] for r in got if r["affiliateID"] is not None})[:2]:
        one = unit.filter(F.col("affiliateID") == aff).drop("affiliateID")
        rows = drivers.model_rows(one, min_rows=job.params.min_model_rows)
        alone = drivers.margin_drivers(rows, alphas=job.params.ridge_alphas)
        assert _bag(fits.filter(F.col("affiliateID") == aff), cols) == _bag(alone, cols)


def test_funnel_loan_join_hashes_salted_key(spark, path):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        funnel = quality.lead_funnel_monthly(spark, path)
        plan = funnel._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "hashpartitioning(_r_key" in plan
    assert "hashpartitioning(LoanID" not in plan
