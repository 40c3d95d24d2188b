"""Volume planning: quantile bins of monthly volume, the best-returning volume per
tier, calendar-month MOIC targets and their month-by-tier matrices.

Every group here is one series of monthly panel rows, so per-group arrays hold
at most one value per calendar month of the analysed span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import ieee_div, month_abbreviation, nan_to_null


def interpolated_edges(sorted_values: Column, fractions: Sequence[float]) -> Column:
    """Quantile edges of a sorted array by linear interpolation between the
    values either side of position (n - 1) * q, blended from the nearer end:
    ``a + (b - a) * t`` when t < 0.5, else ``b - (b - a) * (1 - t)``."""
    n = F.size(sorted_values)
    edges = []
    for q in fractions:
        pos = (n - 1).cast("double") * F.lit(float(q))
        lo = F.floor(pos).cast("int")
        t = pos - lo.cast("double")
        a = F.element_at(sorted_values, lo + 1).cast("double")
        b = F.element_at(sorted_values, F.least(lo + 2, n)).cast("double")
        edges.append(F.when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (F.lit(1.0) - t)))
    return F.array(*edges)


def _edges_below(edges: Column, value: Column) -> Column:
    return F.size(F.filter(F.array_distinct(edges), lambda e: e < value))


def volume_bins(trend: DataFrame, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Per series, quantile bins of monthly originations.

    Keeps months with a conversion trend (infinite trends stay), drops series
    whose kept months have fewer than two distinct origination counts, and bins
    each month by the number of distinct interpolated edges below its volume,
    less one; equal edges merge, so bin numbers can skip.
    """
    keys = [*by, "tier"]
    kept = trend.filter(F.col("conversion_trend").isNotNull() & ~F.isnan("conversion_trend"))
    w = Window.partitionBy(*keys)
    fractions = [j * (1.0 / bins) if bins != 10 else j * 0.1 for j in range(bins + 1)]
    vals = F.array_sort(F.collect_list(F.col("originations").cast("double")).over(w))
    edges = interpolated_edges(vals, fractions)
    out = (kept.withColumn("_edges", edges)
           .withColumn("_distinct", F.size(F.array_distinct(vals)))
           .filter(F.col("_distinct") >= 2))
    return (out.withColumn("vol_decile", F.greatest(
        F.lit(0), _edges_below(F.col("_edges"), F.col("originations").cast("double")) - 1)
        .cast("int")).drop("_edges", "_distinct"))


def volume_bin_stats(binned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (series, volume bin): unweighted means of ROI, bad debt per loan,
    conversion trend and rate, the exact median volume and the month count."""
    return binned.groupBy(*by, "tier", "vol_decile").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("ROI").alias("avg_ROI"),
        F.median("originations").cast("double").alias("median_volume"),
        F.avg("net_bad_debt_per_loan").alias("avg_net_bad"),
        F.avg("conversion_trend").alias("avg_conv_trend"),
        F.avg("conversion_rate").alias("avg_conv_rate"))


def optimal_volume(stats: DataFrame, by: Sequence[str] = (), moic: float = 1.4) -> DataFrame:
    """Per series, the bin with the highest mean ROI at or above ``moic`` (lowest
    bin on ties) and its median volume rounded down. Series with no such bin
    are absent."""
    roi = nan_to_null(F.col("avg_ROI"))
    kept = stats.filter(roi >= F.lit(float(moic)))
    w = Window.partitionBy(*by, "tier").orderBy(F.col("avg_ROI").desc(), F.col("vol_decile"))
    best = kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.select(
        *by, "tier", "vol_decile",
        F.floor("median_volume").cast("bigint").alias("optimal_loans"),
        F.col("avg_ROI").alias("ROI"),
        F.col("avg_net_bad").alias("avg_bad_debt_per_loan"),
        "avg_conv_trend", "avg_conv_rate")


def volume_plan_backtest(trend: DataFrame, last_month: dt.date | None, moic: float = 1.4) -> DataFrame:
    """What the optimal volume was on each month's data so far, and what came next.

    Each panel row is repeated for the panel's months from its own to ``last_month``, the
    cutoffs that know it, and every cutoff is planned by itself. ``next_loans`` and
    ``next_ROI`` are the tier's figures in the calendar month after the cutoff, NULL where
    the tier has none.
    """
    known = (trend.withColumn("cutoff", F.explode(F.sequence(
        F.col("month"), F.lit(last_month).cast("date"), F.expr("interval 1 month"))))
        .join(trend.select(F.col("month").alias("cutoff")).distinct(), "cutoff", "left_semi"))
    by = ["cutoff"]
    advice = optimal_volume(volume_bin_stats(volume_bins(known, by), by), by, moic)
    after = trend.select("tier", F.add_months("month", -1).alias("cutoff"),
                         F.col("originations").alias("next_loans"), F.col("ROI").alias("next_ROI"))
    return advice.join(after, ["cutoff", "tier"], "left").select(
        "cutoff", "tier", F.col("optimal_loans").alias("advised_loans"), F.col("ROI").alias("advised_ROI"),
        "next_loans", "next_ROI")


def calendar_profile(unit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (calendar month, series): mean total variable cost and mean margin per
    loan across years (each year weighs the same), total funding and total
    originations."""
    return (unit.withColumn("month_num", F.month("month"))
            .groupBy(*by, "month_num", "tier").agg(
                F.avg("total_variable_cost").alias("avg_cost"),
                F.avg("net_margin_per_loan").alias("avg_margin"),
                F.sum("funded_total").alias("total_funded"),
                F.sum("originations").cast("bigint").alias("total_originations"))
            .withColumn("month_of_year", month_abbreviation("month_num"))
            .select(*by, "month_num", "month_of_year", "tier", "avg_cost", "avg_margin",
                    "total_funded", "total_originations"))


def calendar_grid(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Twelve rows, January to December, for every series present."""
    return (series.select(*by, "tier").distinct()
            .withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .withColumn("month_of_year", month_abbreviation("month_num")))


def moic_targets(unit: DataFrame, by: Sequence[str] = (), moic: float = 1.4) -> DataFrame:
    """Per series and calendar month, loans and funding needed to earn the profit
    a ``moic`` money multiple on lead cost requires.

    ``profit_target = avg_cost * (moic - 1)``; ``loans_to_MOIC`` divides it by
    the mean margin per loan and ``funding_to_MOIC`` multiplies that by funding
    per loan. Divisions follow floating-point rules (non-zero over zero is signed
    infinity, zero over zero NULL). Calendar months without data are NULL.
    Because the margin is gross of lead cost, hitting ``loans_to_MOIC`` yields a
    return of ``moic - 1`` on cost; ``total_loans_to_moic`` covers cost too.
    """
    profile = calendar_profile(unit, by).drop("month_of_year")
    grid = calendar_grid(unit, by)
    df = grid.join(profile, on=[*by, "tier", "month_num"], how="left")
    m = float(moic)
    funded_per_loan = ieee_div("total_funded", "total_originations")
    profit = F.col("avg_cost") * F.lit(m - 1.0)
    loans = ieee_div(profit, "avg_margin")
    return df.select(
        *by, "tier", "month_num", "month_of_year",
        funded_per_loan.alias("avg_funded_per_loan"),
        profit.alias("profit_target"),
        loans.alias("loans_to_MOIC"),
        nan_to_null(loans * funded_per_loan).alias("funding_to_MOIC"),
        ieee_div(F.col("avg_cost") * F.lit(m), "avg_margin").alias("total_loans_to_moic"))


def target_matrices(targets: DataFrame, tiers: Sequence[str]) -> DataFrame:
    """Month-by-tier matrices: one row per (measure, calendar month), one column
    per tier label (given in display order); gaps stay NULL.

    ``tiers`` comes from the tier catalog, a bounded list (deciles + 1 labels),
    so the pivot's columns are known without an extra pass.
    """
    long = targets.select(
        "tier", "month_num", "month_of_year",
        F.explode(F.array(
            F.struct(F.lit("loans_to_MOIC").alias("measure"),
                     F.col("loans_to_MOIC").alias("value")),
            F.struct(F.lit("funding_to_MOIC").alias("measure"),
                     F.col("funding_to_MOIC").alias("value")))).alias("m"))
    long = long.select("tier", "month_num", "month_of_year", "m.measure", "m.value")
    return (long.groupBy("measure", "month_num", "month_of_year")
            .pivot("tier", list(tiers)).agg(F.first("value"))
            .orderBy(F.col("measure").desc(), "month_num"))


def default_quartiles(unit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per series, each month's quartile of its default rate, 'Q1'..'Q4'; 'Q0' for
    every month of a series whose five edges are not all distinct, and for a
    NULL rate."""
    w = Window.partitionBy(*by, "tier")
    vals = F.array_sort(F.collect_list(F.col("default_rate").cast("double")).over(w))
    edges = interpolated_edges(vals, [j * 0.25 for j in range(5)])
    rate = F.col("default_rate")
    below = F.size(F.filter(F.col("_edges"), lambda e: e < rate))
    label = F.concat(F.lit("Q"), (F.greatest(F.lit(0), below - 1) + 1).cast("string"))
    distinct = F.size(F.array_distinct(F.col("_edges"))) == 5
    return (unit.withColumn("_edges", edges)
            .withColumn("default_rate_quartile",
                        F.when(rate.isNotNull() & distinct, label).otherwise(F.lit("Q0")))
            .drop("_edges"))


# Reference SQL (DuckDB dialect) of the calendar profile and MOIC targets.
def _chain() -> str:
    from tierwise.operators.economics import panel_sql_chain

    return panel_sql_chain()


_MONTHS = ", ".join(f"({i}, '{m}')" for i, m in enumerate(
    ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"], 1))

_PROFILE = """profile AS (
  SELECT month(month) AS month_num, tier, AVG(total_variable_cost) AS avg_cost,
         AVG(net_margin_per_loan) AS avg_margin, SUM(funded_total) AS total_funded,
         SUM(originations)::BIGINT AS total_originations
  FROM unit GROUP BY month(month), tier)"""

CALENDAR_PROFILE_SQL = f"""WITH {_chain()},
cal(month_num, month_of_year) AS (VALUES {_MONTHS}), {_PROFILE}
SELECT p.month_num::INTEGER AS month_num, cal.month_of_year, p.tier, p.avg_cost, p.avg_margin,
       p.total_funded, p.total_originations
FROM profile p JOIN cal ON cal.month_num = p.month_num"""


def _ieee(a: str, b: str) -> str:
    return (f"CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) <> 0 THEN ({a}) / ({b}) "
            f"WHEN ({a}) > 0 THEN 'Infinity'::DOUBLE WHEN ({a}) < 0 THEN '-Infinity'::DOUBLE END")


MOIC_TARGETS_SQL = f"""WITH {_chain()},
cal(month_num, month_of_year) AS (VALUES {_MONTHS}), {_PROFILE},
t AS (
  SELECT g.tier, cal.month_num, cal.month_of_year,
         {_ieee('p.total_funded', 'p.total_originations')} AS avg_funded_per_loan,
         p.avg_cost * (1.4 - 1) AS profit_target,
         {_ieee('p.avg_cost * (1.4 - 1)', 'p.avg_margin')} AS loans_to_MOIC
  FROM (SELECT DISTINCT tier FROM unit) g CROSS JOIN cal
  LEFT JOIN profile p ON p.tier = g.tier AND p.month_num = cal.month_num)
SELECT tier, month_num::INTEGER AS month_num, month_of_year, avg_funded_per_loan,
       profit_target, loans_to_MOIC,
       CASE WHEN isnan(loans_to_MOIC * avg_funded_per_loan) THEN NULL
            ELSE loans_to_MOIC * avg_funded_per_loan END AS funding_to_MOIC
FROM t"""
