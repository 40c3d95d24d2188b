"""Portfolio summaries: monthly break-even totals, seasonal break-even, the
break-even histogram, the zero-filled volume panel and weekly lead cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import safe_div, week_ending_sunday
from tierwise.operators.planning import calendar_grid


def portfolio_break_even(unit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per month across all tiers: total leads, total break-even leads (negative
    values included) and their ratio, 0 when there are no leads."""
    return (unit.groupBy(*by, "month").agg(
        F.sum("leads").cast("bigint").alias("leads_total"),
        F.sum("break_even_leads").alias("be_leads_total"))
        .withColumn("break_even_conv_all", safe_div("be_leads_total", "leads_total")))


def seasonal_break_even(unit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per series and calendar month, the mean break-even conversion across years;
    twelve rows per series, empty months 0 with ``months`` = 0."""
    cells = (unit.withColumn("month_num", F.month("month"))
             .groupBy(*by, "tier", "month_num")
             .agg(F.count(F.lit(1)).alias("months"),
                  F.avg("break_even_conversion").alias("mean_break_even_conversion")))
    grid = calendar_grid(unit, by)
    return (grid.join(cells, on=[*by, "tier", "month_num"], how="left")
            .select(*by, "tier", "month_num", "month_of_year",
                    F.coalesce("months", F.lit(0)).cast("bigint").alias("months"),
                    F.coalesce("mean_break_even_conversion", F.lit(0.0))
                    .alias("mean_break_even_conversion")))


def break_even_histogram(unit: DataFrame, value: str = "break_even_conversion",
                         bins: int = 30) -> DataFrame:
    """Equal-width counts of a panel column: bins closed on the left, the last
    also holding the maximum; a constant column widens the range by 0.5 each
    way. Exactly ``bins`` rows, empty bins with n = 0.

    The range is two scalars, fetched in one aggregate before binning.
    """
    spark = unit.sparkSession
    row = unit.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(value)
    b = F.lit(0)
    for j in range(1, bins):
        b = b + F.when(x >= F.lit(j * width + lo), 1).otherwise(0)
    counts = (unit.filter(x.isNotNull()).groupBy(b.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    axis = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    bin_col = F.col("bin")
    return (axis.join(counts, "bin", "left").select(
        bin_col,
        (bin_col.cast("double") * F.lit(width) + F.lit(lo)).alias("bin_lo"),
        F.when(bin_col == bins - 1, F.lit(hi))
        .otherwise((bin_col + 1).cast("double") * F.lit(width) + F.lit(lo)).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def lead_volume_panel(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Month-by-tier lead counts on a common month axis: every tier gets every
    month that any tier of its group has, zero-filled; other months are absent.
    The axis holds at most one entry per calendar month of the span."""
    axis = panel.groupBy(*by).agg(F.collect_set("month").alias("_months"),
                                  F.collect_set("tier").alias("_tiers"))
    grid = (axis.withColumn("tier", F.explode("_tiers"))
            .withColumn("month", F.explode("_months")).drop("_months", "_tiers"))
    return (grid.join(panel.select(*by, "tier", "month", "leads"),
                      on=[*by, "tier", "month"], how="left")
            .withColumn("leads", F.coalesce("leads", F.lit(0)).cast("bigint")))


def weekly_lead_cost(tiered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per week ending on Sunday: lead rows and total acquisition cost."""
    return (tiered.withColumn("week_end", week_ending_sunday("lead_date"))
            .groupBy(*by, "week_end")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.coalesce(F.sum("acquisition_cost"), F.lit(0.0)).alias("lead_cost")))


# Reference SQL (DuckDB dialect) of the portfolio summaries.
def _chain() -> str:
    from tierwise.operators.economics import panel_sql_chain

    return panel_sql_chain()


_MONTHS = ", ".join(f"({i}, '{m}')" for i, m in enumerate(
    ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"], 1))

PORTFOLIO_BREAK_EVEN_SQL = f"""WITH {_chain()},
t AS (SELECT month, SUM(leads)::BIGINT AS leads_total, SUM(break_even_leads) AS be_leads_total
      FROM unit GROUP BY month)
SELECT month, leads_total, be_leads_total,
       CASE WHEN leads_total = 0 THEN 0.0 ELSE be_leads_total / leads_total END
         AS break_even_conv_all
FROM t"""

SEASONAL_BREAK_EVEN_SQL = f"""WITH {_chain()},
cal(month_num, month_of_year) AS (VALUES {_MONTHS}),
cells AS (SELECT tier, month(month) AS month_num, COUNT(*) AS months,
                 AVG(break_even_conversion) AS m FROM unit GROUP BY tier, month(month))
SELECT t.tier, cal.month_num::INTEGER AS month_num, cal.month_of_year,
       COALESCE(cells.months, 0)::BIGINT AS months,
       COALESCE(cells.m, 0.0) AS mean_break_even_conversion
FROM (SELECT DISTINCT tier FROM unit) t CROSS JOIN cal
LEFT JOIN cells ON cells.tier = t.tier AND cells.month_num = cal.month_num"""

LEAD_VOLUME_PANEL_SQL = f"""WITH {_chain()}
SELECT t.tier, m.month, COALESCE(p.leads, 0)::BIGINT AS leads
FROM (SELECT DISTINCT tier FROM panel) t CROSS JOIN (SELECT DISTINCT month FROM panel) m
LEFT JOIN panel p ON p.tier = t.tier AND p.month = m.month"""

WEEKLY_LEAD_COST_SQL = f"""WITH {_chain()}
SELECT CAST(CAST(lead_date AS DATE) + ((7 - dayofweek(CAST(lead_date AS DATE))) % 7)
            * INTERVAL 1 DAY AS DATE) AS week_end,
       COUNT(*) AS leads, COALESCE(SUM(acquisition_cost), 0)::DOUBLE AS lead_cost
FROM tiered GROUP BY 1"""

BREAK_EVEN_HISTOGRAM_SQL = f"""WITH {_chain()},
r AS (SELECT MIN(break_even_conversion) AS lo0, MAX(break_even_conversion) AS hi0 FROM unit),
rr AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
w AS (SELECT lo, hi, (hi - lo) / 30 AS w FROM rr),
b AS (SELECT (SELECT COUNT(*) FROM range(1, 30) j(j)
              WHERE u.break_even_conversion >= j.j * w.w + w.lo)::INTEGER AS bin
      FROM unit u, w)
SELECT bins.bin::INTEGER AS bin, bins.bin * w.w + w.lo AS bin_lo,
       CASE WHEN bins.bin = 29 THEN w.hi ELSE (bins.bin + 1) * w.w + w.lo END AS bin_hi,
       (SELECT COUNT(*) FROM b WHERE b.bin = bins.bin)::BIGINT AS n
FROM range(0, 30) bins(bin), w"""
