"""Cleaning, global cost deciles, customer segments and tier labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import month_start, round_half_even_2, tier_label
from tierwise.operators.ranking import SortKey, exact_rank
from tierwise.sources.tables import require_columns
from tierwise.storage import cut_lineage

# Analysis columns of the lead fact that the tier and panel jobs read.
ANALYSIS_COLUMNS = [
    "lead_id", "NC_flg", "Store_Type", "acquisition_cost", "lead_date", "fundedAmount",
    "first_payment_default", "is_originated", "total_principal_paid", "total_interest_paid",
    "total_fees_paid", "LoanID", "LeadProvider", "campaign", "affiliateID", "lead_post_price",
    "loanStatus"]

# Customer segments: name -> (NC_flg, Store_Type or None for any store).
SEGMENTS: dict[str, tuple[int, str | None]] = {
    "new": (1, None),
    "new_peak": (1, "LEAD_GEN"),
    "new_offpeak": (1, "LEAD_GEN_OFF PEAK"),
    "vip_peak": (0, "LEAD_GEN"),
    "vip_offpeak": (0, "LEAD_GEN_OFF PEAK"),
}

# Order of the cost rank: cheapest first, ties by the most recent lead id, then loan.
COST_ORDER = [SortKey("acquisition_cost", True, True), SortKey("lead_id", False, True),
              SortKey("LoanID", True, True)]


def clean_leads(fact: DataFrame) -> DataFrame:
    """Fact rows with a lead date, every repeat kept, plus ``month`` (first day)."""
    require_columns(fact, ["lead_date"], "lead fact")
    return fact.filter(F.col("lead_date").isNotNull()).withColumn(
        "month", month_start("lead_date"))


def decile_of_rank(rank, n: int, deciles: int = 10):
    """Equal-width, right-closed bins of the rank fraction r/n over [1/n, 1].

    The bin is the number of inner edges j*((1 - 1/n)/deciles) + 1/n that r/n
    exceeds, in doubles and in that operation order; for n = 1 it is the middle
    bin. This is not an equal-count split. Without ranked rows every bin is NULL.
    """
    if n == 0:
        return F.lit(None).cast("int")
    if n == 1:
        return F.when(rank.isNotNull(), F.lit((deciles - 1) // 2))
    nd = float(n)
    frac = rank.cast("double") / F.lit(nd)
    width = (1.0 - 1.0 / nd) / float(deciles)
    total = F.lit(0)
    for j in range(1, deciles):
        edge = float(j) * width + 1.0 / nd
        total = total + F.when(frac > F.lit(edge), 1).otherwise(0)
    return F.when(rank.isNotNull(), total)


def cost_deciles(clean: DataFrame, deciles: int = 10, rows_per_range: int = 2_000_000,
                 materialize: bool = True) -> DataFrame:
    """Rank every clean row by acquisition cost (then lead id descending, then
    loan id with NULL first) and add ``cost_rank`` and ``tier_decile_rank``.

    Rows with NULL cost get NULL rank and decile. The ranking covers all
    segments; segment filters come after it.
    """
    require_columns(clean, [k.name for k in COST_ORDER], "clean leads")
    base = cut_lineage(clean) if materialize else clean
    priced = base.filter(F.col("acquisition_cost").isNotNull())
    ranked, n = exact_rank(priced, COST_ORDER, "cost_rank", rows_per_range=rows_per_range)
    ranked = ranked.withColumn("tier_decile_rank",
                               decile_of_rank(F.col("cost_rank"), n, deciles).cast("int"))
    unpriced = (base.filter(F.col("acquisition_cost").isNull())
                .withColumn("cost_rank", F.lit(None).cast("bigint"))
                .withColumn("tier_decile_rank", F.lit(None).cast("int")))
    return ranked.unionByName(unpriced)


def through_month(rows: DataFrame, last: dt.date | None) -> DataFrame:
    """Rows of months up to that of ``last``; all rows without one."""
    return rows if last is None else rows.filter(F.col("month") <= F.trunc(F.lit(last), "month"))


def segment_condition(name: str):
    nc, store = SEGMENTS[name]
    cond = F.col("NC_flg") == nc
    if store is not None:
        cond = cond & (F.col("Store_Type") == store)
    return F.coalesce(cond, F.lit(False))


def segment_rows(ranked: DataFrame, segment: str) -> DataFrame:
    """Rows of one customer segment (exact comparisons)."""
    return ranked.filter(segment_condition(segment))


def segment_leads(ranked: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, segment it satisfies), with a ``segment`` column.

    Segments overlap (every new-peak row is also a new row), so rows are
    exploded over the names whose condition holds; rows in no segment vanish.
    """
    names = list(segments or SEGMENTS)
    tags = F.array(*[F.when(segment_condition(s), F.lit(s)) for s in names])
    return ranked.withColumn("segment", F.explode(F.filter(tags, lambda x: x.isNotNull())))


def decile_bounds(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per global decile (NULL included) of the given rows: lowest and highest
    cost and row count, repeats included."""
    keys = [*by, "tier_decile_rank"]
    return rows.groupBy(*keys).agg(F.min("acquisition_cost").alias("decile_min"),
                                   F.max("acquisition_cost").alias("decile_max"),
                                   F.count(F.lit(1)).alias("rows"))


def tiered_leads(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach decile bounds, the text tier label and ``fpd_funded`` to segment rows.

    Bounds are computed from the same rows (per ``by`` group, e.g. segment) and
    joined back by decile. They hold at most deciles + 1 rows per group: with
    no group or per segment (five groups) that is a fixed bound and the join
    broadcasts them; for any other grouping Spark chooses the join from the
    measured size. Deciles whose rounded bounds coincide share a label;
    a NULL cost has the label ``nan – nan``.
    """
    bounds = decile_bounds(rows, by).drop("rows")
    keys = [*by, "tier_decile_rank"]
    bounded = set(by) <= {"segment"}
    # A NULL decile finds no bounds, which equals its own (NULL) bounds.
    joined = rows.join(F.broadcast(bounds) if bounded else bounds, on=keys, how="left")
    return (joined
            .withColumn("tier", tier_label("decile_min", "decile_max"))
            .withColumn("fpd_funded", defaulted_funding()))


def defaulted_funding() -> Column:
    """The amount lent where the first payment defaulted, else 0."""
    return (F.coalesce(F.col("fundedAmount"), F.lit(0.0))
            * F.coalesce(F.col("first_payment_default"), F.lit(0)).cast("double"))


def tier_catalog(tiered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct tier labels in code-point order with their rounded lower bound and
    row count. The label group holds at most deciles + 1 rows per ``by`` group."""
    agg = tiered.groupBy(*by, "tier").agg(
        F.min(round_half_even_2("decile_min")).alias("lower_bound"),
        F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*by).orderBy("tier") if by else Window.orderBy("tier")
    return agg.withColumn("tier_order", F.row_number().over(w).cast("int")).select(
        *by, "tier", "tier_order", "lower_bound", "rows")


def tier_preview(tiered: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` tiered rows by lead id descending (then cost, NULL last,
    then loan id, NULL first), numbered from 1. A top-k: one bounded sort."""
    order = [F.col("lead_id").desc_nulls_last(), F.col("acquisition_cost").asc_nulls_last(),
             F.col("LoanID").asc_nulls_first()]
    top = tiered.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Fixed acquisition-cost bands, closed on the left: (lower bound, label).
FIXED_BANDS: list[tuple[float, str]] = [
    (0.0, "0-10"), (10.0, "10-20"), (20.0, "20-30"), (30.0, "30-40"), (40.0, "40-50"),
    (50.0, "50-100"), (100.0, "100+")]


def fixed_tiers(clean: DataFrame, bands: Sequence[tuple[float, str]] = FIXED_BANDS) -> DataFrame:
    """Band each row's cost into fixed, left-closed bands; below the first band
    or NULL gives NULL."""
    cost = F.col("acquisition_cost")
    expr = F.lit(None).cast("string")
    for lo, label in bands:
        expr = F.when(cost >= F.lit(lo), F.lit(label)).otherwise(expr)
    return clean.withColumn("cost_band", expr)


# Reference SQL (DuckDB dialect) of the clean rows, global deciles and the
# default segment's tiers, built on the lead fact's SQL.
def _decile_sql(r: str, n: str) -> str:
    terms = " + ".join(
        f"CASE WHEN {r}::DOUBLE / {n} > {j}.0 * ((1.0 - 1.0 / {n}) / 10.0) + 1.0 / {n} "
        f"THEN 1 ELSE 0 END" for j in range(1, 10))
    return f"CASE WHEN {n} = 1 THEN 4 ELSE {terms} END"


def _tier_sql_chain() -> str:
    from tierwise.operators.extract import LEAD_FACT_SQL

    return f"""
fact AS ({LEAD_FACT_SQL}),
clean AS (SELECT *, CAST(date_trunc('month', lead_date) AS DATE) AS month
          FROM fact WHERE lead_date IS NOT NULL),
priced AS (SELECT *, row_number() OVER (ORDER BY acquisition_cost, lead_id DESC,
                                               LoanID ASC NULLS FIRST) AS cost_rank
           FROM clean WHERE acquisition_cost IS NOT NULL),
n_priced AS (SELECT COUNT(*)::DOUBLE AS n FROM priced),
ranked AS (SELECT p.*, CAST({_decile_sql('p.cost_rank', 'n_priced.n')} AS INTEGER)
                       AS tier_decile_rank
           FROM priced p, n_priced
           UNION ALL
           SELECT *, CAST(NULL AS BIGINT) AS cost_rank, CAST(NULL AS INTEGER) AS tier_decile_rank
           FROM clean WHERE acquisition_cost IS NULL),
seg AS (SELECT * FROM ranked WHERE NC_flg = 0 AND Store_Type = 'LEAD_GEN'),
bounds AS (SELECT tier_decile_rank, MIN(acquisition_cost) AS decile_min,
                  MAX(acquisition_cost) AS decile_max, COUNT(*) AS rows
           FROM seg GROUP BY tier_decile_rank),
tiered AS (
  SELECT s.*, b.decile_min, b.decile_max,
         COALESCE(CAST(round_even(b.decile_min * 100, 0) / 100 AS VARCHAR), 'nan')
         || ' – ' ||
         COALESCE(CAST(round_even(b.decile_max * 100, 0) / 100 AS VARCHAR), 'nan') AS tier,
         COALESCE(s.fundedAmount, 0) * COALESCE(s.first_payment_default, 0) AS fpd_funded
  FROM seg s LEFT JOIN bounds b ON b.tier_decile_rank = s.tier_decile_rank)"""


CLEAN_LEADS_SQL = f"""WITH {_tier_sql_chain()}
SELECT lead_id, NC_flg, Store_Type, acquisition_cost, lead_date, fundedAmount,
       first_payment_default, is_originated, total_principal_paid, total_interest_paid,
       total_fees_paid, LoanID, LeadProvider, campaign, month FROM clean"""

COST_DECILES_SQL = f"""WITH {_tier_sql_chain()}
SELECT lead_id, LoanID, acquisition_cost, cost_rank, tier_decile_rank FROM ranked"""

SEGMENT_LEADS_SQL = f"""WITH {_tier_sql_chain()}
SELECT seg_name AS segment, lead_id, LoanID, acquisition_cost, tier_decile_rank, month
FROM ranked, (VALUES ('new', 1, NULL), ('new_peak', 1, 'LEAD_GEN'),
                     ('new_offpeak', 1, 'LEAD_GEN_OFF PEAK'), ('vip_peak', 0, 'LEAD_GEN'),
                     ('vip_offpeak', 0, 'LEAD_GEN_OFF PEAK')) AS s(seg_name, nc, store)
WHERE NC_flg = s.nc AND (s.store IS NULL OR Store_Type = s.store)"""

DECILE_BOUNDS_SQL = f"""WITH {_tier_sql_chain()}
SELECT tier_decile_rank, decile_min, decile_max, rows FROM bounds"""

TIERED_LEADS_SQL = f"""WITH {_tier_sql_chain()}
SELECT lead_id, LoanID, acquisition_cost, tier_decile_rank, decile_min, decile_max, tier,
       month, fpd_funded FROM tiered"""

FIXED_TIERS_SQL = f"""WITH {_tier_sql_chain()}
SELECT lead_id, LoanID, acquisition_cost,
       CASE WHEN acquisition_cost >= 100 THEN '100+' WHEN acquisition_cost >= 50 THEN '50-100'
            WHEN acquisition_cost >= 40 THEN '40-50' WHEN acquisition_cost >= 30 THEN '30-40'
            WHEN acquisition_cost >= 20 THEN '20-30' WHEN acquisition_cost >= 10 THEN '10-20'
            WHEN acquisition_cost >= 0 THEN '0-10' END AS cost_band
FROM clean"""


def tier_sql_chain() -> str:
    """CTEs fact, clean, priced, ranked, seg, bounds and tiered, for SQL built on them."""
    return _tier_sql_chain()
