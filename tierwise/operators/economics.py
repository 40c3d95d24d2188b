"""The tier-month panel and its unit economics.

The panel has one row per (tier, month), or per (group keys, tier, month) for
the per-provider, per-campaign and per-segment variants. It is computed by one
hash aggregation with map-side partial sums, so a hot provider or campaign
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import relative_change, safe_div, tier_label
from tierwise.operators.extract import LEAD_FACT_SQL
from tierwise.operators.tiers import defaulted_funding, segment_leads
from tierwise.sources.tables import require_columns

PANEL_MEASURES = ["leads", "originations", "cost", "funded_total", "fpd_funded", "defaults",
                  "interest", "fees", "payments"]


def _sum0(c: Column | str, dtype: str = "double"):
    """A sum in which NULLs add nothing and an all-NULL group gives 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def tier_month(tiered: DataFrame, by: Sequence[str] = (),
               extra_sums: Sequence[str] = ()) -> DataFrame:
    """Per (by, tier, month): lead rows (not distinct leads), originations, cost,
    funding, defaulted funding, defaults, interest, fees and principal repaid,
    plus the sum of each column in ``extra_sums`` (such as further costs)."""
    require_columns(tiered, ["tier", "month", "lead_id", "is_originated", "acquisition_cost",
                             "fundedAmount", "fpd_funded", "first_payment_default",
                             "total_interest_paid", "total_fees_paid",
                             "total_principal_paid"], "tiered leads")
    return tiered.groupBy(*by, "tier", "month").agg(*_measures(), *[_sum0(c).alias(c) for c in extra_sums])


def _measures() -> list[Column]:
    return [F.count("lead_id").alias("leads"),
            _sum0("is_originated", "bigint").alias("originations"),
            _sum0("acquisition_cost").alias("cost"),
            _sum0("fundedAmount").alias("funded_total"),
            _sum0("fpd_funded").alias("fpd_funded"),
            _sum0("first_payment_default", "bigint").alias("defaults"),
            _sum0("total_interest_paid").alias("interest"),
            _sum0("total_fees_paid").alias("fees"),
            _sum0("total_principal_paid").alias("payments")]


def segment_tier_month(ranked: DataFrame, extra_sums: Sequence[str] = ()) -> DataFrame:
    """The tier-month panel of every customer segment, each with its own tier bounds.

    Lead rows are summed once per customer type, store type, decile and month. Segments,
    bounds and tier labels are derived from these few sums, so no lead row is copied for
    each segment it belongs to. ``extra_sums`` names further columns to sum.
    """
    cells = (ranked.withColumn("fpd_funded", defaulted_funding())
             .groupBy("NC_flg", "Store_Type", "tier_decile_rank", "month")
             .agg(*_measures(), *[_sum0(c).alias(c) for c in extra_sums],
                  F.min("acquisition_cost").alias("low"), F.max("acquisition_cost").alias("high")))
    decile = Window.partitionBy("segment", "tier_decile_rank")
    labelled = (segment_leads(cells).withColumns({"low": F.min("low").over(decile), "high": F.max("high").over(decile)})
                .withColumn("tier", tier_label("low", "high")))
    return labelled.groupBy("segment", "tier", "month").agg(
        *[F.sum(c).alias(c) for c in [*PANEL_MEASURES, *extra_sums]])


def net_cash():
    """Interest + fees + principal repaid - defaulted funding (bad principal)."""
    return F.col("interest") + F.col("fees") + F.col("payments") - F.col("fpd_funded")


def unit_economics(panel: DataFrame, extra_costs: Sequence[str] = ()) -> DataFrame:
    """Guarded per-loan and per-lead ratios of each panel row.

    Every ratio is ``safe``: 0 when the denominator is 0 or missing or the
    quotient is not finite. ``net_margin_per_loan`` counts repaid principal as
    income and subtracts only defaulted funding; ``break_even_conversion``
    reduces to cost / net, the inverse of ROI, a share of lead volume rather
    than a conversion rate (see ``required_conversion``).

    ``extra_costs`` names panel columns of further variable cost (for example
    underwriting and bank verification) added to cost per loan and total
    variable cost; by default there are none and both equal the lead cost.
    """
    net = net_cash()
    orig = F.col("originations")
    lead_cost_per_loan = safe_div("cost", orig)
    cost_per_loan = lead_cost_per_loan
    total_variable_cost = F.col("cost")
    for c in extra_costs:
        cost_per_loan = cost_per_loan + safe_div(c, orig)
        total_variable_cost = total_variable_cost + F.col(c)
    df = panel.select(
        "*",
        safe_div("defaults", orig).alias("default_rate"),
        safe_div("fpd_funded", orig).alias("net_bad_debt_per_loan"),
        F.col("fpd_funded").alias("bad_principal"),
        safe_div(orig, "leads").alias("conversion_rate"),
        lead_cost_per_loan.alias("lead_cost_per_loan"),
        cost_per_loan.alias("cost_per_loan"),
        safe_div(net, orig).alias("net_margin_per_loan"),
        total_variable_cost.alias("total_variable_cost"),
        safe_div(net, total_variable_cost).alias("ROI"))
    df = df.withColumn("break_even_originations",
                       safe_div("total_variable_cost", "net_margin_per_loan"))
    df = df.withColumn("break_even_leads",
                       safe_div("break_even_originations", "conversion_rate"))
    return df.withColumn("break_even_conversion", safe_div("break_even_leads", "leads"))


UNIT_ECONOMICS_COLUMNS = [
    "tier", "month", "leads", "originations", "default_rate", "net_bad_debt_per_loan",
    "bad_principal", "conversion_rate", "lead_cost_per_loan", "cost_per_loan",
    "net_margin_per_loan", "total_variable_cost", "ROI", "break_even_originations",
    "break_even_leads", "break_even_conversion"]


def conversion_trend(unit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Relative change of the conversion rate from the series' previous present
    month (calendar gaps skipped). First month NULL; 0 after 0 NULL; positive
    after 0 +Infinity."""
    w = Window.partitionBy(*by, "tier").orderBy("month")
    prev = F.lag("conversion_rate").over(w)
    return unit.withColumn("conversion_trend", relative_change(F.col("conversion_rate"), prev))


def required_conversion(unit: DataFrame) -> DataFrame:
    """The conversion rate a tier-month needs to break even, break-even
    originations over leads, and the gap to the actual rate."""
    return (unit.withColumn("required_conversion_rate",
                            safe_div("break_even_originations", "leads"))
            .withColumn("conversion_gap",
                        F.col("conversion_rate") - F.col("required_conversion_rate")))


def group_economics(tiered: DataFrame, group: str, posted_cost: bool = False) -> DataFrame:
    """Break-even figures per (group, tier, month), the group being a lead
    attribute such as provider, campaign or affiliate (NULL is its own group).

    Tiers stay those of the whole segment. Partial aggregation on the map side
    means a group holding a third of all leads is summed in every task, not in
    one.
    """
    extra = [_sum0("lead_post_price").alias("posted_cost")] if posted_cost else []
    agg = tiered.groupBy(group, "tier", "month").agg(
        F.count("lead_id").alias("leads"),
        _sum0("is_originated", "bigint").alias("originations"),
        _sum0("acquisition_cost").alias("cost"),
        *extra,
        (_sum0("total_interest_paid") + _sum0("total_fees_paid") + _sum0("total_principal_paid")
         - _sum0("fpd_funded")).alias("net"))
    conv = safe_div("originations", "leads")
    margin = safe_div("net", "originations")
    be_orig = safe_div("cost", margin)
    return agg.select(
        "*", conv.alias("conversion_rate"), safe_div("net", "cost").alias("ROI"),
        safe_div(be_orig, conv).alias("break_even_leads"))


def group_payback(group_econ: DataFrame, group: str) -> DataFrame:
    """Per (group, tier): how many calendar months of buying leads it takes
    until cumulative net cash covers cumulative lead cost.

    ``group_econ`` holds one row per (group, tier, month) with ``cost`` and
    ``net`` (see ``group_economics``). The running sums are a window over each
    (group, tier) series, which has one row per month, so a group holding a
    third of all leads is still only a few rows here. ``payback_month`` is the
    first month whose running net reaches the running cost, and
    ``months_to_payback`` counts months from the series' first month through
    it; both are NULL when the series never pays back.
    """
    series = Window.partitionBy(group, "tier").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = group_econ.select(
        group, "tier", "month", "cost", "net",
        F.sum("cost").over(series).alias("cum_cost"),
        F.sum("net").over(series).alias("cum_net"))
    paid = F.col("cum_net") >= F.col("cum_cost")
    out = running.groupBy(group, "tier").agg(
        F.min("month").alias("first_month"),
        F.count("month").alias("months_observed"),
        F.sum("cost").alias("total_cost"),
        F.sum("net").alias("total_net"),
        F.min(F.when(paid, F.col("month"))).alias("payback_month"))
    span = ((F.year("payback_month") - F.year("first_month")) * 12
            + F.month("payback_month") - F.month("first_month") + 1)
    return out.select(group, "tier", "first_month", "months_observed", "total_cost",
                      "total_net", safe_div("total_net", "total_cost").alias("ROI"),
                      "payback_month", span.cast("int").alias("months_to_payback"))


def loaded_unit_economics(tiered: DataFrame, cost_columns: Sequence[str],
                          by: Sequence[str] = ()) -> DataFrame:
    """Unit economics with further per-lead variable costs (such as underwriting
    and bank verification) summed per tier-month and added to cost per loan and
    total variable cost, so ROI and break-even figures carry them."""
    panel = tier_month(tiered, by, extra_sums=cost_columns)
    unit = unit_economics(panel, extra_costs=cost_columns)
    return conversion_trend(unit, by)


WRITE_OFF = 3


def loss_report(tiered: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Per (by, tier, month): money lent, and three views of what was lost of it.

    ``fpd_funded`` is what first-payment defaults were lent, ``never_pay_funded`` the part
    of it whose borrowers never paid anything, and ``unrecovered_principal`` what
    written-off loans still owe of the money lent.
    """
    paid = [F.coalesce(F.col(c), F.lit(0.0)) for c in
            ("total_principal_paid", "total_interest_paid", "total_fees_paid")]
    never_paid = (paid[0] == 0) & (paid[1] == 0) & (paid[2] == 0)
    owed = F.greatest(F.coalesce("fundedAmount", F.lit(0.0)) - paid[0], F.lit(0.0))
    return tiered.groupBy(*by, "tier", "month").agg(
        _sum0("fundedAmount").alias("funded_total"),
        _sum0("fpd_funded").alias("fpd_funded"),
        _sum0(F.when(never_paid, F.col("fpd_funded"))).alias("never_pay_funded"),
        _sum0(F.when(F.col("loanStatus") == WRITE_OFF, owed)).alias("unrecovered_principal"))


def bid_ceilings(clean: DataFrame, moic: float = 1.4) -> DataFrame:
    """Per segment and campaign, the mean lead price at which ROI would be exactly ``moic``.

    Rows are summed per customer type, store type and campaign first; only these sums are
    repeated for each segment they belong to. A NULL campaign is a group of its own.
    """
    sums = clean.groupBy("NC_flg", "Store_Type", "campaign").agg(
        F.count(F.lit(1)).alias("leads"), _sum0("acquisition_cost").alias("cost"),
        F.max("lead_post_price").alias("posted_price"),
        (_sum0("total_interest_paid") + _sum0("total_fees_paid") + _sum0("total_principal_paid")
         - _sum0(F.when(F.col("first_payment_default") == 1, F.col("fundedAmount")))).alias("net"))
    return (segment_leads(sums).groupBy("segment", "campaign").agg(
        F.sum("leads").alias("leads"), F.sum("cost").alias("cost"),
        F.max("posted_price").alias("posted_price"), F.sum("net").alias("net"))
        .select("segment", "campaign", "leads", (F.col("cost") / F.col("leads")).alias("price_paid"),
                "posted_price", "net", (F.col("net") / (F.col("leads") * F.lit(moic))).alias("bid_ceiling")))


# Reference SQL (DuckDB dialect) of the panel and its unit economics.
def _safe(a: str, b: str) -> str:
    q = f"(({a})::DOUBLE / NULLIF(({b})::DOUBLE, 0))"
    return f"COALESCE(CASE WHEN isfinite({q}) THEN {q} END, 0.0)"


def _panel_sql_chain() -> str:
    from tierwise.operators.tiers import tier_sql_chain

    net = "(interest + fees + payments - fpd_funded)"
    return f"""{tier_sql_chain()},
panel AS (
  SELECT tier, month, COUNT(lead_id) AS leads,
         COALESCE(SUM(is_originated), 0)::BIGINT AS originations,
         COALESCE(SUM(acquisition_cost), 0)::DOUBLE AS cost,
         COALESCE(SUM(fundedAmount), 0)::DOUBLE AS funded_total,
         COALESCE(SUM(fpd_funded), 0)::DOUBLE AS fpd_funded,
         COALESCE(SUM(first_payment_default), 0)::BIGINT AS defaults,
         COALESCE(SUM(total_interest_paid), 0)::DOUBLE AS interest,
         COALESCE(SUM(total_fees_paid), 0)::DOUBLE AS fees,
         COALESCE(SUM(total_principal_paid), 0)::DOUBLE AS payments
  FROM tiered GROUP BY tier, month),
unit1 AS (
  SELECT *, {_safe('defaults', 'originations')} AS default_rate,
         {_safe('fpd_funded', 'originations')} AS net_bad_debt_per_loan,
         fpd_funded AS bad_principal,
         {_safe('originations', 'leads')} AS conversion_rate,
         {_safe('cost', 'originations')} AS lead_cost_per_loan,
         {_safe('cost', 'originations')} AS cost_per_loan,
         {_safe(net, 'originations')} AS net_margin_per_loan,
         cost AS total_variable_cost,
         {_safe(net, 'cost')} AS ROI
  FROM panel),
unit2 AS (SELECT *, {_safe('total_variable_cost', 'net_margin_per_loan')}
                     AS break_even_originations FROM unit1),
unit3 AS (SELECT *, {_safe('break_even_originations', 'conversion_rate')}
                     AS break_even_leads FROM unit2),
unit AS (
  SELECT *, {_safe('break_even_leads', 'leads')} AS break_even_conversion,
         LAG(conversion_rate) OVER (PARTITION BY tier ORDER BY month) AS prev_rate
  FROM unit3),
trend AS (
  SELECT *, CASE WHEN prev_rate IS NULL THEN NULL
                 WHEN prev_rate = 0 AND conversion_rate = 0 THEN NULL
                 WHEN prev_rate = 0 AND conversion_rate > 0 THEN 'Infinity'::DOUBLE
                 WHEN prev_rate = 0 THEN '-Infinity'::DOUBLE
                 ELSE conversion_rate / prev_rate - 1 END AS conversion_trend
  FROM unit)"""


def panel_sql_chain() -> str:
    """CTEs up to ``trend``: the panel with unit economics and conversion trend."""
    return _panel_sql_chain()


TIER_MONTH_SQL = f"""WITH {_panel_sql_chain()}
SELECT tier, month, leads, originations, cost, funded_total, fpd_funded, defaults, interest,
       fees, payments FROM panel"""

UNIT_ECONOMICS_SQL = f"""WITH {_panel_sql_chain()}
SELECT tier, month, leads, originations, default_rate, net_bad_debt_per_loan, bad_principal,
       conversion_rate, lead_cost_per_loan, cost_per_loan, net_margin_per_loan,
       total_variable_cost, ROI, break_even_originations, break_even_leads,
       break_even_conversion FROM unit"""

CONVERSION_TREND_SQL = f"""WITH {_panel_sql_chain()}
SELECT tier, month, conversion_rate, conversion_trend FROM trend"""

REQUIRED_CONVERSION_SQL = f"""WITH {_panel_sql_chain()}
SELECT tier, month, conversion_rate,
       {_safe('break_even_originations', 'leads')} AS required_conversion_rate,
       conversion_rate - {_safe('break_even_originations', 'leads')} AS conversion_gap
FROM unit"""


def _group_sql(group: str, posted: bool) -> str:
    from tierwise.operators.tiers import tier_sql_chain

    posted_col = ("COALESCE(SUM(lead_post_price), 0)::DOUBLE AS posted_cost," if posted else "")
    posted_out = "posted_cost," if posted else ""
    return f"""WITH {tier_sql_chain()},
g AS (
  SELECT {group}, tier, month, COUNT(lead_id) AS leads,
         COALESCE(SUM(is_originated), 0)::BIGINT AS originations,
         COALESCE(SUM(acquisition_cost), 0)::DOUBLE AS cost, {posted_col}
         COALESCE(SUM(total_interest_paid), 0) + COALESCE(SUM(total_fees_paid), 0)
           + COALESCE(SUM(total_principal_paid), 0) - COALESCE(SUM(fpd_funded), 0) AS net
  FROM tiered GROUP BY {group}, tier, month)
SELECT {group}, tier, month, leads, originations, cost, {posted_out} net,
       {_safe('originations', 'leads')} AS conversion_rate,
       {_safe('net', 'cost')} AS ROI,
       {_safe(_safe('cost', _safe('net', 'originations')), _safe('originations', 'leads'))}
         AS break_even_leads
FROM g"""


PROVIDER_ECONOMICS_SQL = _group_sql("LeadProvider", False)
CAMPAIGN_ECONOMICS_SQL = _group_sql("campaign", True)
AFFILIATE_ECONOMICS_SQL = _group_sql("affiliateID", False)


def _payback_sql(group: str) -> str:
    return f"""WITH ge AS ({_group_sql(group, False)}),
running AS (
  SELECT {group}, tier, month, cost, net,
         SUM(cost) OVER (PARTITION BY {group}, tier ORDER BY month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_cost,
         SUM(net) OVER (PARTITION BY {group}, tier ORDER BY month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_net
  FROM ge),
agg AS (
  SELECT {group}, tier, MIN(month) AS first_month, COUNT(month) AS months_observed,
         SUM(cost) AS total_cost, SUM(net) AS total_net,
         MIN(CASE WHEN cum_net >= cum_cost THEN month END) AS payback_month
  FROM running GROUP BY {group}, tier)
SELECT {group}, tier, first_month, months_observed, total_cost, total_net,
       {_safe('total_net', 'total_cost')} AS ROI, payback_month,
       CAST((year(payback_month) - year(first_month)) * 12
            + month(payback_month) - month(first_month) + 1 AS INTEGER) AS months_to_payback
FROM agg"""


PROVIDER_PAYBACK_SQL = _payback_sql("LeadProvider")

BID_CEILINGS_SQL = """
WITH fact AS (""" + LEAD_FACT_SQL + """),
segments(segment, customer, store) AS (VALUES
    ('new', 1, NULL), ('new_peak', 1, 'LEAD_GEN'), ('new_offpeak', 1, 'LEAD_GEN_OFF PEAK'),
    ('vip_peak', 0, 'LEAD_GEN'), ('vip_offpeak', 0, 'LEAD_GEN_OFF PEAK')),
cash AS (
    SELECT segment, campaign, lead_post_price, COALESCE(acquisition_cost, 0) AS cost,
           COALESCE(total_interest_paid, 0) + COALESCE(total_fees_paid, 0) + COALESCE(total_principal_paid, 0)
           - CASE WHEN first_payment_default = 1 THEN COALESCE(fundedAmount, 0) ELSE 0 END AS net
    FROM fact JOIN segments ON NC_flg = customer AND COALESCE(store, Store_Type) = Store_Type
    WHERE lead_date IS NOT NULL)
SELECT segment, campaign, COUNT(*) AS leads, SUM(cost) / COUNT(*) AS price_paid,
       ANY_VALUE(lead_post_price) AS posted_price, SUM(net) AS net, SUM(net) / (COUNT(*) * 1.4) AS bid_ceiling
FROM cash GROUP BY segment, campaign"""
