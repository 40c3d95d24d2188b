"""Data-quality and funnel reports over the operational tables and the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import month_start
from tierwise.operators.extract import first_payment_defaults, loan_key, salted_loan_key
from tierwise.params import DEFAULT, Params
from tierwise.sources.schemas import SOURCE_KEYS, SOURCE_PARENTS, SOURCE_SCHEMAS
from tierwise.sources.tables import Sources, conform


def _table_audit(src: Sources, name: str) -> DataFrame:
    df = conform(src.table(name), SOURCE_SCHEMAS[name], name)
    keys = list(SOURCE_KEYS[name])
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # Whole rows are shuffled once; what follows moves one row per key.
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_different"))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    stats = per_key.agg(
        total("_rows").alias("rows"),
        total(F.when(key_null, F.col("_rows"))).alias("null_keys"),
        F.count(F.when(~key_null, 1)).alias("distinct_keys"),
        total("_different").alias("distinct_rows"))
    stats = stats.select(
        F.lit(name).alias("table_name"), "rows", "null_keys",
        (F.col("rows") - F.col("null_keys") - F.col("distinct_keys")).alias("repeated_keys"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"))
    parent = SOURCE_PARENTS[name]
    if parent is None:
        orphans = df.sparkSession.range(1).select(F.lit(name).alias("table_name"),
                                                  F.lit(0).cast("bigint").alias("orphans"))
    else:
        child_col, parent_table, parent_key = parent
        # References and parents are counted together, combined on the map side, so a key
        # held by a third of the rows is no skewed task, and a task holds each key once.
        held = df.select(F.col(child_col).alias("_key"), F.lit(1).alias("_n")).unionByName(
            src.table(parent_table).select(F.col(parent_key).alias("_key"), F.lit(0).alias("_n")))
        per_key = (held.filter(F.col("_key").isNotNull())
                   .groupBy("_key").agg(F.sum("_n").alias("_n"), F.min("_n").alias("_least")))
        missing = per_key.filter("_least = 1")
        orphans = missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")
                              .alias("orphans")).select(F.lit(name).alias("table_name"),
                                                        "orphans")
    return stats.join(orphans, "table_name")


def source_key_audit(src: Sources) -> DataFrame:
    """Per source table: rows, rows with a NULL key part, repeated keys, exact
    repeated rows, and rows whose non-NULL parent reference has no parent."""
    parts = [_table_audit(src, name) for name in SOURCE_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def lead_funnel_monthly(src: Sources, params: Params = DEFAULT) -> DataFrame:
    """Per month of the lead's original date: distinct leads offered, sold,
    accepted, with a loan, funded, and funded with a first-payment default.

    Each stage is a per-lead flag from one aggregation, so a lead counts once
    per column however many responses or loans it has.
    """
    leads = (src.leads.filter(F.col("originaldate").isNotNull())
             .groupBy("id").agg(F.max("originaldate").alias("originaldate"),
                                F.max(F.when(F.col("leadsold") == 1, 1).otherwise(0))
                                .alias("sold")))
    loans = first_payment_defaults(src.loans, src.payment_schedule, params).select(
        loan_key(F.col("loan_id")).alias("_l_key"), F.lit(1).alias("has_loan"),
        "is_originated",
        (F.col("is_originated") * F.col("first_payment_default")).alias("funded_fpd"))
    # Accepted responses without a loan (NULL LoanID) spread over many
    # partitions through the salted key.
    accepted = (src.responses.filter(F.col("Status") == "Accepted")
                .withColumn("_r_key", salted_loan_key(F.col("LoanID"), F.col("leadID")))
                .join(loans, F.col("_r_key") == F.col("_l_key"), "left")
                .groupBy("leadID").agg(
                    F.lit(1).alias("accepted"),
                    F.coalesce(F.max("has_loan"), F.lit(0)).alias("with_loan"),
                    F.coalesce(F.max("is_originated"), F.lit(0)).alias("funded"),
                    F.coalesce(F.max("funded_fpd"), F.lit(0)).alias("fpd")))
    per_lead = leads.join(accepted, F.col("id") == F.col("leadID"), "left")
    sold = F.col("sold") == 1

    def count_if(c):
        return F.count(F.when(sold & (F.coalesce(c, F.lit(0)) == 1), 1))

    return (per_lead.groupBy(month_start("originaldate").alias("month")).agg(
        F.count(F.lit(1)).alias("offered"),
        F.count(F.when(sold, 1)).alias("sold"),
        count_if(F.col("accepted")).alias("accepted"),
        count_if(F.col("with_loan")).alias("with_loan"),
        count_if(F.col("funded")).alias("funded"),
        count_if(F.col("fpd")).alias("fpd")))


def segment_mix(clean: DataFrame) -> DataFrame:
    """Fact rows, originations and cost by month, customer type and store type."""
    return clean.groupBy("month", "NC_flg", "Store_Type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("is_originated"), F.lit(0)).cast("bigint").alias("originations"),
        F.coalesce(F.sum("acquisition_cost"), F.lit(0.0)).alias("cost"))


def fact_grain_check(fact: DataFrame) -> DataFrame:
    """Lead ids with more than one fact row: rows, distinct loans, in-window sales."""
    return (fact.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("LoanID").alias("distinct_loans"),
        F.count("lead_date").alias("in_window_sales"))
        .filter(F.col("fact_rows") > 1))


def sale_window_misses(fact: DataFrame) -> DataFrame:
    """Per month of the original lead date: fact rows, rows with an in-window sale
    and rows without one."""
    return (fact.groupBy(month_start("originaldate").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count("lead_date").alias("in_window"))
        .withColumn("missed", F.col("fact_rows") - F.col("in_window")))


# Reference SQL (DuckDB dialect) of the fact audits and the funnel.
def _fact() -> str:
    from tierwise.operators.extract import LEAD_FACT_SQL

    return LEAD_FACT_SQL


SEGMENT_MIX_SQL = f"""WITH fact AS ({_fact()})
SELECT CAST(date_trunc('month', lead_date) AS DATE) AS month, NC_flg, Store_Type,
       COUNT(*) AS rows, COALESCE(SUM(is_originated), 0)::BIGINT AS originations,
       COALESCE(SUM(acquisition_cost), 0)::DOUBLE AS cost
FROM fact WHERE lead_date IS NOT NULL GROUP BY 1, 2, 3"""

FACT_GRAIN_CHECK_SQL = f"""WITH fact AS ({_fact()})
SELECT lead_id, COUNT(*) AS fact_rows, COUNT(DISTINCT LoanID) AS distinct_loans,
       COUNT(lead_date) AS in_window_sales
FROM fact GROUP BY lead_id HAVING COUNT(*) > 1"""

SALE_WINDOW_MISSES_SQL = f"""WITH fact AS ({_fact()})
SELECT CAST(date_trunc('month', originaldate) AS DATE) AS month, COUNT(*) AS fact_rows,
       COUNT(lead_date) AS in_window, COUNT(*) - COUNT(lead_date) AS missed
FROM fact GROUP BY 1"""

LEAD_FUNNEL_MONTHLY_SQL = """
WITH l AS (SELECT id, MAX(originaldate) AS originaldate,
                  MAX(CASE WHEN leadsold = 1 THEN 1 ELSE 0 END) AS sold
           FROM leads WHERE originaldate IS NOT NULL GROUP BY id),
loan AS (SELECT DISTINCT id, fundedamount, firstpaymentid FROM loans),
due AS (SELECT loanid, MIN(paymentdate) AS first_due FROM payment_schedule
        WHERE paymentnumber = 1 GROUP BY loanid),
lf AS (SELECT loan.id, CASE WHEN fundedamount > 0 THEN 1 ELSE 0 END AS funded,
              CASE WHEN fundedamount > 0 AND firstpaymentid IS NULL
                        AND due.first_due < TIMESTAMP '2025-06-01 00:00:00' THEN 1 ELSE 0 END AS fpd
       FROM loan LEFT JOIN due ON due.loanid = loan.id),
r AS (SELECT r.leadID, MAX(CASE WHEN lf.id IS NOT NULL THEN 1 ELSE 0 END) AS with_loan,
             COALESCE(MAX(lf.funded), 0) AS funded, COALESCE(MAX(lf.fpd), 0) AS fpd
      FROM responses r LEFT JOIN lf ON lf.id = r.LoanID
      WHERE r.Status = 'Accepted' GROUP BY r.leadID)
SELECT CAST(date_trunc('month', l.originaldate) AS DATE) AS month, COUNT(*) AS offered,
       COUNT(*) FILTER (WHERE sold = 1) AS sold,
       COUNT(*) FILTER (WHERE sold = 1 AND r.leadID IS NOT NULL) AS accepted,
       COUNT(*) FILTER (WHERE sold = 1 AND r.with_loan = 1) AS with_loan,
       COUNT(*) FILTER (WHERE sold = 1 AND r.funded = 1) AS funded,
       COUNT(*) FILTER (WHERE sold = 1 AND r.fpd = 1) AS fpd
FROM l LEFT JOIN r ON r.leadID = l.id GROUP BY 1"""


def store_code_variants(leads: DataFrame) -> DataFrame:
    """Per month of the original date and raw store code: leads whose code is not
    one of the mapped codes exactly but becomes one after trimming blanks and
    ignoring case, with the store type the exact mapping would have given it.
    Sizes what the exact, case-sensitive store mapping sends to 'TEST'."""
    from tierwise.functions.columns import STORE_TYPES

    mapped = {code: label for codes, label in STORE_TYPES for code in codes}
    folded = {code.lower(): label for code, label in mapped.items()}
    norm = F.lower(F.trim(F.col("storeid")))
    label = None
    for code, lab in folded.items():
        label = (F.when(norm == code, F.lit(lab)) if label is None
                 else label.when(norm == code, F.lit(lab)))
    # Rows of one lead are copies, so the few that count are chosen before repeats go.
    near = leads.filter(F.col("originaldate").isNotNull() & ~F.col("storeid").isin(*mapped) & label.isNotNull())
    return (near.dropDuplicates(["id"])
            .groupBy(month_start("originaldate").alias("month"), "storeid")
            .agg(F.count(F.lit(1)).alias("leads"), F.first(label).alias("near_store_type")))


def _table_audit_sql(name: str) -> str:
    cols = ", ".join(SOURCE_SCHEMAS[name].fieldNames())
    keys = SOURCE_KEYS[name]
    key_null = " OR ".join(f"{k} IS NULL" for k in keys)
    key_set = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    parent = SOURCE_PARENTS[name]
    if parent is None:
        orphans = "0"
    else:
        child, parent_table, parent_key = parent
        orphans = (f"(SELECT COUNT(*) FROM {name} c WHERE c.{child} IS NOT NULL AND NOT EXISTS "
                   f"(SELECT 1 FROM {parent_table} p WHERE p.{parent_key} = c.{child}))")
    return f"""SELECT '{name}' AS table_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {key_null}) AS null_keys,
       COUNT(*) - COUNT(*) FILTER (WHERE {key_null})
         - (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(keys)} FROM {name}
                                  WHERE {key_set})) AS repeated_keys,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {name})) AS exact_repeats,
       {orphans} AS orphans
FROM {name}"""


# Reference SQL (DuckDB dialect) of the key audit, one SELECT per source table.
SOURCE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_table_audit_sql(n) for n in SOURCE_SCHEMAS)


def lead_spend_audit(leads: DataFrame, sales: DataFrame, responses: DataFrame) -> DataFrame:
    """Where all money paid for leads went: purchases and spend per supplier, month and reason.

    Every sale row counts once, with the first reason that applies: the lead is unknown, was
    not bought, had been bought before, was not accepted, or was accepted. Equal sales of a
    lead are counted before they are ordered, so a lead with very many copies is no long list.
    """
    lead = leads.groupBy("id").agg(F.max("affiliateID").alias("affiliateID"), F.max("leadsold").alias("leadsold"))
    accepted = responses.filter(F.col("Status") == "Accepted").select(F.col("leadID").alias("accepted")).distinct()
    order = Window.partitionBy("leadID").orderBy(F.asc_nulls_last("soldDate"), F.desc_nulls_last("price"))
    sold = sales.groupBy("leadID", "soldDate", "price").count().withColumn("is_first", F.row_number().over(order) == 1)
    known = sold.join(lead, F.col("leadID") == F.col("id"), "left").join(accepted, F.col("leadID") == F.col("accepted"), "left")
    bought = F.when(F.col("accepted").isNull(), "not_accepted").otherwise("accepted")
    # Of several copies of a lead's first sale, one is the first.
    once = F.struct(bought.alias("reason"), F.lit(1).cast("bigint").alias("purchases"))
    again = F.struct(F.lit("bought_again").alias("reason"), (F.col("count") - F.col("is_first").cast("int")).alias("purchases"))
    whole = F.when(F.col("id").isNull(), "unknown_lead").when(F.coalesce(F.col("leadsold") != 1, F.lit(True)), "not_bought")
    parts = (F.when(whole.isNotNull(), F.array(F.struct(whole.alias("reason"), F.col("count").alias("purchases"))))
             .when(F.col("is_first"), F.array(once, again)).otherwise(F.array(again)))
    return (known.select("affiliateID", month_start("soldDate").alias("month"), "price", F.inline(parts)).filter("purchases > 0")
            .groupBy("affiliateID", "month", "reason").agg(F.sum("purchases").alias("purchases"),
                                                           F.sum(F.coalesce("price", F.lit(0.0)) * F.col("purchases")).alias("spend")))


LEAD_SPEND_AUDIT_SQL = """
WITH purchase AS (
    SELECT leadID, soldDate, COALESCE(price, 0) AS paid,
           ROW_NUMBER() OVER (PARTITION BY leadID ORDER BY soldDate NULLS LAST, price DESC NULLS LAST) AS nth
    FROM lead_sales),
lead AS (SELECT DISTINCT id, affiliateID, leadsold FROM leads)
SELECT affiliateID, date_trunc('month', soldDate)::DATE AS month,
       CASE WHEN id IS NULL THEN 'unknown_lead' WHEN leadsold IS DISTINCT FROM 1 THEN 'not_bought' WHEN nth > 1 THEN 'bought_again'
            WHEN leadID NOT IN (SELECT leadID FROM responses WHERE Status = 'Accepted') THEN 'not_accepted'
            ELSE 'accepted' END AS reason,
       COUNT(*) AS purchases, SUM(paid)::DOUBLE AS spend
FROM purchase LEFT JOIN lead ON id = leadID
GROUP BY ALL
"""
