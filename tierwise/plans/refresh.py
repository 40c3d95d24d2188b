"""Refreshing a stored lead fact after any source table changed, without a rebuild.

Changed rows of the source tables name the leads whose fact rows may differ. Only these
leads' rows are computed anew from the current tables, replaced in the stored fact, and
compared with what was there. The other stored rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.extract import lead_fact
from tierwise.params import DEFAULT, Params
from tierwise.sources.keyed import KeyedTable
from tierwise.sources.schemas import LEAD_FACT_COLUMNS, SOURCE_SCHEMAS
from tierwise.sources.tables import Sources
from tierwise.storage import cut_lineage

BY_LEAD = {"leads": "id", "applicants": "leadID", "lead_sales": "leadID", "responses": "leadID", "lead_options": "leadID"}
BY_LOAN = {"loans": "id", "payment_schedule": "loanid", "payments": "loanid"}
KEYS = BY_LEAD | BY_LOAN | {"campaigns": "id"}
# 2 ** BLOCK neighbouring ids are compared by one sum first.
BLOCK = 12
# Sums of amounts, which may differ in their last digits from run to run.
SUMS = ["total_principal_paid", "total_interest_paid", "total_fees_paid"]


def fact_table(path: str) -> KeyedTable:
    return KeyedTable(path, "lead_id")


def store_fact(fact: DataFrame, path: str) -> None:
    """Store a lead fact so that ``refresh_fact`` can replace single leads in it."""
    fact_table(path).update(cut_lineage(fact, "lead-fact"), lambda old, new: new)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that occur a different number of times, with ``change``: occurrences after less those before.

    NULLs are equal. Copies are counted before any row is shuffled.
    """
    signed = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    return signed.groupBy(*after.columns).agg(F.sum("change").alias("change")).filter("change != 0")


def _block(table: str) -> Column:
    return F.coalesce(F.shiftright(F.col(KEYS[table]).cast("bigint"), BLOCK), F.lit(-1).cast("bigint"))


def changed_blocks(before: Sources, after: Sources) -> DataFrame:
    """Blocks of neighbouring ids (``table``, ``block``) whose rows differ between two states.

    A block's rows are compared by the sums of both halves of their 64-bit hashes, so copies
    count and no row is shuffled.
    """
    def hashed(state: Sources, name: str, sign: int) -> DataFrame:
        df = state.table(name)
        # Hashes pass over NULLs, so where they stand is hashed too.
        row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        return df.select(F.lit(name).alias("table"), _block(name).alias("block"), row.alias("_hash"), F.lit(sign).cast("bigint").alias("_sign"))

    rows = reduce(DataFrame.union, [hashed(state, name, sign) for name in SOURCE_SCHEMAS for state, sign in ((before, -1), (after, 1))])
    halves = [F.sum(F.col("_sign") * half) for half in (F.shiftright("_hash", 32), F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF)))]
    return rows.groupBy("table", "block").agg(halves[0].alias("_high"), halves[1].alias("_low")).filter("_high != 0 or _low != 0").select("table", "block")


def table_changes(before: Sources, after: Sources) -> dict[str, DataFrame]:
    """``row_changes`` of every source table between two states of the source system.

    Only rows in ``changed_blocks`` are compared one by one.
    """
    blocks = cut_lineage(changed_blocks(before, after), "changed-blocks")

    def near(state: Sources, name: str) -> DataFrame:
        found = blocks.filter(F.col("table") == name).select(F.col("block").alias("_block"))
        return state.table(name).join(found, _block(name) == F.col("_block"), "left_semi")

    return {name: row_changes(near(before, name), near(after, name)) for name in SOURCE_SCHEMAS}


def _used(params: Params) -> dict[str, Column]:
    """Which rows of a table the fact uses, where it doesn't use all."""
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (params.sale_start, params.sale_end))
    return {"leads": F.col("leadsold") == 1, "responses": F.col("Status") == "Accepted",
            "lead_sales": F.col("soldDate").between(start, end), "payment_schedule": F.col("paymentnumber") == 1}


def affected_leads(current: Sources, changes: Mapping[str, DataFrame], params: Params = DEFAULT) -> DataFrame:
    """Distinct ids (``lead_id``) of the leads that changed rows of any source table bear on.

    ``changes`` has rows that came, went or were corrected, in both versions, by table. A
    loan's rows bear on the leads whose responses name it, and a campaign's on its leads.
    Rows that the fact doesn't use, such as leads not bought, bear on none.
    """
    used = _used(params)
    changes = {t: df.filter(used[t]) if t in used else df for t, df in changes.items()}
    current = current.replace(**{t: current.table(t).filter(used[t]) for t in ("leads", "responses")})
    ids = [changes[t].select(F.col(key).alias("lead_id")) for t, key in BY_LEAD.items() if t in changes]
    loans = [changes[t].select(F.col(key).alias("_id")) for t, key in BY_LOAN.items() if t in changes]
    if loans:
        named = reduce(DataFrame.union, loans).distinct()
        ids.append(current.responses.join(named, F.col("LoanID") == F.col("_id"), "left_semi").select(F.col("leadID").alias("lead_id")))
    if "campaigns" in changes:
        priced = changes["campaigns"].select(F.col("id").alias("_id")).distinct()
        ids.append(current.leads.join(priced, F.col("campaign") == F.col("_id"), "left_semi").select(F.col("id").alias("lead_id")))
    return reduce(DataFrame.union, ids).filter("lead_id is not null").distinct()


def _only_leads(src: Sources, leads: DataFrame, params: Params) -> Sources:
    """The tables cut down to some leads and to the loans that their responses name.

    Rows go before any join or sum, so a few changed leads cost scans of the large tables
    but no shuffle of them once Spark broadcasts the short list of ids.
    """
    def among(table: str, column: str, ids: DataFrame) -> DataFrame:
        df = src.table(table)
        return df.join(ids.toDF("_id"), df[column] == F.col("_id"), "left_semi")

    responses = cut_lineage(among("responses", "leadID", leads).filter(_used(params)["responses"]), "affected-responses")
    # Leads without an accepted response have no fact rows.
    accepted, loans = responses.select("leadID"), responses.select("LoanID").distinct()
    return src.replace(**{t: among(t, key, accepted) for t, key in BY_LEAD.items()} | {"responses": responses},
                       **{t: among(t, key, loans) for t, key in BY_LOAN.items()})


def refresh_fact(spark: SparkSession, path: str, current: Sources, changes: Mapping[str, DataFrame],
                 params: Params = DEFAULT) -> DataFrame:
    """Bring the fact stored at ``path`` up to date and return the fact rows that came and went.

    ``changes`` is as for ``affected_leads``; tables left out did not change. The result has
    the fact's columns and ``change``, how many more times a row occurs than before (less
    than 0 for rows that went); sums of payments are rounded to six decimals. Applying the
    same changes again returns no rows and leaves the table as it is.
    """
    table = fact_table(path)
    leads = cut_lineage(affected_leads(current, changes, params), "affected-leads")
    fresh = cut_lineage(lead_fact(_only_leads(current, leads, params), params), "fresh-rows")

    def comparable(fact: DataFrame) -> DataFrame:
        return fact.select(*[F.round(c, 6).alias(c) if c in SUMS else c for c in LEAD_FACT_COLUMNS])

    def changed(buckets: list[int]) -> DataFrame:
        stale = table.read(spark, buckets).join(F.broadcast(table.within(leads, buckets)), "lead_id", "left_semi")
        return cut_lineage(row_changes(comparable(stale), comparable(table.within(fresh, buckets))), "fact-changes")

    found = [changed(buckets) for buckets in table.parts(leads)]
    table.replace(fresh, leads)
    return reduce(DataFrame.union, found)


def stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the fact stored at ``path``."""
    return fact_table(path).read(spark)
