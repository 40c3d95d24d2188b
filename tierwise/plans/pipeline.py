"""The break-even job as one lazily built chain:

sources -> lead fact -> clean rows -> global cost ranks -> segment rows ->
decile bounds and tier labels -> tier-month panel -> unit economics -> trend.

Two points are materialized in the shared checkpoint folder: the clean rows
before ranking (the rank reads them several times) and the small panel with
its unit economics, which every report and model reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import economics, extract, tiers
from tierwise.params import DEFAULT, Params
from tierwise.sources.tables import Sources, load_sources
from tierwise.storage import cut_lineage


class BreakEven:
    """Builds each stage of the analysis once per job and hands out DataFrames."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 params: Params = DEFAULT, sources: Sources | None = None,
                 rows_per_range: int = 2_000_000, fact: DataFrame | None = None):
        self.spark = spark
        self.params = params
        self.sources = sources if sources is not None else load_sources(spark, location)
        self.rows_per_range = rows_per_range
        self._panels: dict[str, DataFrame] = {}
        if fact is not None:
            self.__dict__["fact"] = fact  # a stored fact replaces the extract

    @cached_property
    def fact(self) -> DataFrame:
        return extract.lead_fact(self.sources.preload(), self.params)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean rows, pruned to the analysis columns plus ``month``."""
        return tiers.clean_leads(self.fact).select(*tiers.ANALYSIS_COLUMNS, "month")

    @cached_property
    def ranked(self) -> DataFrame:
        return tiers.through_month(tiers.cost_deciles(self.clean, self.params.deciles, self.rows_per_range), self.params.last_month)

    def segment(self, name: str | None = None) -> DataFrame:
        return tiers.segment_rows(self.ranked, name or self.params.segment)

    def tiered(self, name: str | None = None) -> DataFrame:
        return tiers.tiered_leads(self.segment(name))

    def panel(self, name: str | None = None) -> DataFrame:
        """Tier-month panel with unit economics and conversion trend, materialized."""
        name = name or self.params.segment
        if name not in self._panels:
            unit = economics.unit_economics(economics.tier_month(self.tiered(name)))
            self._panels[name] = cut_lineage(economics.conversion_trend(unit))
        return self._panels[name]

    @cached_property
    def all_segments(self) -> DataFrame:
        """Rows of every segment, each tiered with its own segment's bounds."""
        return tiers.tiered_leads(tiers.segment_leads(self.ranked), by=["segment"])

    @cached_property
    def segment_panels(self) -> DataFrame:
        """Panel, unit economics and trend of all five segments, one job."""
        unit = economics.unit_economics(economics.segment_tier_month(self.ranked))
        return cut_lineage(economics.conversion_trend(unit, by=["segment"]))

    def tier_labels(self, name: str | None = None) -> list[str]:
        """Tier labels of a segment in text order (at most deciles + 1 of them)."""
        cat = tiers.tier_catalog(self.tiered(name))
        return [r["tier"] for r in cat.orderBy("tier_order").select("tier").collect()]

