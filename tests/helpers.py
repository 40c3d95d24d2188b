"""Builders of small source tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from tierwise.sources.schemas import SOURCE_SCHEMAS
from tierwise.sources.tables import Sources, sources_from_frames

T = dt.datetime
D = dt.date


def sources(spark, **rows) -> Sources:
    """Sources with the given rows per table (tuples in schema order); others empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in SOURCE_SCHEMAS.items()}
    return sources_from_frames(frames)


def lead(i, storeid="NA", campaign=1, leadsold=1, originaldate=D(2024, 6, 1), subid3="P1"):
    return (i, storeid, campaign, "X", originaldate, "10:00:00", leadsold, 7, subid3)
