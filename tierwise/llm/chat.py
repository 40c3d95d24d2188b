"""Chat formatting from every participant's point of view.

A dialogue is rendered once for each of its participants. In that rendering the
participant speaks as the assistant, everyone else is a named user, and only the
assistant's own words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
NAMELESS = "unknown"
NARRATOR = "system"


def rotate_perspectives(turns: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Each turn as every participant of its conversation sees it.

    ``turns`` has conv_id, turn, role (who speaks) and text. Returns conv_id, perspective,
    turn, header, body, footer and learn. Reading a perspective's rows by turn and joining
    header, body and footer gives its rendering; ``learn`` marks the rows whose body and
    footer count in training, those of the perspective's own turns. The format's own
    markers inside a text are broken up by a space, so no text can end its turn early.

    The system role sets the scene and is no participant: its turns are the same in every
    rendering, and a conversation that has only them gives no rows. A null or blank role
    is the participant "unknown". A null text is empty. Repeated rows stay repeated. The
    turns of a conversation are never gathered in one row, so one that holds a third of
    all turns spreads over many tasks.
    """
    name = F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit(NAMELESS))
    safe = F.coalesce("text", F.lit(""))
    for marker in (start, end):
        safe = F.replace(safe, F.lit(marker), F.lit(marker[0] + " " + marker[1:]))
    said = turns.select("conv_id", "turn", name.alias("speaker"), safe.alias("body"))
    people = (said.filter(F.col("speaker") != NARRATOR).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective"))
              .distinct())
    own = F.col("speaker") == F.col("perspective")
    shown = (F.when(own, F.lit("assistant")).when(F.col("speaker") == NARRATOR, F.lit("system"))
             .otherwise(F.concat(F.lit("user name="), F.regexp_replace("speaker", r"[\s<>|]+", "_"))))
    return said.join(people, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "perspective", "turn", F.concat(F.lit(start), shown, F.lit("\n")).alias("header"), "body",
        F.lit(end + "\n").alias("footer"), own.alias("learn"))


def dialogue_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations, rendered turn by turn for each participant."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
