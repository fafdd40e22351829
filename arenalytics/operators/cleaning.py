"""Repairs of known faults in the raw tables: split source labels and repeated installs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.parsing import day_first_date
from arenalytics.operators.marketing import normalized_label


def main_labels(installs: DataFrame, spend: DataFrame) -> DataFrame:
    """``label`` and ``main``: for every media source spelling, the one that most rows of both tables use.

    Spellings belong together when they differ only by case or surrounding white
    space; ties go to the smallest spelling in code point order.
    """
    spellings = installs.select("media_source").unionByName(spend.select("media_source"))
    counts = spellings.where(F.col("media_source").isNotNull()).groupBy(F.col("media_source").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("normal", normalized_label(F.col("label")))
    main = counts.groupBy("normal").agg(F.min(F.struct((-F.col("rows")).alias("rank"), "label")).alias("first"))
    return counts.join(main, "normal").select("label", F.col("first.label").alias("main"))


def with_main_labels(table: DataFrame, labels: DataFrame) -> DataFrame:
    """The table with every ``media_source`` in its main spelling, and whether that changed it (``relabelled``)."""
    label = F.coalesce("main", "media_source")
    joined = table.join(labels, F.col("media_source") == F.col("label"), "left")
    changed = F.coalesce(label != F.col("media_source"), F.lit(False))
    return joined.select(
        *[label.alias(c) if c == "media_source" else F.col(c) for c in table.columns], changed.alias("relabelled")
    )


def one_install_per_player(installs: DataFrame) -> DataFrame:
    """Each player's earliest raw install row; ties go to the smallest source, then country, then date text.

    Players without a readable install date keep no row.
    """
    day = day_first_date(F.col("install_date"))
    row = F.struct(day.alias("day"), "media_source", "install_country", "install_date")
    first = installs.where(day.isNotNull()).groupBy("player_id").agg(F.min(row).alias("first"))
    return first.select(*[c if c == "player_id" else f"first.{c}" for c in installs.columns])
