"""Clean copies of the raw tables, on which every other job can run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics import schemas as S
from arenalytics.operators.cleaning import main_labels, one_install_per_player, with_main_labels
from arenalytics.operators.quality import dedupe_events
from arenalytics.session import scratch_path
from arenalytics.sources import tables as TB
from arenalytics.sources.warehouse import write_table

REPORT_SCHEMA = S.fields("table_name string, rows_in bigint, rows_out bigint, relabelled bigint")


def clean_raw_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write repaired copies of the three raw tables to ``out_dir``; the raw tables stay as they are.

    Repeated deliveries of an event are merged, each player keeps one install,
    and spellings of one media source become a single one in installs and spend.
    Spend lines all stay, as equal lines can be real. Returns one row per table:
    ``rows_in``, ``rows_out`` and ``relabelled``, the rows written with another
    source label. Without ``out_dir`` the copies go to the shared scratch folder.
    """
    out = out_dir or scratch_path(spark, "clean")
    events, installs, spend = (TB.read_table(spark, source_dir, n) for n in (S.RAW_EVENTS, S.RAW_INSTALLS, S.RAW_SPEND))
    labels = main_labels(installs, spend)
    merged = dedupe_events(events).select(*events.columns)
    write_table(merged.sortWithinPartitions("loaded_at"), TB.table_path(out, S.RAW_EVENTS))

    relabelled = {S.RAW_EVENTS: 0}
    for name, table in ((S.RAW_INSTALLS, one_install_per_player(installs)), (S.RAW_SPEND, spend)):
        repaired = with_main_labels(table, labels)
        write_table(repaired.drop("relabelled"), TB.table_path(out, name))
        relabelled[name] = repaired.where("relabelled").count()
    return spark.createDataFrame([
        (name, TB.read_table(spark, source_dir, name).count(), TB.read_table(spark, out, name).count(), changed)
        for name, changed in relabelled.items()
    ], REPORT_SCHEMA)
