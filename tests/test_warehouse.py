"""Stored tables: replacement that survives a stop at any step, and writes that split a dominant player."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenalytics.sources.filesystem import FileSystem
from arenalytics.sources.warehouse import Warehouse, write_table

SCHEMA = "day string, value long"


class Stopped(Exception):
    pass


@pytest.mark.parametrize("steps", range(6))
def test_partition_replacement_finishes_after_a_stop_at_any_move(spark, tmp_path, monkeypatch, steps):
    table = Warehouse(spark, str(tmp_path))
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    write_table(frame([("a", 1), ("b", 1), ("c", 1)]), table.path("t"), ["day"])
    replace = lambda: table.replace_partitions(
        "t", lambda: frame([("b", 2), ("c", 2)]), "run", "day", drop_values=lambda parts: [p for p in parts if p != "day=a"]
    )
    move, left = FileSystem.rename, [steps]

    def stopping(self, source, target):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        move(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", stopping)
        try:
            replace()
        except Stopped:
            pass
    replace()
    got = spark.read.schema(SCHEMA).parquet(table.path("t")).collect()
    assert sorted((r.day, r.value) for r in got) == [("a", 1), ("b", 2), ("c", 2)]


def test_a_dominant_player_is_split_over_several_tasks(spark, tmp_path):
    rows = spark.range(200_000).select(
        F.lit("d").alias("day"), F.when(F.col("id") % 10 < 9, "busy").otherwise(F.col("id").cast("string")).alias("player"),
        F.xxhash64("id").alias("value"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        write_table(rows, str(tmp_path / "t"), ["day"], ["player"])
    finally:
        spark.conf.unset(size)
    busy = spark.read.parquet(str(tmp_path / "t")).where("player = 'busy'")
    files = busy.groupBy(F.input_file_name()).count().collect()
    assert len(files) > 3 and sum(r["count"] for r in files) == 180_000


def test_filter_on_one_key_skips_most_files_of_an_unpartitioned_table(spark, tmp_path):
    rows = spark.range(100_000).select(
        F.concat(F.lit("t"), F.col("id") % 20).alias("tournament"), F.xxhash64("id").alias("room")
    ).repartition(8)
    # Small files and many partitions, as a large table would have.
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.shuffle.partitions": "200"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        write_table(rows, str(tmp_path / "t"), [], ["tournament", "room"])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = spark.read.parquet(str(tmp_path / "t")).groupBy(F.input_file_name()).agg(
        F.min("tournament").alias("low"), F.max("tournament").alias("high"), F.count(F.lit(1)).alias("rows")
    ).collect()
    read = [sum(f.low <= f"t{i}" <= f.high for f in files) for i in range(20)]
    assert len(files) >= 12 and sum(read) / 20 <= len(files) / 3 and sum(f.rows for f in files) == 100_000


def test_a_task_reads_a_bounded_share_of_small_files(spark, tmp_path):
    """Spark counts a file as 4 MB at least, so 32 MB are eight of these."""
    source = str(tmp_path / "source")
    spark.range(0, 96, 1, 96).write.parquet(source)
    table = Warehouse(spark, str(tmp_path / "tables"))
    table.publish("t", lambda: spark.read.parquet(source).select("id", F.spark_partition_id().alias("task")), "run")
    per_task = spark.read.parquet(table.path("t")).groupBy("task").count().collect()
    assert sum(r["count"] for r in per_task) == 96 and max(r["count"] for r in per_task) <= 8
