"""Stored tables: clustered Parquet writes and restart-safe publication.

A table lives in ``<root>/<name>``. A run writes each new table (or the
changed partitions of one) to ``<root>/_staging/<run_id>/<name>`` first and
publishes it by renaming folders, so readers never see a half-written table.
Every published table carries a marker file naming the run that produced it,
and partition-level publications record a marker under ``<root>/_runs``; a
run restarted with the same ``run_id`` skips what it already published and
finishes a publication it had started. Replaced folders are moved to
``<root>/_replaced/<run_id>`` and kept, never deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalytics.session import settings
from arenalytics.sources.filesystem import FileSystem

SUCCESS = "_SUCCESS"
# Stored events take some 12 bytes each, so a split of Spark's usual 128 MB holds ten million, too many to sort in one task.
SPLIT_BYTES = 32 << 20


def clustered(df: DataFrame, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> DataFrame:
    """Order rows for writing: bring the rows of a partition folder together, sort within.

    Adaptive execution merges small folders' rows and splits large ones over
    several tasks by size alone, so neither a busy day nor one player's share of
    it must fit a task, and the rows are computed once. Each file is sorted, so
    scans that filter on the cluster columns skip row groups. A table without
    partition folders keeps equal values of its first cluster column together
    instead, so that such scans skip whole files.
    """
    keys = [*partition_by, *cluster_by]
    if not keys:
        return df
    together = partition_by or cluster_by[:1]
    return df.hint("rebalance", *map(F.col, together)).sortWithinPartitions(*keys)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet, partitioned by date folders and sorted by cluster columns."""
    writer = clustered(df, partition_by, cluster_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class Warehouse:
    """A folder of stored tables with restart-safe publication."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def staging_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/_staging/{run_id}/{name}"

    def replaced_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/_replaced/{run_id}/{name}"

    def _run_marker(self, run_id: str) -> str:
        return f"_run_{run_id}"

    def exists(self, name: str) -> bool:
        return self.fs.exists(f"{self.path(name)}/{SUCCESS}") or self.fs.exists(self.path(name))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_stored(self.spark, self.path(name), schema)

    def published_by(self, name: str, run_id: str) -> bool:
        return self.fs.exists(f"{self.path(name)}/{self._run_marker(run_id)}")

    def publisher(self, name: str) -> str | None:
        """Id of the run that published the table last."""
        prefix = self._run_marker("")
        return next((f[len(prefix):] for f in self.fs.children(self.path(name)) if f.startswith(prefix)), None)

    def keep(self, run_id: str, label: str, build) -> DataFrame:
        """An intermediate result of a run, computed once and read back, also after a restart."""
        path = f"{self.root}/_runs/{run_id}/{label}"
        if not self.fs.exists(f"{path}/{SUCCESS}"):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _staged_complete(self, staging: str, run_id: str) -> bool:
        return self.fs.exists(f"{staging}/{SUCCESS}") and self.fs.exists(
            f"{staging}/{self._run_marker(run_id)}"
        )

    def _stage(self, df, staging, run_id, partition_by, cluster_by, markers: Sequence[str] = ()) -> None:
        """Write the rows and markers; the run's own marker comes last and says that all is there."""
        with settings(self.spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES}):
            write_table(df, staging, partition_by, cluster_by)
        for marker in markers:
            self.fs.touch(f"{staging}/{marker}")
        self.fs.touch(f"{staging}/{self._run_marker(run_id)}")

    def publish(
        self,
        name: str,
        build,
        run_id: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        accept=None,
    ) -> bool:
        """Replace table ``name`` by ``build()``; returns False when this run already published it.

        ``build`` is called only when the table still has to be written, so a
        restarted run neither recomputes nor republishes finished tables.
        ``accept`` gets the folder of the finished new table and may keep the
        live one by returning False.
        """
        live = self.path(name)
        if self.published_by(name, run_id):
            return False
        staging = self.staging_path(run_id, name)
        if not self._staged_complete(staging, run_id):
            self._stage(build(), staging, run_id, partition_by, cluster_by)
        if accept and not accept(staging):
            return False
        if self.fs.exists(live):
            self.fs.rename(live, self.replaced_path(run_id, name))
        self.fs.rename(staging, live)
        return True

    def _step_marker(self, run_id: str, name: str, step: str) -> str:
        return f"{self.root}/_runs/{run_id}/{name}.{step}"

    def step_done(self, run_id: str, name: str, step: str) -> bool:
        return self.fs.exists(self._step_marker(run_id, name, step))

    def replace_partitions(
        self,
        name: str,
        build,
        run_id: str,
        partition_column: str,
        cluster_by: Sequence[str] = (),
        drop_values=None,
        accept=None,
    ) -> bool:
        """Replace only the partitions present in ``build()`` (and those named by ``drop_values``).

        ``drop_values(existing)`` returns existing partition folder names to
        remove even when no new rows land there. Partitions are swapped one by
        one after the new data is completely staged; a restart finishes the
        remaining swaps. ``accept`` gets the folder of the staged partitions
        before any swap and may leave the table as it is by returning False.
        """
        if self.step_done(run_id, name, "merged"):
            return False
        live = self.path(name)
        staging = self.staging_path(run_id, name)
        if not self._staged_complete(staging, run_id):
            existing = [p for p in self.fs.children(live) if p.startswith(f"{partition_column}=")]
            dropped = drop_values(existing) if drop_values else []
            self._stage(build(), staging, run_id, [partition_column], cluster_by, [f"_drop_{part}" for part in dropped])
        if accept and not accept(staging):
            return False
        prefix = f"{partition_column}="
        for entry in self.fs.children(staging):
            if entry.startswith("_drop_"):
                part = entry[len("_drop_"):]
                gone = f"{self.replaced_path(run_id, name)}/{part}"
                # After a restart a live partition may be the new one, swapped in before the stop.
                if self.fs.exists(f"{live}/{part}") and not self.fs.exists(gone):
                    self.fs.rename(f"{live}/{part}", gone)
        for part in self.fs.children(staging):
            if not part.startswith(prefix):
                continue
            if self.fs.exists(f"{live}/{part}"):
                self.fs.rename(f"{live}/{part}", f"{self.replaced_path(run_id, name)}/{part}")
            self.fs.rename(f"{staging}/{part}", f"{live}/{part}")
        self.fs.touch(self._step_marker(run_id, name, "merged"))
        return True

    def append_partitions(self, name: str, build, run_id: str, partition_column: str,
                          cluster_by: Sequence[str] = ()) -> bool:
        """Append ``build()`` to a partitioned table by moving finished files in.

        The rows are staged completely first; each staged file is then moved
        into its partition, so a restart moves only the files left behind and
        never appends a row twice.
        """
        if self.step_done(run_id, name, "appended"):
            return False
        live = self.path(name)
        staging = self.staging_path(run_id, name)
        if not self._staged_complete(staging, run_id):
            self._stage(build(), staging, run_id, [partition_column], cluster_by)
        for part in self.fs.children(staging):
            if not part.startswith(f"{partition_column}="):
                continue
            for file in self.fs.children(f"{staging}/{part}"):
                self.fs.rename(f"{staging}/{part}/{file}", f"{live}/{part}/{run_id}-{file}")
        self.fs.touch(self._step_marker(run_id, name, "appended"))
        return True


def row_count_table(counts: dict[str, int], spark: SparkSession) -> DataFrame:
    """``(table_name, rows)`` rows for a finished run."""
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ])
    return spark.createDataFrame(sorted(counts.items()), schema).select(
        "table_name", F.col("rows").cast("bigint")
    )
