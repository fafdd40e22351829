"""Per-key event streams ordered by time, without one task per key.

A window over a whole player would put an automated player's full history
in one task. These helpers window over (key, time bucket) instead and stitch
bucket edges together from a small per-bucket summary, whose per-key windows
hold one row per active bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.measures import MICROS_PER_HOUR, epoch_micros

DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    carry: Sequence[str],
    tie_breakers: Sequence[str] = (),
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the key's previous row.

    Rows are ordered by ``ts`` then the tie breakers; ``ts`` must be non-NULL.
    The first row of a key gets NULLs. Adds a ``bucket`` column.
    """
    order = [ts, *tie_breakers]
    rows = df.withColumn("bucket", F.floor(epoch_micros(F.col(ts)) / F.lit(bucket_micros)))
    in_bucket = Window.partitionBy(key, "bucket").orderBy(*order)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    rows = rows.withColumn("_prev_in_bucket", F.lag(packed).over(in_bucket)).withColumn(
        "_last_in_bucket", F.lead(F.lit(1)).over(in_bucket).isNull()
    )
    # The last row of each (key, bucket) comes from the same window pass; the
    # previous non-empty bucket's last row is one lag over those few rows.
    per_key = Window.partitionBy(key).orderBy("bucket")
    edges = rows.where(F.col("_last_in_bucket")).select(
        key, "bucket", F.lag(packed).over(per_key).alias("_prev_bucket")
    )
    joined = rows.join(edges, [key, "bucket"], "left")
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket"))
    out = joined
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", prev.getField(c))
    return out.drop("_prev_in_bucket", "_prev_bucket", "_last_in_bucket")
