"""Exact order statistics per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on keys where NULL equals NULL, keeping the left copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _key_columns(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable group keys by (is-null flag, value) pairs usable in equi-joins."""
    keys = []
    for i, c in enumerate(group_cols):
        df = df.withColumn(f"_kn{i}", F.col(c).isNull()).withColumn(
            f"_kv{i}", F.coalesce(F.col(c).cast("string"), F.lit(""))
        )
        keys += [f"_kn{i}", f"_kv{i}"]
    return df, keys


def nearest_rank_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    bucket_width: float = 1.0,
) -> DataFrame:
    """Exact nearest-rank quantiles (the ceil(q n)-th smallest value) per group.

    Pass one counts values per (group, bucket of ``bucket_width``) and finds,
    from running counts over the buckets, the bucket and the rank inside it
    that hold each quantile. Pass two ranks only the distinct values of those buckets.
    No group is ever sorted whole, so a dominant group does not land in one
    task. NULL group keys form their own group; NULL values are ignored.
    Returns the group columns and one column per quantile name.
    """
    base, keys = _key_columns(df.where(F.col(value).isNotNull()), group_cols)
    base = base.withColumn("_b", F.floor(F.col(value) / F.lit(bucket_width)))
    hist = base.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_n").over(running)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(*keys))
    )
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(Decimal(str(q))).alias("q"))
        for name, q in quantiles.items()
    ])).alias("t")
    rank = F.ceil(F.col("t.q") * F.col("_total"))
    targets = (
        hist.select(*keys, "_b", "_cum", "_n", "_total", wanted)
        .withColumn("_r", F.greatest(rank, F.lit(1)))
        .where((F.col("_cum") - F.col("_n") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
        .select(*keys, "_b", F.col("t.name").alias("_q"), (F.col("_r") - (F.col("_cum") - F.col("_n"))).alias("_rr"))
    )
    inside = Window.partitionBy(*keys, "_b", "_q").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = base.groupBy(*group_cols, *keys, "_b", value).agg(F.count(F.lit(1)).alias("_vn"))
    picked = (
        values.join(targets, [*keys, "_b"])
        .withColumn("_vcum", F.sum("_vn").over(inside))
        .where((F.col("_vcum") - F.col("_vn") < F.col("_rr")) & (F.col("_rr") <= F.col("_vcum")))
    )
    return picked.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in group_cols],
        *[F.max(F.when(F.col("_q") == name, F.col(value))).alias(name) for name in quantiles],
    ).drop(*keys)
