"""Exact upper median: the value at 0-based position ``floor(k / 2)`` of the sorted present values.

``[1, 2, 3, 4]`` gives 3, which neither ``median`` nor ``percentile_approx`` returns.  The plan never puts a
group into one task:

1. count each distinct value per group (a map-side combined aggregate, so repeats collapse before the shuffle);
2. range-partition those ``(group, value, count)`` rows by group and value, so a hot group with many distinct
   values spreads over many tasks;
3. in each slice (one group's part of one range partition) take the running count, and add the counts of the
   group's earlier slices, a small table of one row per slice;
4. keep the value whose global running count first passes ``floor(n / 2)``.

The sliced counts are checkpointed into ``spark.checkpoint.dir`` once, which also cuts their lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from silverline.functions.numeric import is_floating, is_present, nan_to_null
from silverline.workspace import shared_root


def upper_median(
    df: DataFrame, value: str, by: list[str] | None = None, out: str = "median", partitions: int | None = None
) -> DataFrame:
    """Per group of ``by``: ``n`` present values (NULL and NaN left out) and their upper median ``out``.

    Groups with no present value do not appear; join to the group counts when they must.
    """
    by = list(by or [])
    spark = df.sparkSession
    shared_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    present = df.where(is_present(df, value))
    hist = present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    # The slice id is stored with the rows (checkpointed once), so both uses below see the same slices even if
    # a range partitioner sampled again would draw other bounds.
    ranged = (
        hist.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in by], F.col(value).asc())
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint()
    )
    in_slice = Window.partitionBy("__pid", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local", F.sum("__c").over(in_slice))
    slices = ranged.groupBy("__pid", *by).agg(F.sum("__c").alias("__slice"))
    earlier = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slices.withColumn("__before", F.coalesce(F.sum("__slice").over(earlier), F.lit(0)))
        .withColumn("n", F.sum("__slice").over(Window.partitionBy(*by)))
        .select(F.col("__pid").alias("__opid"), *[F.col(c).alias(f"__o_{c}") for c in by], "__before", "n")
    )
    cond = F.col("__pid") == F.col("__opid")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    joined = local.join(offsets, cond)
    cum = F.col("__before") + F.col("__local")
    k = F.floor(F.col("n") / 2)
    return joined.where((cum - F.col("__c") <= k) & (cum > k)).select(*by, "n", F.col(value).alias(out))


def column_upper_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the upper median of each column (same names and types); NULL where nothing is present.

    The columns are unpivoted into ``(column, value)`` pairs so that one aggregation serves them all.
    """
    # Whole numbers are carried beside their doubles, which would round those above 2**53 but keep their order.
    def entry(c: str) -> Column:
        present = nan_to_null(c) if is_floating(df, c) else F.col(c)
        whole = present.cast("bigint") if isinstance(df.schema[c].dataType, IntegralType) else F.lit(None).cast("bigint")
        value = F.when(present.isNotNull(), F.struct(present.cast("double").alias("number"), whole.alias("whole")))
        return F.struct(F.lit(c).alias("column"), value.alias("value"))

    long = df.select(F.explode(F.array(*map(entry, columns))).alias("kv")).select("kv.column", "kv.value")
    med = upper_median(long, "value", by=["column"], out="median")
    part = lambda c: "median.whole" if isinstance(df.schema[c].dataType, IntegralType) else "median.number"
    return med.agg(*[F.max(F.when(F.col("column") == c, F.col(part(c)))).cast(df.schema[c].dataType).alias(c) for c in columns])


def impute_with(df: DataFrame, fills: DataFrame, columns: list[str]) -> DataFrame:
    """Fill NULL (and NaN in floating columns) of each column from the one-row ``fills`` table.

    ``fills`` is a global aggregate, so it has exactly one row and is safe to broadcast; it is attached to
    every row through a constant key.
    """
    fill_names = {c: f"__fill_{c}" for c in columns}
    one = F.broadcast(fills.select(F.lit(1).alias("__one"), *[F.col(c).alias(fill_names[c]) for c in columns]))
    joined = df.withColumn("__one", F.lit(1)).join(one, "__one", "left")
    out = []
    for c in df.columns:
        if c in fill_names:
            v = nan_to_null(c) if is_floating(df, c) else F.col(c)
            out.append(F.coalesce(v, F.col(fill_names[c])).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def impute_upper_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` in that order and fill each gap with that column's upper median."""
    kept = df.select(*columns)
    return impute_with(kept, column_upper_medians(kept, columns), columns)
