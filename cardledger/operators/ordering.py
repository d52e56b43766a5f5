"""Per-group row positions that stay balanced when one group is huge.

``row_number()`` over a window partitioned by account puts a whole account in
one task; with one account holding a third of the rows that task is the job.
``positions`` instead range-partitions on (group, order) keys, so a hot group
spreads over many contiguous ranges, numbers rows inside each range, and adds
the row counts of the earlier ranges of the same group. Only a table of
(group, range) counts -- at most groups + ranges rows -- moves beyond the
sorted data.

For a few leading rows per group (top-k with small k) prefer
``top_per_group``: Spark plans it with a partial group limit before the
shuffle, which is skew-safe by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.joins import join_lookup


def positions(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order inside each group (end it with a unique
    column), so positions are deterministic. The sorted ranges are
    checkpointed to the session's reliable checkpoint folder: partition ids
    and in-range offsets must be identical in both uses of the data and
    across task retries.
    """
    spark = df.sparkSession
    from cardledger.session import checkpoint_dir

    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(*group_cols, "_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    joined = join_lookup(ranged, offsets, group_cols + ["_range"], null_safe=True)
    return joined.withColumn(
        name, (F.col("_before") + (F.col("_row") - F.col("_first")) + 1).cast("int")
    ).drop("_range", "_row", "_first", "_before")


def positions_by(df: DataFrame, group_cols: list[str], leading: list[Column], order: list[Column],
                 name: str = "position") -> DataFrame:
    """Position of each row in its group, by ``leading`` values that many rows share, then ``order``.

    Leading values descend, nulls first. Rows are counted per group and leading
    values and the counts summed up along them, so no sort holds more than the
    rows of equal leading values. ``order`` must be total among these.
    """
    leads = [f"_lead{k}" for k in range(len(leading))]
    rows = df.withColumns(dict(zip(leads, leading)))
    keys = [*group_cols, *leads]
    earlier = Window.partitionBy(*group_cols).orderBy(*(F.col(c).desc_nulls_first() for c in leads)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    joined = join_lookup(placed, offsets, keys, null_safe=True)
    return joined.withColumn(name, (F.col("_before") + F.col("_place")).cast("int")).drop(*leads, "_place", "_before")


def top_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                  name: str = "rank") -> DataFrame:
    """First ``k`` rows of each group under ``order``, with their 1-based rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int")
    )


def dense_ids(df: DataFrame, first: int, name: str = "entry_id") -> tuple[DataFrame, int]:
    """Number the rows of a checkpointed frame ``first, first + 1, ...`` in partition order.

    Only per-partition row counts (one row per partition) reach the driver;
    the ids follow from them and from each row's place in its partition. The
    frame must have fixed partitions (a checkpoint or a table scan of fixed
    files), so that both passes see the same rows in the same places.
    Returns the numbered frame and the number of rows.
    """
    tagged = df.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("lo")).collect()
    offsets, total = {}, 0
    for r in sorted(counts, key=lambda r: r["_part"]):
        offsets[r["_part"]] = (total, r["lo"])
        total += r["n"]
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("bigint")).drop("_part", "_row"), 0
    # One row per partition: bounded by the partition count, so it is broadcast.
    bases = df.sparkSession.createDataFrame(
        [(part, first + before - lo) for part, (before, lo) in offsets.items()], "_part INT, _base BIGINT"
    )
    out = tagged.join(F.broadcast(bases), "_part")
    return out.withColumn(name, (F.col("_base") + F.col("_row")).cast("bigint")).drop("_part", "_row", "_base"), total
