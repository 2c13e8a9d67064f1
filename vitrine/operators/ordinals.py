"""Dense row numbers and running slot offsets that scale past one task.

A global ``row_number()`` over an unpartitioned window moves every row to one task,
and ``monotonically_increasing_id`` is not dense. Both operators here use two levels
instead:

1. rows are grouped into *blocks*, a deterministic function of the sort key that is
   monotone in it and holds a bounded number of rows; a map-side-combined aggregate
   gives one small row per block with its totals;
2. a running sum over that small block table gives each block its first number;
3. a window partitioned by block numbers the rows inside it, and the block's first
   number is added.

The block join and the in-block window share one hash partitioning on the block
key, so the rows cross the network once. Blocks are bounded, so a file or key that
holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir

# Rows per block. Large enough that the block table stays small (rows / 2,048), small
# enough that a window holds a block of whole records without a second sort, and that the
# blocks of a few files spread evenly over the tasks.
BLOCK_ROWS = 1 << 11

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def prefix_offsets(df: DataFrame, order: Sequence[str], block: Sequence[Column],
                   counts: Mapping[str, Column]) -> DataFrame:
    """Add, for each ``name -> count`` in ``counts``, the sum of ``count`` over all
    earlier rows in ``order`` (an exclusive running sum, starting at 0).

    ``order`` must be a total order (no ties). ``block`` must be monotone in
    ``order``: earlier rows never fall in a later block.
    """
    names = list(counts)
    blk = [f"_blk{i}" for i in range(len(block))]
    cnt = {n: f"_cnt_{n}" for n in names}
    base = df.select("*", *[b.alias(a) for a, b in zip(blk, block)],
                     *[counts[n].cast("bigint").alias(cnt[n]) for n in names])

    totals = base.groupBy(*blk).agg(*[F.sum(cnt[n]).alias(cnt[n]) for n in names])
    running = Window.orderBy(*blk).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = totals.select(*blk, *[(F.sum(cnt[n]).over(running) - F.col(cnt[n]))
                                   .alias(f"_first_{n}") for n in names])

    # A shuffled hash join on the block key: the block table is the small build side,
    # and the big side's exchange is the one the in-block window needs anyway.
    joined = base.join(firsts.hint("shuffle_hash"), blk)
    inblock = (Window.partitionBy(*blk).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    out = joined.select(
        *df.columns,
        *[(F.col(f"_first_{n}") + F.coalesce(F.sum(cnt[n]).over(inblock), F.lit(0)))
          .alias(n) for n in names])
    return out


def with_positions(df: DataFrame, order: Sequence[str], name: str,
                   block: Sequence[Column]) -> DataFrame:
    """Dense zero-based row number ``name`` in ``order``, numbered block by block."""
    return prefix_offsets(df, order, block, {name: F.lit(1)})


def numeric_block(col: str, rows: int = BLOCK_ROWS) -> Column:
    """A block of a unique integer key: ``floor(key / rows)``."""
    return F.floor(F.col(col) / F.lit(rows))


def with_row_id(df: DataFrame, order_by: Sequence[str], name: str = "row_id") -> DataFrame:
    """Dense zero-based row number in ``order_by`` for any sortable key.

    Use ``with_positions`` when a bounded block function of the key is known. This
    general form range-partitions and sorts the rows, tags each row with its
    partition and place in it, and checkpoints that so the partition bounds cannot
    change between the counting pass and the numbering pass. The per-partition counts
    have one row per partition; Spark picks their join by that table's size.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [F.col(c).asc_nulls_first() for c in order_by]
    tagged = df.orderBy(*cols).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PARTITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = counts.select("_part", (F.sum("_n").over(w) - F.col("_n")).alias("_first"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    out = (tagged.withColumn("_part", part)
           .join(firsts, "_part")
           .select(*df.columns, (F.col("_first") + local).alias(name)))
    return out
