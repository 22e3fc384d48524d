"""The previous row of an ordered sequence, without one task per sequence.

A window partitioned only by the sequence keys (for example one Kafka
partition) would sort a whole sequence in one task. Here the ordering column
is cut into fixed-size blocks: rows look back within their block, and the
first row of each block takes the last value of the nearest earlier block
from a small per-block table (one row per block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def with_previous(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                  out_col: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row just before, by ``order_col``, within ``keys``.

    ``order_col`` is an integer, unique within ``keys``. The first row of a
    sequence gets null.
    """
    keys = list(keys)
    block = F.floor(F.col(order_col) / F.lit(block_size))
    rows = df.withColumn("__blk", block)
    w = Window.partitionBy(*keys, "__blk").orderBy(order_col)
    rows = rows.withColumn("__prev_order", F.lag(order_col).over(w)) \
        .withColumn("__prev_value", F.lag(value_col).over(w))
    last = rows.groupBy(*keys, "__blk").agg(F.max_by(value_col, order_col).alias("__last"))
    wb = Window.partitionBy(*keys).orderBy("__blk")
    carry = last.withColumn("__carry", F.lag("__last").over(wb)).drop("__last")
    joined = rows.join(carry, [*keys, "__blk"], "left")
    prev = F.when(F.col("__prev_order").isNull(), F.col("__carry")).otherwise(F.col("__prev_value"))
    return joined.withColumn(out_col, prev).drop("__blk", "__prev_order", "__prev_value", "__carry")
