"""Dense row numbers within groups without putting a whole group in one task.

``row_number()`` over ``partitionBy(g).orderBy(o)`` sorts each group inside a
single task.  Here rows are first cut into blocks of the ordering key (a block
id must never decrease as the order increases); blocks are counted, the counts
are turned into offsets over the much smaller per-block table, and each row
gets ``offset + its number inside the block``.  A group that holds a large
share of the data is then spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], block: Column,
                name: str = "rn") -> DataFrame:
    """Add ``name``: 1-based position of each row within ``by`` ordered by ``order``.

    ``order`` must identify rows within a group; ``block`` must be
    non-decreasing along ``order``.
    """
    by = list(by)
    tagged = df.withColumn("_blk", block)
    counts = tagged.groupBy(*by, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    w_blocks = (Window.partitionBy(*by).orderBy("_blk")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = counts.select(*by, "_blk", (F.sum("_cnt").over(w_blocks) - F.col("_cnt")).alias("_off"))
    w_rows = Window.partitionBy(*by, "_blk").orderBy(*order)
    return (tagged.join(offsets, [*by, "_blk"])
            .withColumn(name, F.col("_off") + F.row_number().over(w_rows))
            .drop("_blk", "_off"))
