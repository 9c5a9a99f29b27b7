"""Number the rows of a table in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadrank.session import cut


def numbered(df: DataFrame, *order: Column | str, number: str = "number", total: str | None = None) -> DataFrame:
    """``df`` with each row's place in the order, from 0 without gaps, and optionally the row count.

    Rows are range-partitioned, sorted and written; the row counts of the
    partitions before a row's own then complete its place. Rows that tie are
    numbered in any order.
    """
    # The id that Spark gives a row holds its partition above bit 33 and its place in the partition below.
    rows = cut(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered"
    ).withColumns({"_part": F.shiftright("_at", 33), "_row": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))})
    everything = Window.partitionBy(F.lit(1))
    before = everything.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count("*").alias("_n")).select(  # one row per partition
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"), F.sum("_n").over(everything).alias("_total")
    )
    placed = rows.join(F.broadcast(parts), "_part").withColumn(number, F.col("_first") + F.col("_row"))
    if total:
        placed = placed.withColumn(total, F.col("_total"))
    return placed.drop("_part", "_row", "_at", "_first", "_total")
