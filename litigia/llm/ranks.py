"""Row numbers over a whole table, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id counts rows in the low 33 bits, below the partition number
_ROW_BITS = 33


def with_position(df: DataFrame, *order, name: str = "position") -> DataFrame:
    """Adds each row's place, from 0, in the order given, and returns the stored result.

    A range-partitioned sort puts the rows in order; the partitions' sizes,
    one number each, then turn places within a partition into places within
    the table. The sorted rows are checkpointed first, so the places stay
    what they were when an executor is lost.
    """
    numbered = df.orderBy(*order).withColumn("sorted_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("sorted_at", _ROW_BITS)
    sizes = sorted((r[0], r[1]) for r in numbered.groupBy(part).count().collect())
    starts, total = [], 0
    for number, size in sizes:
        starts.append((number, total))
        total += size
    offsets = df.sparkSession.createDataFrame(starts, "sorted_part long, sorted_before long")
    return (
        numbered.withColumn("sorted_part", part)
        .join(F.broadcast(offsets), "sorted_part")
        .withColumn(name, F.col("sorted_before") + F.col("sorted_at").bitwiseAND((1 << _ROW_BITS) - 1))
        .drop("sorted_part", "sorted_before", "sorted_at")
    )
