"""A global 1-based row number without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are split into coarse chunks of the leading order column
(the UTC hour of a timestamp): a row number is computed inside each chunk,
and each chunk's offset is the running total of the chunk sizes, computed
on the small one-row-per-chunk count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column | str], chunk: Column, name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``chunk`` must be monotone in the leading order column (e.g. the hour
    of ``ts`` when ordering by ``ts`` first), so chunks are ordered blocks.
    """
    d = df.withColumn("_gchunk", chunk)
    counts = d.groupBy("_gchunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_gchunk",
        (F.sum("_n").over(Window.orderBy("_gchunk").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    inner = F.row_number().over(Window.partitionBy("_gchunk").orderBy(*order))
    return (
        d.withColumn("_rn", inner)
        .join(offsets, "_gchunk")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("long"))
        .drop("_gchunk", "_rn", "_off")
    )
