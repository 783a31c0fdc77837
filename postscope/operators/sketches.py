"""Bounded-memory frequency summaries.

* ``heavy_hitters`` -- Misra-Gries summaries.  Each partition folds its values
  batch by batch into a summary of at most ``capacity`` counters (vectorised
  with pandas, inside ``mapInPandas``), so a task's memory is bounded by the
  capacity and one Arrow batch, not by the number of distinct values.  The
  partition summaries are then added up by Spark.  Every estimate is below
  the true count by at most ``total / (capacity + 1)``.
* ``count_min`` -- a count-min sketch built from Spark aggregates: each value
  is hashed into one of ``width`` cells in each of ``depth`` rows, and the
  cell totals form a table of ``depth x width`` rows, whatever the data size.
  A value's estimate is the smallest of its cells: never below the true
  count, and above it by at most ``e / width * total`` with probability
  ``1 - exp(-depth)`` per value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(values: Iterator[pd.DataFrame], column: str, capacity: int) -> Iterator[pd.DataFrame]:
    summary = pd.Series(dtype="int64")
    for batch in values:
        counts = batch[column].value_counts()
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({column: summary.index.astype(object), "count": summary.values.astype("int64")})


def heavy_hitters(values: DataFrame, column: str, capacity: int = 5000) -> DataFrame:
    """Misra-Gries estimates ``(column, count)`` for the frequent values of
    ``column``; values absent from the result occur at most
    ``total / (capacity + 1)`` times."""
    dtype = values.schema[column].dataType.simpleString()
    summaries = values.select(column).where(F.col(column).isNotNull()).mapInPandas(
        lambda it: _misra_gries(it, column, capacity), f"{column} {dtype}, count bigint"
    )
    return summaries.groupBy(column).agg(F.sum("count").alias("count"))


def _cells(value: F.Column, depth: int, width: int) -> F.Column:
    """Array of (row, cell) structs: the cell of ``value`` in each row."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("row"),
                F.pmod(F.xxhash64(F.lit(i), value), F.lit(width)).alias("cell"),
            )
            for i in range(depth)
        ]
    )


def count_min(counts: DataFrame, column: str, count: str, depth: int = 5, width: int = 8192) -> DataFrame:
    """The count-min sketch, ``(row, cell, total)`` rows, of values of ``column``
    that occur ``count`` times each."""
    return (
        counts.select(F.explode(_cells(F.col(column), depth, width)).alias("c"), count)
        .groupBy("c.row", "c.cell")
        .agg(F.sum(count).alias("total"))
    )


def count_min_estimates(
    sketch: DataFrame, keys: DataFrame, column: str, depth: int = 5, width: int = 8192
) -> DataFrame:
    """Estimated counts ``(column, estimate)`` of ``keys`` from a sketch.

    The sketch has at most ``depth * width`` rows, a bound fixed by the
    parameters, so it is broadcast to the keys."""
    looked_up = keys.select(column, F.explode(_cells(F.col(column), depth, width)).alias("c")).select(
        column, "c.row", "c.cell"
    )
    return (
        looked_up.join(F.broadcast(sketch), ["row", "cell"], "left")
        .groupBy(column)
        .agg(F.min(F.coalesce("total", F.lit(0))).alias("estimate"))
    )
