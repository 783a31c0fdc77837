"""Returning small results to the caller as Python pairs.

Two fetch modes over the same plan:

* ``collect``  -- every row at once (``DataFrame.collect``).
* ``iterate``  -- one partition at a time (``DataFrame.toLocalIterator``), so
  the driver holds at most one partition of the result.

Both return the same list.  These are for results already bounded by a top-k
limit; the reports themselves stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

FETCH_MODES = ("collect", "iterate")


def fetch_tuples(df: DataFrame, columns: Sequence[str], mode: str = "collect") -> list[tuple]:
    """The chosen columns of every row, in the DataFrame's order."""
    if mode not in FETCH_MODES:
        raise ValueError(f"fetch mode must be one of {FETCH_MODES}, not {mode!r}")
    projected = df.select(*columns)
    rows = projected.collect() if mode == "collect" else projected.toLocalIterator()
    return [tuple(row[c] for c in columns) for row in rows]
