"""Shared pieces of the corpus operators: the word rule and written steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .files import store

#: Characters that separate words: space, tab, line feed, vertical tab, form
#: feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    Later steps start from the files: an expensive step runs once however
    often its result is used, and a lost executor costs a reread, not a rerun."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_written(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``written``, but the files go at the end of the ``with`` block: for a
    large step that only the next written step reads."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    files, folder = store(path)
    files.delete_dir(folder)


def same(left: Column, right: Column) -> Column:
    """Equality in which two nulls are equal."""
    return left.eqNullSafe(right)


def row_ranges(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows, each with about ``most`` bytes (of a text
    column) or items (of a list column), or one row."""
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + most, "right")), start + 1)
        yield start, end
        start = end


def list_column(values: np.ndarray, sizes: list[int] | np.ndarray) -> pa.ListArray:
    """A column of lists: ``values`` cut into lists of the given ``sizes``."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
