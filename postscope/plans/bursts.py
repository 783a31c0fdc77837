"""When attention for a handle starts and ends.

Each day of a handle is calm or part of a burst, in which twice its usual share
of posts mentions it.  Starting a burst has a price, so a single busy hour makes
none and a quiet day inside a burst doesn't end it.  The cheapest labelling of all
days is found by dynamic programming, for a whole batch of handles at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.text import mentions

#: Costs closer than this are equal: they differ by rounding only.
_TIE = 1e-9
#: Days times handles that are labelled in one go.
_CELLS = 1 << 20


def burst_days(counts: np.ndarray, posts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which days belong to bursts: a row for each handle, a column for each day.

    ``counts`` are the posts a day that mention the handle, ``posts`` all posts of
    the day.  A column may stand for a stretch of ``length`` days without posts."""
    share = counts.sum(axis=1) / posts.sum()
    possible = 2 * share < 1
    share = np.where(possible, share, 0)
    # The price of a burst day, less that of a calm day.
    other = np.log1p(-2 * share) - np.log1p(-share)
    extra = -counts * np.log(2) - (posts - counts) * other[:, None]
    start = np.log(length.sum())
    calm, burst = np.zeros(len(counts)), np.full(len(counts), np.inf)
    calm_days, burst_days = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    ended, stayed = np.zeros(counts.shape, bool), np.zeros(counts.shape, bool)

    def cheaper(cost: np.ndarray, days: np.ndarray, than: np.ndarray, than_days: np.ndarray) -> np.ndarray:
        return (cost < than - _TIE) | ((cost <= than + _TIE) & (days < than_days))

    for day in range(counts.shape[1]):
        ended[:, day] = end = cheaper(burst, burst_days, calm, calm_days)
        stayed[:, day] = stay = ~cheaper(calm + start, calm_days, burst, burst_days)
        calm, burst = np.where(end, burst, calm), np.where(stay, burst, calm + start) + extra[:, day]
        calm_days, burst_days = np.where(end, burst_days, calm_days), np.where(stay, burst_days, calm_days) + length[day]
    labels = np.zeros(counts.shape, bool)
    now = cheaper(burst, burst_days, calm, calm_days)
    for day in reversed(range(counts.shape[1])):
        labels[:, day] = now
        now = np.where(now, stayed[:, day], ended[:, day])
    return labels & possible[:, None]


def _timeline(days: np.ndarray, posts: np.ndarray) -> tuple[np.ndarray, ...]:
    """First day, posts and length of each day with posts and each gap between."""
    gaps = np.flatnonzero(np.diff(days) > 1)
    first = np.insert(days, gaps + 1, days[gaps] + 1)
    return first, np.insert(posts, gaps + 1, 0), np.append(np.diff(first), 1)


def mention_bursts(posts: DataFrame) -> DataFrame:
    """The bursts of every handle: ``username, first_day, last_day, posts``.

    A day costs ``-r ln(q) - (d - r) ln(1 - q)`` if ``r`` of its ``d`` posts mention
    the handle, where ``q`` is the handle's share of all posts, or twice that in a
    burst; the start of a burst costs the logarithm of the number of days.  Of
    equally cheap labellings, that with fewer burst days holds.  Handles in half of
    all posts or more have no bursts.  Every capture counts; posts without a valid
    date don't.

    The driver holds one number for each day with posts."""
    dated = posts.select(dates.post_day("date").alias("day"), "content").where("day is not null")
    totals = dated.groupBy(F.unix_date("day").alias("day")).agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()
    first, all_posts, length = _timeline(*np.array([tuple(r) for r in totals], np.int64).reshape(-1, 2).T)
    per_day = (
        dated.select(F.unix_date("day").alias("day"), F.explode(F.array_distinct(mentions("content"))).alias("username"))
        .groupBy("username", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    series = per_day.groupBy("username").agg(F.collect_list(F.struct("day", "n")).alias("s")).select("username", "s.day", "s.n")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(_CELLS // max(len(first), 1), 1)
        for batch in (b.slice(at, most) for b in batches for at in range(0, b.num_rows, most)):
            days, counts = batch.column(1), np.zeros((batch.num_rows, len(first)), np.int64)
            rows = np.repeat(np.arange(batch.num_rows), days.value_lengths().to_numpy())
            counts[rows, np.searchsorted(first, days.flatten().to_numpy())] = batch.column(2).flatten().to_numpy()
            edges = np.diff(burst_days(counts, all_posts, length).astype(np.int8), axis=1, prepend=0, append=0)
            (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            sums = np.cumsum(np.pad(counts, ((0, 0), (1, 0))), axis=1)
            day = lambda values: pa.array(values.astype(np.int32)).cast(pa.date32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), day(first[start]), day(first[end - 1]), pa.array(sums[row, end] - sums[row, start])],
                ["username", "first_day", "last_day", "posts"],
            )

    return series.mapInArrow(find, "username string, first_day date, last_day date, posts long")
