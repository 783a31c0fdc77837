"""Spark analytics over social-media posts.

The package answers questions about captured posts -- the busiest days and
their most active authors, the most used emoji, the most mentioned accounts --
and a family of related reports, as lazy DataFrame transformations built from
Spark's own expressions.  Nothing in the hot path runs row-at-a-time Python.

Layout:

* ``functions``  -- Column expressions: posting days, mentions, hashtags,
  colon tokens, emoji tokens with their canonical keys and display forms.
* ``sources``    -- readers for the posts table and for JSON Lines drops,
  plus the two ways of fetching small results to the caller.
* ``operators``  -- reusable building blocks: deterministic top-k, per-group
  leaders, latest-capture dedup, graph iterations, bounded-memory sketches.
* ``plans``      -- the reports themselves, DataFrame in, DataFrame out.
* ``streaming``  -- the running versions of the reports over a stream of posts.
* ``jobs``       -- each report as a job of ``(spark, folder)`` that reads the
  tables it needs from a folder of Parquet files; ``python -m postscope``
  runs any of them from the command line.
"""

__version__ = "0.1.0"
