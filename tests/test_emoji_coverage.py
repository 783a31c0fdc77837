"""Every recommended emoji sequence (the RGI_Emoji set of the ICU library
that ships with Spark) is one token, and its key displays as the sequence
itself.  ICU's set is independent of the pattern under test.  Sequences that
use characters newer than Unicode 15.1 are left out."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from postscope.functions.emoji import emoji_display, emoji_key, emoji_tokens


def _recommended(spark) -> list[str]:
    try:
        icu = spark.sparkContext._jvm.com.ibm.icu.text.UnicodeSet("[:RGI_Emoji:]")
    except Exception:
        pytest.skip("ICU is not on the classpath")
    items, it = [], icu.iterator()
    while it.hasNext():
        items.append(it.next())
    return [s for s in items if all(unicodedata.category(c) != "Cn" for c in s)]


def test_every_recommended_emoji_is_one_token_and_round_trips(spark):
    sequences = _recommended(spark)
    assert len(sequences) > 3000
    df = spark.createDataFrame([(s,) for s in sequences], "s string")
    rows = df.select(
        "s",
        emoji_tokens("s").alias("tokens"),
        emoji_display(emoji_key(F.col("s"))).alias("display"),
    ).collect()
    not_one = [r["s"] for r in rows if r["tokens"] != [r["s"]]]
    not_round = [r["s"] for r in rows if r["display"] != r["s"]]
    assert not not_one, not_one[:10]
    assert not not_round, not_round[:10]
