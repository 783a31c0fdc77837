"""What each stage of the corpus pipeline keeps of made-up documents, some of
which share an id or have none."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest

from postscope.llm import mixing

ITEM = " ".join(f"item{k}" for k in range(40))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # "blorp" stands for an insult.
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [f"Fine day {k}. " + ("You blorp! " if k % 4 == 0 else "") + f"See you at {k} or {k + 1}." for k in range(400)]
    rows = [(k, t, f"s{k % 3}") for k, t in enumerate(texts)]
    rows += [(7, "You blorp! You blorp!", "s1"), (None, "You blorp!", None), (None, "Kind words.", None), (8, f"so {ITEM} it is", "s0")]
    rows += [(None, f"again {ITEM} here", "s0"), (500, None, "s0"), (501, "", "s2"), (7, "Another text with the same id.", "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_filters_drop_rows_not_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = _rows(docs)
    calm = _rows(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert calm == Counter({r: n for r, n in everything.items() if "blorp" not in (r[1] or "")})
    clean = _rows(corpus_pipeline.drop_leaks(spark, docs, folder))
    assert clean == Counter({r: n for r, n in everything.items() if ITEM not in (r[1] or "")})


def test_the_mix_makes_the_copies_it_asks_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    planned = mixing.mix(docs).groupBy("source").sum("copies").where("`sum(copies)` > 0")
    made = corpus_pipeline.mix_sources(spark, docs, folder)
    assert made.columns == docs.columns
    assert _rows(planned) == _rows(made.groupBy("source").count())


def test_the_pipeline_writes_what_the_stages_keep(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    got = corpus_pipeline.run(spark, folder)
    assert Counter(r["doc_id"] for r in got.collect()) == Counter(r["doc_id"] for r in docs.collect())
