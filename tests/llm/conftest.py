from __future__ import annotations

import pytest

WORDS = "the river ran past old mills while nine grey herons stood in shallow water and waited for fish to rise near reeds".split()


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, nulls, blanks, a repeated row, a
    very long text, and extra columns named like those the operators add."""
    story = " ".join(f"{w}{k}" for k in range(5) for w in WORDS)
    changed = story.replace("mills2", "towers")
    rows = [
        (1, story, "a"),
        (2, story, "b"),
        (3, changed, None),
        (4, None, "a"),
        (5, "", None),
        (6, " \t\n ", "a"),
        (7, "Only three words", "b"),
        (7, "Only three words", "b"),
        (None, "no id here\nno id here", "a"),
        (9, "x " * 60_000, "c"),
        (10, "É\x1f one\r\ntwo \x0b three", "c"),
    ]
    return [(i, t, s, 1, "size", 2.5) for i, t, s in rows]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    return spark.createDataFrame(
        odd_rows, "doc_id long, text string, source string, size int, score string, pos double"
    )


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
