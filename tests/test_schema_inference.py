"""Schema inference on request, and why the readers never rely on it.

The lines below are made up for the test."""

from __future__ import annotations

from postscope.sources.jsonl import infer_posts_jsonl_schema, read_posts_jsonl, schema_fields

LINES = [
    '{"date": "2022-09-01T10:00:00Z", "user": {"username": "ana"}, "content": "@bo"}',
    '{"date": "2022-09-01T11:00:00Z", "user": "bo", "content": "hi"}',
    '{"date": "2022-09-01T12:00:00Z", "user": {"username": "cy"}',
    "",
]


def _drop(tmp_path) -> str:
    path = tmp_path / "drop.jsonl"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    return str(path)


def test_inference_loses_the_nested_author(spark, tmp_path):
    fields = {name: dtype for name, dtype, _ in schema_fields(infer_posts_jsonl_schema(spark, _drop(tmp_path)))}
    assert fields["user"] == "string"
    assert "_corrupt_record" in fields


def test_declared_schema_keeps_it(spark, tmp_path):
    rows = read_posts_jsonl(spark, _drop(tmp_path)).select("date", "user.username").collect()
    assert sorted((r["date"], r["username"]) for r in rows if r["date"]) == [
        ("2022-09-01T10:00:00Z", "ana"),
        ("2022-09-01T11:00:00Z", None),
    ]
    assert len(rows) == 3


def test_strict_reading_takes_only_whole_objects(spark, tmp_path):
    path = tmp_path / "strict.jsonl"
    # Made-up lines: a good record, one with text after the object, an array
    # of records and a repeated key and a
    # wrong-typed date.
    path.write_text(
        "\n".join(
            [
                '{"date": "2022-09-01T10:00:00Z", "user": {"username": "ana"}, "content": "@bo"}',
                '{"date": "2022-09-01T11:00:00Z", "user": {"username": "bo"}} trailing',
                '[{"date": "2022-09-01T12:00:00Z", "user": {"username": "cy"}}]',
                '{"date": "x", "user": {"username": "eve"}, "date": "2022-09-01T13:00:00Z"}',
                '{"date": 5, "user": {"username": "dee"}}',
            ]
        )
        + "\n",
        encoding="utf-8",
    )
    rows = read_posts_jsonl(spark, str(path)).select("date", "user.username").collect()
    assert {(r["date"], r["username"]) for r in rows if r["username"]} == {
        ("2022-09-01T10:00:00Z", "ana"),
        (None, "dee"),
        ("2022-09-01T13:00:00Z", "eve"),
    }
    assert len(rows) == 5
