"""JSON Lines drops: reading delivered files and parsing delivered lines.

Two entry points, both with a declared schema and no inference pass:

* ``read_posts_jsonl(spark, path)`` reads JSON Lines files as text and parses
  each line as below: a line that is not one whole object is an all-null
  record, so bad input never fails the job.
* ``parse_post_lines(lines)`` parses a column of line text with strict JSON
  typing: every line is parsed into a VARIANT (wrapped two ways, so text
  trailing a complete value is caught), then each field is taken only when it
  has the JSON type the record format promises (a number where a string
  belongs reads as null).  It also classifies bad lines for the quarantine.

``infer_posts_jsonl_schema`` runs schema inference on request, the way an
undeclared read would on every call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Blank: empty or only white space (JSON white space plus other ASCII spaces).
_BLANK = r"^[ \t\n\r\f\x0B]*$"
_OBJECT_START = r"^[ \t\n\r]*\{"


def read_posts_jsonl(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read JSON Lines files of post records.

    Only a line that is exactly one JSON object gives a record.  Other lines
    (cut off, followed by text, an array) are records with all fields null,
    and blank lines are none.  Only ``\\n`` ends a line; ``\\r`` is white space."""
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = parse_post_lines(lines, "value").where(F.col("line_kind") != "blank")
    return parsed.select(
        "id",
        "url",
        "date",
        "content",
        F.when(F.col("line_kind") == "object", F.struct(F.col("username"), F.col("user_id").alias("id")))
        .alias("user"),
        "lang",
        F.col("like_count").alias("likeCount"),
        F.col("retweet_count").alias("retweetCount"),
        F.col("conversation_id").alias("conversationId"),
    )


def infer_posts_jsonl_schema(spark: SparkSession, path: str | list[str]) -> T.StructType:
    """Infer the nested schema of JSON Lines files (one full pass over them)."""
    return spark.read.option("samplingRatio", 1.0).json(path).schema


def schema_fields(schema: T.StructType, prefix: str = "") -> list[tuple[str, str, bool]]:
    """Flatten a schema into ``(path, type, nullable)`` rows, nested fields
    as dotted paths and array elements as ``path[]``."""
    rows: list[tuple[str, str, bool]] = []
    for field in schema.fields:
        path = prefix + field.name
        rows.append((path, field.dataType.simpleString(), field.nullable))
        dtype = field.dataType
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
            path = path + "[]"
        if isinstance(dtype, T.StructType):
            rows.extend(schema_fields(dtype, path + "."))
    return rows


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_integer(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def _typed(v: Column, path: str, kind: str) -> Column:
    """Value at ``path`` when its JSON type matches ``kind``, else null."""
    t = _json_type(v, path)
    if kind == "string":
        ok = t == "STRING"
        sql_type = "string"
    elif kind == "bigint":
        ok = _is_integer(t)
        sql_type = "bigint"
    else:
        raise ValueError(kind)
    return F.when(ok, F.variant_get(v, path, sql_type))


def parse_post_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse line text into typed post fields, one output row per input row.

    Adds ``line_kind`` ('blank', 'not_json', 'not_object', 'object') and
    ``bad_field`` (an object whose ``user`` is neither an object nor null, or
    whose ``date`` or ``content`` is neither a string nor null), plus the
    fields id, url, date, content, lang, conversation_id, like_count,
    retweet_count, username and user_id.  Fields are null unless the line is
    an object and the value has the expected JSON type.

    Turns on ``spark.sql.variant.allowDuplicateKeys`` in the session."""
    # An object may repeat a key: the last value counts, as in most parsers.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col(line_col)
    # Spark's JSON parsers stop after the first value and ignore what follows,
    # so completeness is tested by wrapping: a line is one JSON value exactly
    # when it parses both as an array item and as an object member (trailing
    # text after the value breaks at least one of the two).
    as_item = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), line, F.lit("}")))
    # Without a "]" of its own, a line can only add items, which the first shows.
    followed = F.when(line.contains("]"), as_member.isNull()).otherwise(
        F.variant_get(as_item, "$[1]", "variant").isNotNull()
    )
    kind = (
        F.when(line.rlike(_BLANK), F.lit("blank"))
        .when(as_item.isNull() | followed, F.lit("not_json"))
        .when(~line.rlike(_OBJECT_START), F.lit("not_object"))
        .otherwise(F.lit("object"))
    )
    parsed = lines.withColumn("line_kind", kind).withColumn(
        "_v", F.when(F.col("line_kind") == "object", F.variant_get(as_item, "$[0]", "variant"))
    )
    pv = F.col("_v")
    user_t = _json_type(pv, "$.user")
    date_t = _json_type(pv, "$.date")
    content_t = _json_type(pv, "$.content")
    user_is_object = user_t.startswith("OBJECT")

    def okay(t: Column, expected: Column) -> Column:
        return t.isNull() | (t == "VOID") | expected

    bad = (F.col("line_kind") == "object") & ~(
        okay(user_t, user_is_object)
        & okay(date_t, date_t == "STRING")
        & okay(content_t, content_t == "STRING")
    )
    return parsed.select(
        "*",
        bad.alias("bad_field"),
        _typed(pv, "$.id", "bigint").alias("id"),
        _typed(pv, "$.url", "string").alias("url"),
        _typed(pv, "$.date", "string").alias("date"),
        _typed(pv, "$.content", "string").alias("content"),
        _typed(pv, "$.lang", "string").alias("lang"),
        _typed(pv, "$.conversationId", "bigint").alias("conversation_id"),
        _typed(pv, "$.likeCount", "bigint").alias("like_count"),
        _typed(pv, "$.retweetCount", "bigint").alias("retweet_count"),
        F.when(user_is_object, _typed(pv, "$.user.username", "string")).alias("username"),
        F.when(user_is_object, _typed(pv, "$.user.id", "bigint")).alias("user_id"),
    ).drop("_v")


def quarantine_reason() -> Column:
    """Why a parsed line is set aside; null for good and blank lines."""
    kind = F.col("line_kind")
    return (
        F.when(kind.isin("not_json", "not_object"), kind)
        .when((kind == "object") & F.col("bad_field"), F.lit("bad_field"))
    )
