"""DuckDB versions of the column rules, for stating reports in plain SQL.

The reports are checked against SQL run by an independent engine over the
same tables.  These helpers expand the shared rules -- posting day, mentions,
tags, colon tokens, emoji tokens, keys and display forms -- into DuckDB
expressions.  Patterns contain braces, so placeholders are filled by plain
replacement rather than ``str.format``.
"""

from __future__ import annotations

from .dates import POST_DAY_EXPR_SQL
from .emoji import EMOJI_DISPLAY_EXPR_SQL, EMOJI_KEY_EXPR_SQL, EMOJI_TOKENS_EXPR_SQL
from .text import COLON_TOKENS_EXPR_SQL, HASHTAGS_EXPR_SQL, MENTIONS_EXPR_SQL


def fill(template: str, **values: str) -> str:
    """Replace each ``{name}`` in ``template`` with ``values[name]``."""
    for name, value in values.items():
        template = template.replace("{" + name + "}", value)
    return template


def day(c: str) -> str:
    return fill(POST_DAY_EXPR_SQL, c=c)


def written_day(c: str) -> str:
    """``day`` that also takes a date without a time."""
    return f"coalesce({day(c)}, CASE WHEN length({c}) = 10 THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"


def day_utc_label(c: str) -> str:
    """'yyyy-MM-dd' of the UTC date of the instant; text without a zone is UTC."""
    zoned = f"CASE WHEN regexp_matches({c}, '(Z|[+-]\\d\\d:\\d\\d)$') THEN {c} ELSE {c} || 'Z' END"
    utc = f"strftime(timezone('UTC', CAST({zoned} AS TIMESTAMPTZ)), '%Y-%m-%d')"
    return f"(CASE WHEN {day(c)} IS NOT NULL THEN {utc} END)"


def instant(c: str) -> str:
    """The UTC timestamp of the instant; text without a zone is UTC."""
    zoned = f"CASE WHEN regexp_matches({c}, '(Z|[+-]\\d\\d:\\d\\d)$') THEN {c} ELSE {c} || 'Z' END"
    return f"(CASE WHEN {day(c)} IS NOT NULL THEN timezone('UTC', CAST({zoned} AS TIMESTAMPTZ)) END)"


def mentions(c: str) -> str:
    return fill(MENTIONS_EXPR_SQL, c=c)


def hashtags(c: str) -> str:
    return fill(HASHTAGS_EXPR_SQL, c=c)


def colon_tokens(c: str) -> str:
    return fill(COLON_TOKENS_EXPR_SQL, c=c)


def emoji_tokens(c: str) -> str:
    return fill(EMOJI_TOKENS_EXPR_SQL, c=c)


def emoji_key(k: str) -> str:
    return fill(EMOJI_KEY_EXPR_SQL, k=k)


def emoji_display(k: str) -> str:
    return fill(EMOJI_DISPLAY_EXPR_SQL, k=k)


def emoji_keys(c: str) -> str:
    """List of emoji keys of a text."""
    return "list_transform(" + emoji_tokens(c) + ", lambda t: " + emoji_key("t") + ")"


def json_field(obj: str, path: str, json_type: str) -> str:
    """The value at ``path`` of a JSON object text when it has ``json_type``."""
    if json_type == "BIGINT":
        # JSON integers read as BIGINT or, when positive, UBIGINT.
        test = f"json_type({obj}, '{path}') IN ('BIGINT', 'UBIGINT')"
        getter = f"TRY_CAST(json_extract_string({obj}, '{path}') AS BIGINT)"
    else:
        test = f"json_type({obj}, '{path}') = '{json_type}'"
        getter = f"json_extract_string({obj}, '{path}')"
    return f"(CASE WHEN {test} THEN {getter} END)"


# Delivered lines as records: one row per non-blank line of post_lines, with
# ``obj`` the line when it is one complete JSON object, else null.
POST_LINE_RECORDS_SQL = """
  SELECT file, line_no, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj,
         CASE WHEN NOT json_valid(line) THEN 'not_json'
              WHEN json_type(line) <> 'OBJECT' THEN 'not_object' END AS bad_kind
  FROM post_lines
  WHERE NOT regexp_full_match(line, '[ \\t\\n\\r\\f\\x0B]*')
"""

# The fields the reports use, from a record subquery with an ``obj`` column.
POST_LINE_FIELDS_SQL = (
    json_field("obj", "$.id", "BIGINT") + " AS id, "
    + json_field("obj", "$.date", "VARCHAR") + " AS date, "
    + json_field("obj", "$.content", "VARCHAR") + " AS content, "
    + "(CASE WHEN json_type(obj, '$.user') = 'OBJECT' THEN "
    + json_field("obj", "$.user.username", "VARCHAR") + " END) AS username"
)
