"""Token extraction from post text: @-mentions, #tags and typed :codes:.

Every extractor is one ``regexp_extract_all`` call, evaluated inside the JVM
with the pattern compiled once per task.  Explode the result inline
(``F.explode(mentions(col))``) rather than staging the array in a column:
Catalyst then evaluates the regex once per row.

Rules shared by mentions and tags: a marker character followed by a run of
Unicode letters, digits (any numeric character, so ``x²`` is a handle) and
'_'.  Matches are read left to right without overlap, case is kept, repeats
count and there is no left boundary, so ``x@mail.example`` mentions ``mail``.
A combining mark ends the run, so ``@josé`` written with a combining accent
yields ``jose``.  A full-width '＠' is not a marker.  Null text yields null,
which ``explode`` turns into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word run: Unicode letters, numeric characters and underscore.  Java's
# plain \w is ASCII-only and (?U)\w admits combining marks, so the run is
# spelled out with general categories.
WORD_RUN = r"[\p{L}\p{N}_]+"

MENTION_PATTERN = "@(" + WORD_RUN + ")"
HASHTAG_PATTERN = "#(" + WORD_RUN + ")"

# ':' + characters that are neither ':' nor white space + ':'.  White space
# follows Unicode: ASCII controls \t..\r, the information separators
# U+001C..U+001F, NEL U+0085 and every space, line or paragraph separator.
WHITESPACE_CLASS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"
COLON_TOKEN_PATTERN = ":[^:" + WHITESPACE_CLASS + "]+:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions(c: Column | str) -> Column:
    """Array of handles @-mentioned in the text, in text order, without '@'."""
    return F.regexp_extract_all(_col(c), F.lit(MENTION_PATTERN), 1)


def hashtags(c: Column | str) -> Column:
    """Array of #tags in the text, in text order, without '#'."""
    return F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), 1)


def colon_tokens(c: Column | str, pattern: str = COLON_TOKEN_PATTERN) -> Column:
    """Array of raw ``:name:`` tokens, with both colons, case kept."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def casefold_handle(c: Column | str) -> Column:
    """Handle folded by the Unicode default full lowercase mapping."""
    return F.lower(_col(c))


# The same extractors in DuckDB SQL (RE2), for checking reports against an
# independent engine.  ``{c}`` is the text column.
MENTIONS_EXPR_SQL = "regexp_extract_all({c}, '" + MENTION_PATTERN + "', 1)"
HASHTAGS_EXPR_SQL = "regexp_extract_all({c}, '" + HASHTAG_PATTERN + "', 1)"
COLON_TOKENS_EXPR_SQL = "regexp_extract_all({c}, '" + COLON_TOKEN_PATTERN + "')"
