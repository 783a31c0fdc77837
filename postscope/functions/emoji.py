"""Emoji tokens, canonical keys and display forms, as native Spark expressions.

Tokens follow the emoji grammar of Unicode Technical Standard #51, read left
to right without overlap.  At each position the first alternative that fits
wins:

1. flag       -- two regional indicators
2. keycap     -- one of ``0-9 # *``, an optional U+FE0F, then U+20E3
3. tag flag   -- U+1F3F4, one or more tag characters, then U+E007F
4. sequence   -- elements joined by U+200D, where an element is either an
   Emoji_Modifier_Base with an optional U+FE0F and a skin tone, or any other
   Emoji character with an optional U+FE0F.

A skin tone after a base that takes none is a token of its own, a lone ASCII
character (``#``, a digit) never counts, and a typed ``:code:`` is plain text.

* key     -- the token with every U+FE0F removed; variants written with and
  without the presentation selector share a key, skin tones stay distinct.
* display -- the key with U+FE0F added after each character that is Emoji but
  not Emoji_Presentation, except before a skin tone.  Removing every U+FE0F
  from the display gives the key back.

The character classes come from the Unicode 15.1 property tables of the
``regex`` package and are written as explicit ``\\x{...}`` ranges, because
Java 17 has no ``\\p{Emoji}``.  The same pattern runs in Spark (java.util.regex)
and in RE2-based engines; only Spark gets the look-ahead guard, which lets the
matcher skip emoji-free text quickly.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

VS16 = "\ufe0f"  # variation selector-16, emoji presentation
ZWJ = "\u200d"  # zero width joiner
KEYCAP = "\u20e3"  # combining enclosing keycap


# Emoji that versions of Unicode after 15.1 added; newer ``regex`` packages know
# them, and they are no tokens here.
LATER_EMOJI = [
    (0x1F6D8, 0x1F6D9),
    (0x1FA89, 0x1FA8F),
    (0x1FABE, 0x1FABE),
    (0x1FAC6, 0x1FAC6),
    (0x1FAC8, 0x1FAC8),
    (0x1FACC, 0x1FACD),
    (0x1FADC, 0x1FADD),
    (0x1FADF, 0x1FADF),
    (0x1FAE9, 0x1FAEB),
    (0x1FAEF, 0x1FAEF),
    (0x1FAF9, 0x1FAFA),
]


def _property_ranges(prop: str, limit: int = 0x20000) -> list[tuple[int, int]]:
    """Code point ranges with a binary Unicode property, below ``limit``.

    Every emoji property lives in the first two planes."""
    text = "".join(chr(cp) for cp in range(limit) if not 0xD800 <= cp <= 0xDFFF)
    cps = [ord(ch) for m in regex.finditer(r"\p{%s}+" % prop, text) for ch in m.group()]
    return _subtract(_merge(cps), LATER_EMOJI)


def _merge(cps: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in sorted(cps):
        if out and out[-1][1] + 1 == cp:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


def _subtract(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    drop = {cp for lo, hi in b for cp in range(lo, hi + 1)}
    return _merge([cp for lo, hi in a for cp in range(lo, hi + 1) if cp not in drop])


def _char_class(ranges: list[tuple[int, int]]) -> str:
    def one(cp: int) -> str:
        return "\\x{%X}" % cp

    parts = [one(lo) if lo == hi else one(lo) + "-" + one(hi) for lo, hi in ranges]
    return "[" + "".join(parts) + "]"


ASCII = [(0x00, 0x7F)]
REGIONAL_INDICATORS = [(0x1F1E6, 0x1F1FF)]
SKIN_TONES = [(0x1F3FB, 0x1F3FF)]
TAG_SPECS = [(0xE0020, 0xE007E)]

EMOJI_RANGES = _property_ranges("Emoji")
PRESENTATION_RANGES = _property_ranges("Emoji_Presentation")
MODIFIER_BASE_RANGES = _property_ranges("Emoji_Modifier_Base")

# The blocks that hold all emoji of Unicode 15.1 outside ASCII.
BLOCKS = [(0xA9, 0xA9), (0xAE, 0xAE), (0x203C, 0x3299), (0x1F000, 0x1FAFF)]
# Characters that can start an element: Emoji, without ASCII and the regional
# indicators (which only count in pairs).
ELEMENT_RANGES = _subtract(_subtract(EMOJI_RANGES, ASCII), REGIONAL_INDICATORS)
# Characters that take U+FE0F in the display form (keycap bases included).
TEXT_DEFAULT_RANGES = _subtract(EMOJI_RANGES, PRESENTATION_RANGES)

EMOJI_CLASS = _char_class(EMOJI_RANGES)
ELEMENT_CLASS = _char_class(ELEMENT_RANGES)
MODIFIER_BASE_CLASS = _char_class(MODIFIER_BASE_RANGES)
TEXT_DEFAULT_CLASS = _char_class(TEXT_DEFAULT_RANGES)
SKIN_TONE_CLASS = _char_class(SKIN_TONES)
REGIONAL_CLASS = _char_class(REGIONAL_INDICATORS)

_VS = r"\x{FE0F}"
_ELEMENT = (
    "(?:" + MODIFIER_BASE_CLASS + _VS + "?" + SKIN_TONE_CLASS
    + "|" + ELEMENT_CLASS + _VS + "?)"
)

# The token grammar without look-around, valid in java.util.regex and RE2.
EMOJI_TOKEN_PATTERN_PORTABLE = (
    "(?:" + REGIONAL_CLASS + "{2}"
    + "|[0-9#*]" + _VS + r"?\x{20E3}"
    + r"|\x{1F3F4}" + _char_class(TAG_SPECS) + r"+\x{E007F}"
    + "|" + _ELEMENT + r"(?:\x{200D}" + _ELEMENT + ")*"
    + ")"
)
# Every character that can start a non-keycap token lies in one of these few
# blocks; a position outside them is rejected with a handful of comparisons
# instead of a walk through the full emoji classes.
START_BLOCKS_CLASS = r"[0-9#*\xA9\xAE\x{203C}-\x{3299}\x{1F000}-\x{1FAFF}]"
# Spark's pattern: the same grammar behind a single one-character look-ahead,
# so most positions cost one small class test.  A keycap base (ASCII) goes to
# the keycap alternative only; every other character skips it.
EMOJI_TOKEN_PATTERN = (
    "(?=" + START_BLOCKS_CLASS + ")(?:[0-9#*]" + _VS + r"?\x{20E3}"
    + "|(?![0-9#*])(?:" + REGIONAL_CLASS + "{2}"
    + r"|\x{1F3F4}" + _char_class(TAG_SPECS) + r"+\x{E007F}"
    + "|" + _ELEMENT + r"(?:\x{200D}" + _ELEMENT + ")*"
    + "))"
)

# Characters that never belong to a typed :shortcode: when shortcodes are
# resolved alongside emoji: every non-ASCII emoji character and the
# components that join or qualify them.
EMOJI_COMPONENT_CLASS_BODY = (
    ELEMENT_CLASS[1:-1] + REGIONAL_CLASS[1:-1] + r"\x{FE0F}\x{200D}\x{20E3}\x{E0020}-\x{E007F}"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def emoji_tokens(c: Column | str) -> Column:
    """Array of emoji tokens in the text, as written (U+FE0F kept)."""
    return F.regexp_extract_all(_col(c), F.lit(EMOJI_TOKEN_PATTERN), 0)


def emoji_key(token: Column | str) -> Column:
    """Canonical key of a token: every U+FE0F removed."""
    return F.replace(_col(token), F.lit(VS16), F.lit(""))


def emoji_display(key: Column | str) -> Column:
    """Fully qualified display form of a key."""
    pattern = "(" + TEXT_DEFAULT_CLASS + ")(?!" + SKIN_TONE_CLASS + ")"
    return F.regexp_replace(_col(key), F.lit(pattern), F.lit("$1" + VS16))


def emoji_keys(c: Column | str) -> Column:
    """Array of canonical keys of the emoji in the text, in text order."""
    return F.transform(emoji_tokens(c), lambda t: F.replace(t, F.lit(VS16), F.lit("")))


# The same rules in DuckDB SQL (RE2), for checking reports against an
# independent engine.  ``{c}`` is the text column, ``{k}`` a key column.
EMOJI_TOKENS_EXPR_SQL = "regexp_extract_all({c}, '" + EMOJI_TOKEN_PATTERN_PORTABLE + "')"
EMOJI_KEY_EXPR_SQL = "replace({k}, chr(65039), '')"
EMOJI_DISPLAY_EXPR_SQL = (
    "regexp_replace(regexp_replace({k}, '(" + TEXT_DEFAULT_CLASS + ")', '\\1' || chr(65039), 'g'), "
    "chr(65039) || '(" + SKIN_TONE_CLASS + ")', '\\1', 'g')"
)
