"""Plain-Python statements of the report rules, for checking the Spark plans.

Everything here runs on the driver over small test tables, one post at a time,
with Python's own ``regex`` Unicode properties and ``datetime`` -- a different
code path from the Spark expressions under test.
"""

from __future__ import annotations

import collections
import datetime as dt
import re

import pyarrow.parquet as pq
import regex

MENTION = regex.compile(r"@([\p{L}\p{N}_]+)")
HASHTAG = regex.compile(r"#([\p{L}\p{N}_]+)")
COLON = regex.compile(r":[^:\s]+:")
_EL = r"(?:\p{Emoji_Modifier_Base}\uFE0F?[\U0001F3FB-\U0001F3FF]|[\p{Emoji}--[\x00-\x7F\U0001F1E6-\U0001F1FF]]\uFE0F?)"
EMOJI = regex.compile(
    r"(?V1)[\U0001F1E6-\U0001F1FF]{2}|[0-9#*]\uFE0F?\u20E3|\U0001F3F4[\U000E0020-\U000E007E]+\U000E007F|"
    + _EL + r"(?:\u200D" + _EL + r")*"
)
_PRESENTATION = regex.compile(r"\p{Emoji_Presentation}")
_EMOJI_CHAR = regex.compile(r"\p{Emoji}")
_DATE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?"
)


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def mentions(text):
    return MENTION.findall(text) if text is not None else []


def hashtags(text):
    return HASHTAG.findall(text) if text is not None else []


def colon_tokens(text):
    return COLON.findall(text) if text is not None else []


def emoji_tokens(text):
    return EMOJI.findall(text) if text is not None else []


def key(token: str) -> str:
    return token.replace("\ufe0f", "")


def display(k: str) -> str:
    out = []
    for i, ch in enumerate(k):
        out.append(ch)
        nxt = k[i + 1] if i + 1 < len(k) else ""
        if (
            _EMOJI_CHAR.match(ch)
            and not _PRESENTATION.match(ch)
            and not ("\U0001F3FB" <= nxt <= "\U0001F3FF" and nxt != "")
        ):
            out.append("\ufe0f")
    return "".join(out)


def _parts(text):
    if text is None:
        return None
    m = _DATE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    if int(h) > 23 or int(mi) > 59 or (s is not None and int(s) > 59):
        return None
    if zone and zone != "Z" and (int(zone[1:3]) > 23 or int(zone[4:6]) > 59):
        return None
    try:
        day = dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None
    return day, m


def day(text):
    p = _parts(text)
    return p[0] if p else None


def utc_label(text):
    p = _parts(text)
    if not p:
        return None
    t = text if re.search(r"(Z|[+-]\d\d:\d\d)$", text) else text + "Z"
    t = t.replace(" ", "T", 1)
    inst = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    return inst.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")


def username(post):
    u = post.get("user")
    return u.get("username") if u else None


def top(counter: dict, k: int, key_fn=lambda kv: (-kv[1], kv[0])):
    return sorted(counter.items(), key=key_fn)[:k]


def leader(counts: dict):
    """(user, n) with most posts; ties to the smallest name, null loses."""
    return min(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))


def busiest_days(posts, k=10, day_fn=day):
    per = collections.defaultdict(collections.Counter)
    for p in posts:
        d = day_fn(p["date"])
        if d is not None:
            per[d][username(p)] += 1
    totals = {d: sum(c.values()) for d, c in per.items()}
    out = []
    for d, n in sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]:
        u, un = leader(per[d])
        out.append((d, u, n, un))
    return out


def latest(posts):
    best = {}
    for p in posts:
        cur = best.get(p["id"])
        if cur is None or p["scraped_at"] > cur["scraped_at"]:
            best[p["id"]] = p
    return list(best.values())


def count_tokens(posts, fn):
    c = collections.Counter()
    for p in posts:
        c.update(fn(p["content"]))
    return c
