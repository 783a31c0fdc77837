"""Repairing the structure of recorded conversations.

A conversation that teaches a model is an optional system turn and then user and
assistant turns in alternation.  Recorded ones have gaps, repeated, blank and cut
turns and wrong roles.  The repair keeps, deletes, inserts and re-attributes turns
at the least cost.

Each feasible length of the alternating pattern is a target, and a Wagner-Fischer
table gives the cheapest edits that turn the recorded roles into it.  The cost of
the best target so far bounds the next ones: lengths that must cost more are left
out, and only the band of the table that can stay within the bound is filled
(Ukkonen).  Of equally cheap repairs the one whose audit, a letter for each edit,
comes first in ASCII order holds.

Turns are sorted over the cluster by conversation and turn, so a conversation of
any length is spread over tasks.  Only one letter for each turn comes together,
as the audit is one value too; long conversations are aligned in stretches, linked
by the cheapest way through the last letters that a stretch can end with."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, same, written

DELETE, INSERT, REATTRIBUTE, CUT = 2, 5, 1, 5
_STRETCH = 16
_BLOCK_BITS = 12
_NEVER = 1 << 60
#: The last letter so far ("" at the start) and the letters that may follow.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _least(rows: int, letters: int) -> int:
    """What it costs at least to turn so many turns into so many letters."""
    return DELETE * (rows - letters) if rows > letters else INSERT * (letters - rows)


def _edit(turns: str, target: str, bound: int, last: bool) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` to ``target``, if within ``bound``.

    Turns are letters: the role's initial, in upper case if the text is cut off,
    and ``d`` for a turn that must go.  Unless ``last``, no insertion comes after
    the final turn."""
    n, m = len(turns), len(target)
    cost = [[_NEVER] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if i == n and j == m:
                cost[i][j] = 0
                continue
            if _least(i, j) + _least(n - i, m - j) > bound:
                continue
            best = DELETE + cost[i + 1][j] if i < n else _NEVER
            if j < m:
                if target[j] != "s" and (i < n or last):
                    best = min(best, INSERT + cost[i][j + 1])
                if i < n:
                    best = min(best, _take(turns[i], target[j]) + cost[i + 1][j + 1])
            cost[i][j] = best
    if cost[0][0] > bound:
        return None
    i, j, audit = 0, 0, []
    while i < n or j < m:
        here = cost[i][j]
        if i < n and here == DELETE + cost[i + 1][j]:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and (i < n or last) and here == INSERT + cost[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(audit)


def _take(turn: str, letter: str) -> int:
    """The cost of a turn that stays and then has the role ``letter``."""
    if turn == "d" or letter == "s" != turn.lower():
        return _NEVER
    return (turn.lower() != letter) * REATTRIBUTE + turn.isupper() * CUT


@lru_cache(maxsize=100_000)
def _stretch(turns: str, before: str, last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a stretch that follows the letter ``before``, for
    each letter that it can end with; a conversation ends with none or ``a``."""
    best: dict[str, tuple[int, str]] = {}
    for length in sorted(range(2 * len(turns) + 3), key=lambda m: abs(m - len(turns))):
        for first in ("", "s") if not before and length else ("",):
            target, letter = first, first or before
            while len(target) < length:
                letter = _NEXT[letter]
                target += letter
            if last and letter not in ("", "a"):
                continue
            # Without a better one: delete every turn and insert up to two.
            bound = best[letter][0] if letter in best else DELETE * len(turns) + 2 * INSERT
            if _least(len(turns), length) <= bound and (found := _edit(turns, target, bound, last)):
                best[letter] = min(best.get(letter, found), found)
    return best


def repair_audit(turns: str) -> tuple[int, str]:
    """The least cost of a repair and its audit: ``K`` keeps a turn, ``R`` gives it
    the other role, ``D`` deletes it, and ``I`` inserts one.  See ``_edit`` for
    ``turns``."""
    starts = range(0, max(len(turns), 1), _STRETCH)
    options, to_go = [], {"": 0, "a": 0}
    for start in reversed(starts):
        last = start + _STRETCH >= len(turns)
        ways = {b: _stretch(turns[start : start + _STRETCH], b, last) for b in ("", "s", "u", "a") if start or not b}
        # Audits of a stretch that end differently differ before either is over,
        # so the least one also comes first with what follows.
        chosen = {
            b: min((cost + to_go[end], audit, end) for end, (cost, audit) in ends.items() if end in to_go)
            for b, ends in ways.items()
            if any(end in to_go for end in ends)
        }
        options.append(chosen)
        to_go = {b: cost for b, (cost, _, _) in chosen.items()}
    letter, audit = "", []
    for chosen in reversed(options):
        _, part, letter = chosen[letter]
        audit.append(part)
    return to_go[""], "".join(audit)


_LEGAL = {"su", "ua", "au"}
_PLAN = "conv_id long, blocks array<struct<row: long, seen: string>>, illegal long, cost long, audit string"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        illegal, plans = [], []
        for blocks in batch.column(1).to_pylist():
            seen = "".join([b["seen"] for b in blocks])
            roles, states = seen[::2], seen[1::2]
            illegal.append(sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:], strict=False)))
            plans.append(repair_audit("".join([{"k": r, "c": r.upper(), "d": "d"}[s] for r, s in zip(roles, states, strict=True)])))
        columns = [pa.array(illegal, pa.int64()), pa.array([c for c, _ in plans], pa.int64()), pa.array([a for _, a in plans], pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["conv_id", "blocks", "illegal", "cost", "audit"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {"u": "user", "a": "assistant"}
    for batch in batches:
        for conv_id, blocks, audit in zip(*[batch.column(k).to_pylist() for k in range(3)], strict=True):
            rows = iter([(b["row"] + k, b["seen"][2 * k]) for b in blocks for k in range(len(b["seen"]) // 2)])
            kept, roles, letter = [], [], ""
            for edit in audit:
                row, role = (None, None) if edit == "I" else next(rows)
                if edit != "D":
                    letter = role if edit == "K" else _NEXT[letter]
                    kept.append(row)
                    roles.append(None if edit == "K" else names[letter])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([conv_id] * len(kept), pa.int64()),
                    pa.array(range(len(kept)), pa.int64()),
                    pa.array(kept, pa.int64()),
                    pa.array(roles, pa.string()),
                ],
                ["conv_id", "place", "row", "new_role"],
            )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each run of rows with the same conversation."""
    last, text = None, None
    for batch in batches:
        ids, digests = [], []
        for conv_id, place, role, said in zip(*[batch.column(k).to_pylist() for k in range(4)], strict=True):
            if place == 0:
                if text:
                    ids.append(last)
                    digests.append(text.hexdigest())
                last, text = conv_id, hashlib.sha256()
            text.update(("\n" * (place > 0) + f"{role}:{said}").encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "digest"])
    if text:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([text.hexdigest()])], ["conv_id", "digest"])


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


class Conversations:
    """Recorded conversations and their repair.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``.  Turns
    are ordered by number, null ones first, then by role and text.  A null role or
    text is one space.  A turn is ``blank`` without a visible character,
    ``duplicate`` if its role and text came before, and ``truncated`` if its text
    doesn't end a sentence; the first that holds counts.  Blank and duplicate turns
    are deleted.  Rows without a ``conv_id`` form one conversation."""

    def __init__(self, turns: DataFrame) -> None:
        parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        visible, initial = F.btrim("text", F.lit(SPACES)), F.substring("role", 1, 1)
        order = ["conv_id", "turn", "role", "text", "seq"]  # equal rows may fill several tasks
        self._said = written(
            turns.select(
                F.col("conv_id").cast("long").alias("conv_id"), "turn", _text("role").alias("role"), _text("text").alias("text")
            )
            .withColumn("seq", F.monotonically_increasing_id())
            .repartitionByRange(parts, *order)
            .sortWithinPartitions(*order)
            .select(
                "conv_id",
                "turn",
                "role",
                "text",
                F.monotonically_increasing_id().alias("row"),
                F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
                F.when(visible == "", "blank").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
                F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256).alias("words"),
            ),
            "turns",
        )
        first = written(  # as a table, so that a join on a very common turn can be split
            self._said.groupBy("conv_id", "words").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"),
            "first-turns",
        ).select(F.col("conv_id").alias("c"), F.col("words").alias("w"), "first")
        again = (F.col("row") > F.col("first")) & ~F.col("fault").eqNullSafe("blank")
        self._turns = written(
            self._said.select("conv_id", "turn", "row", "initial", "fault", "words")
            .join(first, same(F.col("conv_id"), F.col("c")) & (F.col("words") == F.col("w")), "left")
            .select("conv_id", "turn", "row", "initial", F.when(again, "duplicate").otherwise(F.col("fault")).alias("fault")),
            "faults",
        )
        state = F.when(F.col("fault") == "truncated", "c").when(F.col("fault").isNotNull(), "d").otherwise("k")
        block = (
            self._turns.groupBy("conv_id", F.shiftright("row", _BLOCK_BITS).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("row", F.concat("initial", state).alias("seen")))).alias("turns"))
            .select("conv_id", F.struct(F.col("turns")[0]["row"].alias("row"), F.array_join("turns.seen", "").alias("seen")).alias("block"))
        )
        self._plans = written(
            block.groupBy("conv_id").agg(F.sort_array(F.collect_list("block")).alias("blocks")).mapInArrow(_plan, _PLAN), "plans"
        )

    def report(self) -> DataFrame:
        """``conv_id, gaps`` (missing turn numbers), ``blank, duplicate, truncated``
        (faults), ``illegal`` (neighbours that break the alternation), ``cost`` and
        ``audit`` of the repair: a row for each conversation."""
        numbers = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
        faults = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
        counts = self._turns.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), *faults)
        plans = self._plans.select(F.col("conv_id").alias("c"), "illegal", "cost", "audit")
        return counts.join(plans, same(F.col("conv_id"), F.col("c"))).drop("c")

    def repaired(self) -> DataFrame:
        """``conv_id, place, role, text``: the repaired turns, numbered from 0.
        Inserted turns have an empty text."""
        edits = self._plans.select("conv_id", "blocks", "audit").mapInArrow(
            _edits, "conv_id long, place long, row long, new_role string"
        )
        said = self._said.select("row", "role", "text")
        kept = edits.where("row is not null").join(said, "row")
        return kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
            edits.where("row is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
        )

    def digests(self) -> DataFrame:
        """``conv_id, digest``: the SHA-256 of the repaired ``role:text`` lines, for
        conversations that keep any.  A conversation is read as a stream."""
        return (
            self.repaired().repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_digest, "conv_id long, digest string")
        )
