"""Cheapest repair of chat conversations whose turns were lost, doubled, cut or mislabelled.

A repaired conversation is empty, or alternates user and assistant turns after
an optional system turn. Each turn is kept (K), given the role that fits (R) or
deleted (D), and empty turns may be inserted (I). The cheapest edits are found by
depth-first branch and bound over an explicit stack. Prefixes are cut when a lower
bound of the rest shows that they cannot win, or when the same turn was reached in
the same state for no more. Moves are tried in the order of their letters, so of
equally cheap audits the smallest is found first.

Only one letter per turn enters the search. Texts are shuffled once, behind the
audit of their conversation, and pass through as a stream: a conversation of any
length needs one byte per turn in memory.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
#: Role that an inserted or relabelled turn gets after each role; "" is the start.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
LEGAL = {"su", "ua", "au"}
#: Insertions that complete a conversation ending with each role.
CLOSING = {"": "", "a": "", "u": "I", "s": "II"}
#: Turns searched at once; longer conversations keep the best audit for each last role in between.
BLOCK = 256
#: The rest of a conversation costs at most this much more after one last role than after another.
SPREAD = 5
ROLES = {"u": "user", "a": "assistant"}
BLANK = r"\x20\x09-\x0D"
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _lower_bounds(turns: str) -> list[int]:
    """For every suffix of ``turns``, a cost that no repair of it undercuts."""
    own = [DELETE if t == "x" else (t.isupper() * TRUNCATED if t in "suaSUA" else REROLE) for t in turns]
    least = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        least[i] = own[i] + least[i + 1]
        pair = turns[i:i + 2].lower()
        if len(pair) == 2 and pair not in LEGAL and not set(pair) - set("sua"):
            least[i] = max(least[i], own[i] + own[i + 1] + REROLE + least[i + 2])
    return least


def _fits(state: str, role: str) -> bool:
    return state + role in LEGAL or state == "" and role in ("s", "u")


def _quick_cost(turns: str, state: str) -> int:
    """Cost of keeping what fits and relabelling the rest, which the best repair cannot exceed."""
    cost = 0
    for t in turns:
        if t == "x":
            cost += DELETE
        else:
            kept = _fits(state, t.lower())
            cost += t.isupper() * TRUNCATED + (0 if kept else REROLE)
            state = t.lower() if kept else FOLLOWS[state]
    return cost


def _search(turns: str, starts: dict[str, tuple[int, str]]) -> dict[str, tuple[int, str]]:
    """Cheapest audit of ``turns`` for each role that it may end with, going on from ``starts``."""
    least, reached, ends = _lower_bounds(turns), {}, {}
    limit = min(cost + _quick_cost(turns, s) for s, (cost, _) in starts.items()) + SPREAD
    stack = [(cost, 0, s, "", s) for s, (cost, _) in sorted(starts.items(), key=lambda x: x[1][1], reverse=True)]
    while stack:
        cost, at, state, audit, start = stack.pop()
        if cost + least[at] > limit or cost >= reached.get((at, state), inf):
            continue
        reached[at, state] = cost
        if at == len(turns):
            ends[state] = cost, starts[start][1] + audit
            limit = min(limit, cost + SPREAD)
            continue
        turn, after = turns[at], FOLLOWS[state]
        if turn != "x":
            role, cut = turn.lower(), turn.isupper() * TRUNCATED
            stack.append((cost + cut + REROLE, at + 1, after, audit + "R", start))
            if _fits(state, role):
                stack.append((cost + cut, at + 1, role, audit + "K", start))
        stack.append((cost + INSERT, at, after, audit + "I", start))
        stack.append((cost + DELETE, at + 1, state, audit + "D", start))
    return ends


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, of equally cheap ones the smallest audit.

    ``turns`` has one letter per turn: ``s``, ``u``, ``a`` or ``o`` for its role (system,
    user, assistant, other), as a capital where its text is cut, or ``x`` where it must go.
    """
    best = {"": (0, "")}
    for at in range(0, len(turns), BLOCK):
        best = _search(turns[at:at + BLOCK], best)
    return min((cost + INSERT * len(CLOSING[s]), audit + CLOSING[s]) for s, (cost, audit) in best.items())


_remembered = lru_cache(100_000)(cheapest_edits)


def _report(turns: np.ndarray, roles: bytes, faults: np.ndarray) -> dict:
    """Faults and cheapest repair of one conversation in order; a null turn number is -1 in ``turns``' mask."""
    kinds = np.frombuffer(roles, np.uint8).copy()
    pairs = {bytes(p): n for p, n in zip(*np.unique(np.stack([kinds[:-1], kinds[1:]], 1), axis=0, return_counts=True))} if len(kinds) > 1 else {}
    kinds[faults == 3] -= 32
    kinds[(faults == 1) | (faults == 2)] = ord("x")
    letters = kinds.tobytes().decode()
    cost, audit = (_remembered if len(letters) <= 32 else cheapest_edits)(letters)
    return {"gaps": int(turns[-1] - turns[0] + 1 - (1 + np.count_nonzero(np.diff(turns)))) if len(turns) else 0,
            "blank": int((faults == 1).sum()), "duplicate": int((faults == 2).sum()), "truncated": int((faults == 3).sum()),
            "illegal": int(sum(n for p, n in pairs.items() if p.decode() not in LEGAL)), "cost": cost, "audit": audit}


def _grouped(batches):
    """Parts of consecutive rows with one id: (id, whether a new id begins, batch of its rows)."""
    last = None
    for batch in batches:
        ids = batch.column(0).to_pylist()
        begin = 0
        for end in range(1, len(ids) + 1):
            if end == len(ids) or ids[end] != ids[begin]:
                new = last is None or last[0] != ids[begin]
                last = (ids[begin],)
                yield ids[begin], new, batch.slice(begin, end - begin)
                begin = end


def _reports(batches):
    """One report per conversation from its sorted turns ``id, turn, role, fault``."""
    def made(key, parts):
        turns, roles, faults = zip(*parts)
        return {"id": key, **_report(np.concatenate(turns), b"".join(roles), np.concatenate(faults))}

    parts, key, out = [], None, []
    for group, new, rows in _grouped(batches):
        if new and parts:
            out.append(made(key, parts))
            parts = []
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        key = group
        parts.append((rows.column(1).drop_null().to_numpy(), "".join(rows.column(2).to_pylist()).encode(),
                      rows.column(3).to_numpy()))
    if parts:
        out.append(made(key, parts))
    if out:
        yield pa.RecordBatch.from_pylist(out)


def _turns(turns: DataFrame, id_col: str) -> DataFrame:
    """The turns with what puts them in order; null roles and texts become one blank."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    return turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text")).withColumns({"head": F.substring("text", 1, 64), "mark": F.unhex(F.sha2("text", 256))})


def _order(*before: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("id", *before, "turn", "role", "head", "mark")]


def conversation_reports(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (``id_col``, turn, role, text).

    Turns count by number, those without one first, and by role and text where numbers
    repeat. A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate``
    (role and text came before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``gaps`` are
    missing turn numbers, ``illegal`` neighbours whose roles may not follow each other. Null
    roles and texts count as one blank. An empty table gives no rows; other columns are ignored.
    """
    rows = _turns(turns, id_col)
    again = F.row_number().over(Window.partitionBy("id", "role", "mark").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(~F.col("filled"), 1).when(again, 2).when(F.col("cut"), 3).otherwise(0))
    initial = F.substring("role", 1, 1)
    marked = rows.select(
        "id", "turn", "role", "head", "mark", F.col("text").rlike(f"[^{BLANK}]").alias("filled"),
        F.col("text").rlike(f"[^{BLANK}.!?][{BLANK}]*\\z").alias("cut")).withColumn("fault", fault.cast("int"))
    sorted_turns = marked.repartition("id").sortWithinPartitions(*_order(), "fault")
    kind = rows.schema["id"].dataType.simpleString()
    return (sorted_turns.select("id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"), "fault")
            .mapInArrow(_reports, f"id {kind}, {_REPORT}").withColumnRenamed("id", id_col))


def _repaired(batches):
    """From sorted rows ``id, report, role, text``, each conversation's report and then its repaired turns in lists."""
    edits, state = iter(""), ""

    def edited(turns):
        nonlocal state
        out = []
        for role, text in turns:
            for edit in edits:
                if edit in "RI":
                    state = FOLLOWS[state]
                elif edit == "K":
                    state = role[0]
                if edit != "D":
                    out.append((role if edit == "K" else ROLES[state], "" if edit == "I" else text))
                if edit != "I":
                    break
        return out

    end = [(None, None)]  # a turn beyond the last one takes the insertions that are left
    key = None
    for group, new, rows in _grouped(batches):
        if new:
            if key:
                yield *key, None, edited(end)
            key, state = (group,), ""
            report = rows.column(1)[0].as_py()
            edits = iter(report["audit"])
            yield group, report, []
            rows = rows.slice(1)
        yield group, None, edited(zip(rows.column(2).to_pylist(), rows.column(3).to_pylist()))
    if key:
        yield *key, None, edited(end)


def _digests(batches):
    """Each report with the digest of its repaired conversation."""
    out = []
    for key, report, turns in _repaired(batches):
        if report:
            if len(out) == 1000:
                yield _digested(out)
                out = []
            out.append({"id": key, **report, "sha": hashlib.sha256(), "any": False})
        for role, text in turns:
            out[-1]["sha"].update(f"{chr(10) * out[-1]['any']}{role}:{text}".encode())
            out[-1]["any"] = True
    if out:
        yield _digested(out)


def _digested(reports: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{k: v for k, v in r.items() if k not in ("sha", "any")}
                                       | {"repaired_sha256": r["sha"].hexdigest()} for r in reports])


def _placed(batches):
    """Repaired turns with their places in the conversation."""
    place = 0
    for key, report, turns in _repaired(batches):
        if report:
            place = 0
        if turns:
            yield pa.RecordBatch.from_pylist([{"id": key, "turn": place + i, "role": r, "text": t}
                                              for i, (r, t) in enumerate(turns)])
            place += len(turns)


def _with_reports(turns: DataFrame, id_col: str) -> DataFrame:
    """Every conversation's report followed by its turns in order."""
    rows = _turns(turns, id_col)
    reports = conversation_reports(turns, id_col)
    fields = [c for c in reports.columns if c != id_col]
    both = rows.unionByName(reports.select(F.col(id_col).alias("id"), F.struct(*fields).alias("report")), allowMissingColumns=True)
    return (both.withColumn("later", F.col("report").isNull()).repartition("id").sortWithinPartitions(*_order("later"))
            .select("id", "report", "role", "text"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired turns of every conversation: ``id_col``, ``turn`` (from 0), ``role`` and ``text``.

    See :func:`conversation_reports` for how odd rows count. A conversation that loses every turn gives no rows.
    """
    rows = _with_reports(turns, id_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_placed, f"id {kind}, turn long, role string, text string").withColumnRenamed("id", id_col)


def repair_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """:func:`conversation_reports` with the SHA-256 of the repaired conversation, written as lines ``role:text``."""
    rows = _with_reports(turns, id_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_digests, f"id {kind}, {_REPORT}, repaired_sha256 string").withColumnRenamed("id", id_col)
