"""Conversation repair against plain versions that try every edit."""

import hashlib
import itertools
import random
import re

from citycast.llm import conversation_repair as repair

GOOD = re.compile(r"(s?(ua)+)?")


def best_edits(rows):
    """Least (cost, audit, repaired turns) over all edits of ``rows`` (role, text, fault), each insertion tried anywhere."""
    found = []
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, (_, _, f) in zip(edits, rows)):
            continue
        cost = sum({"D": 3, "K": 0, "R": 2}[e] + (e != "D" and f == "truncated") for e, (_, _, f) in zip(edits, rows))
        for inserted in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * n + e for n, e in zip(inserted, [*edits, ""]))
            made = made_turns(rows, audit)
            if made is not None:
                found.append((cost + 2 * sum(inserted), audit, made))
    return min(found, key=lambda x: x[:2])


def made_turns(rows, audit):
    """Turns that an audit makes, or None where no choice of roles is right."""
    out, left = [], iter(rows)
    for edit in audit:
        role, text, _ = next(left) if edit != "I" else ("", "", None)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        out.append((role, text))
    return out if GOOD.fullmatch("".join(r[:1] for r, _ in out)) else None


def plain_report(turns):
    """The report of one conversation of (turn, role, text) by the rules as written."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
    judged, seen = [], set()
    for _, role, text in rows:
        ink = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, made = best_edits(judged)
    numbers = {t for t, _, _ in rows if t is not None}
    count = [sum(f == k for _, _, f in judged) for k in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    sha = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
    return (gaps, *count, illegal, cost, audit, sha), made


def made_up_conversations():
    """Short made-up chats with doubled, blank, cut and missing turns."""
    r = random.Random(3)
    texts = ["Fine.", "Right!", "cut", " ", "", None, "Ok? \n", "No\x85", "é."]
    for key in range(120):
        n = r.randint(1, 4)
        yield key, [(r.choice([None, i, i, i, i + 1]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                     r.choice(texts)) for i in range(n)]


def test_repairs_equal_trying_every_edit(spark):
    chats = dict(made_up_conversations())
    rows = [(k, t, role, text, 1) for k, turns in chats.items() for t, role, text in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id int").repartition(5)
    want = {k: plain_report(t) for k, t in chats.items()}
    got = {r[0]: tuple(r)[1:] for r in repair.repair_digests(turns).collect()}
    assert got == {k: w[0] for k, w in want.items()}
    made = {k: [] for k in chats}
    for r in sorted(repair.repair_conversations(turns).collect()):
        assert r.turn == len(made[r.conv_id])
        made[r.conv_id].append((r.role, r.text))
    assert made == {k: w[1] for k, w in want.items()}
    assert repair.repair_digests(turns.limit(0)).collect() == []


def every_state(turns):
    """Least cost and audit by keeping the best for each last role after every turn."""
    best = {"": (0, "")}
    def inserted(best):
        for _ in range(2):
            for s, (c, a) in list(best.items()):
                t = repair.FOLLOWS[s]
                best[t] = min(best.get(t, (9e9, "")), (c + 2, a + "I"))
        return best
    for t in turns:
        after = {}
        for s, (c, a) in inserted(best).items():
            moves = [(s, 3, "D")]
            if t != "x":
                cut = t.isupper()
                moves.append((repair.FOLLOWS[s], 2 + cut, "R"))
                if s + t.lower() in repair.LEGAL or s == "" and t.lower() in "su":
                    moves.append((t.lower(), int(cut), "K"))
            for to, cost, edit in moves:
                after[to] = min(after.get(to, (9e9, "")), (c + cost, a + edit))
        best = after
    best = inserted(best)
    return min(best[s] for s in ("", "a") if s in best)


def test_long_conversations():
    """Searching in blocks finds what keeping every state finds, whatever the length."""
    r = random.Random(4)
    for letters in ("ua", "u", "uaUAsox", "sx", "uuaaUx", "a", "x", "SUA"):
        for n in (1, 7, 255, 256, 257, 1500):
            turns = "".join(r.choices(letters, k=n))
            assert repair.cheapest_edits(turns) == every_state(turns)
    assert repair.cheapest_edits("ua" * 20_000) == (0, "K" * 40_000)
