from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import product

from orderflow.llm.conversation_repair import repair, repair_conversations, report_repairs

ORDER = re.compile("(s?(ua)+)?")


def rows_of(conversation):
    """Rows with their faults, from the definition."""
    seen, out = set(), []
    for turn, role, text in sorted(conversation, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


@cache
def inserts(most: int) -> list[str]:
    return ["".join(x) for n in range(most + 1) for x in product("ua", repeat=n)]


def brute(rows):
    """The least cost, audit and repaired turns among all edits with at most two inserted turns in a place."""
    found = [(0, "I" * len(x), x, [(r, "") for r in x]) for x in inserts(2)]
    found = [(2 * len(a), a, i, t) for _, a, i, t in found]
    for _, role, text, fault in rows:
        extra, choices = fault == "truncated", [(3, "D", None)]
        if fault not in ("blank", "duplicate"):
            choices += [(extra, "K", role), (2 + extra, "R", "user"), (2 + extra, "R", "assistant")]
        grown = {}
        for cost, audit, initials, turns in found:
            for own, edit, new in choices:
                for more in inserts(2):
                    now = initials + ("" if new is None else new[:1] or "?") + more
                    if not re.fullmatch("s?(ua)*u?", now):
                        continue
                    kept = turns + ([] if new is None else [(new, text)]) + [(r, "") for r in more]
                    entry = (cost + own + 2 * len(more), audit + edit + "I" * len(more), now, kept)
                    if now not in grown or entry[:2] < grown[now][:2]:
                        grown[now] = entry
        found = list(grown.values())
    cost, audit, _, turns = min((f for f in found if ORDER.fullmatch(f[2])), key=lambda f: f[:2])
    names = {"u": "user", "a": "assistant"}
    return cost, audit, "\n".join(f"{names.get(r, r)}:{t}" for r, t in turns)


def talks(seed: int, number: int = 150):
    """Made-up damaged conversations."""
    rng = random.Random(seed)
    roles = ("user", "assistant", "user", "assistant", "system", "tool", "")
    texts = ("Yes.", "No!", "so", "", " \n", "Why? ", "and é", "Well.", "A.", "B.", "C?")
    return {c: [(rng.choice((None, *range(12))), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for c in range(number)}


def test_reports_are_those_of_all_possible_edits(spark):
    conversations = talks(1)
    rows = [(c, turn, role or None, text or None, "x", 1) for c, talk in conversations.items() for turn, role, text in talk]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "", 0)], "conv_id long, turn int, role string, text string, fault string, cost int")
    found = {r.conv_id: r for r in report_repairs(repair_conversations(turns.repartition(5))).collect()}
    assert set(found) == set(conversations)
    for c, talk in conversations.items():
        rows, r = rows_of(talk), found[c]
        cost, audit, repaired = brute(rows)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), (c, rows, r)
        numbers = {t for t, *_ in rows if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        faults = [f for *_, f in rows]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for _, role, *_ in rows]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert report_repairs(repair_conversations(turns.limit(0))).count() == 0


def test_decided_edits_are_handed_on_at_once():
    rng, taken, most = random.Random(4), 0, 0

    def rows():
        nonlocal taken
        for turn in range(20_000):
            taken += 1
            yield turn, ("user", "assistant")[turn % 2] if rng.random() < 0.9 else "user", f"{turn}.", None

    for handed, _ in enumerate(repair(rows())):
        most = max(most, taken - handed)
    assert most < 100
