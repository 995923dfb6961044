"""A plain restatement of conversation repair, turn by turn from the front, to compare results with."""

from __future__ import annotations

import hashlib

SPACE = " \t\n\x0b\x0c\r"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
FULL = {"u": "user", "a": "assistant"}


def _offer(best, state, repair):
    if state not in best or repair[:2] < best[state][:2]:
        best[state] = repair


def _with_inserts(best):
    for _ in range(3):
        for state, (cost, audit, rows) in list(best.items()):
            for x in FULL:
                if x in NEXT[state]:
                    _offer(best, NEXT[state][x], (cost + 5, audit + "I", [*rows, (FULL[x], "")]))
    return best


def plain_repair(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation's (turn, role, text)."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        rest = text.strip(SPACE)
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else "")
        seen.add((role, text))
    best = _with_inserts({0: (0, "", [])})
    for (_, role, text), fault in zip(turns, faults, strict=True):
        after: dict = {}
        for state, (cost, audit, rows) in best.items():
            _offer(after, state, (cost + 2, audit + "D", rows))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if role[:1] in NEXT[state]:
                    _offer(after, NEXT[state][role[:1]], (cost + more, audit + "K", [*rows, (role, text)]))
                for x in FULL:
                    if x in NEXT[state]:
                        _offer(after, NEXT[state][x], (cost + more + 1, audit + "R", [*rows, (FULL[x], text)]))
        best = _with_inserts(after)
    cost, audit, rows = min((best[x] for x in (0, 3) if x in best), key=lambda r: r[:2])
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in rows).encode()).hexdigest()
