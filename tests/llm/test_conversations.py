"""Conversation trie and repair, compared with brute force on small made-up chats."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from givelens.llm import conversation_repair as R
from givelens.llm import conversation_trie as T

TURNS = "conv_id long, turn long, role string, text string, words int, depth string"


def made_up_chats(seed: int, convs: int, longest: int) -> list[tuple]:
    """Turns invented for the test: few different texts, so that many chats begin alike."""
    pick = random.Random(seed)
    rows = []
    for conv in range(convs):
        for turn in range(pick.randint(0, longest)):
            number = pick.choice([turn, turn, turn, None, turn - 1])
            role = pick.choice(["user", "assistant", "system", "tool", None])
            text = pick.choice(["Hi there.", "Hi there", "ok?", "", None, " \n ", "a b\tc!"])
            rows.append((conv * 7, number, role, text, -1, "own column"))
    return rows


def ordered(rows: list[tuple]) -> dict[int, list[tuple]]:
    chats: dict[int, list[tuple]] = {}
    for conv, turn, role, text, *_ in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or "", turn))
    return {conv: sorted(turns, key=lambda t: t[:4]) for conv, turns in chats.items()}


def plain_trie(chats: dict[int, list[tuple]]) -> set[tuple]:
    paths = {conv: tuple(t[2:4] for t in turns) for conv, turns in chats.items()}
    nodes = {path[:d] for path in paths.values() for d in range(len(path) + 1)}
    members = {n: [c for c, p in paths.items() if p[:len(n)] == n] for n in nodes}
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:len(n)] == n] for n in nodes}
    cost = lambda n: (len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
    result = set()
    for n in nodes:
        below = [m for m in nodes if m[:len(n)] == n]
        ends = ",".join(str(c) for c in sorted(c for c, p in paths.items() if p == n))
        result.add((
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
            sum(not children[m] for m in below), sum(map(cost, below)), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return result


@pytest.mark.parametrize("piece_bits", [1, 12])
def test_trie_equals_brute_force(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(T, "PIECE_BITS", piece_bits)  # 1: even short conversations are worked on in pieces
    rows = made_up_chats(3, 60, 9) + [(7000, None, None, None, 0, "")] * 3
    chats = ordered(rows) | {9999: []}
    extra = spark.createDataFrame([(9999,), (0,), (None,)], "conv_id long")
    found = T.trie_report(T.prefix_trie(spark.createDataFrame(rows + [(None, 0, "user", "lost", 0, "")], TURNS), extra))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_trie(chats), key=repr)


def test_trie_of_no_conversations(spark):
    trie = T.prefix_trie(spark.createDataFrame([], TURNS))
    assert T.trie_report(trie).count() == 0 and trie.ends.count() == 0


def faults(turns: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, _, role, text, _ in turns:
        said = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen
                     else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(turns: list[tuple], most_inserted: int = 2) -> tuple:
    """The cheapest repair among all edits with a few insertions."""
    marks, best = faults(turns), None
    for edits in itertools.product("KRD", repeat=len(turns)):
        for gaps in itertools.combinations_with_replacement(range(len(turns) + 1), most_inserted):
            for count in range(most_inserted + 1):
                audit = "".join("I" * gaps[:count].count(i) + e for i, e in enumerate((*edits, "")))
                way = priced(turns, marks, audit)
                if way and (best is None or way < best):
                    best = way
    return best


def priced(turns: list[tuple], marks: list, audit: str) -> tuple | None:
    rows, cost, lines, last = iter(zip(turns, marks)), 0, [], ""
    for edit in audit:
        expected = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        if edit == "I":
            cost, last = cost + R.COSTS[R.INSERT], expected[0]
            lines.append(f"{expected}:")
            continue
        (_, _, role, text, _), mark = next(rows)
        if edit == "D":
            cost += R.COSTS[R.DELETE]
            continue
        if mark in ("blank", "duplicate"):
            return None
        new = expected if edit == "R" else role
        if edit == "K" and not (role[:1] == expected[0] or (role[:1] == "s" and last == "")):
            return None
        cost, last = cost + R.COSTS[R.REROLE] * (edit == "R") + 5 * (mark == "truncated"), new[0]
        lines.append(f"{new}:{text}")
    if last not in ("", "a"):
        return None
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def plain_summary(conv: int, turns: list[tuple]) -> tuple:
    numbers = [t[4] for t in turns if t[4] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    marks = faults(turns)
    roles = [t[2][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (conv, gaps, *(marks.count(m) for m in ("blank", "duplicate", "truncated")), illegal, *plain_repair(turns))


def test_repair_equals_brute_force(spark):
    chats = ordered(made_up_chats(5, 120, 5))
    rows = [(conv, t[4], t[2], t[3], 0, "") for conv, turns in chats.items() for t in turns]
    random.Random(1).shuffle(rows)
    found = R.repair_summary(R.repair_conversations(spark.createDataFrame(rows + [(None, 1, "user", "x", 0, "")], TURNS)))
    assert sorted(map(tuple, found.collect())) == sorted(plain_summary(c, t) for c, t in chats.items())


@pytest.mark.parametrize("costs", [(1, 2, 5), (3, 9, 1), (2, 2, 2), (5, 3, 4)])
def test_repair_equals_brute_force_at_other_costs(monkeypatch, costs):
    for edit, cost in zip((R.REROLE, R.DELETE, R.INSERT), costs):
        monkeypatch.setitem(R.COSTS, edit, cost)
    R.KNOWN_MOVES.clear()
    pick = random.Random(7)
    for _ in range(80):
        turns = [(True, i, pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice("ab") + pick.choice(["", "."]), i)
                 for i in range(pick.randint(1, 3))]
        repair, summary = R.Repair(1), R.Summary(1)
        for turn, fault in zip(turns, faults(turns)):
            for edit in repair.feed((turn[4], turn[2], turn[3], fault)):
                summary.add(*edit[1:])
        for edit in repair.finish():
            summary.add(*edit[1:])
        assert summary.row()[6:] == plain_repair(turns, most_inserted=4)
    R.KNOWN_MOVES.clear()


def test_repair_hands_out_edits_early():
    repair = R.Repair(1)
    open_turns = []
    for i in range(5000):
        list(repair.feed((i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None)))
        place, depth = next(iter(repair.survivors.values()))[2], 0
        while place is not repair.root:
            place, depth = place.parent, depth + 1
        open_turns.append(depth)
    assert max(open_turns) < 50


def test_repair_of_no_conversations_and_long_texts(spark):
    assert R.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
    rows = [(1, 0, "user", " " * 2_000_000, 0, ""), (1, 1, "user", "x" * 2_000_000 + ".", 0, ""), (1, 2, "assistant", "Yes.", 0, "")]
    found = R.repair_summary(R.repair_conversations(spark.createDataFrame(rows, TURNS))).first()
    assert (found.audit, found.cost, found.blank) == ("DKK", 2, 1)
