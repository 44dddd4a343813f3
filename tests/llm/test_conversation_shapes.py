"""Prefix tries and the repair of conversations against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from timeclerk.llm import prefix_trie, radix_tree, turn_repair

TURNS = "conv_id long, turn long, role string, text string, key string, part int, node string"


def turn_table(spark, rows: list[tuple]):
    """Rows of (conv_id, turn, role, text), with columns whose names could clash with an operator's own."""
    return spark.createDataFrame([(*row, "k", 1, "n") for row in rows], TURNS)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- radix tree


@pytest.mark.parametrize("width", [3, 300])
def test_radix_tree_holds_every_key(width):
    """256 values of a byte bring in all four layouts."""
    rng = random.Random(width)
    root, stored = radix_tree.Node(b"", []), defaultdict(list)
    for number in range(5_000):
        key = bytes(rng.randrange(min(width, 256)) for _ in range(rng.randint(0, 5)))
        radix_tree.insert(root, key, number)
        stored[key].append(number)
    found, layouts, stack = {}, set(), [(root, b"")]
    while stack:
        node, path = stack.pop()
        layouts.add((type(node.children).__name__, getattr(node.children, "room", 0)))
        if node.values:
            found[path] = node.values
        below = [(child, path + child.run) for child in node.children]
        assert below == sorted(below, key=lambda pair: pair[1])
        assert node.values or len(below) != 1 or node is root  # runs without a branch are one node
        stack += below
    assert found == stored and (width < 256 or len(layouts) == 4)


# ---------------------------------------------------------------- prefix trie


def brute_trie(turns: list[tuple], conversations: list[int] = ()) -> dict:
    """(smallest conv_id, depth) -> the other figures, by looking at every prefix."""
    by_conversation = defaultdict(list, {c: [] for c in conversations})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            by_conversation[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    whole = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in by_conversation.items()}
    for c in sorted(whole):
        for depth in range(len(whole[c]) + 1):
            members[whole[c][:depth]].append(c)
    result = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        is_leaf = {n: not any(m[:-1] == n for m in members if m) for n in below}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in ids if len(whole[c]) == len(node))
        result[ids[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), sum(is_leaf.values()), saved, sha(ends),
        )
    return result


def trie_rows(frame) -> dict:
    rows = frame.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_prefix_trie_matches_brute_force(spark, monkeypatch, seed):
    """Few different turns, so openings are shared across all partitions, and conversations are equal."""
    rng = random.Random(seed)
    rows = []
    for c in range(120):
        opening = ["hello"] * 3 if c % 3 else []  # one conversation's text opens two thirds of them
        for n, text in enumerate(opening + rng.choices(["a", "ü", "ccc"], k=rng.randint(0, 4))):
            rows.append((c, n, "ua"[n % 2], text))
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        found = trie_rows(prefix_trie.prefix_trie(turn_table(spark, rows), turn_table(spark, [(c, 0, "", "") for c in range(125)])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert found == brute_trie(rows, range(125))


def test_prefix_trie_on_odd_rows(spark):
    rows = [
        (1, None, "user", "late"), (1, 0, None, None), (2, 0, "", ""), (2, 0, "", ""), (3, 5, "user", "x" * 3_000_000), (None, 0, "user", "lost"),
        (4, 1, "user", "tie"), (4, 1, "assistant", "tie"), (5, 7, "assistant", "tie"), (5, 8, "user", "tie"), *[(6, n, "user", str(n)) for n in range(3_000)],
    ]
    assert trie_rows(prefix_trie.prefix_trie(turn_table(spark, rows[:10]))) == brute_trie(rows[:10])
    found = trie_rows(prefix_trie.prefix_trie(turn_table(spark, rows)))
    assert found[6, 3_000] == (6, 1, 0, 1, 0, sha("6")) and len(found) == len(brute_trie(rows[:10])) + 3_000
    assert prefix_trie.prefix_trie(turn_table(spark, [])).count() == 0


# ---------------------------------------------------------------- repair


def brute_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and turns of the cheapest repair, from the last turn to the first, over all states and edits."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    # An odd state waits for an assistant; state 1 of 0..3 is after a system turn.
    steps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    names = {"u": "user", "a": "assistant"}
    best = {0: (0, "", []), 3: (0, "", [])}
    for place in range(len(turns), -1, -1):
        if place < len(turns):
            role, text = turns[place]
            following, best = best, {}
            for state in range(4):
                options = []
                if state in following:
                    cost, letters, rest = following[state]
                    options.append((cost + 4, "D" + letters, rest))
                for initial in "sua":
                    after = following.get(steps.get((state, initial)))
                    if after and faults[place] not in ("blank", "duplicate"):
                        extra = 3 * (faults[place] == "truncated")
                        if role[:1] == initial:
                            options.append((after[0] + extra, "K" + after[1], [f"{role}:{text}", *after[2]]))
                        if initial in names:
                            options.append((after[0] + extra + 3, "R" + after[1], [f"{names[initial]}:{text}", *after[2]]))
                if options:
                    best[state] = min(options)
        for _ in range(4):  # inserted turns
            for (state, initial), after in steps.items():
                if initial in names and after in best:
                    cost, letters, rest = best[after]
                    best[state] = min(best.get(state, (10**9,)), (cost + 3, "I" + letters, [f"{names[initial]}:", *rest]))
    return best[0]


def made_up_turns(rng: random.Random, most: int) -> list[tuple[str, str]]:
    roles = rng.choice([["user", "assistant"], ["user", "assistant", "system"], ["user", "assistant", "tool", ""], ["system"]])
    return [(rng.choice(roles), rng.choice(["", " ", "cut", *[f"Whole {i}." for i in range(20)]])) for _ in range(rng.randint(0, most))]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    cases = [made_up_turns(rng, 12) for _ in range(600)]
    rows = [(c, n, role, text) for c, turns in enumerate(cases) for n, (role, text) in enumerate(turns)]
    ids = spark.range(len(cases)).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: r for r in turn_repair.repair_digests(turn_table(spark, rows), ids).collect()}
    assert len(found) == len(cases)
    for c, turns in enumerate(cases):
        cost, letters, lines = brute_repair(turns)
        assert (found[c].cost, found[c].audit, found[c].repaired_sha256) == (cost, letters, sha("\n".join(lines))), turns


def test_settled_edits_are_handed_on_early():
    """A clean conversation never keeps more than a few turns open, and one of blank turns doesn't either."""
    for texts in (["Fine."], [""], ["Fine.", "", "cut"]):
        repair, open_edits, given = turn_repair.Repair(), 0, 0
        for n in range(3_000):
            text = texts[n % len(texts)]
            given += len(repair.add((n, ("user", "assistant")[n % 2], text, turn_repair._fault(text, False))))
            open_edits = max(open_edits, n + 1 - given)
        assert open_edits < 10


def test_repair_on_odd_rows(spark):
    rows = [
        (1, 3, "user", "Late?"), (1, None, "system", "First."), (1, 9, "assistant", "Yes."), (1, 9, "assistant", "Yes."), (2, 0, None, None),
        (None, 0, "user", "Who?"), (4, 0, "user", "y" * 3_000_000 + "."), (4, 1, "assistant", "No."),
    ]
    found = {r.conv_id: r for r in turn_repair.repair_digests(turn_table(spark, rows), spark.createDataFrame([(3,), (1,)], "conv_id long")).collect()}
    assert found[1][1:8] == (5, 0, 1, 0, 1, 4, "KKKD") and found[1].repaired_sha256 == sha("system:First.\nuser:Late?\nassistant:Yes.")
    assert found[2][1:8] == (0, 1, 0, 0, 0, 4, "D") and found[3][1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert found[None].audit == "KI" and found[4].audit == "KK"
    edits = turn_repair.repair_edits(turn_table(spark, rows)).where("conv_id = 1").orderBy("step").collect()
    assert [(e.edit, e.turn, e.role, e.text) for e in edits][-2:] == [("K", 9, "assistant", "Yes."), ("D", 9, None, None)]
    assert turn_repair.repair_digests(turn_table(spark, [])).count() == 0
