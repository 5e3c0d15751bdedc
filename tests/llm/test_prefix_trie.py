"""The conversation trie against one built in memory. All turns are made up for the tests."""

import hashlib
import random

from leavescreen.llm.list_ranking import sums_along_lists
from leavescreen.llm.prefix_trie import conversation_trie


def plain_trie(conversations):
    """(conv_id, depth) -> the other columns, from conv_id -> list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    name = {path: min(convs) for path, convs in members.items()}
    out = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out[name[path], len(path)] = (
            name[path[:-1]] if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(p not in inner for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def rows_of(frame):
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in frame.collect()}


def test_trie_equals_one_built_in_memory(spark):
    draw = random.Random(4)
    conversations = {}
    for conv in range(150):
        base = conversations[draw.randrange(conv)] if conv and draw.random() < 0.8 else []
        own = [(draw.choice(["user", "assistant", ""]), draw.choice(["Yes", "nó", "", "maybe"])) for _ in range(draw.randrange(4))]
        conversations[conv * 3 - 40] = conversations[conv] = base[: draw.randrange(len(base) + 1)] + own
    rows = [(c, t, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(4)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = plain_trie(conversations)
    assert rows_of(conversation_trie(turns, every)) == expected
    # Few nodes at once, so that the tour is shortened in several rounds.
    assert rows_of(conversation_trie(turns, every, at_once=20)) == expected


def test_order_of_turns_with_nulls_and_repeats(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (1, 5, "user", "b"), (2, 0, "user", "a"), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    a, b = ("user", "a"), ("user", "b")
    assert rows_of(conversation_trie(turns)) == plain_trie({1: [a, b, b], 2: [a]})
    assert conversation_trie(turns.limit(0)).count() == 0


def test_long_conversation_is_put_together_from_pieces(spark):
    # More turns than are summed in one go.
    turns = spark.range(2600).selectExpr("id % 2 as conv_id", "id div 2 as turn", "'user' as role", "if(id > 2400, string(id), 'same') as text")
    found = rows_of(conversation_trie(turns))
    assert len(found) == 1 + 1200 + 2 * 100
    assert found[0, 1200][:4] == (0, 2, 2, 2) and found[0, 0][4] == 4 * 1200


def test_sums_along_lists_of_any_length(spark):
    order = random.Random(1).sample(range(1000), 1000)
    links = [(a, b if i % 400 != 399 else None, a) for i, (a, b) in enumerate(zip(order, [*order[1:], None], strict=True))]
    expected, total = {}, 0
    for i, node in enumerate(order):
        total = 0 if i % 400 == 0 else total + order[i - 1]
        expected[node] = total
    frame = spark.createDataFrame(links, "node long, next long, weight long").repartition(3)
    for at_once in (10_000, 50):
        assert {r["node"]: r["weight"] for r in sums_along_lists(frame, ["weight"], at_once).collect()} == expected
