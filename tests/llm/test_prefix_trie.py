"""The trie of conversations, against all prefixes listed one by one."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbucket.llm import prefix_trie as trie


def test_two_fattest():
    for low in range(70):
        for high in range(low + 1, 70):
            assert trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


@given(st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=40))
def test_inserted_conversations_end_where_they_should(conversations):
    name = lambda turns: sha256(bytes(turns)).digest()[:16] if turns else trie._ROOT
    built = trie.ZFastTrie()
    for turns in conversations:
        names = [name(turns[:n]) for n in range(len(turns) + 1)]
        end = built.insert(names)
        assert built.depth[end] == len(turns) and built.path[end][len(turns)] == names[-1]
    prefixes = {tuple(c[:n]) for c in conversations for n in range(len(c) + 1)}
    edges = [built.path[i][d] for i in range(1, len(built.depth))
             for d in range(built.depth[built.parent[i]] + 1, built.depth[i] + 1)]
    assert sorted(edges) == sorted(name(list(p)) for p in prefixes if p)
    # Nodes are where conversations end or part, and nowhere else.
    following = Counter(p[:-1] for p in prefixes if p)
    ends = {tuple(c) for c in conversations}
    assert len(built.depth) == len({p for p in prefixes if p in ends or following[p] > 1 or not p})


def _expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for n in range(len(turns) + 1):
            members[tuple(turns[:n])].append(conv_id)
    rows = Counter()
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        rows[min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
             sum(len(p) == len(prefix) + 1 for p in below), sum(not any(q[:-1] == p for q in below if q) for p in below),
             sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
             sha256(ends.encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize("most", [1, 1_000_000])
def test_trie_matches_listed_prefixes(spark, most):
    # Made up for the test: short turns, so that many conversations share their first ones.
    conversations = {c: [("user" if t % 2 == 0 else "bot", f"ü{c * c % (t + 2)}") for t in range(c % 7)] for c in range(40)}
    conversations |= {c: conversations[4] for c in range(5000, 5100)} | {-3: [("", "")], 77: [("user", "ü0")] * 300}
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "of no conversation", "x")]
    rows = [(c, t or None, r or None, x or None, e) for c, t, r, x, e in rows]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, size string").repartition(7)
    turns = trie.turn_digests(table)
    empty = [c for c, found in conversations.items() if not found]
    empty = spark.createDataFrame([(c,) for c in empty], "conv_id bigint")
    turns = turns.unionByName(empty, allowMissingColumns=True)
    got = Counter(map(tuple, trie.prefix_trie(trie.conversation_paths(turns), most).collect()))
    assert got == _expected(conversations)


def test_turn_order_and_empty_table(spark):
    # Made up for the test: a turn given twice, one without a number, and nulls.
    rows = [(1, 2, "b", "x"), (1, None, "z", "first"), (1, 2, "a", "y"), (1, 1, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = [r.size for r in trie.turn_digests(table).orderBy("place").collect()]
    assert got == [5, 0, 1, 1]
    none = trie.conversation_paths(trie.turn_digests(table.filter(F.lit(False))))
    assert trie.prefix_trie(none).count() == 0
