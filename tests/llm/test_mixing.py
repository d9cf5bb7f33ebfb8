"""The mix meets its targets, takes no document too often and deals blocks fairly."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from rollbucket.llm import mixing


def _mix(spark, rows, **options):
    documents = spark.createDataFrame(rows, "doc_id int, source string, text string, shard string, _part int")
    plan = mixing.mix_plan(mixing.document_sizes(documents), **options)
    return ({r.source: r for r in plan.select("source", "source_size", "target").collect()},
            mixing.mixed(documents, plan).collect())


def test_targets_are_met_to_the_word(spark):
    # Source c is too small for its weight, and the long text of b has to be cut.
    texts = {1: ("a", "x " * 400), 2: ("a", "y y\n" * 100), 3: ("b", "  one  two\tthree\n" * 500),
             4: ("c", "z z z"), 5: (None, "null source " * 50), 6: ("a", None), 7: ("b", "")}
    sources, got = _mix(spark, [(i, *v, "old", i) for i, v in texts.items()], weights=(1, 2, 4), shards=4)
    size = defaultdict(int)
    for source, text in texts.values():
        size[source] += len((text or "").split())
    total = sum(size.values())
    assert {s: r.source_size for s, r in sources.items()} == size
    assert sources["c"].target == 9 and sources[None].target == 300
    # What c and the null source can't give is shared by a and b, one to two.
    assert sources["a"].target == pytest.approx((total - 309) / 3)
    taken, copies = Counter(), Counter()
    for r in got:
        taken[r.source] += len((r.text or "").split())
        copies[r.doc_id] += 1
        whole = texts[r.doc_id][1]
        assert r.text == whole or whole.startswith(r.text)
        assert 0 <= r.shard < 4 and r._part == r.doc_id
    assert max(copies.values()) <= 3
    assert all(abs(taken[s] - r.target) < 1 for s, r in sources.items())


def test_rows_of_one_id_and_an_empty_table(spark):
    rows = [(1, "a", "b c d e f g h", None, 0)] * 3 + [(2, "b", "i j k", None, 0)]
    sources, got = _mix(spark, rows, shards=2)
    taken = Counter(w for r in got for w in r.text.split())
    assert sum(taken.values()) == pytest.approx(24, abs=3)
    sources, got = _mix(spark, [], shards=2)
    assert not sources and not got


def test_a_rerun_on_other_partitions_gives_the_same_mix(spark):
    rows = [(i, "ab"[i % 3 == 0], f"w{i} " * (i % 50), None, 0) for i in range(300)]
    key = lambda found: sorted((r.doc_id, r.copy, r.shard, r.text) for r in found)
    assert key(_mix(spark, rows)[1]) == key(_mix(spark, rows[::-1])[1])


def test_blocks_are_dealt_like_shuffled_ones():
    rng = np.random.default_rng(1)
    blocks = np.array([30, 10, 1])
    dealt = np.array([mixing._halved(blocks, 5, rng) for _ in range(4000)])
    assert (dealt.sum(axis=1) == blocks).all()
    sizes = dealt.sum(axis=2)
    assert sizes.min() >= 7 and sizes.max() <= 10
    share = dealt.mean(axis=0) / sizes.mean(axis=0)[:, None]
    assert np.allclose(share, blocks / blocks.sum(), atol=0.02)
    # The variance of a hypergeometric draw, which independent draws would exceed.
    n = int(np.median(sizes[:, 0]))
    drawn = dealt[sizes[:, 0] == n][:, 0, 0]
    assert drawn.var() == pytest.approx(n * 30 / 41 * 11 / 41 * (41 - n) / 40, rel=0.15)
