"""What filters remove in every order, against filters that really run in that order."""

from itertools import permutations

from pyspark.sql import functions as F

from rollbucket.llm.filter_audit import coalition_removals, filter_orders, shapley_weights, text_failures


def test_shapley_weights_of_two_filters():
    # Half of what a filter removes alone, and half of what it adds to the other one.
    assert shapley_weights(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]
    assert shapley_weights(1) == [[0, 1]]


def test_all_orders_match_filters_run_in_turn(spark):
    rows = [("en", i % 2 == 0, i % 3 == 0, i % 5 < 2, i % 7 == 0) for i in range(60)]
    rows += [("de", False, None, False, True), ("de", True, True, True, None), (None, False, False, False, False)]
    table = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, good boolean")
    filters = "abc"
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_orders(
        coalition_removals(table, filters, "part", ["good"]), filters, ["good"]).collect()}
    assert len(got) == 3 * 6 * 3
    for part in ("en", "de", None):
        own = [r for r in rows if r[0] == part]
        removed = dict.fromkeys(filters, 0)
        expected = {}
        for order in permutations(filters):
            left = own
            for step, name in enumerate(order, 1):
                at = 1 + filters.index(name)
                gone = [r for r in left if r[at]]
                left = [r for r in left if not r[at]]
                failing = [r for r in own if r[at]]
                alone = [r for r in failing if sum(map(bool, r[1:4])) == 1]
                removed[name] += len(gone)
                expected["".join(order), step] = (len(left), len(gone), len(failing) - len(gone), len(alone),
                                                  sum(bool(r[4]) for r in gone))
        for (order, step), counts in expected.items():
            assert got[part, order, step] == (*counts, removed[order[step - 1]])


def test_text_failures(spark):
    long = " ".join(f"w{i}" for i in range(120))
    rows = [(3, long), (1, long), (2, long), (4, None), (5, ""), (6, "LOUD " * 120), (7, long + " a|b"), (8, long.upper()),
            (9, "a b\x1fc " * 100), (4, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id int, text string").withColumn("E", F.lit("taken"))
    got = sorted(((r.doc_id or 0), "".join(c for c in "ABCDE" if r[c])) for r in text_failures(table).collect())
    # The null id has the first of the empty texts, which null texts are too.
    assert got == [(0, "A"), (1, ""), (2, "E"), (3, "E"), (4, "AE"), (4, "AE"), (5, "AE"), (6, "BC"), (7, "D"),
                   (8, "C"), (9, "B")]
    assert text_failures(table.limit(0)).count() == 0
