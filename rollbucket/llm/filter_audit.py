"""What each of several document filters removes, in every order in which they can run.

Filters interact: a document that fails two of them is removed by whichever runs first.
All that can be said about any order follows from one small table, which holds for every
coalition (set of filters) how many documents it removes.  A step removes what its filter
adds to the coalition before it.  A filter's Shapley value, its mean share over all orders,
is the solution of a least-squares problem over the coalitions, solved here in rationals.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbucket.llm.tables import saved

_GAP = r"[ \t-\r]+"


def shapley_weights(filters: int) -> list[list[int]]:
    """For each filter, the weight of every coalition's removals in its Shapley value.

    Coalitions are bit masks from 0 on.  Weights are multiplied by the number of orders,
    which makes them whole, so a weighted sum is the filter's removals added up over all
    orders.  The values minimise the squared errors of ``removals = sum of the members'
    values`` over all proper coalitions, weighted by the Shapley kernel, while the values
    of all filters must add up to what all remove together.
    """
    everyone = (1 << filters) - 1
    kernel = {s: Fraction(filters - 1, comb(filters, k) * k * (filters - k))
              for s in range(1, everyone) for k in [s.bit_count()]}
    # The normal equations with the constraint's multiplier; one right-hand side a coalition.
    rows = [[sum(w for s, w in kernel.items() if s >> i & s >> j & 1) for j in range(filters)]
            + [1] + [kernel.get(s, 0) * (s >> i & 1) for s in range(everyone + 1)] for i in range(filters)]
    rows.append([1] * filters + [0] + [int(s == everyone) for s in range(everyone + 1)])
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [Fraction(x) / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(filters)) for x in row[filters + 1:]] for row in rows[:filters]]


def coalition_removals(documents: DataFrame, filters: Sequence[str], part: str,
                       losses: Sequence[str] = ()) -> DataFrame:
    """For each part and each coalition of filters, how many documents it removes.

    ``filters`` and ``losses`` name boolean columns: that a document fails a filter, and that
    removing it is counted as that loss too.  NULL counts as false.  A coalition is a bit
    mask; bit 0 is the first filter.  ``documents`` is the size of the part.
    """
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).cast("bigint")
    mask = sum((flag(name) * (1 << i) for i, name in enumerate(filters)), F.lit(0).cast("bigint"))
    # At most 2 ** filters rows a part leave each task.
    failed = (documents.select(F.col(part).alias("part"), mask.alias("mask"),
                               *[flag(name).alias(f"lost{i}") for i, name in enumerate(losses)])
              .groupBy("part", "mask")
              .agg(F.count("*").alias("n"), *[F.sum(f"lost{i}").alias(f"lost{i}") for i in range(len(losses))]))
    hit = (F.col("mask").bitwiseAND(F.col("coalition")) != 0).cast("bigint")
    return (failed.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))))
            .groupBy("part", "coalition")
            .agg(F.sum("n").alias("documents"), F.sum(hit * F.col("n")).alias("removed"),
                 *[F.sum(hit * F.col(f"lost{i}")).alias(name) for i, name in enumerate(losses)]))


def filter_orders(removals: DataFrame, filters: Sequence[str], losses: Sequence[str] = ()) -> DataFrame:
    """Every step of every order of ``filters``, from the table of :func:`coalition_removals`.

    An order is its filters' names in a row.  Besides the columns ``part``, ``filter_order``
    and ``step`` (from 1), each row counts the documents ``kept`` after the step, ``removed``
    by it, ``redundant`` (failing its filter but removed before), ``unique_fails`` (failing no
    other filter), each loss among the removed, and ``shapley``: what the step's filter
    removes, summed over all orders.  Orders grow as a factorial; six filters have 720.
    """
    everyone = (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"o": "".join(filters[j] for j in order), "s": step, "f": i, "own": 1 << i,
                          "before": before, "after": before | 1 << i})
            before |= 1 << i
    table = F.array_sort(F.collect_list(F.struct("coalition", "documents", "removed", *losses)))
    removed = [F.col("table")[s]["removed"] for s in range(everyone + 1)]
    shapley = F.array(*[sum((removed[s] * w for s, w in enumerate(weights) if w), F.lit(0).cast("bigint"))
                        for weights in shapley_weights(len(filters))])
    of = lambda coalition, name: F.get("table", coalition)[name]
    own, before, after = F.col("step.own"), F.col("step.before"), F.col("step.after")
    gained = lambda name: of(after, name) - of(before, name)
    return (removals.groupBy("part").agg(table.alias("table"))
            .select("part", "table", shapley.alias("shapley"), F.explode(F.from_json(
                F.lit(json.dumps(steps)), "array<struct<o:string,s:int,f:int,own:int,before:int,after:int>>")).alias("step"))
            .select("part", F.col("step.o").alias("filter_order"), F.col("step.s").alias("step"),
                    (of(after, "documents") - of(after, "removed")).alias("kept"),
                    gained("removed").alias("removed"),
                    (of(own, "removed") - gained("removed")).alias("redundant"),
                    (of(F.lit(everyone), "removed") - of(F.lit(everyone).bitwiseXOR(own), "removed"))
                    .alias("unique_fails"),
                    *[gained(name).alias(name) for name in losses],
                    F.get("shapley", F.col("step.f")).alias("shapley")))


def text_failures(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  kept: dict[str, Column] | None = None) -> DataFrame:
    """Which of five text filters each document fails, beside its id and the ``kept`` columns.

    A: under 100 words.  B: fewer than 80 % of the words differ.  C: more than a tenth of the
    characters are capitals A to Z.  D: holds one of ``#$%&*|``.  E: another document of a
    smaller id has the same text.  Words are runs without ASCII white space.

    A null text is an empty one.  Rows that repeat an id are not copies of each other, and
    a null id is smaller than all others.  Only what is returned and a digest of each text
    are shuffled, and a text that fills a third of the table is met in many tasks.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, _GAP), "")
    measured = saved(documents.select(
        F.col(doc_id).alias("doc_id"),
        *[column.alias(name) for name, column in (kept or {}).items()],
        (F.size(words) < 100).alias("A"),
        (F.size(F.array_distinct(words)) * 100 < F.size(words) * 80).alias("B"),
        (F.regexp_count(body, F.lit("[A-Z]")) * 100 > F.char_length(body) * 10).alias("C"),
        F.rlike(body, F.lit(r"[#$%&*|]")).alias("D"),
        F.unhex(F.sha2(body, 256)).alias("_text")), "text-failures")
    first = (measured.groupBy("_text").agg(F.min(F.struct("doc_id")).alias("_first"))
             .select(F.col("_text").alias("_same"), "_first.doc_id").withColumnRenamed("doc_id", "_first"))
    # Joined by text and id together, so that no common text gathers its copies in one task.
    return (measured.join(first, (F.col("_text") == F.col("_same"))
                          & F.col("doc_id").eqNullSafe(F.col("_first")), "left")
            .withColumn("E", F.col("_same").isNull()).drop("_text", "_same", "_first"))
