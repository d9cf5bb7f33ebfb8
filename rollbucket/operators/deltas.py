"""Source rows and change images turned into signed, compacted rollup deltas.

State rows carry, besides keys and bucket:

* ``_rows``: signed row count, NULL when a stored row came without one;
* one column per measure: the signed count, or the signed sum of the value;
* ``<sum>__n``: signed count of non-null values of a sum, so a sum whose values
  were all retracted or NULL reads as NULL, as SQL ``SUM`` would give;
* ``_changes`` (queue rows only): how many deltas were compacted into the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbucket.plans.spec import Level, RollupSpec, quoted
from rollbucket.sources.changes import CHANGE_OPS, refusal_reason, row_changes


def delta_columns(spec: RollupSpec, sign: Column) -> list[Column]:
    """Signed state columns of one source row or image (before compaction)."""
    cols = [sign.alias("_rows")]
    for m in spec.measures:
        value = m.column()
        if m.kind == "count":
            cols.append((sign if value is None
                         else sign * value.isNotNull().cast("bigint")).alias(m.name))
        else:
            cols.append((sign * value).alias(m.name))
            cols.append((sign * value.isNotNull().cast("bigint")).alias(m.name + "__n"))
    return cols


def finest_deltas(spec: RollupSpec, rows: DataFrame, sign: Column | None = None,
                  check_nesting: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Keys, finest bucket and signed state columns of each row, uncompacted.

    ``rows`` holds source columns (and ``_sign`` unless ``sign`` is given).  With
    ``check_nesting`` every row is checked against the level chain; a violation
    fails the job, so nothing is written for a chain that does not nest.  Columns
    named by ``carry`` are kept.
    """
    sign = F.col("_sign") if sign is None else sign
    if check_nesting and len(spec.levels) > 1:
        rows = with_nesting_flag(spec, rows)
        sign = F.when(F.col("_bad"), F.raise_error(F.lit(
            f"levels of rollup {spec.name} do not nest for a row"))).otherwise(sign)
    finest = spec.levels[0]
    b = spec.bucket(finest, F.col(spec.bucket_source))
    return rows.select(
        *spec.key_columns(),
        b.alias(spec.bucket_name),
        *delta_columns(spec, sign),
        *(["_changes"] if "_changes" in rows.columns else []),
        *carry,
    )


def traced_deltas(spec: RollupSpec, current: DataFrame, feed: DataFrame, by: str) -> DataFrame:
    """Deltas that keep a rollup equal to ``current`` while ``feed`` is applied in steps of ``by``.

    What a change retracts is what the source then held for the row: for its first
    change the rows of ``current``, which is read once for the whole feed, and later
    the image its previous change left.  The feed's own before images are not trusted.
    They, and images of refused changes, only count as having been in their groups, at
    sign 0.  Rows are narrowed to keys, bucket and measures before any shuffle.  ``_step``
    says in which step each delta belongs.
    """
    carry = ["_id", "_lsn", "_step"]
    zero = F.lit(0).cast("bigint")
    usable = refusal_reason(F.col("op"), F.col("before"), F.col("after")).isNull()
    numbered = row_changes(feed.where(usable), F.col("lsn").alias("_lsn"), F.col(by).alias("_step")).withColumn(
        "_sign", F.when(F.col("_gone"), zero).otherwise(1))
    left = finest_deltas(spec, numbered.select(*carry, "_sign", "_row.*"), carry=carry)
    left = left.dropDuplicates(["_lsn", "_id"]).withColumn(
        "_until", F.lead("_step").over(Window.partitionBy("_id").orderBy("_lsn")))
    fields = spec.stored_fields()
    kept = [c for c in left.columns if c not in {*fields, *carry, "_until"}]
    turns = F.array(F.struct(F.col("_step").alias("step"), F.lit(1).alias("turn")),
                    F.struct(F.col("_until").alias("step"), F.lit(-1).alias("turn")))
    left = (left.withColumn("_t", F.explode(turns)).where("_t.step IS NOT NULL")
            .select(*quoted(kept), *[(F.col(f) * F.col("_t.turn")).alias(f) for f in fields],
                    F.col("_t.step").alias("_step")))
    first = numbered.groupBy("_id").agg(F.min_by("_step", "_lsn").alias("_step"))
    # The rollup has counted these rows, so they have passed its check of the levels.
    held = finest_deltas(spec, current.withColumn("_id", F.col("id")), sign=F.lit(-1).cast("bigint"),
                         check_nesting=False, carry=["_id"])
    held = held.join(first, "_id").drop("_id")
    images = feed.where(F.col("op").isin(*CHANGE_OPS)).select(
        F.col(by).alias("_step"), F.explode(F.array("before", "after")).alias("_row")).where("_row IS NOT NULL")
    seen = finest_deltas(spec, images.select("_step", "_row.*"), sign=zero, carry=["_step"])
    return left.unionByName(held).unionByName(seen)


def with_nesting_flag(spec: RollupSpec, rows: DataFrame) -> DataFrame:
    """Add ``_bad``: the row breaks coarse(fine(x)) = coarse(x) or f(f(x)) = f(x).

    Level expressions read the bucket column by name, so the column is replaced in
    turn by x, fine(x) and coarse(x) and each level evaluated over it; Catalyst
    collapses the projections into one.
    """
    src = spec.bucket_source
    at = lambda lv: spec.bucket(lv, F.col(src))
    d = rows.withColumn("_nx", F.col(src))
    bad = F.lit(False)
    temps = ["_nx"]
    for i, (fine, coarse) in enumerate(zip(spec.levels, spec.levels[1:])):
        g, f, gf, ff, gg = (f"_n{i}g", f"_n{i}f", f"_n{i}gf", f"_n{i}ff", f"_n{i}gg")
        temps += [g, f, gf, ff, gg]
        d = d.withColumn(src, F.col("_nx")).withColumn(g, at(coarse)).withColumn(f, at(fine))
        d = d.withColumn(src, F.col(f)).withColumn(gf, at(coarse)).withColumn(ff, at(fine))
        d = d.withColumn(src, F.col(g)).withColumn(gg, at(coarse))
        ok = (F.col(gf).eqNullSafe(F.col(g)) & F.col(ff).eqNullSafe(F.col(f))
              & F.col(gg).eqNullSafe(F.col(g)))
        bad = bad | ~ok
    d = d.withColumn(src, F.col("_nx")).withColumn("_bad", F.coalesce(bad, F.lit(False)))
    return d.drop(*temps)


def nesting_report(spec: RollupSpec, rows: DataFrame) -> DataFrame:
    """Per consecutive pair of levels: rows breaking the nesting rules, and whether none do."""
    src = spec.bucket_source
    at = lambda lv: spec.bucket(lv, F.col(src))
    d = rows.select(F.col(src)).withColumn("_nx", F.col(src))
    aggs = []
    for i, (fine, coarse) in enumerate(zip(spec.levels, spec.levels[1:])):
        g, f, gf, ff, gg = (f"_n{i}g", f"_n{i}f", f"_n{i}gf", f"_n{i}ff", f"_n{i}gg")
        d = d.withColumn(src, F.col("_nx")).withColumn(g, at(coarse)).withColumn(f, at(fine))
        d = d.withColumn(src, F.col(f)).withColumn(gf, at(coarse)).withColumn(ff, at(fine))
        d = d.withColumn(src, F.col(g)).withColumn(gg, at(coarse))
        ok = (F.col(gf).eqNullSafe(F.col(g)) & F.col(ff).eqNullSafe(F.col(f))
              & F.col(gg).eqNullSafe(F.col(g)))
        aggs.append(F.count_if(~ok).alias(f"v{i}"))
    counts = d.agg(*aggs)
    pairs = [F.struct(F.lit(a.name).alias("finer"), F.lit(b.name).alias("coarser"),
                      F.col(f"v{i}").alias("violations"))
             for i, (a, b) in enumerate(zip(spec.levels, spec.levels[1:]))]
    return (counts.select(F.explode(F.array(*pairs)).alias("p"))
            .select("p.finer", "p.coarser", "p.violations",
                    (F.col("p.violations") == 0).alias("nests")))


def rebucket(spec: RollupSpec, state: DataFrame, level: Level) -> DataFrame:
    """Move stored or queued rows to ``level``'s buckets (columns kept in place)."""
    b = spec.bucket(level, F.col(spec.bucket_name))
    return state.withColumn(spec.bucket_name, b)


def state_aggregates(columns: list[str]) -> list[Column]:
    """Aggregates that combine state rows of one group."""
    aggs = []
    for c in columns:
        if c == "_rows" or c.endswith("__n"):
            # NULL, for unknown, as soon as one contributing row has no such count.
            aggs.append(F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(c))
        else:
            aggs.append(F.sum(c).alias(c))
    return aggs


def compact(spec: RollupSpec, state: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Net state rows to one row per keys and bucket (partial aggregation map-side)."""
    group = quoted([*spec.key_names, spec.bucket_name])
    cols = spec.stored_fields() + (extra or [])
    return state.groupBy(*group).agg(*state_aggregates(cols))


def compact_steps(spec: RollupSpec, deltas: DataFrame) -> DataFrame:
    """Net the deltas of each ``_step`` to one row per keys and bucket."""
    return (deltas.groupBy("_step", *quoted([*spec.key_names, spec.bucket_name]))
            .agg(*state_aggregates(spec.stored_fields())))


def finish(spec: RollupSpec, state: DataFrame, keep_empty: bool = False,
           diffs: bool = False) -> DataFrame:
    """User columns of compacted state: keys, bucket, measures.

    Groups with no rows left are hidden unless ``keep_empty``.  A sum reads as
    NULL when no row with a non-null value remains in the group; with ``diffs``
    the state is read as queued diffs instead, and a sum is NULL only when no
    non-null diff was summed.
    """
    if not keep_empty:
        state = state.where(F.col("_rows").isNull() | (F.col("_rows") != 0))
    out = quoted([*spec.key_names, spec.bucket_name])
    cols = [F.col(c) for c in out]
    for m in spec.measures:
        if m.kind == "sum" and diffs:
            cols.append(F.col(m.name))
        elif m.kind == "sum":
            cols.append(F.when(F.col(m.name + "__n") == 0, F.lit(None))
                        .otherwise(F.col(m.name)).cast(_measure_type(state, m.name)).alias(m.name))
        else:
            cols.append(F.coalesce(F.col(m.name), F.lit(0)).alias(m.name))
    return state.select(*cols)


def _measure_type(state: DataFrame, name: str) -> str:
    return state.schema[name].dataType.simpleString()
