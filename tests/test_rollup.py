"""Rollup maintenance on small built tables, checked against brute-force aggregation.

The event rows and change feeds below are made up for the tests.  They include
odd rows on purpose: NULL and missing JSON members, events years in the past,
redelivered changes, updates that move a row between groups, and truncations.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from rollbucket.operators.deltas import traced_deltas
from rollbucket.plans import presets
from rollbucket.plans.counted import CountedRows
from rollbucket.plans.rollup import Rollup, apply_in_batches, live_rollups
from rollbucket.plans.spec import Level, Measure, RollupDefinitionError, RollupSpec
from rollbucket.plans.store import Store
from rollbucket.sources.changes import final_rows
from rollbucket.sources.events import EVENT_SCHEMA
from rollbucket.streaming.maintain import CHANGE_FEED_SCHEMA

TYPES = ["PushEvent", "WatchEvent", "ForkEvent"]
REPOS = ["a/x", "b/y", None]


def event(i, when, type_="PushEvent", repo="a/x", commits=1):
    repo_json = None if repo is None else json.dumps({"name": repo})
    payload = None if commits is None else json.dumps({"distinct_size": commits})
    return (i, 1000 + i, type_, True, when, None, repo_json, None, payload)


def change(lsn, batch, op, before=None, after=None):
    return (lsn, batch, dt.datetime(2024, 1, 1), op, before, after)


def random_case(seed, n_rows=60, n_changes=80):
    rng = random.Random(seed)
    start = dt.datetime(2016, 2, 20)

    def rand_event(i):
        when = start + dt.timedelta(hours=rng.randrange(24 * 60), minutes=rng.randrange(60))
        if rng.random() < 0.05:
            when = dt.datetime(2009, 7, 1, 3, 15)  # far in the past: a late event
        commits = rng.choice([None, 0, 1, 2, 5])
        return event(i, when, rng.choice(TYPES), rng.choice(REPOS), commits)

    rows = {i: rand_event(i) for i in range(1, n_rows + 1)}
    base = list(rows.values())
    feed, lsn, next_id = [], 0, n_rows + 1
    for _ in range(n_changes):
        lsn += 1
        batch = lsn // 10
        r = rng.random()
        if r < 0.4 or not rows:
            e = rand_event(next_id)
            next_id += 1
            rows[e[0]] = e
            feed.append(change(lsn, batch, "INSERT", after=e))
        elif r < 0.75:
            i = rng.choice(sorted(rows))
            new = rand_event(i)
            feed.append(change(lsn, batch, "UPDATE", before=rows[i], after=new))
            rows[i] = new
        elif r < 0.95:
            i = rng.choice(sorted(rows))
            feed.append(change(lsn, batch, "DELETE", before=rows.pop(i)))
        else:
            feed.append(change(lsn, batch, "TRUNCATE"))
        if rng.random() < 0.1:
            feed.append(feed[-1])  # redelivered change
    return base, feed


def brute_force(spark, spec, final):
    """Each level aggregated straight from the final rows."""
    out = None
    for lv in spec.levels:
        keyed = final.select(*[c.alias(n) for n, c in spec.keys],
                             spec.bucket(lv, F.col(spec.bucket_source)).alias(spec.bucket_name),
                             *[m.column().alias(m.name) for m in spec.measures if m.kind == "sum"])
        aggs = []
        for m in spec.measures:
            aggs.append(F.count(F.lit(1)).alias(m.name) if m.kind == "count" and m.expr is None
                        else F.count(m.name).alias(m.name) if m.kind == "count"
                        else F.sum(m.name).alias(m.name))
        g = keyed.groupBy(*spec.key_names, spec.bucket_name).agg(*aggs)
        g = g.select(F.lit(lv.name).alias("level"), *g.columns)
        out = g if out is None else out.unionByName(g)
    return out


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("preset", [presets.by_type, presets.by_type_repo, presets.by_type_repo_multi])
def test_views_equal_brute_force_through_changes_and_flushes(spark, seed, preset):
    base, feed = random_case(seed)
    events = spark.createDataFrame(base, EVENT_SCHEMA)
    changes = spark.createDataFrame(feed, CHANGE_FEED_SCHEMA)
    spec = preset(f"t_views_{seed}")
    rollup = Rollup.create(spark, spec, events, Store.fresh(spark, "test"))
    expected = rows_of(brute_force(spark, spec, final_rows(events, changes)))
    # Changes in two batches with a flush of the finest level in between.
    first = changes.where(F.col("batch_id") <= 3)
    rollup.apply(first, key="b1")
    rollup.flush(spec.levels[0].name)
    rollup.apply(changes, key="b2")
    assert rows_of(rollup.views()) == expected
    rollup.flush_all()
    assert rollup.pending_changes(spec.levels[0].name) == 0
    assert rows_of(rollup.views()) == expected


def test_replayed_batches_change_nothing(spark):
    base, feed = random_case(7)
    events = spark.createDataFrame(base, EVENT_SCHEMA)
    changes = spark.createDataFrame(feed, CHANGE_FEED_SCHEMA)
    spec = presets.by_type_repo("t_replay")
    rollup = Rollup.create(spark, spec, events, Store.fresh(spark, "test"))
    rollup.apply(changes, key="once")
    before = rows_of(rollup.views())
    again = rollup.apply(changes, key="once")
    assert again.skipped
    # Same changes under a new key: every lsn is known, so nothing applies.
    rollup.apply(changes, key="resent")
    assert rows_of(rollup.views()) == before


def test_truncate_and_imageless_changes_are_refused(spark):
    when = dt.datetime(2016, 3, 1, 10, 30)
    events = spark.createDataFrame([event(1, when), event(2, when, "WatchEvent")], EVENT_SCHEMA)
    feed = spark.createDataFrame([
        change(1, 1, "TRUNCATE"),
        change(2, 1, "DELETE"),          # no before image
        change(3, 1, "UPSERT", after=event(3, when)),
        change(4, 1, "INSERT", after=event(4, when)),
    ], CHANGE_FEED_SCHEMA)
    rollup = Rollup.create(spark, presets.by_type("t_refuse"), events, Store.fresh(spark, "test"))
    result = rollup.apply(feed, key="b")
    assert (result.changes, result.refused) == (1, 3)
    hourly = {(r["type"], r["countstar"]) for r in rollup.view("hourly").collect()}
    assert hourly == {("PushEvent", 2), ("WatchEvent", 1)}


def test_update_moves_row_between_groups_and_null_key_is_one_group(spark):
    when = dt.datetime(2016, 3, 1, 10, 30)
    old = event(1, when, repo=None, commits=3)
    events = spark.createDataFrame([old, event(2, when, repo=None, commits=None)], EVENT_SCHEMA)
    new = event(1, when + dt.timedelta(days=40), repo="b/y", commits=4)
    feed = spark.createDataFrame([change(1, 1, "UPDATE", before=old, after=new)], CHANGE_FEED_SCHEMA)
    rollup = Rollup.create(spark, presets.by_type_repo("t_move"), events, Store.fresh(spark, "test"))
    rollup.apply(feed, key="b")
    monthly = {(r["reponame"], r["created_at"], r["num_commits"]) for r in rollup.view("monthly").collect()}
    # The NULL-repository group keeps the row with no commit value: present, sum NULL.
    assert monthly == {(None, dt.datetime(2016, 3, 1), None), ("b/y", dt.datetime(2016, 4, 1), 4)}
    empty = {(r["reponame"], r["num_commits"]) for r in rollup.view("monthly", keep_empty=True).collect()}
    assert (None, None) in empty and ("b/y", 4) in empty


def test_late_change_lands_in_its_own_old_bucket(spark):
    events = spark.createDataFrame([event(1, dt.datetime(2016, 3, 1, 10))], EVENT_SCHEMA)
    rollup = Rollup.create(spark, presets.by_type("t_late"), events, Store.fresh(spark, "test"))
    rollup.flush_all()
    late = event(2, dt.datetime(2001, 1, 1, 5, 59))
    rollup.apply(spark.createDataFrame([change(1, 1, "INSERT", after=late)], CHANGE_FEED_SCHEMA), key="b")
    hourly = {(r["created_at"], r["countstar"]) for r in rollup.view("hourly").collect()}
    assert (dt.datetime(2001, 1, 1, 5), 1) in hourly and (dt.datetime(2016, 3, 1, 10), 1) in hourly


def test_levels_that_do_not_nest_are_refused():
    with pytest.raises(RollupDefinitionError):
        RollupSpec(name="bad", keys=(("type", F.col("type")),),
                   levels=(Level("weekly", unit="week"), Level("monthly", unit="month")),
                   measures=(Measure.count("n"),))
    with pytest.raises(RollupDefinitionError):
        RollupSpec(name="no_levels", levels=(), measures=(Measure.count("n"),))


def test_custom_bucket_that_does_not_nest_fails_backfill(spark):
    when = dt.datetime(2016, 3, 1, 10, 30)
    events = spark.createDataFrame([event(1, when)], EVENT_SCHEMA)
    spec = RollupSpec(
        name="t_nonnest", keys=(("type", F.col("type")),),
        levels=(Level("daily", unit="day"),
                # An hour level above a day level: re-bucketing a day cannot give the row's hour.
                Level("odd", fn=lambda c: F.date_trunc("hour", c + F.expr("INTERVAL 90 MINUTES")))),
        measures=(Measure.count("n"),))
    with pytest.raises(Exception):
        Rollup.create(spark, spec, events, Store.fresh(spark, "test"))


def test_flush_moves_queue_into_stored_totals(spark):
    when = dt.datetime(2016, 3, 1, 10, 30)
    events = spark.createDataFrame([event(1, when)], EVENT_SCHEMA)
    rollup = Rollup.create(spark, presets.by_type("t_flush"), events, Store.fresh(spark, "test"))
    # The backfill is stored at the finest level at creation (coarser levels still
    # have it pending); new rows wait in the queue until a flush.
    assert not rollup.flush("hourly")
    feed = spark.createDataFrame([change(i, 1, "INSERT", after=event(i, when)) for i in range(2, 5)]
                                 + [change(9, 1, "INSERT", after=event(9, when, "WatchEvent"))],
                                 CHANGE_FEED_SCHEMA)
    rollup.apply(feed, key="b")
    assert rollup.pending_changes("hourly") == 4
    first = rollup.flush("hourly")
    assert first.flushed and (first.inserted, first.updated, first.pruned) == (1, 1, 4)
    assert rollup.pending_changes("hourly") == 0 and rollup.pending_changes("daily") == 5
    assert {(r["type"], r["countstar"]) for r in rollup.view("daily").collect()} == {
        ("PushEvent", 4), ("WatchEvent", 1)}
    rollup.flush("daily")
    rollup.flush("monthly")
    stored = {(r["type"], r["countstar"]) for r in rollup.stored("monthly").collect()}
    assert stored == {("PushEvent", 4), ("WatchEvent", 1)}


def test_auto_flush_at_threshold_keeps_views_exact(spark):
    base, feed = random_case(5)
    events = spark.createDataFrame(base, EVENT_SCHEMA)
    changes = spark.createDataFrame(feed, CHANGE_FEED_SCHEMA)
    spec = presets.by_type_repo("t_auto")
    rollup = Rollup.create(spark, spec, events, Store.fresh(spark, "test"))
    flushes = apply_in_batches(rollup, changes, threshold=20, current=events)
    assert flushes and all(pending >= 20 for _, pending in flushes)
    assert [b for b, _ in flushes] == sorted(b for b, _ in flushes)
    assert rows_of(rollup.views()) == rows_of(brute_force(spark, spec, final_rows(events, changes)))


def feed_of(spark, *changes):
    return spark.createDataFrame(list(changes), CHANGE_FEED_SCHEMA)


def daily_counts(rollup):
    return {str(r["created_at"])[:10]: r["countstar"] for r in rollup.view("daily").groupBy("created_at").agg(
        F.sum("countstar").alias("countstar")).collect()}


def test_changes_count_once_in_any_order_also_after_pruning_and_reopening(spark):
    day = dt.datetime(2016, 3, 1, 5)
    base = spark.createDataFrame([event(1, day)], EVENT_SCHEMA)
    spec, store = presets.by_type(), Store.fresh(spark, "order")
    rollup = Rollup.create(spark, spec, base, store)
    later, earlier = (feed_of(spark, change(lsn, lsn, "INSERT", after=event(lsn, day))) for lsn in (10, 5))
    rollup.apply(later, key="first")
    rollup.apply(earlier, key="second")
    assert daily_counts(rollup) == {"2016-03-01": 3}
    rollup.flush_all()
    rollup.prune()
    again = Rollup.open(spark, spec, store)
    again.apply(later, key="first")
    again.apply(later.union(earlier), key="delivered again")
    assert daily_counts(again) == {"2016-03-01": 3}


def test_adopted_sum_survives_a_deletion(spark):
    hour = dt.datetime(2016, 3, 1, 5)
    spec = RollupSpec(name="adopted", keys=(("type", "type"),), levels=(Level("hourly", unit="hour"),),
                      measures=(Measure.sum("commits", "CAST(get_json_object(payload, '$.distinct_size') AS BIGINT)"),),
                      bucket_source="created_at")
    totals = spark.createDataFrame([("PushEvent", hour, 10)], "type string, created_at timestamp_ntz, commits bigint")
    rollup = Rollup.adopt(spark, spec, spark.createDataFrame([], EVENT_SCHEMA), {"hourly": totals}, {},
                          Store.fresh(spark, "adopt"), "commits", "commits_diff")
    rollup.apply(feed_of(spark, change(1, 1, "DELETE", before=event(1, hour, commits=3))))
    assert [r["commits"] for r in rollup.view("hourly").collect()] == [7]


def test_key_named_by_an_expression_with_a_dot(spark):
    name = "get_json_object(repo, '$.name')"
    spec = RollupSpec(name="dotted", keys=((name, name),), levels=(Level("hourly", unit="hour"), Level("daily", unit="day")),
                      measures=(Measure.count("n"),), bucket_source="created_at")
    base = spark.createDataFrame([event(1, dt.datetime(2016, 3, 1, 5))], EVENT_SCHEMA)
    rollup = Rollup.create(spark, spec, base, Store.fresh(spark, "dotted"))
    rollup.flush_all()
    assert [tuple(r)[0::3] for r in rollup.views().orderBy("level").collect()] == [("daily", 1), ("hourly", 1)]
    rollup.drop()
    assert rollup.store.list_names(f"{rollup.root}/queue") == []


def test_published_views_follow_changes_and_go_with_their_rollup(spark):
    events = spark.createDataFrame([event(1, dt.datetime(2016, 3, 1, 5))], EVENT_SCHEMA)
    store = Store.fresh(spark, "test-publish")
    kept = Rollup.create(spark, presets.by_type("shown_more"), events, store)
    gone = Rollup.create(spark, presets.by_type("shown"), events, store)
    kept.publish()
    assert gone.publish() == ["shown_hourly", "shown_daily", "shown_monthly"]
    gone.drop()
    feed = [change(1, 0, "INSERT", after=event(2, dt.datetime(2016, 3, 9, 5)))]
    kept.apply(spark.createDataFrame(feed, CHANGE_FEED_SCHEMA))
    assert spark.sql("SELECT countstar FROM shown_more_monthly").first()[0] == 2
    assert not spark.catalog.tableExists("shown_monthly")
    assert store.list_names(gone.root) == ["_DROPPED", "schema.json", "spec.json"]
    assert live_rollups(store) == ["shown_more"]


def test_flush_rewrites_only_months_with_changes(spark):
    days = [dt.datetime(2016, month, 5, 5) for month in (1, 2, 3)]
    events = spark.createDataFrame([event(i, day) for i, day in enumerate(days)], EVENT_SCHEMA)
    rollup = Rollup.create(spark, presets.by_type("t_months"), events, Store.fresh(spark, "months"))
    files = lambda: {f.rsplit("/", 2)[1]: f for f in rollup._totals(rollup.spec.levels[0]).inputFiles()}
    seen = [files()]
    for number, day in enumerate([days[1], days[1], days[2]], 10):
        rollup.apply(feed_of(spark, change(number, number, "INSERT", after=event(number, day))))
        result = rollup.flush("hourly")
        assert (result.inserted, result.updated) == (0, 1)
        seen.append(files())
    moved = [[month[-2:] for month in after if after[month] != before[month]] for before, after in zip(seen, seen[1:])]
    assert moved == [["02"], ["02"], ["03"]]
    rollup.flush_all()
    rollup.prune()
    for level in rollup.spec.level_names:
        assert [r["countstar"] for r in rollup.view(level).orderBy("created_at").collect()] == [1, 3, 2]


def test_refused_changes_are_kept_with_their_reason(spark):
    day = dt.datetime(2016, 3, 1, 5)
    rollup = Rollup.create(spark, presets.by_type("t_kept"), spark.createDataFrame([event(1, day)], EVENT_SCHEMA),
                           Store.fresh(spark, "refused"))
    assert rollup.refused().count() == 0
    feed = feed_of(spark, change(1, 1, "TRUNCATE"), change(1, 1, "TRUNCATE"),
                   change(2, 1, "UPDATE", after=event(1, day)), change(3, 1, "INSERT", after=event(3, day)))
    rollup.apply(feed)
    rollup.apply(feed)
    kept = rollup.refused().orderBy("lsn").collect()
    assert [(r["lsn"], r["reason"], r["after"] is None) for r in kept] == [(1, "op", True), (2, "image", False)]


def test_buckets_of_any_text_keep_their_totals(spark):
    names = ["a/b", "10:30", "50%", "", None, "plain", "x=1", "../up"]
    spec = RollupSpec(name="texts", levels=(Level("exact", expr="type"), Level("first", expr="substring(type, 1, 1)")),
                      measures=(Measure.count("n"),), bucket_source="type")
    rows = lambda: spark.createDataFrame([(name,) for name in names], "type string")
    rollup = Rollup.create(spark, spec, rows(), Store.fresh(spark, "texts"))
    for times in (2, 3):
        rollup.append_rows(rows())
        rollup.flush_all()
        assert not any(rollup.flush_all())
        for level in ("exact", "first"):
            assert sum(r.n for r in rollup.stored(level).collect()) == times * len(names)
        assert {r.type: r.n for r in rollup.view("exact").collect()} == dict.fromkeys(names, times)


def test_a_flush_lost_half_way_changes_nothing(spark, monkeypatch):
    days = [dt.datetime(2016, month, 5, 5) for month in (1, 2, 3)]
    rows = lambda: spark.createDataFrame([event(i, day) for i, day in enumerate(days)], EVENT_SCHEMA)
    rollup = Rollup.create(spark, presets.by_type("lost"), rows(), Store.fresh(spark, "lost"))
    rollup.append_rows(rows())
    rollup.publish()
    whole = Rollup._replace_totals

    def cut_short(self, level, through, state):
        whole(self, level, through, state.where("created_at < '2016-02-10'"))
        raise RuntimeError("lost")

    answer = lambda: [[r.countstar for r in rollup.view("hourly").orderBy("created_at").collect()],
                      [r.countstar for r in spark.table("lost_hourly").orderBy("created_at").collect()]]
    monkeypatch.setattr(Rollup, "_replace_totals", cut_short)
    with pytest.raises(RuntimeError):
        rollup.flush("hourly")
    assert answer() == [[2, 2, 2]] * 2
    monkeypatch.undo()
    assert rollup.flush("hourly").updated == 1
    assert answer() == [[2, 2, 2]] * 2
    assert [r.countstar for r in rollup.stored("hourly").collect()] == [2, 2, 2]


def test_other_sessions_read_the_views_of_the_moment(spark):
    hour = dt.datetime(2016, 3, 1, 5, 20)
    reader = spark.newSession()
    store = Store.fresh(spark, "shared")
    events = spark.createDataFrame([event(1, hour), event(2, hour, repo=None, commits=None)], EVENT_SCHEMA)
    commits = Rollup.create(spark, presets.by_type_repo("told"), events, store)
    days = Rollup.create(spark, presets.daily_counts("told_days"), events, store)
    commits.publish()
    assert days.publish() == ["told_days"]
    read = lambda: (rows_of(reader.table("told_monthly")), [r.value for r in reader.table("told_days").collect()])
    month = dt.datetime(2016, 3, 1)
    assert read() == ([("PushEvent", None, month, None), ("PushEvent", "a/x", month, 1)], [2])
    feed = feed_of(spark, change(1, 1, "DELETE", before=event(2, hour, repo=None, commits=None)),
                   change(2, 1, "INSERT", after=event(3, hour + dt.timedelta(days=9), commits=5)))
    for rollup in (commits, days):
        rollup.apply(feed)
    after = ([("PushEvent", "a/x", month, 6)], [1, 1])
    assert read() == after
    commits.flush_all()
    days.flush_all()
    commits.prune()
    assert read() == after


def test_an_update_can_change_a_rows_id(spark):
    hour = dt.datetime(2016, 3, 1, 5)
    events = spark.createDataFrame([event(1, hour), event(2, hour)], EVENT_SCHEMA)
    feed = feed_of(spark, change(1, 1, "UPDATE", before=event(1, hour), after=event(7, hour, "ForkEvent")),
                   change(2, 2, "UPDATE", before=event(7, hour, "ForkEvent"), after=event(7, hour, "WatchEvent")))
    assert sorted((r.id, r.type) for r in final_rows(events, feed).collect()) == [(2, "PushEvent"), (7, "WatchEvent")]
    expected = {("PushEvent", 1), ("WatchEvent", 1)}
    rollup = Rollup.create(spark, presets.by_type("moved"), events, Store.fresh(spark, "moved"))
    apply_in_batches(rollup, feed, current=events)
    assert {(r.type, r.countstar) for r in rollup.view("hourly").collect()} == expected
    rollup = Rollup.create(spark, presets.by_type("counted"), events, Store.fresh(spark, "moved"))
    counted = CountedRows(rollup)
    counted.fill(events)
    # The later change comes first; the earlier one is then out of date for row 7, not for row 1.
    rollup.apply(feed.where("lsn = 2"), key="b", counted=counted)
    rollup.apply(feed, key="a", counted=counted)
    rollup.apply(feed, key="a", counted=counted)
    assert {(r.type, r.countstar) for r in rollup.view("hourly").collect()} == expected


def test_change_numbers_far_apart_are_remembered(spark):
    hour = dt.datetime(2016, 3, 1, 5)
    rollup = Rollup.create(spark, presets.by_type("far"), spark.createDataFrame([], EVENT_SCHEMA), Store.fresh(spark, "far"))
    numbers = [0, 7, 8, 32767, 32768, 10**12, 2**62]
    feed = feed_of(spark, *[change(n, 1, "INSERT", after=event(i, hour)) for i, n in enumerate(numbers)])
    rollup.apply(feed.where("lsn % 2 = 0"))
    rollup.apply(feed)
    assert rollup.apply(feed).changes == 0
    assert daily_counts(rollup) == {"2016-03-01": len(numbers)}


def test_a_flush_of_few_changes_leaves_large_totals_as_they_are(spark):
    # Made-up events: forty groups in March, and changes to few of them.
    hours = [dt.datetime(2016, 3, 1 + i // 20, i % 20) for i in range(40)]
    base = spark.createDataFrame([event(i, hour) for i, hour in enumerate(hours)], EVENT_SCHEMA)
    rollup = Rollup.create(spark, presets.by_type_repo("t_large"), base, Store.fresh(spark, "large"))
    rollup.publish()
    reader = spark.newSession()
    month = f"{rollup.root}/mat/hourly/_month=m2016-03"
    before, written, results = rollup.store.list_names(month), [], []
    expected = {("PushEvent", "a/x", hour): 1 for hour in hours}
    for step in range(10):
        new = [event(100 + step, hours[step]), event(200 + step, hours[0], "ForkEvent", None, 3)]
        rollup.apply(feed_of(spark, *[change(2 * step + i, step, "INSERT", after=row) for i, row in enumerate(new)]))
        results.append(rollup.flush("hourly"))
        written.append(rollup.store.list_names(month) != before)
        before = rollup.store.list_names(month)
        expected["PushEvent", "a/x", hours[step]] += 1
        expected["ForkEvent", None, hours[0]] = 3 * (step + 1)
        if step in (0, 4, 9):
            for answer in (rollup.view("hourly"), rollup.stored("hourly"), reader.table("t_large_hourly")):
                assert {tuple(r)[:3]: r.num_commits for r in answer.collect()} == expected
                assert answer.count() == len(expected)
    assert written == [step == 9 for step in range(10)]
    assert [(r.inserted, r.updated, r.pruned) for r in results] == [(1, 1, 2)] + [(0, 2, 2)] * 9


def test_source_rows_are_narrowed_before_they_are_joined(spark, tmp_path):
    hour = dt.datetime(2016, 3, 1, 5)
    spark.createDataFrame([event(1, hour), event(2, hour)], EVENT_SCHEMA).write.parquet(f"{tmp_path}/events")
    feed = feed_of(spark, change(1, 1, "DELETE", before=event(1, hour)))
    deltas = traced_deltas(presets.by_type_repo(), spark.read.parquet(f"{tmp_path}/events"), feed, "batch_id")
    assert sum(r.num_commits or 0 for r in deltas.collect()) == -1
    plan = deltas._jdf.queryExecution().optimizedPlan().toString().splitlines()
    [join] = [i for i, line in enumerate(plan) if "Join Inner" in line]
    # What is joined has the sum's value, not the JSON text that it is read from.
    assert "AS num_commits" in plan[join + 1]
