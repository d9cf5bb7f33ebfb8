"""The shipped rollups over the event table, and the daily counters.

Event rows have ``type``, ``created_at`` and JSON text columns ``repo`` and
``payload``.  The repository name is ``repo``'s ``name`` member and the number of
distinct commits of a push is ``payload``'s ``distinct_size`` member.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from rollbucket.functions.json import json_bigint, json_text
from rollbucket.plans.spec import Level, Measure, RollupSpec

# The cascade used by both shipped rollups, finest first.
HOURLY_DAILY_MONTHLY = (
    Level("hourly", unit="hour"),
    Level("daily", unit="day"),
    Level("monthly", unit="month"),
)


def reponame():
    """Repository name: ``repo``'s ``name`` member as text, NULL when missing or null."""
    return json_text("repo", "name")


def distinct_commits():
    """Distinct commits of a push as BIGINT, NULL when missing; a non-integer fails."""
    return json_bigint("payload", "distinct_size")


def by_type(name: str = "data_by_type") -> RollupSpec:
    """Event count per type, hourly, daily and monthly."""
    return RollupSpec(
        name=name,
        keys=(("type", F.col("type")),),
        levels=HOURLY_DAILY_MONTHLY,
        measures=(Measure.count("countstar"),),
        bucket_source="created_at",
    )


def by_type_repo(name: str = "data_by_type_repo") -> RollupSpec:
    """Sum of distinct commits per type and repository, hourly, daily and monthly."""
    return RollupSpec(
        name=name,
        keys=(("type", F.col("type")), ("reponame", reponame())),
        levels=HOURLY_DAILY_MONTHLY,
        measures=(Measure.sum("num_commits", distinct_commits()),),
        bucket_source="created_at",
    )


def by_type_repo_multi(name: str = "data_by_type_repo_multi") -> RollupSpec:
    """Row count and distinct-commit sum together, per type and repository."""
    return RollupSpec(
        name=name,
        keys=(("type", F.col("type")), ("reponame", reponame())),
        levels=HOURLY_DAILY_MONTHLY,
        measures=(Measure.count("countstar"), Measure.sum("num_commits", distinct_commits())),
        bucket_source="created_at",
    )


def by_type_measured(name: str = "data_by_type_measured") -> RollupSpec:
    """Row count and count of rows with a distinct-commit value, per type."""
    return RollupSpec(
        name=name,
        keys=(("type", F.col("type")),),
        levels=HOURLY_DAILY_MONTHLY,
        measures=(Measure.count("countstar"), Measure.count("measured", distinct_commits())),
        bucket_source="created_at",
    )


def daily_counts(name: str = "data_daily_counts") -> RollupSpec:
    """Events per calendar day: no keys, one level, bucket ``created_date``."""
    return RollupSpec(
        name=name,
        keys=(),
        levels=(Level("daily", unit="date"),),
        measures=(Measure.count("value"),),
        bucket_source="created_at",
        bucket_name="created_date",
    )
