"""rollbucket: incremental, exact count and sum rollups over event tables on Spark.

A rollup keeps totals per group keys at a chain of nesting levels (for example
hour, day and month).  Changes are queued as signed deltas and folded into stored
totals by flushes; every level can be read exactly at any time as its stored
totals plus the deltas still queued.  All work is expressed with the DataFrame
API, so Catalyst plans it and the cluster runs it.
"""

from rollbucket.plans.spec import Level, Measure, RollupSpec, RollupDefinitionError
from rollbucket.plans.rollup import Rollup, FlushResult
from rollbucket.plans.store import Store

__all__ = [
    "Level",
    "Measure",
    "RollupSpec",
    "RollupDefinitionError",
    "Rollup",
    "FlushResult",
    "Store",
]
