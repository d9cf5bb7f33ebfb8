"""Rollup definitions.

A rollup is defined by group keys, a chain of levels (finest first, each
nesting in the next) and one or more measures.  Key and level expressions are
Spark SQL text or Column-producing callables, so a key may call any
deterministic function, including a registered user function.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbucket.functions.time import UNITS, bucket

ColumnFn = Callable[[Column], Column]


class RollupDefinitionError(ValueError):
    """A rollup definition that cannot be created."""


# Pairs of units whose buckets nest: every finer bucket lies in one coarser bucket.
_NESTS = {
    ("hour", "day"), ("hour", "date"), ("hour", "week"), ("hour", "month"), ("hour", "year"),
    ("day", "date"), ("day", "week"), ("day", "month"), ("day", "year"),
    ("date", "day"), ("date", "week"), ("date", "month"), ("date", "year"),
    ("month", "year"),
}


@dataclass(frozen=True)
class Level:
    """One granularity of a rollup.

    Give exactly one of ``unit`` (a name from :data:`UNITS`), ``expr`` (Spark SQL
    text over the bucket column) or ``fn`` (a callable mapping the bucket column
    to its bucket).  The bucket is applied to source rows at the finest level and
    re-applied to stored buckets at coarser levels, so it must be idempotent and
    nest in the next level.
    """

    name: str
    unit: str | None = None
    expr: str | None = None
    fn: ColumnFn | None = field(default=None, compare=False)

    def __post_init__(self):
        given = [x is not None for x in (self.unit, self.expr, self.fn)]
        if sum(given) != 1:
            raise RollupDefinitionError(f"level {self.name!r}: give exactly one of unit, expr, fn")
        if self.unit is not None and self.unit not in UNITS:
            raise RollupDefinitionError(
                f"level {self.name!r}: unknown unit {self.unit!r}; expected one of {UNITS}")

    def apply(self, c: Column) -> Column:
        if self.unit is not None:
            return bucket(self.unit, c)
        if self.fn is not None:
            return self.fn(c)
        raise RollupDefinitionError("SQL text levels are applied through RollupSpec.bucket")

    def describe(self) -> dict:
        return {"name": self.name, "unit": self.unit, "expr": self.expr,
                "fn": None if self.fn is None else getattr(self.fn, "__qualname__", "fn")}


@dataclass(frozen=True)
class Measure:
    """One aggregate: ``count`` of rows, ``count`` of non-null ``expr``, or ``sum`` of ``expr``."""

    name: str
    kind: str
    expr: "str | Column | None" = field(default=None, compare=False)

    def __post_init__(self):
        if self.kind not in ("count", "sum"):
            raise RollupDefinitionError(f"measure {self.name!r}: kind must be count or sum")
        if self.kind == "sum" and self.expr is None:
            raise RollupDefinitionError(f"measure {self.name!r}: a sum needs an expression")

    @staticmethod
    def count(name: str = "countstar", expr: "str | Column | None" = None) -> "Measure":
        return Measure(name, "count", None if isinstance(expr, str) and expr == "*" else expr)

    @staticmethod
    def sum(name: str, expr: "str | Column") -> "Measure":
        return Measure(name, "sum", expr)

    def column(self) -> Column | None:
        if self.expr is None:
            return None
        return F.expr(self.expr) if isinstance(self.expr, str) else self.expr

    def describe(self) -> dict:
        return {"name": self.name, "kind": self.kind,
                "expr": self.expr if isinstance(self.expr, str) or self.expr is None
                else str(self.expr)}


def quoted(names: Sequence[str]) -> list[str]:
    """Column names as Spark reads them literally, also with dots or spaces in them."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def _as_column(e: "str | Column") -> Column:
    return F.expr(e) if isinstance(e, str) else e


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


@dataclass(frozen=True)
class RollupSpec:
    """Definition of one rollup.

    ``keys`` maps key names to expressions over source rows (in order).
    ``levels`` lists the chain finest first.  ``bucket_source`` is the source
    column the finest level reads and ``bucket_name`` the output bucket column
    (by default the same name).  ``measures`` lists the aggregates.
    """

    name: str
    keys: tuple = ()
    levels: tuple = ()
    measures: tuple = ()
    bucket_source: str = "created_at"
    bucket_name: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple((str(k), e) for k, e in self.keys))
        object.__setattr__(self, "levels", tuple(self.levels))
        object.__setattr__(self, "measures", tuple(self.measures))
        if self.bucket_name is None:
            object.__setattr__(self, "bucket_name", self.bucket_source)
        self.validate()

    # --- validation -----------------------------------------------------------------
    def validate(self) -> None:
        if not self.name or not _NAME.match(self.name):
            raise RollupDefinitionError(f"rollup name {self.name!r} is not a plain identifier")
        if not self.levels:
            raise RollupDefinitionError("a rollup needs at least one level")
        if not self.measures:
            raise RollupDefinitionError("a rollup needs at least one measure")
        names = [k for k, _ in self.keys] + [self.bucket_name] + [m.name for m in self.measures]
        if len(set(names)) != len(names):
            raise RollupDefinitionError(f"key, bucket and measure names must be unique: {names}")
        for n in names:
            if n.startswith("_"):
                raise RollupDefinitionError(f"column name {n!r} is reserved")
        level_names = [lv.name for lv in self.levels]
        if len(set(level_names)) != len(level_names):
            raise RollupDefinitionError(f"level names must be unique: {level_names}")
        for lv in self.levels:
            if lv.expr is not None and self.bucket_name != self.bucket_source:
                raise RollupDefinitionError(
                    f"level {lv.name!r}: SQL text levels need bucket_name equal to bucket_source")
        for fine, coarse in zip(self.levels, self.levels[1:]):
            if fine.unit and coarse.unit and fine.unit != coarse.unit \
                    and (fine.unit, coarse.unit) not in _NESTS:
                raise RollupDefinitionError(
                    f"level {fine.name!r} ({fine.unit}) does not nest in {coarse.name!r} ({coarse.unit})")

    # --- expressions ----------------------------------------------------------------
    @property
    def key_names(self) -> list[str]:
        return [k for k, _ in self.keys]

    @property
    def level_names(self) -> list[str]:
        return [lv.name for lv in self.levels]

    def level(self, name: str) -> Level:
        for lv in self.levels:
            if lv.name == name:
                return lv
        raise KeyError(f"rollup {self.name!r} has no level {name!r}")

    def level_index(self, name: str) -> int:
        return self.level_names.index(name)

    def key_columns(self) -> list[Column]:
        return [_as_column(e).alias(k) for k, e in self.keys]

    def bucket(self, level: Level, c: Column) -> Column:
        """Bucket of ``c`` (a source or stored bucket column) at ``level``."""
        if level.expr is not None:
            # SQL text names the bucket column; source rows and stored rows both carry
            # it under that name (enforced by validate), so the text applies to either.
            return F.expr(level.expr)
        return level.apply(c)

    def describe(self) -> dict:
        return {
            "name": self.name,
            "keys": [[k, e if isinstance(e, str) else str(e)] for k, e in self.keys],
            "levels": [lv.describe() for lv in self.levels],
            "measures": [m.describe() for m in self.measures],
            "bucket_source": self.bucket_source,
            "bucket_name": self.bucket_name,
        }

    def fingerprint(self) -> str:
        text = json.dumps(self.describe(), sort_keys=True)
        return hashlib.sha256(text.encode()).hexdigest()[:16]

    # --- stored layout --------------------------------------------------------------
    def stored_fields(self) -> list[str]:
        """Names of the measure state columns, in order."""
        cols = ["_rows"]
        for m in self.measures:
            cols.append(m.name)
            if m.kind == "sum":
                cols.append(m.name + "__n")
        return cols


def cascaded_rollup_spec(
    rollupname: str,
    group_by: Sequence["str | Column"] = (),
    group_by_names: Sequence[str] | None = None,
    cascade: Sequence["str | Level"] = (),
    cascade_names: Sequence[str] = (),
    cascade_name: str | None = None,
    agg_count: Sequence[str] = (),
    agg_count_names: Sequence[str] = (),
    agg_sum: Sequence["str | Column"] = (),
    agg_sum_names: Sequence[str] = (),
) -> RollupSpec:
    """Build and validate a rollup from the argument arrays of the classic generator.

    Exactly one count (of ``*``) or one sum is accepted; key names default to the
    expression text; cascade entries are unit names, SQL text or :class:`Level`.
    Everything is checked before anything is created.
    """
    group_by = list(group_by)
    if group_by_names is None:
        if not all(isinstance(g, str) for g in group_by):
            raise RollupDefinitionError("group_by_names is required for Column keys")
        group_by_names = list(group_by)
    group_by_names = list(group_by_names)
    if len(group_by_names) != len(group_by):
        raise RollupDefinitionError("group_by_names must have as many entries as group_by")
    if not cascade:
        raise RollupDefinitionError("cascade needs at least one level")
    if len(cascade_names) != len(cascade):
        raise RollupDefinitionError("cascade_names must have as many entries as cascade")
    if not cascade_name:
        raise RollupDefinitionError("cascade_name is required")
    if len(agg_count) + len(agg_sum) != 1:
        raise RollupDefinitionError("exactly one count or one sum is required")
    if agg_count:
        if list(agg_count) != ["*"]:
            raise RollupDefinitionError("only count(*) is supported")
        if len(agg_count_names) != 1:
            raise RollupDefinitionError("agg_count_names needs one name")
        measures = (Measure.count(agg_count_names[0]),)
    else:
        if len(agg_sum_names) != 1:
            raise RollupDefinitionError("agg_sum_names needs one name")
        measures = (Measure.sum(agg_sum_names[0], agg_sum[0]),)
    levels = []
    for name, c in zip(cascade_names, cascade):
        if isinstance(c, Level):
            levels.append(Level(name, unit=c.unit, expr=c.expr, fn=c.fn))
        elif c in UNITS:
            levels.append(Level(name, unit=c))
        else:
            levels.append(Level(name, expr=c))
    return RollupSpec(
        name=rollupname,
        keys=tuple(zip(group_by_names, group_by)),
        levels=tuple(levels),
        measures=measures,
        bucket_source=cascade_name,
    )
