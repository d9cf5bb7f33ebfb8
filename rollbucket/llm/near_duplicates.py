"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A 64-bit fingerprint is cut into two halves.  If two fingerprints differ in at most two
bits, one half differs in at most one, so both share that half with one bit deleted.
Every distinct fingerprint is indexed under its 64 halves-less-a-bit; fingerprints that
meet under a key are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from rollbucket.llm.tables import saved

_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ONE = np.uint64(1)
_BITS = _ONE << np.arange(64, dtype=np.uint64)
_PAIRS = np.array([a | b for i, a in enumerate(_BITS) for b in _BITS[i + 1:]], np.uint64)
_NEAR = np.concatenate([_BITS, _PAIRS])


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set if over half of its shingles' hashes have it.

    Words are separated by ASCII white space, A-Z is lower-cased.  A text of fewer words
    than ``shingle`` is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode().translate(_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[:1 - shingle], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts = np.zeros(64)
    starts, ends = starts.tolist(), ends.tolist()
    for at in range(0, len(starts), 8192):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + 8192], ends[at:at + 8192])], "<u8")
        counts += _ones(hashes)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(starts)).tolist())


def _ones(values: np.ndarray) -> np.ndarray:
    """How many of the values have each of the 64 bits."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ones(len(bits), np.float32) @ bits.astype(np.float32)


def _fingerprints(shingle: int):
    @arrow_udf("bigint")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))
    return of_texts


def near_duplicate_groups(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          shingle: int = 3, crowd: int = 1_000_000, keep_text: bool = True) -> DataFrame:
    """Add each document's fingerprint, its group and whether it stays when groups are thinned.

    New columns: ``fingerprint`` (bigint, the 64 bits), ``component_id`` (the smallest
    ``doc_id`` of all documents reachable over links of at most two bits) and
    ``first_of_group`` (true for exactly one row of each group: the one with that id, and
    among repeated ids the first stored).  Null ids are never the smallest unless all ids
    of a group are null.  Null and empty texts have fingerprint 0 and are linked like any
    other.  Columns already named like the new ones are replaced.
    """
    hashed = documents.drop("fingerprint", "component_id", "first_of_group").withColumn(
        "fingerprint", _fingerprints(shingle)(F.col(text)))
    rows = saved((hashed if keep_text else hashed.drop(text))
                 .withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    first = F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.col("_row").alias("row"))
    distinct = saved(rows.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct")
    roots = connected(fingerprint_links(distinct.select("fingerprint"), crowd))
    grouped = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("chosen"))
    groups = grouped.join(firsts, "root").select("fingerprint", "chosen")
    return (rows.join(groups, "fingerprint")
            .withColumn("component_id", F.col("chosen.id"))
            .withColumn("first_of_group", F.col("chosen.row") == F.col("_row"))
            .drop("chosen", "_row"))


def fingerprint_links(distinct: DataFrame, crowd: int = 1_000_000) -> DataFrame:
    """Links (a, b), a < b, that connect all fingerprints within two bits of each other.

    Fingerprints under one key are joined by chains rather than by all their pairs.  They
    can differ in 33 bits only.  Where over ``crowd`` of them share a half, their keys are
    refined by each third of the other half: of three thirds, two differing bits leave one
    equal.  A refined key holds at most 2**23 fingerprints, so a task's memory is bounded.
    """
    low = F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = distinct.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), low.alias("half"), high.alias("other")),
        F.struct(F.lit(1).alias("side"), high.alias("half"), low.alias("other")))).alias("h")).select("fingerprint", "h.*")
    masks = F.array(*[F.lit((1 << 32) - 1 - (1 << bit)) for bit in range(32)])

    def less_a_bit(frame: DataFrame) -> DataFrame:
        key = (F.col("side") * 32 + F.col("bit")) * F.lit(1 << 32) + F.col("half").bitwiseAND(F.col("mask"))
        return frame.select("*", F.posexplode(masks).alias("bit", "mask")).withColumn("key", key)

    crowded = less_a_bit(halves.groupBy("side", "half").count().filter(F.col("count") > crowd)
                         .drop("count")).select("key", F.lit(True).alias("crowded")).distinct()
    third = F.explode(F.when(F.col("crowded"), F.array(
        F.col("other").bitwiseAND(0x7FF), F.shiftright("other", 11).bitwiseAND(0x7FF) + 2048,
        F.shiftright("other", 22) + 4096)).otherwise(F.array(F.lit(-1).cast("bigint"))))
    # At most 64 keys for every ``crowd`` fingerprints, so this side is small enough to broadcast.
    keys = (less_a_bit(halves).join(F.broadcast(crowded), "key", "left")
            .select("key", third.alias("third"), "fingerprint"))
    sorted_keys = keys.repartition("key", "third").sortWithinPartitions("key", "third", "fingerprint")
    return sorted_keys.mapInArrow(_links_under_keys, "a bigint, b bigint").distinct()


def _links_under_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the fingerprints of each key; the rows come sorted by key."""
    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns)]
        changes = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
        if len(changes):
            yield _links(held[2][:changes[-1]], np.concatenate([[0], changes]))
            held = [column[changes[-1]:] for column in held]
    if len(held[0]):
        yield _links(held[2], np.array([0, len(held[0])]))


def _links(values: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    values = values.view(np.uint64)
    sizes = np.diff(bounds)
    twos = bounds[:-1][sizes == 2]
    near = np.bitwise_count(values[twos] ^ values[twos + 1]) <= 2
    pairs = [np.stack([values[twos][near], values[twos + 1][near]])]
    for at in np.flatnonzero(sizes > 2).tolist():
        pairs.append(chained(np.sort(values[bounds[at]:bounds[at + 1]])))
    a, b = np.sort(np.concatenate(pairs, axis=1).view(np.int64), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def chained(values: np.ndarray) -> np.ndarray:
    """Pairs that join all of the sorted distinct values within two bits: one fewer than the
    values of each connected set.  Works in breadth, looking neighbours up instead of
    comparing all pairs once there are more values than a value can have neighbours."""
    free = np.ones(len(values), bool)
    found: list[np.ndarray] = []
    for seed in range(len(values)):
        if not free[seed]:
            continue
        free[seed] = False
        front = [seed]
        while front:
            node = front.pop()
            if len(values) <= len(_NEAR):
                to = np.flatnonzero(free & (np.bitwise_count(values ^ values[node]) <= 2))
            else:
                near = values[node] ^ _NEAR
                to = np.minimum(np.searchsorted(values, near), len(values) - 1)
                to = to[(values[to] == near) & free[to]]
            free[to] = False
            front.extend(to.tolist())
            found.append(np.stack([np.full(len(to), values[node]), values[to]]))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b), as (node, root).

    Every round gives each node's larger neighbours, then its smaller ones, the smallest
    neighbour as their new link, until all links point at a root.
    """
    links = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), "links")
    while not links.isEmpty():
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (both.filter("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        large = saved(large.distinct(), "links")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").filter("root > least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        after = saved(least.withColumnRenamed("least", "root").union(small).distinct(), "links")
        ends = after.select("node").intersect(after.select("root"))
        several = after.groupBy("node").count().filter("count > 1")
        links = after
        if ends.isEmpty() and several.isEmpty():
            break
    return links
