"""The trie of conversations: which of them share how many first turns.

Every prefix of a conversation is named by a hash chained over its turns.  Each task keeps
the conversations that it reads in a z-fast trie: a compacted trie whose nodes are found by
the name of one prefix on their edge, that of the two-fattest length.  A fat binary search over
lengths, a look-up each, then leads to the node where a conversation leaves the trie.  The
edges of these small tries are expanded to one row a prefix, and rows of the same name from
different tasks are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbucket.llm.tables import saved

_NAME = 16  # bytes of a prefix's name
_ROOT = bytes(_NAME)
# Ids are joined to text in ranges of this many bits.
_RANGE_BITS = 12


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A compacted trie of conversations given as the names of all their prefixes, the empty one first.

    Node i ends at depth ``depth[i]`` and its edge begins below ``depth[parent[i]]``; the
    names along the edge are those of ``path[i]``, a conversation that passes through it.
    """

    def __init__(self):
        self.depth, self.parent, self.path = [0], [0], [[_ROOT]]
        self.handles: dict[bytes, int] = {}
        self.below: dict[bytes, int] = {}  # by the first name on the edge

    def _exit(self, names: list[bytes]) -> int:
        """The deepest node whose handle lies on the conversation."""
        low, high, node = 0, len(names) - 1, 0
        while low < high:
            length = two_fattest(low, high)
            found = self.handles.get(names[length])
            if found is None:
                high = length - 1
            else:
                node, low = found, self.depth[found]
        return node

    def _shared(self, node: int, names: list[bytes]) -> int:
        """Down to which depth the conversation follows the node's edge."""
        low, high = self.depth[self.parent[node]], min(self.depth[node], len(names) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if self.path[node][middle] == names[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def _add(self, parent: int, depth: int, path: list[bytes]) -> int:
        self.depth.append(depth)
        self.parent.append(parent)
        self.path.append(path)
        return self._hang(len(self.depth) - 1)

    def _hang(self, node: int) -> int:
        """Make a node known by its handle and by the first name on its edge."""
        top, path = self.depth[self.parent[node]], self.path[node]
        self.handles[path[two_fattest(top, self.depth[node])]] = node
        self.below[path[top + 1]] = node
        return node

    def insert(self, names: list[bytes]) -> int:
        """Add a conversation and return the node where it ends."""
        end, node = len(names) - 1, self._exit(names)
        shared = self._shared(node, names)
        if shared == self.depth[node] < end and names[shared + 1] in self.below:
            # The next edge is left before its handle.
            node = self.below[names[shared + 1]]
            shared = self._shared(node, names)
        if shared < self.depth[node]:
            path, top = self.path[node], self.parent[node]
            del self.handles[path[two_fattest(self.depth[top], self.depth[node])]]
            upper = self._add(top, shared, path)
            self.parent[node] = upper
            self._hang(node)
            node = upper
        return node if shared == end else self._add(node, end, names)


def _lots(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[dict]]:
    """Conversations in lots of about ``most`` turns, names cut apart."""
    lot, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            path = row["path"]
            row["names"] = [path[i:i + _NAME] for i in range(0, len(path), _NAME)]
            lot.append(row)
            turns += len(row["names"])
            if turns >= most:
                yield lot
                lot, turns = [], 0
    if lot:
        yield lot


def _built(lot: list[dict]) -> tuple[ZFastTrie, list[int], list[int], list[int], list[int], list[dict]]:
    """The trie of a lot and where each conversation ends in it, its nodes from the deepest up.

    Of every node: how many children and members it has, and its member of the smallest id.
    """
    trie = ZFastTrie()
    ends = [trie.insert(row["names"]) for row in lot]
    count, least = [0] * len(trie.depth), [None] * len(trie.depth)
    for node, row in zip(ends, lot):
        count[node] += 1
        if least[node] is None or row["conv_id"] < least[node]["conv_id"]:
            least[node] = row
    upwards = sorted(range(1, len(trie.depth)), key=trie.depth.__getitem__, reverse=True)
    children = [0] * len(trie.depth)
    for node in upwards:
        above = trie.parent[node]
        count[above] += count[node]
        children[above] += 1
        if least[above] is None or least[node]["conv_id"] < least[above]["conv_id"]:
            least[above] = least[node]
    return trie, ends, [*upwards, 0], children, count, least


def _owners(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Of each prefix in a lot: its smallest member, and whether no conversation goes on."""
    for lot in _lots(batches, most):
        trie, _, order, children, _, least = _built(lot)
        names, depths, ids, last = [], [], [], []
        for node in order:
            bottom, top = trie.depth[node], trie.depth[trie.parent[node]] + 1 if node else 0
            names += trie.path[node][top:bottom + 1]
            depths += range(top, bottom + 1)
            ids += [least[node]["conv_id"]] * (bottom + 1 - top)
            last += [False] * (bottom - top) + [not children[node]]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(depths, pa.int64()),
                                          pa.array(ids, pa.int64()), pa.array(last)],
                                         names=["name", "depth", "conv_id", "last"])


def _sums(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Of each prefix in a lot: what its members there add to its sums.

    A prefix is counted where its smallest member is, which is known by ``owned``: the depth
    from which on a conversation is the smallest member of its prefixes.
    """
    for lot in _lots(batches, most):
        trie, ends, order, _, count, least = _built(lot)
        leaves, saving, children = ([0] * len(trie.depth) for _ in range(3))
        for node, row in zip(ends, lot):
            leaves[node] += bool(row["leaf"])
        rows = []
        for node in order:  # deepest first, so that all below a node is known
            first, path = least[node], trie.path[node]
            owned = len(path) if first["owned"] is None else first["owned"]
            sizes, n = np.frombuffer(first["sizes"], "<i8"), count[node]
            top = trie.depth[trie.parent[node]] + 1 if node else 0
            branches = children[node]
            for depth in range(trie.depth[node], top - 1, -1):
                saving[node] += int(sizes[depth]) * (n - (depth >= owned))
                rows.append((path[depth], depth, path[depth - 1] if depth else None, first["conv_id"], n,
                             branches, leaves[node], saving[node]))
                branches = int(depth >= owned)
            if node:
                above = trie.parent[node]
                children[above] += branches
                leaves[above] += leaves[node]
                saving[above] += saving[node]
        kinds = [pa.binary(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names=[
            "name", "depth", "above", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name all prefixes of each conversation and set its turns' sizes beside them."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch["turns"]:
            names, of = [_ROOT], [0]
            for turn in turns.as_py():
                names.append(blake2b(names[-1] + turn["digest"], digest_size=_NAME).digest())
                of.append(turn["size"])
            paths.append(b"".join(names))
            sizes.append(np.array(of, "<i8").tobytes())
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.binary()), pa.array(sizes, pa.binary())],
                                         names=["conv_id", "path", "sizes"])


def turn_digests(turns: DataFrame) -> DataFrame:
    """Each turn's ``conv_id``, ``place`` from 0, ``digest`` of role and text, and ``size`` of the text in bytes.

    Turns are ordered by ``turn``, NULL first, and rows of one turn by role and text.  A null
    role or text is an empty one.  Rows without ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (turns.filter("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
            .withColumn("place", F.row_number().over(order) - 1)
            .select("conv_id", "place", F.octet_length("text").cast("bigint").alias("size"),
                    F.unhex(F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text"))).alias("digest")))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row a conversation: ``conv_id``, the names of its prefixes, and its turns' sizes.

    ``turns`` has ``conv_id``, ``place``, ``digest`` and ``size``; a row with a null ``place``
    only says that the conversation exists.  Names and sizes take 24 bytes a turn and are held
    in memory for one conversation at a time.
    """
    turn = F.when(F.col("place").isNotNull(), F.struct("place", "digest", "size"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .mapInArrow(_paths, "conv_id bigint, path binary, sizes binary"))


def _end_digests(paths: DataFrame) -> DataFrame:
    """For each prefix at which conversations end, the SHA-256 of their ids in a row.

    Ids are joined to text range by range, and a task hashes one range after the other, so the
    ids of many equal conversations are never together.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running = None, None
        for batch in batches:
            done = []
            for end, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
                if end == name:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((name, running.hexdigest()))
                name, running = end, sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names=["end", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([running.hexdigest()])],
                                             names=["end", "ends_sha256"])

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return (paths.select(F.substring("path", -_NAME, _NAME).alias("end"), "conv_id",
                         F.shiftright("conv_id", _RANGE_BITS).alias("range"))
            .groupBy("end", "range").agg(ids.alias("ids"))
            .repartition("end").sortWithinPartitions("end", "range").select("end", "ids")
            .mapInArrow(hashed, "end binary, ends_sha256 string"))


def prefix_trie(paths: DataFrame, most: int = 1_000_000) -> DataFrame:
    """All distinct prefixes of conversations, one row each.

    ``paths`` is what :func:`conversation_paths` returns, with ids given once.  Of each prefix:
    ``conv_id``, its smallest member; ``depth`` in turns; ``parent_conv_id``, the smallest member
    of the prefix one turn shorter (NULL for the empty prefix); the numbers of members
    ``n_convs``, of prefixes one turn longer ``n_children`` and of prefixes without any in its
    subtree ``n_leaves``; ``saved_tokens``, the bytes of text that sharing the subtree's turns
    saves; and ``ends_sha256``, a digest of the ids that end there.

    Tries are built twice: first to learn which conversation is the smallest of each prefix,
    so that every prefix is counted once, in one task, then for the sums.  A task holds a trie
    of about ``most`` turns, then hands it on and begins another.  Without any conversation
    there are no prefixes.
    """
    paths = saved(paths, "conversation-paths")
    owned = (paths.select("conv_id", "path").mapInArrow(partial(_owners, most=most),
                         "name binary, depth bigint, conv_id bigint, last boolean")
             .groupBy("name").agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                  F.min("last").alias("last"))
             .groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max("last").alias("leaf")))
    nodes = (paths.join(owned, "conv_id", "left")
             .mapInArrow(partial(_sums, most=most), "name binary, depth bigint, above binary, conv_id bigint, n_convs bigint,"
                                "n_children bigint, n_leaves bigint, saved_tokens bigint")
             .groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                  F.min("above").alias("above"),
                                  *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    nodes = saved(nodes, "prefixes")
    parents = nodes.select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(sha256().hexdigest())
    return (nodes.join(parents, "above", "left")
            .join(_end_digests(paths).withColumnRenamed("end", "name"), "name", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
