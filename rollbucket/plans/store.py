"""Where rollup and table state lives, and the file system calls it needs.

State is ordinary Parquet tables: folders that a job writes once and then moves into
place, and tables of which Spark replaces whole partitions (:func:`replace_partitions`).
The root comes from the session's ``spark.checkpoint.dir`` (a folder every executor can
reach); in local mode, when that is unset, a fresh temporary folder is used.  Only paths
created by this process are ever deleted.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

# Paths created by this process; the only ones :meth:`Store.remove` may delete.
_CREATED: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for state: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="rollbucket-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` in place of the partitions of the table at ``path`` that they fall into.

    The others are not touched.  ``rows`` may come from the same table: new files are put
    in place once all are written.  A partition has few files, a large one several.
    """
    (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def observed(metrics: Observation) -> dict:
    """The metrics of a write; none if there was nothing to write, as an empty input is folded away with them."""
    try:
        return metrics.get
    except Exception:
        return {}


class Store:
    """A folder of state with Hadoop file system helpers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._hconf = spark._jsc.hadoopConfiguration()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Store":
        """A new, empty folder under the shared root, private to one job run."""
        root = f"{shared_root(spark)}/rollbucket/{label}-{uuid.uuid4().hex[:12]}"
        store = cls(spark, root)
        store.mkdirs(root)
        return store

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._hconf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def committed(self, path: str) -> bool:
        return self.exists(path + "/_SUCCESS")

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            fs.mkdirs(p)
            _CREATED.add(path)

    def list_names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p))

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, overwrite)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        _CREATED.add(path)

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_json(self, path: str, obj) -> None:
        self.write_text(path, json.dumps(obj, sort_keys=True))

    def read_json(self, path: str):
        return json.loads(self.read_text(path))

    def move(self, source: str, target: str) -> None:
        """Give a folder that this process wrote its final name, in one step."""
        fs, p = self._fs(source)
        if not fs.rename(p, self._Path(target)):
            raise OSError(f"cannot move {source} to {target}")
        _CREATED.discard(source)
        _CREATED.add(target)

    def saved(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` under ``name`` and read it back, so that its work is done once."""
        path = self.path(name)
        self.created(path)
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def created(self, path: str) -> None:
        """Record that this process created ``path`` (for example by a Spark write)."""
        _CREATED.add(path)

    def remove(self, path: str) -> bool:
        """Delete ``path`` only if this process created it; report whether it did."""
        if path not in _CREATED:
            return False
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)
        _CREATED.discard(path)
        return True
