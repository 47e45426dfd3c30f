"""Reading input tables and writing stage outputs.

Stage outputs are written as versioned Parquet folders::

    <root>/<table>/v<sortable-stamp>-<tag>/part-*.parquet, _SUCCESS

A version becomes visible only when Spark's job commit writes ``_SUCCESS``,
and readers take the newest committed version, so a reader sees the old
table or the new one, never a mix, and a writer that dies leaves only an
uncommitted folder that no reader picks up. Nothing is ever deleted: the
store only adds folders, and retention of old versions is left to the
storage's own lifecycle rules.

The root comes from ``spark.loanlab.warehouse`` when set, else from a
``loanlab`` folder under ``spark.checkpoint.dir`` (the shared folder a
cluster names for checkpoints). Only a local-mode session with neither set
gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.loanlab.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return read_parquet(spark, f"{base_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset, vector columns and their metadata included."""
    return spark.read.parquet(path)


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` refers to the DataFrame passed as ``name``.

    Uses Spark's parameterised ``spark.sql``, so no session-wide view is
    registered and the DataFrames' plans are inlined for the optimizer.
    """
    return spark.sql(query, **tables)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for local sessions when missing.

    On a cluster ``spark.checkpoint.dir`` must be configured; a local-mode
    session without it gets a new temporary folder for this process.
    """
    configured = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if configured:
        return str(configured).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running loanlab jobs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlab-checkpoint-"))
    return str(spark.sparkContext.getCheckpointDir()).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stage outputs and stream checkpoints."""
    configured = _conf(spark, WAREHOUSE_CONF)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/loanlab"


#: Version of what stages store. Raise it when a stage's stored output changes its meaning;
#: outputs and stream checkpoints of other versions are then left aside.
STORE_FORMAT = "f2"


_STATUS = re.compile(r"path=(.*?); isDirectory=(true|false)(?:; length=([0-9]+))?.*?; modification_time=([0-9]+)")


def file_stamps(spark: SparkSession, paths: list[str]) -> list[str]:
    """Path, size and modification time of every file at or below ``paths``, with one call a folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps, left = [], sorted(paths, reverse=True)
    while left:
        path = left.pop()
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            stamps.append(f"{path}:missing")
            continue
        for found, folder, size, changed in _STATUS.findall(jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(p))):
            if folder == "true":
                left.append(found)
            else:
                stamps.append(f"{found}:{size}:{changed}")
    return stamps


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the input files' names, sizes and modification times."""
    return hashlib.sha1("\n".join(sorted(file_stamps(spark, paths))).encode()).hexdigest()[:16]


def new_version_name(tag: str = "0") -> str:
    """A new folder name that sorts after earlier ones: stamp, random part, tag."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}-{tag}"


@dataclass
class TableStore:
    """Versioned Parquet tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_dir: str) -> "TableStore":
        """The store for jobs over ``input_dir``, under the warehouse root.

        The same input folder and store format map to the same store, so a
        rerun finds the outputs and checkpoints of earlier runs, also after
        a release that does not change what is stored.
        """
        digest = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{warehouse_root(spark)}/runs/{digest}-{STORE_FORMAT}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _version_names(self, name: str) -> list[str]:
        """All version folder names of ``name``, committed or not, oldest first (one listing)."""
        fs, p = self._fs(self.path(name))
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith("v"))

    def _committed(self, name: str, version: str, marker: str = "_SUCCESS") -> bool:
        fs, p = self._fs(f"{self.path(name)}/{version}/{marker}")
        return fs.exists(p)

    def committed_versions(self, name: str, keep=None) -> list[str]:
        """Committed version names of ``name``, oldest first.

        ``keep`` (a predicate on the name) filters before the commit check, so
        only candidate versions cost a file-system call.
        """
        return [v for v in self._version_names(name) if (keep is None or keep(v)) and self._committed(name, v)]

    def latest_version(self, name: str, tag: str | None = None, keep=None) -> str | None:
        """Newest committed version, optionally only with ``tag`` or passing ``keep``.

        Versions are checked newest first, so the usual cost is one listing
        and one existence check.
        """
        for version in reversed(self._version_names(name)):
            if tag is not None and not version.endswith(f"-{tag}"):
                continue
            if keep is not None and not keep(version):
                continue
            if self._committed(name, version):
                return version
        return None

    def exists(self, name: str, tag: str | None = None) -> bool:
        return self.latest_version(name, tag) is not None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """Read the newest committed version of ``name`` (or ``version``)."""
        version = version or self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.path(name)}/{version}")

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """The newest committed version of ``name``, or no rows of ``schema`` before the first write."""
        if self.latest_version(name) is None:
            return self.spark.createDataFrame([], schema)
        return self.read(name)

    def write(self, name: str, df: DataFrame, tag: str = "0", stamp: str | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and return the version.

        ``stamp`` orders versions (default: the current time in
        milliseconds); ``tag`` lets a caller find the version again, e.g. by
        the fingerprint of its inputs or the micro-batch it came from.
        """
        version = f"v{stamp}-{uuid.uuid4().hex[:8]}-{tag}" if stamp else new_version_name(tag)
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/{version}")
        return version

    def _mark_committed(self, folder: str) -> None:
        fs, p = self._fs(f"{folder}/_COMMITTED")
        fs.create(p, False).close()

    def save(self, name: str, writable, tag: str) -> str:
        """Save an MLlib writable (a model or pipeline) as a new version; return its path.

        A ``_COMMITTED`` marker written after the save makes it visible, so a
        save cut short is never loaded.
        """
        path = f"{self.path(name)}/{new_version_name(tag)}"
        writable.write().save(path)
        self._mark_committed(path)
        return path

    def saved(self, name: str, tag: str) -> str | None:
        """Path of the newest complete save of ``name`` with ``tag``, if there is one."""
        for version in reversed(self._version_names(name)):
            if version.endswith(f"-{tag}") and self._committed(name, version, "_COMMITTED"):
                return f"{self.path(name)}/{version}"
        return None

    def materialize(self, name: str, build, tag: str) -> DataFrame:
        """Read the committed version of ``name`` tagged ``tag``, writing it first if missing.

        ``build`` is a function returning the DataFrame to store. Writing and
        reading back cuts the lineage, so later stages start from stored
        files rather than recomputing the plan that made them; and a rerun
        with the same ``tag`` (the same inputs) reuses the stored result.
        """
        version = self.latest_version(name, tag)
        if version is None:
            version = self.write(name, build(), tag=tag)
        return self.read(name, version)
