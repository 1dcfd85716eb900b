"""Where jobs write, and how a run's outputs become visible all at once.

A :class:`Workspace` keeps the original tables read-only and records every
run as a numbered *version* directory.  A run writes all of its outputs
(ledger rows, and for the legacy job new snapshots of lines and orders) into
a hidden staging directory and publishes them with one directory rename, so
readers see either all of a run or none of it.  Staging directories left by a
stopped run are hidden from readers (their names start with ``_``) and are
never reused.

The rename is atomic on HDFS and local or shared POSIX file systems; object
stores need a table format with a commit log instead.  Several runs may share
a workspace: a version's number is taken by the rename itself, and a run that
finds it taken decides again on the new state.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from stmtrecon.sources.schemas import LEDGER, LINES, ORDERS, SCHEMAS, STATUS
from stmtrecon.sources.tables import TableSet, read_raw

log = logging.getLogger(__name__)

#: Rows that a run appended to the ledger.
LEDGER_ROWS = "ledger_rows"
#: All rows appended so far, merged into one table.
MERGED_ROWS = "ledger_rows_merged"
#: Lines or orders that replace those with the same id; no id is changed twice.
CHANGED = {LINES: f"{LINES}_changes", ORDERS: f"{ORDERS}_changes"}
#: Ledger rows that a repair took out; their ids are not given again.
LEDGER_SET_ASIDE = f"{LEDGER}_set_aside"
#: The changed rows so far, merged into one table for each of the two.
MERGED_CHANGES = {table: f"{name}_merged" for table, name in CHANGED.items()}
#: Appended batches, or runs of one statement, after which their small tables are merged.
MERGE_AFTER = 100


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and published tables.

    Read from the session's ``spark.checkpoint.dir``, else from the folder set
    with ``SparkContext.setCheckpointDir``.  Only when neither is set and Spark
    runs in local mode does this pick a fresh local folder (and set it); on a
    cluster that is an error, since a machine-local folder would not be shared
    by executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="stmtrecon-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared folder, without its lineage."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one call of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class NameTaken(OSError):
    """A folder could not be published because its name exists already."""


class _FileSystem:
    """Directory operations through Hadoop's FileSystem, so any scheme works."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def move(self, src: str, dst: str) -> None:
        """Move a folder to a path that only the caller uses."""
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def rename(self, src: str, dst: str) -> None:
        """Give a folder a new name; :class:`NameTaken` if that exists."""
        hadoop = self._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(self._path(dst).toUri(), self._conf)
        try:
            context.rename(self._path(src), self._path(dst), self._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError as error:
            if self.exists(dst):
                raise NameTaken(dst) from error
            raise OSError(f"could not publish {src} as {dst}") from error
        # Some file systems move the folder into one that appeared meanwhile.
        if self.exists(f"{dst}/{src.rsplit('/', 1)[1]}"):
            raise NameTaken(dst)

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        statuses = self._fs(path).listStatus(self._path(path))
        return sorted(
            s.getPath().getName() for s in statuses if s.isDirectory()
        )

    def matching(self, pattern: str) -> list[str]:
        """Paths that match a glob pattern, in order, found with one request."""
        return sorted(s.getPath().toString() for s in self._fs(pattern).globStatus(self._path(pattern)) or [])


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order."""
    return _FileSystem(spark).list_dirs(path)


@dataclass(frozen=True)
class Workspace:
    """Original tables plus the versions published by runs, under ``root``."""

    base: TableSet
    root: str

    @property
    def spark(self) -> SparkSession:
        return self.base.spark

    def _fs(self) -> _FileSystem:
        return _FileSystem(self.spark)

    def versions(self) -> list[str]:
        """Published version directories, oldest first."""
        return [
            f"{self.root}/versions/{name}"
            for name in self._fs().list_dirs(f"{self.root}/versions")
            if name.startswith("v-")
        ]

    def _parts(self) -> list[tuple[str, str]]:
        """(name, path) of every published table, oldest first."""
        paths = self._fs().matching(f"{self.root}/versions/v-*/*")
        return [(path.rsplit("/", 1)[1], path) for path in paths]

    def current(self) -> TableSet:
        """The tables as the latest published run left them.

        Each table is the newest whole copy that a run wrote, else the
        original, with what later runs appended or changed.
        """
        paths = dict(self.base.paths)
        changes: dict[str, tuple[str, ...]] = {}
        set_aside = tuple(path for name, path in self._parts() if name == LEDGER_SET_ASIDE)
        for name, path in self._parts():
            if name in (LINES, ORDERS, LEDGER, STATUS):
                paths[name] = (path,)
                changes.pop(name, None)
            for table, changed in CHANGED.items():
                if name == changed:
                    changes[table] = (*changes.get(table, ()), path)
                elif name == MERGED_CHANGES[table]:
                    changes[table] = (path,)
        paths[LEDGER] = (*paths[LEDGER], *self.appended_paths())
        same_orders = paths[ORDERS] == self.base.paths[ORDERS] and ORDERS not in changes
        return replace(
            self.base,
            paths=paths,
            changes=changes,
            ledger_set_aside=set_aside,
            order_buckets=self.base.order_buckets if same_orders else None,
        )

    def appended_paths(self) -> list[str]:
        """Where the rows lie that runs appended to the newest whole ledger."""
        appended: list[str] = []
        for name, path in self._parts():
            if name == LEDGER:
                appended = []
            elif name == MERGED_ROWS:
                appended = [path]
            elif name == LEDGER_ROWS:
                appended.append(path)
        return appended

    def appended(self) -> DataFrame:
        """The rows that runs appended to the newest whole ledger."""
        paths = self.appended_paths()
        return read_raw(self.spark, LEDGER, paths) if paths else self.spark.createDataFrame([], SCHEMAS[LEDGER])

    def merge_appended(self) -> None:
        """Rewrite all appended batches as one table, so that readers open few files."""
        self.publish_next(lambda _: {MERGED_ROWS: self.appended()})

    def merge_changes(self) -> None:
        """Rewrite all changed rows as one table for lines and one for orders."""
        self.publish_next(
            lambda tables: {MERGED_CHANGES[t]: read_raw(self.spark, t, paths) for t, paths in tables.changes.items()}
        )

    def latest(self, name: str) -> str | None:
        """The newest published table called ``name``."""
        return next((path for part, path in reversed(self._parts()) if part == name), None)

    def publish(self, outputs: dict[str, DataFrame | str], after: int | None = None) -> str:
        """Write every output, then make them visible together with one rename.

        An output may also be the path of a table that the caller wrote, which
        is moved.  Returns the published version directory.  If any write
        fails, nothing becomes visible.  ``after`` is the number of versions
        that the outputs build on; :class:`NameTaken` is raised if others were
        published since.  Without it, they go after all others.
        """
        fs = self._fs()
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        fs.mkdirs(staging)

        def put(name: str) -> None:
            if isinstance(output := outputs[name], str):
                fs.move(output, f"{staging}/{name}")
            else:
                output.write.mode("errorifexists").parquet(f"{staging}/{name}")

        with ThreadPoolExecutor(len(outputs)) as pool:  # small tables are written beside large ones
            list(pool.map(put, outputs))
        fs.mkdirs(f"{self.root}/versions")
        number = len(self.versions()) if after is None else after
        while True:
            target = f"{self.root}/versions/v-{number + 1:09d}"
            try:
                fs.rename(staging, target)
                return target
            except NameTaken:
                if after is not None:
                    raise
                number += 1

    def publish_next(self, decide: Callable[[TableSet], dict[str, DataFrame]]) -> str:
        """Publish what ``decide`` makes of the current tables.

        If another run publishes in the meantime, ``decide`` is called again
        with the tables as that run left them, so no order is used twice and
        no row is lost.
        """
        while True:
            known = len(self.versions())
            outputs = decide(self.current())
            try:
                return self.publish(outputs, after=known)
            except NameTaken:
                log.info("another run published first; deciding again")

    def latest_label(self, label_table: str) -> str | None:
        """The label last published in ``label_table``."""
        path = self.latest(label_table)
        row = self.spark.read.parquet(path).first() if path else None
        return row[0] if row else None

    def ledger_rows_of(self, version: str) -> DataFrame:
        """The ledger rows one published version appended."""
        return self.spark.read.parquet(f"{version}/{LEDGER_ROWS}")


def write_once(df: DataFrame, target: str) -> bool:
    """Write ``df`` as the Parquet folder ``target`` unless it already exists.

    The rows go to a hidden staging folder beside ``target`` first and are
    published with one rename, so ``target`` is either absent or complete.
    Used for per-batch stream output: a batch replayed after a restart has
    the same rows, so finding its folder means the work is already done.
    Returns whether this call wrote the folder.
    """
    fs = _FileSystem(df.sparkSession)
    if fs.exists(target):
        return False
    parent, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    if fs.exists(target):
        return False
    fs.mkdirs(parent)
    try:
        fs.rename(staging, target)
    except NameTaken:
        return False
    return True

