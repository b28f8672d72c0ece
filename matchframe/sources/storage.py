"""Where jobs write, and the write patterns they share.

All outputs live under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session). Only when it is unset on a
local master does the library pick a scratch folder of its own. Files are
reached through the Hadoop FileSystem API so the same code works on HDFS,
object stores and local disks.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "version-"

#: Write option for tables of many folders: each task puts its own files in place, instead of the driver moving all of them
#: one by one at the end. Half-written tables are told by their missing ``_SUCCESS``.
TASKS_MOVE_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="matchframe-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs (``matchframe.outputDir`` or the checkpoint folder)."""
    explicit = spark.conf.get("matchframe.outputDir", None)
    if explicit:
        _checkpoint_dir(spark)
        return explicit.rstrip("/")
    root = _checkpoint_dir(spark)
    # The checkpoint folder of a context ends in a per-application id; outputs
    # are kept one level up so later applications find stored tables again.
    return os.path.dirname(root.rstrip("/")) + "/matchframe"


def dataset_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Output location of table ``name`` derived from the inputs in ``data_dir``."""
    fs, folder = _fs(spark, data_dir)
    tag = hashlib.sha1(fs.makeQualified(folder).toString().encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{tag}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder is complete once Spark's committer wrote ``_SUCCESS``."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def _version_of(name: str) -> int | None:
    if not name.startswith(_VERSION_PREFIX):
        return None
    number = name[len(_VERSION_PREFIX):].split("-", 1)[0]
    return int(number) if number.isdigit() else None


def _complete_versions(spark: SparkSession, base: str) -> dict[int, str]:
    """Complete version folders under ``base``: version number -> folder."""
    found: dict[int, str] = {}
    for name in sorted(list_children(spark, base)):
        v = _version_of(name)
        if v is not None and v not in found and is_complete(spark, f"{base}/{name}"):
            found[v] = f"{base}/{name}"
    return found


def versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under ``base`` whose write completed, ascending."""
    return sorted(_complete_versions(spark, base))


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest complete version, or None."""
    found = _complete_versions(spark, base)
    return found[max(found)] if found else None


def write_new_version(df: DataFrame, base: str, version: int | None = None, partition_by: tuple[str, ...] = (),
                      file_format: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version of the table at ``base``; return its folder.

    Every attempt writes into a folder of its own (``version-<n>-<attempt>``) and a
    version counts once Spark's committer marked it complete, so nothing is
    ever overwritten or deleted and readers only see whole tables. Without an
    explicit number the one after the last complete version is taken. An explicit
    number that is already complete is kept as it is: a replayed batch
    changes nothing.

    With ``partition_by`` there is one folder per value. Rows are gathered by
    those columns, so one task writes a small folder; Spark splits the folders that
    are too large for one.
    """
    spark = df.sparkSession
    done = _complete_versions(spark, base)
    if version is None:
        version = max(done, default=0) + 1
    elif version in done:
        return done[version]
    path = f"{base}/{_VERSION_PREFIX}{version:06d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        options = {**TASKS_MOVE_FILES, **options}
    df.write.mode("errorifexists").partitionBy(*partition_by).format(file_format).options(**options).save(path)
    return path


def fingerprint(df: DataFrame) -> str:
    """Short text that changes with the rows of ``df`` but not with their order."""
    row_hash = F.xxhash64(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    total = df.agg(F.sum(row_hash.cast("decimal(20,0)"))).first()[0]
    return hashlib.sha1(str(total).encode()).hexdigest()[:12]


def materialize_if_absent(spark: SparkSession, base: str, build) -> tuple[DataFrame, bool]:
    """Read the stored table at ``base``; build and store it first when there is none.

    ``build`` is called only when no complete version exists. Returns the
    stored table and whether this call built it.
    """
    path = latest_version(spark, base)
    built = path is None
    if built:
        path = write_new_version(build(), base, 1)
    return spark.read.parquet(path), built


class PassingTables:
    """Tables that ``materialize`` wrote in some steps of a job, to be deleted once later steps don't need them."""

    def __init__(self) -> None:
        self.paths: list[str] = []

    @contextmanager
    def recorded(self) -> Iterator[None]:
        """Take note of the tables that are written inside this block."""
        _recording.append(self)
        try:
            yield
        finally:
            _recording.pop()

    def keep_only_inputs(self, df: DataFrame) -> None:
        """Delete all recorded tables but those that ``df`` reads."""
        read = {part for file in df.inputFiles() for part in file.split("/")}
        kept = [path for path in self.paths if path.rsplit("/", 1)[-1] in read]
        for path in set(self.paths).difference(kept):
            fs, hpath = _fs(df.sparkSession, path)
            fs.delete(hpath, True)
        self.paths = kept


# The ``PassingTables`` that are being recorded.
_recording: list[PassingTables] = []


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint directory and read it back.

    Cuts the lineage like ``DataFrame.checkpoint`` but computes the input a
    single time; the folder lives in the cluster's shared checkpoint area and is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    fs, hpath = _fs(spark, path)
    fs.deleteOnExit(hpath)
    if _recording:
        _recording[-1].paths.append(path)
    return spark.read.parquet(path)
