"""Hadoop file system helpers and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallylake.errors import InputMissing
from tallylake.session import settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, which may be a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of all paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def has_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains data, ignoring temporary files left by a failed write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/[^_.]*")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table. Raise ``InputMissing`` if it was never completely written."""
    if not has_table(spark, path):
        raise InputMissing(f"no table at {path}")
    return spark.read.parquet(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(df: DataFrame, num_bytes: int = 1 << 16) -> bytes:
    """Read the first ``num_bytes`` decompressed bytes of one of the input files of ``df``."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return b""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(files[0])
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(hadoop_conf).getCodec(hadoop_path)
    stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )
    finally:
        stream.close()


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, f"{path}.draft", path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an ``Observation`` that collects SQL aggregates during the write."""
    observation = Observation()
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    return rows.observe(observation, *aggregates), observation


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the planner
    accurate size statistics.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return SQL aggregate metrics collected during the write."""
    rows, observation = observe_metrics(rows, **metric_exprs)
    return materialize(rows, label), observation.get


class Workspace:
    """A scratch directory for the intermediate tables of a single job."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, label)

    def release(self) -> None:
        """Delete the directory, including every table written by ``store``."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` in the workspace and clean up the shuffle files immediately."""
        with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return _write_and_reload(rows, f"{self._folder}/{label}-{uuid.uuid4().hex}")

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Like ``store``, but for a job result that must outlive the workspace."""
        with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return materialize(rows, label)

    def store_and_measure(
        self, rows: DataFrame, label: str, /, **metric_exprs: str
    ) -> tuple[DataFrame, dict]:
        """Like ``store``, but also return SQL aggregate metrics collected during the write."""
        rows, observation = observe_metrics(rows, **metric_exprs)
        return self.store(rows, label), observation.get

    def store_and_count(self, rows: DataFrame, label: str) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the row count."""
        stored_df, metrics = self.store_and_measure(rows, label, rows="count(*)")
        return stored_df, metrics["rows"]


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a ``Workspace`` that is deleted when the ``with`` block exits."""
    scratch = Workspace(spark, label)
    try:
        yield scratch
    finally:
        scratch.release()


@contextmanager
def drafted(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for the duration of a ``with`` block, so computing them cannot fail in it."""
    if rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation":
        yield rows
    else:
        with workspace(rows.sparkSession, "draft") as scratch:
            yield scratch.store(rows, "rows")
