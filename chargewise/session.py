"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps without a zone are read
# as stored, and adaptive execution re-plans joins and skewed partitions. The
# driver memory only applies when this module starts the JVM (local runs).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
}


def build_session(master: str | None = None, app_name: str = "chargewise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, models and stream state.

    Taken from ``spark.checkpoint.dir``, or else from the folder set on the
    SparkContext with ``setCheckpointDir``; callers that run without either
    (local tests) must set one before calling.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared folder, for one run's outputs."""
    return "/".join([shared_dir(spark), *parts, uuid.uuid4().hex])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fs_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fs_is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def fs_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def fs_touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def fs_write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def fs_read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
