"""Where jobs keep their outputs and lineage checkpoints.

On a cluster both live in the shared folder named by ``spark.checkpoint.dir``.
A job may also be pointed at another shared folder with the session setting
``geopanel.output.dir``.  Only a local session with neither setting gets a
fresh folder of its own, made once and remembered in the session.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "geopanel.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``.

    The cluster's ``spark.checkpoint.dir`` is used as it is.  When it is unset
    on a local session, a new folder is made and registered; on a cluster an
    unset folder is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, CHECKPOINT_DIR_KEY)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="geopanel-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_dir(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write.

    ``geopanel.output.dir`` wins; otherwise a ``geopanel-output`` folder
    beside the checkpoints.  The choice is stored in the session so that
    every job of the session writes to, and replaces, the same tables.
    """
    chosen = _conf(spark, OUTPUT_DIR_KEY)
    if chosen:
        return chosen.rstrip("/")
    base = _conf(spark, CHECKPOINT_DIR_KEY) or spark.sparkContext.getCheckpointDir()
    if base:
        chosen = base.rstrip("/") + "/geopanel-output"
    elif _is_local(spark):
        chosen = tempfile.mkdtemp(prefix="geopanel-output-")
    else:
        raise RuntimeError(
            "set geopanel.output.dir or spark.checkpoint.dir to a shared folder")
    spark.conf.set(OUTPUT_DIR_KEY, chosen)
    return chosen


def output_path(spark: SparkSession, name: str) -> str:
    """Path of one named output table under :func:`output_dir`."""
    return f"{output_dir(spark)}/{name}"


# Spark applications that have the package.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``geopanel`` importable in the Python workers of this session.

    Operators that run Python on executors (archive and shapefile scans)
    call this once per Spark context; it zips the installed package and
    hands it to ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    import geopanel

    pkg_dir = os.path.dirname(os.path.abspath(geopanel.__file__))
    root = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="geopanel-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
