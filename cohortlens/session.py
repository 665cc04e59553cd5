"""Session-level locations: where jobs write tables and keep checkpoints.

Both are read from the session so that a cluster's shared storage is used.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cohortlens.outputDir"


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Folder under which jobs write their tables.

    An explicit argument wins, then the ``spark.cohortlens.outputDir`` setting,
    then a ``cohortlens`` folder inside the session's warehouse directory.
    """
    if output_dir:
        return output_dir
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "cohortlens")


def run_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Folder for the tables of one run of a job.

    An explicit argument is used as it is. Otherwise every run gets a new
    folder under the output root, so jobs that run side by side or again never
    replace files that a returned table still reads.
    """
    return output_dir or posixpath.join(output_root(spark), "runs", uuid.uuid4().hex)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses the checkpoint directory already set on the context, else the
    ``spark.checkpoint.dir`` setting, else a folder under the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None) or posixpath.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Default checkpoint location of a streaming job: ``<checkpoint dir>/streams/<name>``.

    Uses the ``spark.checkpoint.dir`` setting itself (the context adds a
    per-session subfolder to it), so a job restarted in a new session with
    the same name resumes from its committed progress.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return posixpath.join(base, "streams", name)
