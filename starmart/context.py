"""Where jobs keep the files they write between steps.

Jobs that cut lineage, publish outputs or keep state need a folder that every
executor can reach and that outlives one application.  On a cluster that
folder is the one named by ``spark.checkpoint.dir``; this module reads it from
the session.  Only when the session names none does it choose one itself,
under the session's warehouse directory (the cluster's shared table storage).
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_starmart_checkpoints"
# Bumped whenever the layout or meaning of kept state changes, so a newer
# library never resumes from state an older one wrote.
STATE_FORMAT = "v3"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared, stable checkpoint folder of this session.

    ``DataFrame.checkpoint`` also needs the SparkContext's checkpoint
    directory; it is set to the same folder when it is still unset.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if not root and current:
        # Spark appends one folder per application; the stable root is its parent.
        root = posixpath.dirname(current.rstrip("/"))
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse.rstrip("/"), _FALLBACK_SUBDIR)
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's outputs and state under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "starmart", job)


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder unique to this run of ``job``; nothing else writes there."""
    return posixpath.join(job_dir(spark, job), "runs", uuid.uuid4().hex)


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for the state of ``job`` fed from ``source``.

    Incremental and streaming jobs keep targets, logs and checkpoints here;
    each input source gets its own folder so their states never mix.
    """
    return posixpath.join(job_dir(spark, job), STATE_FORMAT, source_tag(source))


def source_tag(source: str) -> str:
    """A short name for an input folder, the same in every run."""
    return hashlib.sha256(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
