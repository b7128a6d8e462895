"""Tables replaced by whole committed versions.

A master table that is rewritten from its own previous state cannot be
overwritten in place (Spark would read and delete the same files).  Each
update is therefore written as the next version folder ``v=<n>``; Spark's
job commit writes ``_SUCCESS`` only once every file of the version is in
place, so the current table is the highest committed version.  A run
stopped mid-write leaves an uncommitted folder that readers ignore and the
next run overwrites.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v=(\d+)$")
COMMITTED = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _version_folders(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version numbers under ``root``, and whether each one's write has committed."""
    fs, hroot, jvm = _fs(spark, root)
    found = {}
    for status in fs.listStatus(hroot) if fs.exists(hroot) else ():
        m = _VERSION_DIR.match(status.getPath().getName())
        if m:
            found[int(m.group(1))] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMITTED))
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed."""
    return sorted(v for v, committed in _version_folders(spark, root).items() if committed)


def newest_folder(spark: SparkSession, root: str) -> int:
    """The highest version number under ``root``, committed or not; 0 if there is none."""
    return max(_version_folders(spark, root), default=0)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    fs, hpath, _ = _fs(spark, path)
    fs.createNewFile(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def rename_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Give the files in ``folder`` that end in ``old`` the ending ``new``."""
    fs, hfolder, jvm = _fs(spark, folder)
    for status in fs.listStatus(hfolder):
        name = status.getPath().getName()
        if name.endswith(old):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(hfolder, name.removesuffix(old) + new))


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, f"v={version}"))


def write_version(df: DataFrame, root: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` (replacing an uncommitted attempt)."""
    path = posixpath.join(root, f"v={version}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
