"""Small file-system checks through the cluster's Hadoop file system.

Only metadata goes through the driver here: does a path exist, which
sub-folders does a folder hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegraph.session import new_work_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files in ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that is there)."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a job's settings."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_and_path(spark, path)
    source = fs.open(p)
    text = bytes(source.readAllBytes()).decode()
    source.close()
    return text


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new work folder and read back.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clustered_by(df, cols: list[str]):
    """``df`` with its rows gathered by ``cols`` before a write partitioned
    by those columns.

    Without it every task opens a file in every partition folder it holds
    rows for, which for many sites means many tiny files per write.  The
    rebalance shuffle puts each folder's rows in few tasks, and adaptive
    execution splits a folder that holds a large share of the rows (a hot
    site) over several tasks and merges small ones.
    """
    return df.hint("rebalance", *cols)
