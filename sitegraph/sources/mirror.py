"""List the documents already in a mirror on a shared file system.

Spark's file sources skip names that start with ``_`` or ``.``, which would
hide ``_index`` markers and temporary files, so the executors list the
directories themselves.  They go down one level at a time: the directories
found on a level are dealt over all tasks before the next, so neither a site
with most of the files nor one deep directory is left to a single task.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitegraph.session import checkpoint_root, ship_package

# ``name`` is NULL for a directory still to be listed, ``site_folder`` for the mirror's root.
ENTRIES = "site_folder string, dir string, name string"
ENTRIES_AT_ONCE = 10_000


def _entries(root: str, site_folder: str | None, directory: str) -> Iterator[tuple[str, str, str | None]]:
    """The files and directories right in one directory; links are neither."""
    path = root if site_folder is None else os.path.join(root, site_folder, "crawled", directory)
    if not os.path.isdir(path):
        return
    with os.scandir(path) as found:
        for entry in found:
            if entry.is_dir(follow_symlinks=False):
                if site_folder is None:
                    yield entry.name, "", None
                else:
                    yield site_folder, f"{directory}/{entry.name}".lstrip("/"), None
            elif site_folder is not None and entry.is_file(follow_symlinks=False):
                yield site_folder, directory, entry.name


def _lister(root: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch["site_folder"].to_pylist(), batch["dir"].to_pylist())
            found = (entry for place in places for entry in _entries(root, *place))
            for part in batched(found, ENTRIES_AT_ONCE):
                columns = [pa.array(column, pa.string()) for column in zip(*part)]
                yield pa.RecordBatch.from_arrays(columns, names=["site_folder", "dir", "name"])

    return run


def scan_mirror(spark: SparkSession, root: str, parallelism: int | None = None) -> DataFrame:
    """One row per regular file below any ``<root>/*/crawled/``: its site
    folder, the ``/``-separated directory inside ``crawled`` (empty at the
    top) and its name, markers and temporary files included."""
    ship_package(spark)
    checkpoint_root(spark)
    tasks = parallelism or spark.sparkContext.defaultParallelism
    level = spark.createDataFrame([(None, "", None)], ENTRIES)
    levels = []
    while not levels or not level.isEmpty():
        # Each level is listed once, whatever is read from it later.
        found = level.repartition(tasks).mapInArrow(_lister(root), ENTRIES).checkpoint()
        levels.append(found.filter("name IS NOT NULL"))
        level = found.filter("name IS NULL")
    return reduce(DataFrame.unionByName, levels)
