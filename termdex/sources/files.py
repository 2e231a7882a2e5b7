"""Folders of uploaded text files.

Every file is one document.  Its lines are read with Spark's text source,
which ends a line at '\\n', '\\r\\n' or a lone '\\r' and keeps none of them; the
document name comes from the file name recorded in the scan metadata.  Like
all Spark file sources, files whose names start with '_' or '.' are skipped
and an empty file yields no rows.

File systems take names of up to 255 bytes.  A longer one is kept as a chain of folders,
``start~/~end.txt``, and reads back whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termdex.functions.names import stem_first_dot, stem_last_dot
from termdex.session import materialize

# Glob that admits the last extension 'txt' in any case.
TEXT_GLOB = "*.[tT][xX][tT]"

FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])


# Characters of an ASCII name that one part of a chain holds, and what joins the parts.
PART, JOINT = 200, "~/~"


def stored_name(name: str) -> str:
    """Where a file of this safe name lies below its folder."""
    if len(name) <= 255:
        return name
    return JOINT.join(name[max(0, end - PART):end] for end in reversed(range(len(name), 0, -PART)))


def whole_name(path: Column) -> Column:
    """The name of the file at ``path``, put together where it is kept in parts."""
    return F.substring_index(F.replace(path, F.lit(JOINT), F.lit("")), "/", -1)


def _decoded_file_name() -> Column:
    # The metadata path is percent-encoded; '+' is literal in it.
    return whole_name(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def read_text_files(spark: SparkSession, root: str, glob: str | None = None,
                    last_dot: bool = False) -> DataFrame:
    """(name, file_name, line): every line of every file under ``root``, recursively.

    ``glob`` restricts file names (for instance :data:`TEXT_GLOB`); the name is
    the file name up to its first '.', or its last with ``last_dot``.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(root)
    file_name = _decoded_file_name()
    stem = stem_last_dot(file_name) if last_dot else stem_first_dot(file_name)
    return lines.select(stem.alias("name"), file_name.alias("file_name"),
                        F.col("value").alias("line"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, file_name, size_bytes) of every file under ``root``, empty files included.

    Spark's file sources drop empty files, so tasks list the folders, one level
    of the tree at a time.  A folder that cannot be read lists as empty.
    """
    level = spark.createDataFrame([(root_path(root),)], "path string")
    found = None
    while True:
        listed = materialize(_listed(level, root), "listing")
        files = listed.where("size_bytes is not null")
        found = files if found is None else found.unionByName(files)
        level = listed.where("size_bytes is null").select("path")
        if level.isEmpty():
            return found.withColumn("file_name", whole_name(F.col("path")))


def root_path(root: str) -> str:
    """The path of a folder within its file system."""
    return FileSystem.from_uri(root)[1].rstrip("/")


def _listed(folders: DataFrame, root: str) -> DataFrame:
    """Entries directly in ``folders`` (path); a folder among them has no size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                try:
                    entries = system.get_file_info(FileSelector(folder))
                except OSError:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array([e.path for e in entries], pa.string()),
                     pa.array([e.base_name for e in entries], pa.string()),
                     pa.array([None if e.type == FileType.Directory else e.size for e in entries],
                              pa.int64())], names=FILES.fieldNames())

    tasks = int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return folders.repartition(tasks, "path").mapInArrow(run, FILES)
