"""The upload job fed by a folder of text files instead of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.operators.frequencies import term_frequency
from termdex.operators.tokens import text_words
from termdex.plans import jobs
from termdex.plans.index import CorpusIndex
from termdex.schemas import GLOBAL
from termdex.functions.names import has_text_extension, stem_first_dot, stem_last_dot
from termdex.session import materialize
from termdex.sources.files import TEXT_GLOB, list_files, read_text_files, root_path


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """(name, line) of every file under ``folder``; the name is the file name up to its first '.'."""
    return read_text_files(spark, folder).select("name", "line")


def list_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file_name, size_bytes) of every file under ``folder``."""
    return list_files(spark, folder)


def folder_documents(spark: SparkSession, folder: str, stored_names: DataFrame,
                     label: str = GLOBAL, max_bytes: int | None = None,
                     last_dot: bool = False) -> tuple[DataFrame, DataFrame]:
    """Admitted text files as new documents, and the status of every file.

    A file is rejected when its last extension isn't 'txt' in any case
    ('extension'), when it begins with '_' or '.', which Spark doesn't read
    ('hidden'), when it is larger than ``max_bytes`` ('size'), or when its name is
    empty or reserved ('reserved'), already stored ('stored'), or taken by a file
    whose path sorts first ('repeat').  An empty file is a document without words.
    ``last_dot`` names a file up to its last '.' instead of its first.
    Returns (lines of accepted files: name, line) and (path, file_name, name, status).
    """
    stem = stem_last_dot("file_name") if last_dot else stem_first_dot("file_name")
    stored = stored_names.select("name").distinct().withColumn("is_stored", F.lit(True))
    too_large = F.lit(False) if max_bytes is None else F.col("size_bytes") > max_bytes
    files = list_files(spark, folder).withColumn("name", stem).join(stored, "name", "left").withColumn(
        "problem", F.when(~has_text_extension("file_name"), "extension")
        .when(F.col("file_name").rlike("^[_.]"), "hidden").when(too_large, "size")
        .when((F.col("name") == "") | (F.col("name") == label), "reserved")
        .when(F.col("is_stored"), "stored"))
    first = files.where("problem is null").groupBy("name").agg(F.min("path").alias("first_path"))
    repeat = F.when(F.col("path") > F.col("first_path"), "repeat").otherwise("accepted")
    status = materialize(files.join(first, "name", "left").select(
        "path", "file_name", "name", F.coalesce("problem", repeat).alias("status")), "folder-files")

    # Spark gives a file's place as an encoded URI, so files are matched by their path below the folder.
    top = root_path(folder) + "/"

    def below(path: Column) -> Column:
        return F.substring(path, F.locate(top, path) + len(top), F.length(path))

    uri = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", TEXT_GLOB)
             .text(folder).select(below(uri).alias("place"), F.col("value").alias("line")))
    accepted = status.where(F.col("status") == "accepted").select(below(F.col("path")).alias("place"), "name")
    return lines.join(accepted, "place").select("name", "line"), status


def ingest_folder(spark: SparkSession, folder: str, index: CorpusIndex,
                  draw: bool = True) -> DataFrame:
    """List, admit, name, count and ingest the text files under ``folder`` as one batch."""
    lines, status = folder_documents(spark, folder, index.tf())
    index.report("folder_uploads", status)
    new = term_frequency(text_words(lines, text_col="line"))
    return jobs.ingest(index, new, batch="folder", draw=draw,
                       names=status.where(F.col("status") == "accepted").select("name"))
