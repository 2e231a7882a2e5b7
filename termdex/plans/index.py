"""A stored index kept as Parquet tables under one root folder.

    <root>/tf/batch=<id>/      stored counts (name, word, counts), one partition per ingest batch
    <root>/df/                 document frequencies (word, df)
    <root>/tfidf/              scores (name, word, tfidf)
    <root>/clouds/bucket=<k>/  pictures (name, svg), spread over hash buckets of the name
    <root>/wordless/           names of documents without words, which no other table but the clouds holds
    <root>/names/              names of the documents that a stream started from, one row each

Appending a batch overwrites only that batch's partition, so writing the same
batch twice leaves the table unchanged.  A table that a job both reads and
replaces (the frequencies during an ingest, the counts during a delete) is
first written to a staging folder of this run and then copied over, so no job
ever reads a half-written table.  Clouds are replaced per hash bucket, leaving
other names' pictures untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termdex import schemas
from termdex.session import fresh_dir

# Hash buckets of the clouds table; a bucket is rewritten when one of its names changes.
CLOUD_BUCKETS = 64

NAMES = T.StructType([T.StructField("name", T.StringType())])
TABLES = {"tf": schemas.TF, "df": schemas.DF, "tfidf": schemas.TFIDF, "clouds": schemas.CLOUDS}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging copies only)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


class CorpusIndex:
    """Handle on an index root; every method is a Spark job or a lazy DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = uuid.uuid4().hex[:8]
        self._report_schemas: dict = {}

    # -- creation -------------------------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "CorpusIndex":
        """Open an index at ``root`` (a new folder under the work folder by default).

        Tables that were never written read as empty; :meth:`clear` writes all
        four empty tables explicitly.
        """
        return cls(spark, root or fresh_dir(spark, "index"))

    def _empty(self, schema: T.StructType) -> DataFrame:
        """An empty frame of ``schema`` built on the JVM side (no Python rows to ship)."""
        return self.spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    def clear(self) -> None:
        """Empty every table, keeping its definition (schema and layout)."""
        for name, schema in TABLES.items():
            empty = self._empty(schema)
            if name == "tf":
                empty = empty.withColumn("batch", F.lit(None).cast("string"))
                empty.write.mode("overwrite").option("partitionOverwriteMode", "static") \
                    .partitionBy("batch").parquet(self.path("tf"))
            elif name == "clouds":
                empty = empty.withColumn("bucket", F.lit(None).cast("int"))
                empty.write.mode("overwrite").option("partitionOverwriteMode", "static") \
                    .partitionBy("bucket").parquet(self.path("clouds"))
            else:
                empty.write.mode("overwrite").parquet(self.path(name))
        for name in ("wordless", "names"):
            self._empty(NAMES).write.mode("overwrite").parquet(self.path(name))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- reads ----------------------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        schema = TABLES[table]
        if not path_exists(self.spark, self.path(table)):
            return self._empty(schema)
        if table == "tf":
            full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
        elif table == "clouds":
            full = T.StructType(schema.fields + [T.StructField("bucket", T.IntegerType())])
        else:
            full = schema
        rows = self.spark.read.schema(full).parquet(self.path(table)).select(*schema.fieldNames())
        return rows.where("name is not null") if table == "clouds" else rows

    def tf(self) -> DataFrame:
        return self.read("tf")

    def tf_batch(self, batch: str) -> DataFrame:
        """Counts of one batch; the partition filter prunes every other batch."""
        if not path_exists(self.spark, self.path("tf")):
            return self._empty(schemas.TF)
        schema = T.StructType(schemas.TF.fields + [T.StructField("batch", T.StringType())])
        return (self.spark.read.schema(schema).parquet(self.path("tf"))
                .where(F.col("batch") == str(batch)).select("name", "word", "counts"))

    def df(self) -> DataFrame:
        return self.read("df")

    def tfidf(self) -> DataFrame:
        return self.read("tfidf")

    def clouds(self) -> DataFrame:
        return self.read("clouds")

    def _read_names(self, table: str) -> DataFrame:
        if not path_exists(self.spark, self.path(table)):
            return self._empty(NAMES)
        return self.spark.read.schema(NAMES).parquet(self.path(table))

    def wordless(self) -> DataFrame:
        """(name): documents without words."""
        return self._read_names("wordless")

    def names(self) -> DataFrame:
        """(name): the names last given to :meth:`keep_names`, without those deleted since."""
        return self._read_names("names")

    def keep_names(self, names: DataFrame) -> None:
        """Store ``names`` apart, so that looking them up need not read the counts."""
        self._put_names("names", names.select("name").distinct())

    def add_wordless(self, names: DataFrame, tf: DataFrame) -> None:
        """Remember those of ``names`` that ``tf`` has no words of, so that a rebuild draws them too."""
        self._put_names("wordless", self.wordless().union(names.select("name")).distinct().join(
            tf.select("name").distinct(), "name", "left_anti"))

    def _put_names(self, table: str, names: DataFrame) -> None:
        staged, path = self._stage(names, table)
        staged.write.mode("overwrite").parquet(self.path(table))
        remove_own(self.spark, path)

    def views(self, prefix: str = "") -> list[str]:
        """Register the four tables as temporary views for SQL; returns the view names.

        Run SQL over them with bound parameters, never by formatting values
        into the text: ``spark.sql("SELECT word, tfidf FROM tfidf WHERE name = :name",
        args={"name": name})``.
        """
        names = []
        for t in TABLES:
            self.read(t).createOrReplaceTempView(prefix + t)
            names.append(prefix + t)
        return names

    def export_clouds(self, names: DataFrame, folder: str) -> None:
        """Write the pictures of ``names`` as files under ``folder``/name=<name>/.

        Only those names' folders are replaced (dynamic partition overwrite);
        exported pictures of other names stay.
        """
        pics = self.read("clouds").join(names.select("name").distinct(), "name", "left_semi")
        (pics.select("name", "svg").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("name").text(folder))

    def counts(self) -> DataFrame:
        """(table_name, row_count) of the four tables."""
        parts = [self.read(t).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writes ---------------------------------------------------------------------------
    def _stage(self, df: DataFrame, label: str) -> tuple[DataFrame, str]:
        path = f"{self.root}/_staging/{label}-{self._run}-{uuid.uuid4().hex[:6]}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def append_tf(self, tf: DataFrame, batch: str) -> None:
        """Add counts as batch ``batch``; writing the same batch again replaces it."""
        (tf.select("name", "word", "counts").withColumn("batch", F.lit(str(batch)))
         .sortWithinPartitions("name", "word").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path("tf")))

    def replace_tf(self, tf: DataFrame, batch: str) -> None:
        """Replace the counts of all batches by ``tf``, which must not read them."""
        (tf.select("name", "word", "counts").withColumn("batch", F.lit(str(batch)))
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("batch").parquet(self.path("tf")))

    def _tf_with_batch(self) -> DataFrame:
        schema = T.StructType(schemas.TF.fields + [T.StructField("batch", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.path("tf"))

    def delete_names(self, names: DataFrame) -> None:
        """Remove every stored row of the given document names (exact match).

        Only the batch partitions that hold one of the names are rewritten
        (staged, then a dynamic partition overwrite).  When a batch would be
        left empty, the whole table is rewritten instead, since an overwrite
        cannot empty a partition it writes no rows to.
        """
        gone = names.select("name").distinct()
        for table in ("wordless", "names"):
            if path_exists(self.spark, self.path(table)):
                self._put_names(table, self._read_names(table).join(gone, "name", "left_anti"))
        if not path_exists(self.spark, self.path("tf")):
            return
        tf = self._tf_with_batch()
        # One small string per affected ingest batch reaches the driver.
        hit = [r.batch for r in tf.join(gone, "name", "left_semi").select("batch").distinct().collect()]
        if not hit:
            return
        kept = tf.where(F.col("batch").isin(hit)).join(gone, "name", "left_anti")
        staged, path = self._stage(kept, "tf-delete")
        left = {r.batch for r in staged.select("batch").distinct().collect()}
        if left == set(hit):
            (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(self.path("tf")))
        else:
            rest, rest_path = self._stage(
                tf.where(~F.col("batch").isin(hit)).unionByName(staged), "tf-rest")
            (rest.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("batch").parquet(self.path("tf")))
            remove_own(self.spark, rest_path)
        remove_own(self.spark, path)

    def replace(self, table: str, rows: DataFrame, reads_itself: bool = False) -> None:
        """Replace the rows of ``df`` or ``tfidf``; staged when ``rows`` reads the same table."""
        cols = TABLES[table].fieldNames()
        rows = rows.select(*cols)
        path = None
        if reads_itself:
            rows, path = self._stage(rows, table)
        rows.write.mode("overwrite").parquet(self.path(table))
        if path:
            remove_own(self.spark, path)

    def put_clouds(self, clouds: DataFrame) -> None:
        """Store one cloud per name, replacing those names' previous clouds only.

        The new pictures are staged first (they are read three times: for the
        touched buckets, the replaced names and the rows themselves), then
        each touched bucket is rewritten with its other names' pictures kept.
        """
        if not path_exists(self.spark, self.path("clouds")):
            self.replace_clouds(clouds)
            return
        new, new_path = self._stage(clouds.select("name", "svg").withColumn("bucket", bucket_of("name")),
                                    "clouds-new")
        old = self.read("clouds").withColumn("bucket", bucket_of("name"))
        touched = new.select("bucket").distinct()
        kept = (old.join(touched, "bucket", "left_semi")
                .join(new.select("name"), "name", "left_anti"))
        staged, path = self._stage(kept.unionByName(new), "clouds")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.path("clouds")))
        remove_own(self.spark, path)
        remove_own(self.spark, new_path)

    def report(self, label: str, rows: DataFrame) -> None:
        """Store a job report (for instance rejected uploads and their status)."""
        rows.write.mode("overwrite").parquet(f"{self.root}/reports/{label}")
        self._report_schemas[label] = rows.schema

    def read_report(self, label: str) -> DataFrame:
        schema = self._report_schemas.get(label)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(f"{self.root}/reports/{label}")

    def replace_clouds(self, clouds: DataFrame) -> None:
        """Replace every stored cloud."""
        rows = clouds.select("name", "svg").withColumn("bucket", bucket_of("name"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("bucket").parquet(self.path("clouds")))

    def drop_clouds(self, names: DataFrame) -> None:
        """Remove the clouds of ``names`` (column ``name``), rewriting only the buckets that hold one.

        A bucket that would be left empty keeps one row without a name, since an
        overwrite can't empty a partition it writes no rows to; reads skip that row.
        """
        if not path_exists(self.spark, self.path("clouds")):
            return
        old = self.read("clouds").withColumn("bucket", bucket_of("name"))
        gone = names.select("name").distinct()
        hit = old.join(gone, "name", "left_semi").select("bucket").distinct()
        kept = old.join(hit, "bucket", "left_semi").join(gone, "name", "left_anti").select("name", "svg", "bucket")
        marks = hit.select(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("svg"), "bucket")
        staged, path = self._stage(kept.union(marks), "clouds")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.path("clouds")))
        remove_own(self.spark, path)


def bucket_of(name_col: str):
    return F.pmod(F.xxhash64(F.col(name_col)), F.lit(CLOUD_BUCKETS)).cast("int")


def import_tables(spark: SparkSession, tf: DataFrame, df: DataFrame | None = None,
                  root: str | None = None) -> CorpusIndex:
    """Create an index holding the given stored counts and, optionally, frequencies."""
    idx = CorpusIndex.create(spark, root)
    idx.append_tf(tf, "imported")
    if df is not None:
        idx.replace("df", df)
    return idx
