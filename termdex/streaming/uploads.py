"""The upload job as a stream.

Requests and uploaded lines arrive as two streams (for instance new Parquet
files in two folders).  They are unioned into one stream and handled by
``foreachBatch``.  Rows that repeat, in one batch or a later one, are dropped
before, by keys in Spark's state store, so a batch need not read earlier ones to
know what is new.  Each micro-batch:

1. records its requests, the uploads its lines belong to and the word counts of
   the lines, each under ``batch=<id>`` in a state folder, overwriting that
   partition so a replayed batch changes nothing;
2. recomputes which uploads are accepted from every request seen so far (a
   name goes to its smallest request id, however requests were batched) and
   sums the per-batch counts of those uploads into documents;
3. rewrites the stored counts of the documents touched in this batch (names
   whose holder changed or whose holder got new lines), one hash bucket of
   names at a time; then the stored frequencies (snapshot plus the streamed
   documents holding each word), the arrival-order scores from the first
   changed upload's id range on, the reject report and the clouds of the
   touched documents.

Progress and the keys seen live in the stream checkpoint; everything else lives in
tables, where deletes and rebuilds can reach it.  The results do not depend on
batch boundaries, replays, lines arriving before their request, or restarts.  Line counts are read only for the touched
buckets and scores only for the id ranges that can change; the accepted set
(one row per upload) and the frequencies (one row per word) are recomputed
per batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termdex import schemas
from termdex.functions.text import tokens
from termdex.operators import arrival, uploads
from termdex.operators.frequencies import df_merge
from termdex.operators.clouds import with_empty_clouds
from termdex.operators.scoring import TOP_K, score_documents
from termdex.plans.index import CorpusIndex, import_tables, path_exists
from termdex.plans.jobs import draw_clouds
from termdex.schemas import GLOBAL
from termdex.session import materialize

ARRIVAL = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LINE_UPLOADS = T.StructType([T.StructField("upload_id", T.LongType())])

LINE_COUNTS = T.StructType([T.StructField("upload_id", T.LongType()),
                            T.StructField("word", T.StringType()),
                            T.StructField("counts", T.LongType()),
                            T.StructField("ubucket", T.IntegerType()),
                            T.StructField("batch", T.LongType())])

CLOUD_UPDATES = T.StructType([T.StructField("name", T.StringType()),
                              T.StructField("request_id", T.LongType()),
                              T.StructField("words", T.LongType()),
                              T.StructField("batch", T.LongType())])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Hash buckets of names (documents) and of upload ids in the stream state.
STATE_BUCKETS = 64
# Upload ids per partition of the stored arrival scores.
SCORE_RANGE = 1024

SCORES = T.StructType(schemas.TFIDF.fields + [T.StructField("srange", T.LongType())])


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder``, optionally restricted to file names matching ``glob``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def arrivals(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Both streams as one, in the :data:`ARRIVAL` layout, every request and line once."""
    requests = requests.dropDuplicates(["request_id"])
    lines = lines.dropDuplicates(["upload_id", "line_no"])
    r = requests.select(F.lit("request").alias("source"), "request_id", "at", "kind", "file_path",
                        "size_bytes", F.lit(None).cast("long").alias("upload_id"),
                        F.lit(None).cast("long").alias("line_no"),
                        F.lit(None).cast("string").alias("line"))
    ln = lines.select(F.lit("line").alias("source"), F.lit(None).cast("long").alias("request_id"),
                      F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("string").alias("kind"),
                      F.lit(None).cast("string").alias("file_path"),
                      F.lit(None).cast("long").alias("size_bytes"), "upload_id", "line_no", "line")
    return r.unionByName(ln)


@dataclass
class UploadStreamJob:
    """State and outputs of one stream of uploads against a stored index."""

    spark: SparkSession
    index: CorpusIndex
    base_df: DataFrame
    state: str
    label: str = GLOBAL
    draw: bool = True
    buckets: int = STATE_BUCKETS
    score_range: int = SCORE_RANGE
    outputs: set = field(default_factory=lambda: {"tf", "df", "scores", "arrival", "clouds"})

    def _part(self, name: str) -> str:
        return f"{self.state}/{name}"

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self._part(name)))

    def _read(self, name: str, schema: T.StructType, upto: int, first: int = 0) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
        return (self.spark.read.schema(full).parquet(self._part(name))
                .where(F.col("batch").between(first, upto)).drop("batch"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function."""
        batch = batch.persist()
        try:
            self._record(batch, batch_id)
        finally:
            batch.unpersist()
        self._refresh(batch_id)

    # step 1
    def _record(self, batch: DataFrame, batch_id: int) -> None:
        reqs = batch.where(F.col("source") == "request").select(*schemas.REQUESTS.fieldNames())
        self._write(reqs, "requests", batch_id)
        lines = batch.where(F.col("source") == "line").select("upload_id", "line_no", "line")
        self._write(lines.select("upload_id").distinct(), "line_uploads", batch_id)
        counts = (lines.where(F.col("line").isNotNull())
                  .select("upload_id", F.explode(tokens("line")).alias("word"))
                  .groupBy("upload_id", "word").agg(F.count(F.lit(1)).alias("counts"))
                  .withColumn("ubucket", _bucket("upload_id", self.buckets)))
        (counts.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ubucket", "batch")
         .parquet(self._part("line_counts")))

    # steps 2 and 3
    def _refresh(self, batch_id: int) -> None:
        spark, index = self.spark, self.index
        reqs = self._read("requests", schemas.REQUESTS, batch_id)
        status = uploads.reject_duplicates(reqs, index.names(), self.label)
        index.report("stream_uploads", status)
        acc = (index.read_report("stream_uploads").where(F.col("status") == "accepted")
               .select("request_id", "name", _bucket("name", self.buckets).alias("nbucket")))
        # An upload changes with its request or with further lines, so a replayed batch finds the same ones.
        arrived = (self._read("requests", schemas.REQUESTS, batch_id, batch_id).select("request_id")
                   .union(self._read("line_uploads", LINE_UPLOADS, batch_id, batch_id)))
        changed = materialize(acc.join(arrived, "request_id", "left_semi"), "stream-changed")
        first_changed = changed.agg(F.min("request_id")).first()[0]
        # At most `buckets` small integers reach the driver.
        nbuckets = sorted(r.nbucket for r in changed.select("nbucket").distinct().collect())
        if nbuckets:
            self._rewrite_buckets(batch_id, acc, nbuckets, changed)
        if "arrival" in self.outputs and first_changed is not None:
            self._rescore_from(acc, first_changed)

    def _rescore_from(self, acc: DataFrame, first_changed: int) -> None:
        """Rewrite the arrival scores of every upload from ``first_changed``'s range on.

        A document's score depends only on the documents that arrived up to it,
        so ranges before the first changed upload keep their stored scores.
        Earlier documents enter only through a per-word count; the ordered work
        covers the rewritten ranges alone.  Documents are read from the stored
        streamed counts, not recomputed from the line counts.
        """
        spark, index, width = self.spark, self.index, self.score_range
        start = (first_changed // width) * width
        tf_schema = T.StructType(schemas.TF.fields + [T.StructField("batch", T.StringType())])
        streamed = (spark.read.schema(tf_schema).parquet(index.path("tf"))
                    .where(F.col("batch").startswith("stream-")).drop("batch")
                    .join(acc.select("name", F.col("request_id").alias("seq")), "name"))
        earlier = (streamed.where(F.col("seq") < start).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("df")))
        base = (self.base_df.select("word", "df").unionByName(earlier)
                .groupBy("word").agg(F.sum("df").alias("df")))
        later = streamed.where(F.col("seq") >= start)
        scores = (arrival.tfidf_at_arrival(later, base, keep_seq=True)
                  .withColumn("srange", F.expr(f"seq div {int(width)}")).drop("seq"))
        path = self._part("arrival_scores")
        scores = materialize(scores, "stream-scores")
        written = {r.srange for r in scores.select("srange").distinct().collect()}
        stale = set()
        if path_exists(spark, path):
            stale = {r.srange for r in spark.read.schema(SCORES).parquet(path)
                     .where(F.col("srange") >= start // width).select("srange").distinct().collect()}
        if stale - written:
            # A range lost all its documents; rewrite the whole table from the staged rows.
            kept = spark.read.schema(SCORES).parquet(path).where(F.col("srange") < start // width)
            rows = materialize(kept.unionByName(scores), "stream-scores-all")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static") \
                .partitionBy("srange").parquet(path)
        else:
            scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("srange").parquet(path)

    def _docs(self, holders: DataFrame, batch_id: int, ubuckets: list | None) -> DataFrame:
        """(name, word, counts, upload_id) of the holder uploads, from the recorded line counts."""
        counts = self.spark.read.schema(LINE_COUNTS).parquet(self._part("line_counts")) \
            .where(F.col("batch") <= batch_id)
        if ubuckets is not None:
            counts = counts.where(F.col("ubucket").isin(ubuckets))
        per_upload = counts.groupBy("upload_id", "word").agg(F.sum("counts").alias("counts"))
        return per_upload.join(holders.select(F.col("request_id").alias("upload_id"), "name"),
                               "upload_id")

    def _rewrite_buckets(self, batch_id: int, acc: DataFrame, nbuckets: list,
                         changed: DataFrame) -> None:
        """Recompute the documents of the touched name buckets, then the frequencies.

        Only partitions ``batch=stream-<bucket>`` of the touched buckets are
        rewritten, from the recorded line counts of their holders (the
        partition filters prune the rest), so writing the same batch again
        gives the same rows.  Frequencies are then the stored ones plus the
        presence of every streamed document.
        """
        spark, index = self.spark, self.index
        holders = acc.where(F.col("nbucket").isin(nbuckets)).withColumn(
            "ubucket", _bucket("request_id", self.buckets))
        # At most `buckets` small integers reach the driver.
        ubuckets = sorted(r.ubucket for r in holders.select("ubucket").distinct().collect())
        docs = materialize(self._docs(holders, batch_id, ubuckets)
                           .withColumn("nbucket", _bucket("name", self.buckets)), "stream-docs")
        parts = [f"stream-{b}" for b in nbuckets]
        tf_schema = T.StructType(schemas.TF.fields + [T.StructField("batch", T.StringType())])
        written = {f"stream-{r.nbucket}" for r in docs.select("nbucket").distinct().collect()}
        existing = set()
        if path_exists(spark, index.path("tf")):
            existing = {r.batch for r in spark.read.schema(tf_schema).parquet(index.path("tf"))
                        .where(F.col("batch").isin(parts)).select("batch").distinct().collect()}
        rows = docs.select("name", "word", "counts",
                           F.concat(F.lit("stream-"), F.col("nbucket").cast("string")).alias("batch"))
        if existing - written:
            # A bucket lost all its rows, and a dynamic overwrite cannot empty a partition.
            kept = (spark.read.schema(tf_schema).parquet(index.path("tf"))
                    .where(~F.col("batch").isin(parts)))
            staged = materialize(kept.unionByName(rows), "stream-tf")
            (staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("batch").parquet(index.path("tf")))
        else:
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(index.path("tf")))
        if {"df", "clouds"} & self.outputs:
            streamed = (spark.read.schema(tf_schema).parquet(index.path("tf"))
                        .where(F.col("batch").startswith("stream-")))
            index.replace("df", df_merge(self.base_df, streamed))
        if self.draw and "clouds" in self.outputs:
            self._draw(batch_id, docs.select("name", "word", "counts"), changed)

    def _draw(self, batch_id: int, docs: DataFrame, changed: DataFrame) -> None:
        """Draw the clouds of the ``changed`` uploads only, and record which they were."""
        docs = docs.join(changed, "name", "left_semi")
        drawn = materialize(draw_clouds(score_documents(docs, self.index.df())), "clouds")
        self.index.put_clouds(with_empty_clouds(drawn, changed))
        words = docs.groupBy("name").agg(F.least(F.count(F.lit(1)), F.lit(TOP_K)).alias("words"))
        self._write(changed.join(words, "name", "left").select(
            "name", "request_id", F.coalesce("words", F.lit(0)).cast("long").alias("words")),
            "cloud_updates", batch_id)

    def cloud_updates(self) -> DataFrame:
        """(name, request_id, batch_id, words): the micro-batch that last drew each upload's cloud."""
        path = self._part("cloud_updates")
        if not path_exists(self.spark, path):
            return self.index._empty(CLOUD_UPDATES).select(
                "name", "request_id", F.col("batch").alias("batch_id"), "words")
        last = self.spark.read.schema(CLOUD_UPDATES).parquet(path).groupBy("name").agg(
            F.max(F.struct("batch", "request_id", "words")).alias("last"))
        return last.select("name", "last.request_id", F.col("last.batch").alias("batch_id"), "last.words")

    def arrival_scores(self) -> DataFrame:
        """(name, word, tfidf) of every streamed upload as of its arrival."""
        path = self._part("arrival_scores")
        if not path_exists(self.spark, path):
            return self.index._empty(schemas.TFIDF)
        return self.spark.read.schema(SCORES).parquet(path).select("name", "word", "tfidf")


def run_upload_stream(spark: SparkSession, requests: DataFrame, lines: DataFrame,
                      stored_tf: DataFrame, stored_df: DataFrame, checkpoint: str | None = None,
                      state: str | None = None, index: CorpusIndex | None = None,
                      outputs: set | None = None, draw: bool = True,
                      available_now: bool = True) -> UploadStreamJob:
    """Start (or resume, given the same checkpoint, state and index) the upload stream.

    ``stored_tf`` seeds a new index; pass None to resume against ``index``.

    With ``available_now`` the call returns once everything available has
    been processed; otherwise it returns the running job's handle after
    starting it, and ``job.query`` is the StreamingQuery.
    """
    if index is None:
        index = import_tables(spark, stored_tf, None)
    elif stored_tf is not None:
        index.append_tf(stored_tf, "imported")
    if stored_tf is not None or not path_exists(spark, index.path("names")):
        index.keep_names(index.tf_batch("imported"))
    base_path = f"{index.root}/_base_df"
    if not path_exists(spark, base_path):
        base = stored_df.select(F.col("word").cast("string").alias("word"),
                                F.col("df").cast("long").alias("df"))
        base.write.mode("overwrite").parquet(base_path)
        index.replace("df", spark.read.schema(schemas.DF).parquet(base_path))
    base_df = spark.read.schema(schemas.DF).parquet(base_path)
    job = UploadStreamJob(spark, index, base_df, state or f"{index.root}/_stream_state",
                          draw=draw, outputs=outputs or {"tf", "df", "arrival", "clouds"})
    return start(job, requests, lines, checkpoint, available_now)


def start(job: UploadStreamJob, requests: DataFrame, lines: DataFrame, checkpoint: str | None = None,
          available_now: bool = True) -> UploadStreamJob:
    """Feed both streams to ``job``; with ``available_now`` wait until all that is there has been processed."""
    spark = job.spark
    writer = (arrivals(requests, lines).writeStream.foreachBatch(job.handle)
              .option("checkpointLocation", checkpoint or f"{job.index.root}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # One key is kept for every line ever seen, so the keys go to disk rather than to memory.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        job.query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    if available_now:
        job.query.awaitTermination()
    return job
