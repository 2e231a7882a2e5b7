"""Schemas of the index tables and of the raw service tables."""

from pyspark.sql import types as T

# Stored word counts: one row per (name, word).
TF = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("counts", T.LongType()),
])

# Stored document frequencies: one row per word.
DF = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("df", T.LongType()),
])

# Stored scores: one row per (name, word), 'global' included.
TFIDF = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("tfidf", T.DoubleType()),
])

# One picture per name.
CLOUDS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("svg", T.StringType()),
])

# Word placement of a cloud.
LAYOUT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("font_size", T.IntegerType()),
    T.StructField("rotated", T.BooleanType()),
    T.StructField("shade", T.IntegerType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CLOUD_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

# Name of the corpus-wide pseudo-document; reserved, never a real document.
GLOBAL = "global"
