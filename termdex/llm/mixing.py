"""Mixing sources to target weights, with a limit on how often a text is repeated.

Each source's share of the mix follows its weight.  A source can give at most
``max_epochs`` times its size; what it can't give is shared out again by weight
among the others, until no source is above its limit.  Everything is a built-in
Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termdex.session import materialize

# Slices of a source in seeded order; a fractional repetition ends within one of them.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked(values: DataFrame, column: str) -> DataFrame:
    """``values`` with ``rank``, from 0, in the order of ``column``, nulls last.

    Rows are sorted by range, and only the number of rows of each range is summed up.
    """
    order = F.col(column).asc_nulls_last()
    placed = materialize(
        values.repartitionByRange(order).sortWithinPartitions(order).select(
            "*", F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")), "ranks")
    before = placed.groupBy("_range").count().select("_range", F.expr(
        "sum(count) over (order by _range rows between unbounded preceding and current row) - count")
        .alias("_before"))
    return placed.join(before, "_range").withColumn("rank", F.col("_before") + F.col("_at")) \
        .drop("_range", "_at", "_before")


def targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to the sources (source, source_size, weight), summing to ``total``.

    Water-filling: while sources exceed ``max_epochs`` times their size, they are
    held at that limit and the rest is divided again by weight.  If all sources
    together can't give ``total``, each gives its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, held = None, -1
    while True:
        over = F.lit(False) if level is None else F.col("weight") * F.lit(level) >= limit
        got = sources.agg(F.count_if(over), F.sum(F.when(over, limit)),
                          F.sum(F.when(~over, F.col("weight").cast("double")))).first()
        if got[0] == held or not got[2]:
            break
        held, level = got[0], max(0.0, total - (got[1] or 0.0)) / got[2]
    share = F.lit(None).cast("double") if level is None else F.col("weight") * F.lit(level)
    return sources.withColumn("target", F.coalesce(F.least(share, limit), F.lit(0.0)))


def mix(docs: DataFrame, weights: DataFrame, total: float | None = None, share: float = 1.0,
        max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has doc_id, source and size, and keeps its other columns;
    ``weights`` has source and weight, a null source being one of its own.  ``total`` defaults to ``share`` times all
    sizes.  Each source is taken whole as often as its target allows.  The rest
    is a part of it in seeded order; documents in the slice where that part ends
    give their first words.  Added columns: source_size, target, ``repeats``
    (whole repetitions), ``first_words`` (words of one more) and ``taken``
    (words in all).  Sources without a weight give nothing, and rows that repeat count each.
    """
    cell = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)).cast("int")
    docs = docs.withColumn("_slice", cell)
    cells = materialize(docs.groupBy("source", "_slice").agg(F.sum("size").alias("size")), "slices")
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("_source"), "weight")
    sources = materialize(
        sources.join(w, sources.source.eqNullSafe(w._source), "left").drop("_source")
        .withColumn("weight", F.coalesce("weight", F.lit(0))), "sources")
    if total is None:
        total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    plan = targets(sources, total, max_epochs).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0)).withColumn(
        "_part", F.col("target") - F.col("_whole") * F.col("source_size")).select(
        F.col("source").alias("_source"), "source_size", "target", "_whole", "_part")
    # The slice in which each source's part ends, and the share of it that is taken.
    upto = cells.withColumn("_upto", F.expr("sum(size) over (partition by source order by _slice)"))
    last = upto.join(plan, upto.source.eqNullSafe(plan._source)).where("_upto > _part and size > 0") \
        .groupBy("_source").agg(F.min(F.struct(
            "_slice", ((F.col("_part") - F.col("_upto") + F.col("size")) / F.col("size"))
            .alias("share"))).alias("_last")).withColumnRenamed("_source", "_s")
    # Written, so that its size is known: a small plan is broadcast and no text is shuffled.
    plan = materialize(plan.join(last, plan._source.eqNullSafe(last._s), "left").drop("_s"), "plan")
    taken = docs.join(plan, docs.source.eqNullSafe(plan._source), "left")
    before = F.coalesce(F.col("_slice") < F.col("_last._slice"), F.lit(False))
    at = F.coalesce(F.col("_slice") == F.col("_last._slice"), F.lit(False))
    return taken.withColumn("repeats", (F.col("_whole") + before.cast("int")).cast("int")).withColumn(
        "first_words", F.when(at, F.round(F.col("size") * F.col("_last.share"))).otherwise(0)
        .cast("long")).withColumn(
        "taken", F.col("repeats") * F.col("size") + F.col("first_words")).drop(
        "_slice", "_source", "_whole", "_part", "_last")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Weights for the distinct sources in code-point order, null last, repeating ``cycle``."""
    names = sources.select("source").distinct()
    place = F.pmod(F.col("rank"), F.lit(len(cycle))).cast("int") + 1
    return ranked(names, "source").select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), place).alias("weight"))


def _chosen_at_the_end(mixed: DataFrame) -> DataFrame:
    """(source, doc_id) of documents taken in part that are taken whole, the others being left out.

    In seeded order, they fill up what their source's part has left, to within half a
    document.  Only ids and sizes are ordered, of one slice of each source.
    """
    ends = mixed.where("first_words > 0").groupBy("source", "doc_id").agg(
        F.sum("size").alias("size"), F.sum("first_words").alias("first_words"))
    source = Window.partitionBy("source")
    upto = F.sum("size").over(source.orderBy(F.xxhash64("doc_id"), "doc_id"))
    room = F.sum("first_words").over(source)
    return materialize(ends.withColumn("left", room - upto + F.col("size") / 2).where("left >= 0").select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_doc_id")), "last-of-the-mix")


def repeated(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` (doc_id, source, text), each as often as ``mix`` takes it.

    Texts stay whole: one that the mix takes in part is taken or left out.  Columns of
    ``docs`` come back as they were, whatever their names.  ``options`` are those of ``mix``.
    """
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row"))
    mixed = mix(rows, weights, **options)
    last = _chosen_at_the_end(mixed.drop("row"))
    ends = mixed.where("first_words > 0")
    ends = ends.join(last, ends.source.eqNullSafe(last._source) & ends.doc_id.eqNullSafe(last._doc_id), "left_semi")
    every = mixed.where("repeats > 0").select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row")
    return every.union(ends.select("row")).select("row.*")
