"""Mix document sources to target word counts by entropy balancing.

Every document starts with the same weight. Of all ways to reweight the documents of a source
so that their words add up to its target, entropy balancing takes the one that stays
closest to the start. Its rates are an exponential tilt by document size, here bounded by the
largest number of copies: ``rate = cap * e^x / (cap - 1 + e^x)``, where ``x`` is the source's multiplier
times the document's size. The multipliers are the minimum of a convex dual. Each Newton step sums
its gradient and curvature over all documents. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripwise.llm.text_columns import WORD
from tripwise.session import new_work_dir

MOST_STEPS = 200
PRECISION = 1e-6  # of a source's size
EXACT = "decimal(28,15)"  # sums of these don't depend on the order of rows, so reruns agree
DOCUMENTS_A_CHUNK = 500


def weighted_targets(sizes: DataFrame, cap: int = 3) -> DataFrame:
    """Add ``target`` to a table with ``source`` and ``source_size``, one row a source.

    Sources, ordered by code point with null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share the total size by weight. No target exceeds ``cap`` times its source's size; what
    is cut off is shared again by weight. A source is cut exactly if its limit per weight
    lies below the share per weight of the sources that are not cut, so one pass over the
    sources in the order of that limit finds them all.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(
        W.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    limit = cap * F.col("source_size")
    before = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        W.unboundedPreceding, -1)
    shares = ranked.withColumns({
        "left": F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0)),
        "weights": F.sum("weight").over(W.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0))})
    cut = limit * F.col("weights") <= F.col("left") * F.col("weight")
    rest = shares.withColumn("share", F.max(F.when(~cut, F.col("left") / F.col("weights"))).over(W.partitionBy()))
    return rest.select(*sizes.columns, F.when(cut, limit).otherwise(
        F.col("share") * F.col("weight")).cast("double").alias("target"))


def tilted_rate(multiplier: Column, size: Column, cap: int) -> Column:
    """How often a document is taken; 1 at a multiplier of 0, and ``cap`` for one without limit (null)."""
    tilt = F.exp(-multiplier * size)
    return F.coalesce(cap / (1 + (cap - 1) * tilt), F.lit(float(cap)))


def balanced_multipliers(sized: DataFrame, sources: DataFrame, cap: int = 3) -> DataFrame:
    """Add ``multiplier`` to the ``sources``, so that the tilted rates of their documents meet the targets.

    Documents of one source and size have the same rate and are counted once for all steps. A step
    that leaves the range known to hold the minimum gives way to the middle of that range. A target of
    ``cap`` times the size has no finite multiplier and gets null, as do sources without words.
    """
    open_ = F.col("target") < cap * F.col("source_size")
    counts = (sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("docs")).checkpoint())
    # Measured in mean sizes, multipliers are near 1. Beyond the first range every document is at its limit.
    state = sources.where(open_).select(
        "source", "source_size", (F.col("target") / F.col("source_size")).alias("share"),
        (F.col("source_size") / F.col("source_docs")).alias("mean"), F.lit(0.0).alias("x"),
        (F.col("source_size") * -50.0).alias("low"), (F.col("source_size") * 50.0).alias("high"), F.lit(1.0).alias("error"))
    for _ in range(MOST_STEPS):
        part = F.col("size") * F.col("docs") / F.col("source_size")
        rate = tilted_rate(F.col("x") / F.col("mean"), F.col("size"), cap)
        slope = part * F.col("size") / F.col("mean") * rate * (1 - rate / cap)
        sums = counts.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).groupBy(
            F.col("s.source").alias("source"), *[c for c in state.columns if c not in ("source", "error")]).agg(
            (F.sum((part * rate).cast(EXACT)).cast("double") - F.col("share")).alias("error"),
            F.sum(slope.cast(EXACT)).cast("double").alias("slope"))
        low = F.when(F.col("error") < 0, F.col("x")).otherwise(F.col("low"))
        high = F.when(F.col("error") > 0, F.col("x")).otherwise(F.col("high"))
        reach = 1 + F.abs("x")
        newton = F.col("x") - F.greatest(-reach, F.least(reach, F.coalesce(
            F.col("error") / F.nullif("slope", F.lit(0.0)), F.signum("error") * reach)))
        step = F.when(F.abs("error") <= PRECISION, F.col("x")).when(
            (newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = sums.select("source", "source_size", "share", "mean", step.alias("x"), low.alias("low"),
                            high.alias("high"), "error").checkpoint()
        if not state.where(F.abs("error") > PRECISION).head(1):
            break
    found = state.select(F.col("source").alias("solved"), (F.col("x") / F.col("mean")).alias("multiplier"))
    return sources.join(found, F.col("source").eqNullSafe(F.col("solved")), "left").drop("solved")


def whole_copies(docs: DataFrame, cap: int = 3) -> DataFrame:
    """Round the ``rate`` of each document to whole ``copies``.

    The documents of a source are dealt by hash into chunks of about ``DOCUMENTS_A_CHUNK``, so
    that no task needs a whole source. Within a chunk, from the largest document to the
    smallest, what rounding took too much or too little is carried to the next document.
    """
    chunk = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("source_docs") / DOCUMENTS_A_CHUNK))
    chunks = docs.groupBy("source", chunk.alias("chunk")).agg(
        *[F.first(c).alias(c) for c in ("source_size", "target")],
        F.sort_array(F.collect_list(F.struct("size", "doc_id", "rate")), asc=False).alias("docs"))

    def take(state: Column, doc: Column) -> Column:
        due = doc["rate"] * doc["size"] + state["carry"]
        copies = F.greatest(F.lit(0.0), F.least(F.lit(float(cap)), F.round(
            F.coalesce(due / F.nullif(doc["size"], F.lit(0)), doc["rate"]))))
        return F.struct((due - copies * doc["size"]).alias("carry"),
                        F.concat(state["copies"], F.array(copies.cast("long"))).alias("copies"))

    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<bigint>").alias("copies"))
    dealt = chunks.withColumn("copies", F.aggregate("docs", start, take)["copies"])
    return dealt.select("source_size", "target", F.explode(F.arrays_zip("docs", "copies")).alias("x")).select(
        "x.docs.doc_id", "x.docs.size", "source_size", "target", "x.copies")


def mix_sources(docs: DataFrame, cap: int = 3) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source), ``copies``
    (0 to ``cap``) and ``taken`` (words with repeats) for every row, repeated rows included.
    Null texts have no words; a null source is a source of its own.
    """
    sized = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
                        .cast("long").alias("size")).checkpoint()
    sources = weighted_targets(sized.groupBy(F.col("source")).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_docs")), cap).checkpoint()
    # Spark knows the size of a written table, so it is only sent to all tasks if it is small, and no source is one task.
    path = new_work_dir(docs.sparkSession, "source-rates")
    balanced_multipliers(sized, sources, cap).write.parquet(path)
    sources = docs.sparkSession.read.parquet(path)
    rated = sized.alias("d").join(
        sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "d.*", "s.source_size", "s.source_docs", "s.target",
        tilted_rate(F.col("s.multiplier"), F.col("d.size"), cap).alias("rate"))
    return whole_copies(rated, cap).withColumn("taken", F.col("size") * F.col("copies"))


def take_mix(docs: DataFrame, cap: int = 3) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows with the same ``doc_id`` share their copies equally. Rows without one stay as they are.
    Other columns may have any name.
    """
    mix = (mix_sources(docs.where("doc_id IS NOT NULL"), cap).groupBy("doc_id")
           .agg(F.round(F.avg("copies")).cast("int").alias("copies")))
    taken = docs.select(F.struct("*").alias("doc")).join(mix, F.col("doc.doc_id") == F.col("doc_id"), "left").select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))))
    return taken.select("doc.*")
