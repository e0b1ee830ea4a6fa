"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a queue in shuffled order. A document's virtual
finish time is the number of words its source has sent when it is through,
divided by the source's target; all sources reach time 1 when they have sent
their targets. Sorting all documents by finish time interleaves the sources in
proportion, and cutting that order at time 1 spends the whole budget. A source
with a target above its size sends its queue again, up to a set number of times.

The running sums never gather a source in one task: a queue is cut into 4,096
stretches by the shuffling hash, and a stretch starts at the sum of those before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwise.llm.storage import row_address, saved, with_files

STRETCH_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``sources(source, source_size, weight)`` with ``target double`` added.

    The targets share the sum of all sizes by weight. None is above
    ``most_repeats`` times its source's size; what a source cannot take is shared
    by the others in the same way. A weight that is null, zero or less takes nothing.
    """
    usable = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    # One row for each source. Sources that fill up first come first; the level is what each unit of weight gets.
    filled = Window.orderBy(F.try_divide(limit, usable).asc_nulls_last(), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum(usable).over(everything) - F.coalesce(F.sum(usable).over(before), F.lit(0.0))
    level = sources.withColumn("_level", F.when(usable > 0, F.try_divide(left, weights)))
    level = level.withColumn("_level", F.coalesce(F.max("_level").over(everything), F.lit(0.0)))
    return level.withColumn("target", F.least(limit, F.col("_level") * usable)).drop("_level")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights in turn from ``cycle`` for the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def mixing_plan(docs: DataFrame, weigh=cycled_weights, most_repeats: int = 3, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, source, size, source_size, target, times, sent, address``.

    ``weigh`` adds a column ``weight`` to the table ``(source, source_size)``.
    ``times`` says how often the mix takes the document; the last document of a
    source is taken if at least half of it fits. ``sent`` counts its source's words
    up to its end. A null source is a source. Equal seeds and rows give equal plans.
    """
    docs = with_files(docs)
    text = F.col(text_col)
    queued = saved(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("place"), F.xxhash64(text).alias("content"), row_address(docs).alias("address"),
        ).withColumn("stretch", F.shiftrightunsigned("place", 64 - STRETCH_BITS)),
        "queued",
    )
    stretches = saved(queued.groupBy("source", "stretch").agg(F.sum("size").alias("words")), "stretches")
    targets = source_targets(weigh(stretches.groupBy("source").agg(F.sum("words").alias("source_size"))), most_repeats)
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("source", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    starts = starts.alias("s").join(F.broadcast(targets).alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").alias("its_source"), F.col("stretch").alias("its_stretch"), "before", "source_size", "target"
    )
    in_stretch = Window.partitionBy("source", "stretch").orderBy("place", "doc_id", "size", "content", "address")
    sent = queued.withColumn("own", F.sum("size").over(in_stretch.rowsBetween(Window.unboundedPreceding, 0)))
    sent = sent.join(starts, F.expr("source <=> its_source AND stretch = its_stretch")).withColumn("sent", F.col("before") + F.col("own"))
    fits = [((F.col("sent") + k * F.col("source_size") - F.col("size") / 2) <= F.col("target")).cast("int") for k in range(most_repeats)]
    return sent.withColumn("times", sum(fits[1:], fits[0])).select(
        "doc_id", "source", "size", "source_size", "target", "times", "sent", "address"
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as ``mixing_plan`` takes them, repeats included, in order of finish time.

    All columns stay as they are. Documents without words finish with the one before.
    """
    docs = with_files(docs)
    plan = mixing_plan(docs, **options).where("times > 0")
    turns = plan.select("address", "source_size", "sent", "target", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("pass"))
    finish = F.coalesce(F.try_divide(F.col("sent") + F.col("pass") * F.col("source_size"), F.col("target")), F.lit(0.0))
    turns = saved(turns.select("address.*", finish.alias("finish")), "turns")
    packed = docs.select(F.struct("*").alias("doc"), row_address(docs).alias("address")).select("doc", "address.*")
    return packed.join(turns, ["file", "row"]).orderBy("finish", "file", "row").select("doc.*")
