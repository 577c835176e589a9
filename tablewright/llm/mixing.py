"""Mixing sources to target weights by hash thresholds, without a sort.

Each document has a fixed 48-bit hash.  A source that should give less than all
its words keeps the documents whose hash lies below a threshold.  Histograms of
words by source and hash bucket find it: the bucket where the running sum
crosses the budget is split again by the next hash bits, until it holds single
documents.  Budgets above a source's size repeat the whole source first, so
larger budgets always contain smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import fresh_dir

WEIGHTS = (5, 2, 1)          # by source in code point order, repeating, null last
MOST_REPEATS = 3             # a source gives at most this many times its words
LEVELS, LEVEL_BITS = 3, 16   # 48 hash bits: three histograms of 65,536 buckets a source


def count_words(text: Column) -> Column:
    """Runs of characters other than the space and the control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Target words per source: shares of all words by weight, each at most ``most`` times its own.

    What a full source cannot take goes to the others by weight.  With sources
    in order of the share at which they fill up, the final share per weight is
    the largest, over all sources, of what the fuller ones leave per weight.
    Takes (source, source_size) with one row per source.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))
    full = most * F.col("source_size")
    fuller = Window.orderBy(F.col("full") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    later = fuller.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0))
    return (sizes.select("source", "source_size", weight.alias("weight"), full.alias("full"))
            .withColumn("share", left / F.sum("weight").over(later))
            .withColumn("share", F.max("share").over(everything))
            .select("source", "source_size",
                    F.least(F.col("full").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash below which each source's documents come closest to its ``rest`` of words.

    Adds the column ``below``.  Each level sums words by bucket only inside the
    boundary bucket of the level before.
    """
    state = budgets.withColumn("below", F.lit(0).cast("long")).withColumn("held", F.lit(0).cast("long"))
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        inside = sized.alias("d").join(
            state.select("source", "below").alias("s"), F.expr("d.source <=> s.source")
        ).where(F.expr(f"shiftright(d.hash, {shift + LEVEL_BITS}) = shiftright(s.below, {shift + LEVEL_BITS})"))
        buckets = inside.groupBy(F.col("d.source").alias("source"),
                                 F.shiftright("d.hash", shift).alias("bucket")).agg(F.sum("d.size").alias("words"))
        running = Window.partitionBy("source").orderBy("bucket")
        sums = buckets.withColumn("upto", F.sum("words").over(running)).alias("b")
        last = level == LEVELS - 1
        reached = F.expr("s.held + b.upto")
        fits = reached <= F.col("s.rest")
        if last:                                # the crossing document counts if that comes closer
            fits |= reached - F.col("s.rest") <= F.col("s.rest") - (reached - F.col("b.words"))
        state = (state.alias("s").join(sums, F.expr("b.source <=> s.source"), "left")
                 .groupBy("s.source", "s.rest", "s.below", "s.held")
                 .agg(F.max(F.when(fits, F.struct("b.bucket", "b.upto"))).alias("taken"),
                      F.min(F.when(~fits, F.col("b.bucket"))).alias("boundary"))
                 .select("source", "rest",
                         F.coalesce(F.shiftleft("boundary", shift),
                                    F.shiftleft(F.col("taken.bucket") + 1, shift), "below").alias("below"),
                         (F.col("held") + F.coalesce("taken.upto", F.lit(0))).alias("held")))
    return state.select("source", "below")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: the key, its ``source``, ``size`` (words),
    ``source_size``, the source's ``target`` words, ``copies`` (0 to ``most``)
    and ``taken`` (size times copies).  Documents are taken whole, so a source
    may miss its target by up to half a document.  Null texts have no words and
    null sources form one source; the same keys give the same mix again.  Rows
    that repeat a key are taken together.  Other columns are ignored.

    The sizes are written once to the shared folder, so text is read once.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "mix")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Rows written to the shared folder; a stored table has a known size, which joins go by."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    place = F.shiftrightunsigned(F.xxhash64(docs[key].cast("string")), 64 - LEVELS * LEVEL_BITS)
    sized = stored(docs.select(
        docs[key].alias("key"), docs[source].cast("string").alias("source"),
        count_words(docs[text].cast("string")).alias("size"), place.alias("hash")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    targets = stored(source_targets(totals, weights, most).withColumn("whole", whole).withColumn("rest", rest), "targets")
    below = _thresholds(sized, targets.select("source", "rest")).withColumnRenamed("source", "s")
    limits = stored(targets.join(below, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "limits")
    # A full source has nothing left to add, but its documents without words always fit.
    copies = F.least(F.col("t.whole") + F.when(F.col("d.hash") < F.col("t.below"), 1).otherwise(0), F.lit(most))
    return (sized.alias("d").join(limits.alias("t"), F.expr("d.source <=> t.source"))
            .select(F.col("d.key").alias(key), F.col("d.source").alias("source"), "d.size", "t.source_size",
                    "t.target", copies.cast("int").alias("copies"),
                    (F.col("d.size") * copies).cast("long").alias("taken")))
