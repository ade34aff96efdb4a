"""Mixing sources to target weights by entropy balancing.

The mix that meets every source's token target and otherwise stays as close as
possible to the corpus gives each document a rate ``exp(dual of its source)``. The
duals minimise a convex function, whose gradient and curvature are token sums over all
documents. Newton's method finds them from the sums of each source. The rates
are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprisk.session import fresh_dir

#: Words are runs of anything but ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
#: Newton steps. Far from the solution a step moves a dual by about 1, so these reach rates from 1e-10 to 1e10.
NEWTON_STEPS = 30
#: Bins of the draw that decides which documents get the extra copy.
BINS = 4096


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target tokens of each source, from one row per source with ``source`` and ``source_size``.

    Sources take the weights in code point order, null last, and share the total of all sizes. No
    target exceeds ``most`` times its source's size; what that leaves over goes to the others by
    weight. So the open sources get the same tokens per unit of weight, and the capped ones less.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place))
    limit = most * F.col("source_size")
    # In order of tokens per weight at the cap, sources are capped as long as the level that
    # shares the rest among this one and those after it is above their own.
    rising = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, everything = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / open_weight)
    is_open = F.col("level") <= limit / F.col("weight")
    level = F.first(F.when(is_open, F.col("level")), ignorenulls=True).over(
        rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.withColumn("open_level", level).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("open_level") * F.col("weight"), limit)).alias("target")
    )


def solve_duals(targets: DataFrame, steps: int = NEWTON_STEPS) -> DataFrame:
    """Adds ``rate``, the exponential of each source's dual.

    The dual function is the sum over sources of ``size * exp(dual) - target * dual``. Its Hessian
    is diagonal, so every source takes its own Newton steps, all of them in parallel. Steps up are
    at most 1, since a longer one would overshoot by far where a target is many times its source. Sources without tokens,
    or with a target of 0, have a rate of 0.
    """
    tokens = lambda dual: F.col("source_size") * F.exp(dual)
    step = lambda dual, _: dual + F.least(F.lit(1.0), (F.col("target") - tokens(dual)) / tokens(dual))
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), step)
    solved = (F.col("source_size") > 0) & (F.col("target") > 0)
    return targets.withColumn("rate", F.when(solved, F.exp(dual)).otherwise(0.0))


def _round_to_copies(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``copies`` to every row: the rate of its source, rounded up below a threshold of the draw.

    The threshold is where the taken words come closest to the target. Bins of draws are summed first,
    and only the rows of the bin in which the target is crossed are ranked.
    """
    binned = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    upto_bin = Window.partitionBy("b.source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.alias("b").join(rates.alias("r"), F.col("b.source").eqNullSafe(F.col("r.source"))).select(
        "r.*", "bin", "bin_size", F.coalesce(F.sum("bin_size").over(upto_bin), F.lit(0)).alias("before")
    )
    rows = sized.alias("d").join(
        bins.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bin") == F.col("b.bin"))
    ).select("d.*", "source_size", "target", "rate", "base", "extra", "before", "bin_size")
    crossed = (F.col("before") < F.col("extra")) & (F.col("before") + F.col("bin_size") > F.col("extra"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source", "bin").orderBy("draw"))
    ranked = rows.where(crossed).withColumn("upto", upto)
    ranked = ranked.withColumn("more", F.col("upto") - F.col("size") / 2 <= F.col("extra")).drop("upto")
    whole = rows.where(~crossed).withColumn("more", F.col("before") < F.col("extra"))
    return whole.unionByName(ranked).withColumn("copies", F.col("base") + F.col("more").cast("long"))


def _settle(rounded: DataFrame) -> DataFrame:
    """Give or take one copy of one document per source: the one that closes most of the gap to the target."""
    missed = rounded.groupBy("source").agg(
        (F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")
    )
    rows = rounded.alias("d").join(missed.alias("m"), F.col("d.source").eqNullSafe(F.col("m.source"))).select("d.*", "gap")
    # Only documents that were rounded the other way can change, so no rate is left by a whole copy.
    can = F.when(F.col("gap") > 0, ~F.col("more") & (F.col("rate") > F.col("base"))).otherwise(F.col("more"))
    left = F.abs(F.abs("gap") - F.col("size"))
    chosen = rows.where(can & (left < F.abs("gap"))).groupBy("source").agg(
        F.min(F.struct(left.alias("left"), "draw")).getField("draw").alias("chosen")
    )
    change = F.when(can & (F.col("draw") == F.col("chosen")), F.signum("gap").cast("long")).otherwise(F.lit(0))
    return rows.alias("d").join(chosen.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")), "left").select(
        "d.*", (F.col("copies") + change).alias("settled")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, rate, copies, taken.

    ``copies`` is the rate of the document's source, rounded up or down by a hash of the document, so
    reruns agree. ``taken`` is copies times size. Per source its sum differs from the target by less than a
    document. Null and empty texts have size 0; a null source is a source of its own. Rows alike in
    id and text are rounded alike. The columns of ``docs`` named in ``keep`` follow.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    path = fresh_dir(spark, "mixing")  # sizes are read several times, texts once
    docs.select(
        "doc_id", "source", size_in_words(F.col("text")).alias("size"), draw.alias("draw"), F.pmod(draw, F.lit(BINS)).alias("bin"), *keep
    ).write.parquet(path)
    sized = spark.read.parquet(path)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A rate within rounding error of a whole number is that number.
    rates = solve_duals(source_targets(sizes, weights, most)).withColumn("base", F.floor(F.col("rate") + 1e-9).cast("long"))
    extra = F.greatest(F.lit(0.0), F.round(F.col("target") - F.col("base") * F.col("source_size")))
    settled = _settle(_round_to_copies(sized, rates.withColumn("extra", extra)))
    return settled.select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        F.col("settled").alias("copies"), (F.col("settled") * F.col("size")).alias("taken"), *keep,
    )
