"""Box-plot statistics of a measure per class, exact and approximate.

A class may hold most of the rows, and a measure nearly as many different
values, so no step gathers a class in one task.  Values are reduced to distinct
(class, value) counts and sorted into ranges; the running total of the ranges
tells which few of them hold a wanted rank, and only those are numbered row by
row.  Quartiles interpolate linearly at p (n - 1).

Whiskers and outliers need the quartiles, so a second pass joins the (tiny)
per-class quartiles back onto the counts and takes conditional min/max/count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexatlas.session import staging_path

QUARTILES = (0.25, 0.5, 0.75)


def value_counts(rows: DataFrame, class_col: str, value_col: str, weight_col: str | None) -> DataFrame:
    """Rows per class and value (``cls, v, w``), written in ranges of both
    (``range`` numbers them in order).  NULL values are left out."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    values = rows.select(F.col(class_col).alias("cls"), F.col(value_col).alias("v"), weight.alias("w"))
    counts = values.filter(F.col("v").isNotNull()).groupBy("cls", "v").agg(F.sum("w").alias("w"))
    ranged = counts.repartitionByRange("cls", "v").withColumn("range", F.spark_partition_id())
    path = staging_path(rows.sparkSession, "value_counts")  # a range must stay what it is for all readers
    ranged.write.parquet(path)
    return rows.sparkSession.read.schema(ranged.schema).parquet(path)


def quartiles(counts: DataFrame) -> DataFrame:
    """cls, n, min, q1, median, q3 and max of :func:`value_counts`."""
    ranges = counts.groupBy("cls", "range").agg(F.sum("w").alias("rows"), F.min("v").alias("least"), F.max("v").alias("most"))
    in_class = Window.partitionBy("cls")
    ranges = ranges.select(
        F.col("cls").alias("r_cls"), F.col("range").alias("r_range"), "rows",
        F.sum("rows").over(in_class).alias("n"),
        (F.sum("rows").over(in_class.orderBy("range")) - F.col("rows")).alias("before"),
        F.min("least").over(in_class).alias("min"),
        F.max("most").over(in_class).alias("max"),
    )
    places = [F.lit(p) * (F.col("n") - 1) for p in QUARTILES]
    ranks = [rank for place in places for rank in (F.floor(place), F.ceil(place))]
    wanted = [(F.col("before") <= rank) & (rank < F.col("before") + F.col("rows")) for rank in ranks]
    held = ranges.filter(F.greatest(*wanted))
    numbered = counts.join(held, F.col("cls").eqNullSafe(F.col("r_cls")) & (F.col("range") == F.col("r_range")))
    upto = F.col("before") + F.sum("w").over(Window.partitionBy("cls", "range").orderBy("v"))
    numbered = numbered.withColumn("upto", upto)
    found = numbered.groupBy("cls", "n", "min", "max").agg(
        *(F.max(F.when((F.col("upto") - F.col("w") <= rank) & (rank < F.col("upto")), F.col("v"))).alias(f"v{k}") for k, rank in enumerate(ranks))
    )

    def value(k: int) -> Column:
        low, high, part = F.col(f"v{2 * k}"), F.col(f"v{2 * k + 1}"), places[k] - F.floor(places[k])
        return F.when(part == 0, low).otherwise((1 - part) * low + part * high)

    return found.select("cls", "n", "min", value(0).alias("q1"), value(1).alias("median"), value(2).alias("q3"), "max")


def box_statistics(rows: DataFrame, class_col: str, value_col: str, weight_col: str | None = None) -> DataFrame:
    """n, min, q1, median, q3, max, whiskers and outlier count per class.

    ``lower_whisker`` is the least value >= q1 - 1.5 IQR, ``upper_whisker``
    the greatest value <= q3 + 1.5 IQR, ``outliers`` the rows beyond them.
    NULL values are ignored.  With ``weight_col`` each input row stands for
    that many rows of the same value.
    """
    counts = value_counts(rows, class_col, value_col, weight_col)
    quart = quartiles(counts)
    fences = quart.select(
        F.col("cls").alias("f_cls"),
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    v, w = F.col("v"), F.col("w")
    whiskers = (
        counts.join(fences, F.col("cls").eqNullSafe(F.col("f_cls")))
        .groupBy(F.col("cls").alias("w_cls"))
        .agg(
            F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
            F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), w).otherwise(F.lit(0))).alias("outliers"),
        )
    )
    out = quart.join(whiskers, F.col("cls").eqNullSafe(F.col("w_cls"))).select(
        F.col("cls").alias(class_col),
        F.col("n").cast("bigint").alias("n"),
        "min", "q1", "median", "q3", "max",
        "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )
    return out


#: Size of a weighted quantile sketch (rank error about 0.2 %) and steps in which it is read.
SKETCH_SIZE, SKETCH_STEPS = 2000, 512


def sketched_quartiles(rows: DataFrame, class_col: str, value_col: str, weight_col: str) -> DataFrame:
    """cls, n, q1, median and q3 of rows that each stand for ``weight`` rows.

    Quantile sketches take no weights, but a weight is a sum of powers of two: each
    class has a sketch for every power, of the values whose weight holds it.  A sketch
    is then read in steps of equal rank, each standing for as many rows.  The input is
    read once and leaves one small sketch a task, class and power.
    """
    weight = F.col(weight_col).cast("bigint")
    powers = F.filter(F.sequence(F.lit(0), F.length(F.bin(weight)) - 1), lambda k: F.getbit(weight, k) == 1)
    values = rows.where(F.col(value_col).isNotNull() & (weight > 0))
    values = values.select(F.col(class_col).alias("cls"), F.col(value_col).cast("double").alias("v"), F.explode(powers).alias("power"))
    sketches = values.groupBy("cls", "power").agg(F.kll_sketch_agg_double("v", F.lit(SKETCH_SIZE)).alias("sketch"), F.count("*").alias("held"))
    steps = F.array(*(F.lit((k + 0.5) / SKETCH_STEPS) for k in range(SKETCH_STEPS)))
    in_class = Window.partitionBy("cls")  # 64 sketches of a class at most, and their steps
    rows_held = F.expr("shiftleft(held, power)")
    sized = sketches.select("cls", "sketch", F.sum(rows_held).over(in_class).alias("n"), (rows_held / SKETCH_STEPS).alias("w"))
    upto = sized.select("cls", "n", "w", F.explode(F.kll_sketch_get_quantile_double("sketch", steps)).alias("v"))
    upto = upto.select("cls", "n", "v", F.sum("w").over(in_class.orderBy("v").rangeBetween(Window.unboundedPreceding, 0)).alias("upto"))

    places = [F.lit(p) * (F.col("n") - 1) for p in QUARTILES]
    last = F.max("v")
    ends = [F.coalesce(F.min(F.when(F.col("upto") > F.floor(place) + more - 0.5, F.col("v"))), last) for place in places for more in (1, 2)]
    found = upto.groupBy("cls", "n").agg(*(end.alias(f"v{k}") for k, end in enumerate(ends)))
    between = [F.col(f"v{2 * k}") + (place - F.floor(place)) * (F.col(f"v{2 * k + 1}") - F.col(f"v{2 * k}")) for k, place in enumerate(places)]
    return found.select("cls", "n", *(x.alias(name) for x, name in zip(between, ("q1", "median", "q3"), strict=True)))


def approx_quartiles(
    rows: DataFrame, class_col: str, value_col: str, weight_col: str | None = None, accuracy: int = 10000
) -> DataFrame:
    """n and quartiles per class, cheap enough for the full overlay.

    Unweighted rows go through ``percentile_approx`` (a mergeable quantile
    sketch, rank error about 1/accuracy, bounded memory per class), rows that each
    stand for ``weight`` rows through :func:`sketched_quartiles`.
    """
    if weight_col is not None:
        stats = sketched_quartiles(rows, class_col, value_col, weight_col)
        return stats.select(F.col("cls").alias(class_col), "n", "q1", "median", "q3")
    values = rows.select(F.col(class_col).alias("cls"), F.col(value_col).alias("v")).filter(F.col("v").isNotNull())
    agg = values.groupBy("cls").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("qs"),
    )
    return agg.select(
        F.col("cls").alias(class_col),
        "n",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )
