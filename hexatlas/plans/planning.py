"""Conservation planning: what changed, what was funded and bought, what to protect next."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexatlas.functions.cellid import parent_cell
from hexatlas.functions.constants import DEFAULT_PROTECTED_CODES
from hexatlas.functions.labels import vulnerability_class
from hexatlas.operators import coverage, refresh
from hexatlas.operators.borders import bordering
from hexatlas.operators.overlay import AREA_ATTRIBUTES, OverlayInputs, kept_scores
from hexatlas.operators.polyfill import polyfill_distinct
from hexatlas.operators.purchases import current_versions
from hexatlas.session import staging_path
from hexatlas.sources.tables import read_table, run_sql

UNPROTECTED = "5"


def _state_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.scored_state_cells(
        read_table(spark, base_dir, "tract_cells", ["state", "fips", "h8"]),
        read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"]),
    )


def _protected_cells(spark: SparkSession, base_dir: str, codes: Iterable[str]) -> DataFrame:
    areas = read_table(spark, base_dir, "protected_areas", ["row_n", "gap_sts"])
    return coverage.protected_cells(read_table(spark, base_dir, "area_cells", ["h8", "row_n"]), areas, codes)


def area_status_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per protected area, cells whose status rose or fell between two deliveries.

    Areas whose shape and status are the same in both are left out before any
    shape is filled with cells.
    """
    columns = ["row_n", "gap_sts", "geom"]
    before = read_table(spark, base_dir, "protected_areas_previous", columns).toDF("row_n", "previous_gap_sts", "previous_geom")
    both = before.join(read_table(spark, base_dir, "protected_areas", columns), "row_n", "full")
    same = F.col("previous_gap_sts").eqNullSafe(F.col("gap_sts")) & F.col("previous_geom").eqNullSafe(F.col("geom"))
    changed = both.where(~same)
    shapes = changed.select("row_n", F.lit(0).alias("later"), F.col("previous_geom").alias("geom"))
    shapes = shapes.union(changed.select("row_n", F.lit(1), "geom")).where("geom is not null")
    cells = polyfill_distinct(shapes, ["row_n", "later"]).groupBy("row_n", "q", "r")
    cells = cells.agg(F.min("later").alias("first"), F.max("later").alias("last")).groupBy("row_n", "first", "last").agg(F.count("*").alias("cells"))
    status = lambda column, covered: F.when(covered, F.coalesce(column, F.lit(UNPROTECTED))).otherwise(UNPROTECTED)
    old, new = status("previous_gap_sts", F.col("first") == 0), status("gap_sts", F.col("last") == 1)
    counted = lambda moved: F.sum(F.when(moved, F.col("cells")).otherwise(0))
    found = cells.join(changed.select("row_n", "previous_gap_sts", "gap_sts").distinct(), "row_n").groupBy("row_n", "previous_gap_sts", "gap_sts")
    return found.agg(counted(new < old).alias("cells_upgraded"), counted(new > old).alias("cells_downgraded")).where("cells_upgraded + cells_downgraded > 0")


def category_summary_refresh(spark: SparkSession, base_dir: str, column: str = "gap_sts") -> DataFrame:
    """Every state's summary by ``column``, brought up to date by a new delivery of the areas.

    The summary of the earlier delivery is counted once and stored; areas whose
    category changed then move their cells.  Shows each category's acres before and now.
    """
    inputs = OverlayInputs.load(spark, base_dir)
    before = read_table(spark, base_dir, "protected_areas_previous", ["row_n", *AREA_ATTRIBUTES])
    stored = refresh.store_summary(inputs, before, column)
    return refresh.summary_with_previous(refresh.update_summary(stored, inputs, before, inputs.areas, column))


def vulnerability_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where vulnerable tracts cluster: each tract's score against those of the tracts bordering on it.

    ``local_i`` is the local Moran's I: above 0 where a tract and its neighbours are
    both above or both below the mean, below 0 where they differ.
    """
    scores = kept_scores(read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"]))
    tracts = read_table(spark, base_dir, "tract_shapes").where("geom is not null").join(scores, "fips")
    near = bordering(tracts, "fips").join(tracts.select(F.col("fips").alias("neighbour"), F.col("rpl_themes").alias("score")), "neighbour")
    near = near.groupBy("fips").agg(F.count("*").alias("neighbours"), F.avg("score").alias("neighbour_mean"))
    spread = F.when(F.min("rpl_themes") < F.max("rpl_themes"), F.var_pop("rpl_themes"))
    overall = tracts.agg(F.struct(F.avg("rpl_themes").alias("mean"), spread.alias("variance"))).scalar()
    found = tracts.select("fips", "rpl_themes").join(near, "fips", "left").withColumn("overall", overall)
    local_i = (F.col("rpl_themes") - F.col("overall.mean")) * (F.col("neighbour_mean") - F.col("overall.mean")) / F.col("overall.variance")
    return found.select("fips", "rpl_themes", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_mean", local_i.alias("local_i"))


def ballot_measure_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per passed ballot measure, the purchases in its jurisdiction until the next one passed.

    Purchases are added up by place and day first, so a large state joins days, not purchases.
    """
    name = lambda column: F.upper(F.trim(column))
    place = F.when(F.col("jurisdiction_type") == "State", "").when(F.col("jurisdiction_type").isin("County", "Municipal"), name("jurisdiction"))
    measures = read_table(spark, base_dir, "landvote", ["measure_id", "state", "jurisdiction_type", "jurisdiction", "vote_date", "funds_approved", "status"])
    measures = measures.where("status = 'Pass'").select("measure_id", "funds_approved", "vote_date", F.col("jurisdiction_type").alias("kind"), name("state").alias("state"), place.alias("place"))
    where = ["kind", "state", "place"]
    terms = measures.select(*where, "vote_date").distinct().withColumn("until", F.lead("vote_date").over(Window.partitionBy(*where).orderBy("vote_date")))

    bought = read_table(spark, base_dir, "land_purchases", ["tpl_id", "source_date", "fid", "state", "county", "municipality", "close_date", "reported_acres", "amount"])
    places = [F.struct(F.lit(kind).alias("kind"), at.alias("place")) for kind, at in (("State", F.lit("")), ("County", name("county")), ("Municipal", name("municipality")))]
    bought = current_versions(bought).where("close_date is not null").select(name("state").alias("state"), "close_date", "reported_acres", "amount", F.inline(F.array(*places)))
    days = bought.groupBy(*where, "close_date").agg(F.count("*").alias("purchases"), F.sum("reported_acres").alias("acres"), F.sum("amount").alias("amount"))

    sums = days.join(terms, where).where("close_date >= vote_date and (until is null or close_date < until)")
    sums = sums.groupBy(*where, "vote_date").agg(*(F.sum(c).alias(c) for c in ("purchases", "acres", "amount")))
    filled = [F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in (("purchases", "long"), ("acres", "double"), ("amount", "double"))]
    return measures.join(sums, [*where, "vote_date"], "left").select("measure_id", "funds_approved", *filled)


def hex_zoom_levels(spark: SparkSession, base_dir: str, codes: Iterable[str] = DEFAULT_PROTECTED_CODES, min_res: int = 3) -> DataFrame:
    """Cells, protected cells and mean richness of the overlay's cells at every coarser map level."""
    richness = read_table(spark, base_dir, "richness_cells", ["h8", "z"]).groupBy("h8").agg(F.sum("z").alias("total"), F.count("z").alias("values"))
    cells = _state_cells(spark, base_dir).select("h8").distinct().join(_protected_cells(spark, base_dir, codes), "h8", "left").join(richness, "h8", "left")
    levels = F.array(*(F.struct(F.lit(res).alias("res"), parent_cell("h8", 8, res).alias("h3id")) for res in range(min_res, 8)))
    rolled = cells.select("protected", "total", "values", F.inline(levels)).where("h3id is not null").groupBy("res", "h3id")
    return rolled.agg(F.count("*").alias("cells"), F.count("protected").alias("protected_cells"), (F.sum("total") / F.nullif(F.sum("values"), F.lit(0))).alias("richness"))


def protection_target_plan(spark: SparkSession, base_dir: str, target_percent: float = 30, codes: Iterable[str] = DEFAULT_PROTECTED_CODES) -> DataFrame:
    """For every state, its richest unprotected cells that would lift the protected share to a target.

    Places come from running totals over sorted ranges, so no task sorts a whole state.
    """
    richness = read_table(spark, base_dir, "richness_cells", ["h8", "z"]).groupBy("h8").agg(F.max("z").alias("richness"))
    cells = _state_cells(spark, base_dir).join(_protected_cells(spark, base_dir, codes), "h8", "left")
    short = F.lit(target_percent) * F.count("*") - 100 * F.count("protected")
    needed = cells.groupBy("state").agg(F.ceil(short / 100).alias("needed")).where("needed > 0")
    order: list[Column | str] = [F.col("richness").desc_nulls_last(), "h8"]
    open_cells = cells.where("protected is null").join(needed, "state").join(richness, "h8", "left").select("state", "needed", "h8", "richness")
    path = staging_path(spark, "ranked_cells")
    open_cells.repartitionByRange("state", *order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranked = spark.read.schema("state string, needed long, h8 string, richness double, range int").parquet(path)
    before = Window.partitionBy("state").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranked.groupBy("state", "range").agg(F.count("*").alias("n")).select("state", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    chosen = ranked.join(ranges, ["state", "range"]).where("before < needed")
    place = F.col("before") + F.row_number().over(Window.partitionBy("state", "range").orderBy(*order))
    return chosen.withColumn("place", place).where("place <= needed").select("state", "place", "h8", "richness")


def purchased_land_by_tract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tract shape, its cells, those inside purchased land, and the tract's vulnerability class."""
    purchases = current_versions(read_table(spark, base_dir, "land_purchases", ["tpl_id", "source_date", "fid", "geom"]))
    bought = polyfill_distinct(purchases, ["tpl_id"]).select("q", "r").distinct().withColumn("bought", F.lit(1))
    cells = polyfill_distinct(read_table(spark, base_dir, "tract_shapes"), ["fips"]).join(bought, ["q", "r"], "left")
    counts = cells.groupBy("fips").agg(F.count("*").alias("cells"), F.count("bought").alias("purchased_cells"))
    scores = read_table(spark, base_dir, "tract_scores", ["fips", "rpl_themes"]).select("fips", vulnerability_class("rpl_themes").alias("vulnerability"))
    return counts.join(scores, "fips", "left").select("fips", "cells", "purchased_cells", (F.col("purchased_cells") / F.col("cells")).alias("purchased_share"), "vulnerability")


def sql_text_query(spark: SparkSession, base_dir: str, sql: str) -> DataFrame:
    """Rows of a caller's SQL text over the tables, which it calls by their names."""
    return run_sql(spark, base_dir, sql)
