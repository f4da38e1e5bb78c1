"""Declared schemas of the input tables and a reader that uses them.

Every table is read with its declared schema, so no inference pass runs and a
file with a drifted type fails loudly at the scan.  Readers select only the
columns a job names; Catalyst then prunes the Parquet scan to them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAND_PURCHASE_ATTRIBUTES = (
    "fid bigint, tpl_id string, state string, county string, municipality string, "
    "site_name string, reported_acres double, close_year int, close_date timestamp, "
    "owner_name string, owner_type string, manager_name string, manager_type string, "
    "purchase_type string, easementholder_name string, easementholder_type string, "
    "public_access_type string, purpose_type string, duration_type string, "
    "data_provider string, data_source string, source_date timestamp, "
    "data_aggregator string, comments string, amount double, program_id string, "
    "program_name string, sponsor_id string, sponsor_name string, sponsor_type string"
)

SCHEMAS: dict[str, str] = {
    # county shapes (WKT in longitude/latitude), one row per county
    "counties": "fips string, state string, st_abbr string, county string, "
    "area_sqmi double, shape string",
    # tract <-> resolution-8 cell bridge
    "tract_cells": "state string, fips string, h8 string",
    # tract -> its resolution-10 cells
    "tract_cells_fine": "fips string, h10 array<string>",
    # tract social-vulnerability scores
    "tract_scores": "fips string, state string, county string, location string, "
    "e_totpop bigint, rpl_theme1 double, rpl_theme2 double, rpl_theme3 double, "
    "rpl_theme4 double, rpl_themes double",
    # protected areas (features) with WKT geometry in metres
    "protected_areas": "row_n bigint, unit_nm string, state_nm string, gap_sts string, "
    "mang_type string, mang_name string, des_tp string, gis_acres double, "
    "shape_area double, geom string",
    # the delivery of protected areas before the present one
    "protected_areas_previous": "row_n bigint, unit_nm string, state_nm string, gap_sts string, "
    "mang_type string, mang_name string, des_tp string, gis_acres double, "
    "shape_area double, geom string",
    # protected area <-> resolution-8 cell bridge
    "area_cells": "h8 string, row_n bigint, unit_nm string",
    # protected area -> resolution-10 cells
    "area_cells_fine": "row_n bigint, h10 array<string>",
    # resolution-8 cell -> species richness
    "richness_cells": "h8 string, z double",
    # land-purchase deliveries
    "land_purchases": LAND_PURCHASE_ATTRIBUTES + ", geom string",
    # ballot measures for conservation funding
    "landvote": "measure_id bigint, state string, jurisdiction_type string, jurisdiction string, "
    "vote_date timestamp, finance_mechanism string, description string, funds_at_stake double, "
    "funds_approved double, percent_yes double, status string",
    # tract outlines (WKT in metres)
    "tract_shapes": "fips string, geom string",
}


def table_schema(name: str) -> StructType:
    """The declared schema of table ``name`` as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema.

    ``columns`` narrows the read to the named columns only.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, base_dir: str, names: Sequence[str] | None = None, prefix: str = "") -> list[str]:
    """Register the tables under ``base_dir`` as temporary views (named
    ``prefix + table``) so they can be queried with ``spark.sql``."""
    registered = []
    for name in names or SCHEMAS:
        view = f"{prefix}{name}"
        read_table(spark, base_dir, name).createOrReplaceTempView(view)
        registered.append(view)
    return registered


def run_sql(spark: SparkSession, base_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL ``query`` over the tables under ``base_dir``, each known
    by its own name.  Temporary views of the caller with such names are put back."""
    named = [name for name in SCHEMAS if re.search(rf"\b{name}\b", query, re.IGNORECASE)]
    own = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    kept = {name: spark.table(name) for name in named if name in own}
    try:
        for name in named:
            read_table(spark, base_dir, name).createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name in named:
            if name in kept:
                kept[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
