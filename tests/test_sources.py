"""Readers and writers: declared schemas, round trips, no destructive writes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hexatlas.plans import purchases
from hexatlas.sources.tables import SCHEMAS, read_table, table_schema

from support import same_rows


def test_declared_schemas_match_the_files(spark, sf0001):
    for name in SCHEMAS:
        declared = table_schema(name)
        on_disk = spark.read.parquet(f"{sf0001}/{name}.parquet").schema
        assert [(f.name, f.dataType) for f in declared.fields] == [(f.name, f.dataType) for f in on_disk.fields], name


def test_read_table_prunes_columns(spark, sf0001):
    df = read_table(spark, sf0001, "protected_areas", ["row_n", "gap_sts"])
    assert df.columns == ["row_n", "gap_sts"]
    assert "geom" not in df._jdf.queryExecution().executedPlan().toString()


def test_named_table_is_replaced_without_deleting(spark, sf0001):
    first = purchases.land_purchase_load(spark, sf0001, table_name="lp_replace_test")
    first_path = first.inputFiles()[0].rsplit("/", 1)[0]
    second = purchases.land_purchase_load(spark, sf0001, table_name="lp_replace_test")
    second_path = second.inputFiles()[0].rsplit("/", 1)[0]
    assert first_path != second_path
    assert os.path.isdir(first_path.replace("file:", ""))
    assert spark.table("lp_replace_test").inputFiles()[0].startswith(second_path)


def test_natural_join(spark):
    from hexatlas.operators.joins import natural_join

    a = spark.createDataFrame([("x", 1, "p"), ("y", 2, "q")], "h8 string, n int, s string")
    b = spark.createDataFrame([("x", 1, 9.0), ("x", 2, 8.0)], "h8 string, n int, v double")
    assert natural_join(a, b).collect() == [("x", 1, "p", 9.0)]
    assert natural_join(a, b, "left").count() == 2
    with pytest.raises(ValueError):
        natural_join(a, spark.createDataFrame([(1.0,)], "w double"))


def test_stored_overlay_reads_one_state_by_pruning(spark, odd_dir):
    from hexatlas.operators import overlay as ov

    path = tempfile.mkdtemp(prefix="overlay-") + "/table"
    ov.write_overlay(ov.build_overlay(ov.OverlayInputs.load(spark, odd_dir)), path)
    one = ov.read_overlay(spark, path, "Nueva Montaña")
    assert "PartitionFilters: [isnotnull(state" in one._jdf.queryExecution().executedPlan().toString()
    same_rows(one.collect(), ov.region_rows(spark, odd_dir, "Nueva Montaña").collect())
