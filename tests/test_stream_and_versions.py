"""Current versions of land purchases: batch upsert, stream ingest, restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hexatlas.operators.purchases import VersionedTable, current_versions
from hexatlas.sources.tables import read_table
from hexatlas.streaming.ingest import ingest

from support import duck, same_rows

CURRENT_SQL = """
SELECT * FROM land_purchases
QUALIFY row_number() OVER (PARTITION BY tpl_id ORDER BY source_date DESC, fid DESC) = 1
"""


def _expected(folder):
    return duck(folder).execute(CURRENT_SQL).fetchall()


def _write_deliveries(spark, folder, out, pieces, which):
    """Write delivery pieces ``which`` (of ``pieces``) as files under ``out``."""
    rows = read_table(spark, folder, "land_purchases").withColumn("_i", F.monotonically_increasing_id())
    for k in which:
        part = rows.filter(F.col("_i") % pieces == k).drop("_i")
        part.coalesce(1).write.mode("overwrite").parquet(f"{out}/piece{k:03d}")


def test_merge_order_and_repeats_do_not_matter(spark, odd_dir):
    rows = read_table(spark, odd_dir, "land_purchases")
    root = tempfile.mkdtemp(prefix="current-")
    table = VersionedTable(spark, root)
    # newest half first, then everything again (late rows and exact repeats)
    table.merge(rows.filter(F.col("source_date") >= "2022-06-01"))
    table.merge(rows)
    table.merge(rows.filter(F.col("fid") % 2 == 0))
    same_rows(table.read().collect(), _expected(odd_dir))
    assert table.versions() == [1, 2, 3]


def test_compaction_changes_no_row(spark, odd_dir):
    rows = read_table(spark, odd_dir, "land_purchases")
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="compact-"), compact_after=2)
    for k in range(4):
        table.merge(rows.where(f"pmod(hash(fid), 4) = {k}"))
    same_rows(table.read().collect(), _expected(odd_dir))
    assert len(table.versions()) > 4


def test_ingest_of_part_files_and_with_a_new_checkpoint(spark, odd_dir):
    rows = read_table(spark, odd_dir, "land_purchases")
    root = tempfile.mkdtemp(prefix="ingest-")
    folder = f"{root}/land_purchases.parquet"
    rows.where("fid % 2 = 0").repartition(3).write.parquet(folder)
    ingest(spark, folder, f"{root}/table", f"{root}/first")
    rows.where("fid % 2 = 1 or fid is null").repartition(2).write.mode("append").parquet(folder)
    got = ingest(spark, folder, f"{root}/table", f"{root}/second")
    same_rows(got.select("tpl_id", "fid").collect(), current_versions(rows).select("tpl_id", "fid").collect())


def test_current_versions_keep_all_columns(spark, odd_dir):
    rows = read_table(spark, odd_dir, "land_purchases")
    got = current_versions(rows)
    assert got.columns == rows.columns
    same_rows(got.collect(), _expected(odd_dir))


def test_stream_ingest_with_restart(spark, odd_dir):
    source = tempfile.mkdtemp(prefix="deliveries-")
    root = tempfile.mkdtemp(prefix="stream-")
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"
    _write_deliveries(spark, odd_dir, source, 4, [0, 1])
    first = ingest(spark, source, table, checkpoint, max_files_per_trigger=1)
    assert 0 < first.count()
    # more deliveries arrive; the job restarts from its checkpoint
    _write_deliveries(spark, odd_dir, source, 4, [2, 3])
    final = ingest(spark, source, table, checkpoint, max_files_per_trigger=1)
    same_rows(final.collect(), _expected(odd_dir))
    assert VersionedTable(spark, table).versions() == [1, 2, 3, 4]
    # a further restart with nothing new changes nothing
    again = ingest(spark, source, table, checkpoint, max_files_per_trigger=1)
    same_rows(again.collect(), _expected(odd_dir))
