"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder) and is written before the next reads
it, so a failure costs one stage.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hexatlas.llm.files import stored, tokenizer_file
from hexatlas.llm.leaks import find_leaks
from hexatlas.llm.packing import pack_documents
from hexatlas.llm.quality import good_documents
from hexatlas.llm.repeats import remove_repeats
from hexatlas.llm.similar import rooted_rows
from hexatlas.sources.tables import table_path

#: Tells documents apart where ids repeat or are missing.
ROW = "xxhash64(doc_id, text)"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return good_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id come last.  Of rows that repeat id and text, one stays.
    """
    rows = rooted_rows(docs).where("n_shingles > 0")
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first"))
    others = rows.select(F.col("row").alias("_row")).join(first.select(F.col("first.row").alias("_row")), "_row", "left_anti").distinct()
    return docs.withColumn("_row", F.expr(ROW)).join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that lose all."""
    cut = remove_repeats(docs)
    words, removed = (F.col(c) for c in cut.columns[-2:])
    cut = cut.where((removed < words) | (words == 0))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(removed > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = docs.withColumn("_row", F.expr(ROW))
    leaks = find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(table_path(folder, "benchmark")))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
