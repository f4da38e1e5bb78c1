"""Conservation ballot measures delivered as CSV.

The file has a header line and one row per measure put to voters.  It is
read with a declared schema, so no inference pass scans the file and a
malformed row fails the read instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hexatlas.session import staging_path
from hexatlas.sources.sinks import CSV_KEEP_BLANKS, read_csv, replace_table

#: Columns of the ballot-measure CSV, in file order.
BALLOT_MEASURE_SCHEMA = (
    "state string, jurisdiction string, jurisdiction_type string, vote_date date, "
    "vote_year int, measure_name string, finance_mechanism string, purpose string, "
    "status string, pct_yes double, conservation_funds_approved double, "
    "total_funds_at_stake double"
)

#: Catalog name the measures are registered under.
BALLOT_TABLE = "landvote"


def load_ballot_measures(spark: SparkSession, path: str, table_name: str = BALLOT_TABLE) -> DataFrame:
    """Read the ballot-measure CSV at ``path`` and register it as ``table_name``."""
    measures = read_csv(spark, path, BALLOT_MEASURE_SCHEMA)
    measures.createOrReplaceTempView(table_name)
    return spark.table(table_name)


#: CSV as spreadsheets write it: a quote inside a quoted field is doubled, and fields may hold line breaks.
CSV_RECORDS = {"multiLine": "true", "escape": '"', "quote": '"', **CSV_KEEP_BLANKS}
#: Stands in for the end of a record; a control character that no text field holds.
RECORD_END = "\x1e"


def sift_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV with a header, and tell which records don't fit ``schema``.

    Returns the columns of the schema, ``rejected`` (the first column whose field is
    missing or isn't of its type, null if all fit) and ``record`` (the text of a
    rejected record).  Every record of the file has a row.  An empty field fits any
    type, as null.  Fields beyond the schema's last are named ``surplus``.
    """
    names = [f.name for f in schema.fields]
    texts = StructType([StructField(n, StringType()) for n in names])
    raw = StructType([*texts.fields, StructField("_record", StringType())])
    reader = spark.read.schema(raw).option("header", "true").option("enforceSchema", "true").option("columnNameOfCorruptRecord", "_record")
    rows = reader.options(**CSV_RECORDS).csv(path)

    # a record of another length: what is put behind its last field lands in the first missing column
    ended = F.from_csv(F.concat(F.regexp_replace("_record", r"[\r\n]+$", ""), F.lit(f",{RECORD_END}")), ", ".join(f"`{n}` string" for n in names), CSV_RECORDS)
    rows = rows.withColumn("_ended", ended)
    missing = F.when(F.col("_record").isNotNull(), F.coalesce(*(F.when(F.col("_ended")[n] == RECORD_END, F.lit(n)) for n in names), F.lit("surplus")))
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    wrong = lambda n: F.col(n).isNotNull() & (F.col(n) != "") & typed[n].isNull()
    first = F.coalesce(*(F.when((missing == n) | wrong(n), F.lit(n)) for n in names), missing)
    plain = F.to_csv(F.struct(*names), {"quoteAll": "true", "escape": '"', **CSV_KEEP_BLANKS})
    return rows.select(*(typed[n].alias(n) for n in names), first.alias("rejected"), F.when(first.isNotNull(), F.coalesce("_record", plain)).alias("record"))


def load_ballot_delivery(spark: SparkSession, path: str, schema: StructType, key: str, table_name: str = "ballot_measures") -> DataFrame:
    """Load a ballot-measure CSV; set aside the records that don't fit its schema.

    Fitting records become the table ``table_name``, the others ``{table_name}_rejected``
    with their text and the reason, to be mended and delivered again.  Returns both:
    rejected ones with their ``key`` only.
    """
    staged = staging_path(spark, table_name)
    sift_csv(spark, path, schema).write.parquet(f"{staged}/all")
    rows = spark.read.parquet(f"{staged}/all")
    reject = rows.where("rejected is not null").select(key, "rejected", "record")
    rows.where("rejected is null").drop("rejected", "record").write.parquet(f"{staged}/fitting")
    reject.write.parquet(f"{staged}/rejected")
    fitting = replace_table(spark, table_name, f"{staged}/fitting", schema)
    rejected = replace_table(spark, f"{table_name}_rejected", f"{staged}/rejected", reject.schema)
    return fitting.withColumn("rejected", F.lit(None).cast("string")).unionByName(rejected.drop("record"), allowMissingColumns=True)
