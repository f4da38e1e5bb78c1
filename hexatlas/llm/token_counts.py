"""Token counts without token ids.

The tokenizer acts as a deterministic transducer over characters.  Its state
inside a word is the hash of what it has read since the word began; the
transition that leaves a word carries the number of tokens emitted there, and
is filled in by the tokenizers library the first time that it is taken.  The
state map of every character is composed with those before it in one prefix
scan, so a text needs no loop over its characters, and long texts are counted
chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hexatlas.llm.files import tokenizer_file
from hexatlas.llm.subwords import encoder
from hexatlas.sources.tables import table_path


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text, and whether it has over ``limit`` tokens.

    Columns used: doc_id and text (null counts as empty).  One row a row, in one
    pass without a shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                texts = rows.column(1).to_pylist()
                tokens = encoder(tokenizer).count(texts)
                sizes = [len((t or "").encode()) for t in texts]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes, pa.int64()), pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json"), limit=2048)
