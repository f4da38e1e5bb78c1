"""Remove long passages that already stand in an earlier document.

Documents are factored against each other as in relative Lempel-Ziv parsing.
Where a document may be cut into blocks follows from the words around the cut,
so equal passages are cut alike wherever they stand.  A block that an earlier
document holds too is part of a factor; only at a factor's ends, where a block's
neighbourhood is shared but not all of it, single windows of words are checked.
Factors of at least a window's length become the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hexatlas.llm.files import stored
from hexatlas.llm.subwords import ragged
from hexatlas.llm.words import Words, run_hashes, slices, split
from hexatlas.sources.tables import table_path

#: Words of the runs among which a block's cut is chosen.
ANCHOR_WORDS = 8


def blocks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor (its first word) of each block.

    The anchor of a window is its run of ``ANCHOR_WORDS`` words with the least
    hash; neighbouring windows with the same anchor form a block.
    """
    at, _ = words.runs(window)
    n = len(words.hashes) - ANCHOR_WORDS + 1
    if not len(at):
        return at, at, at
    starts = np.arange(n)
    place = np.uint64(max(1, n).bit_length())
    least = ((run_hashes(words.hashes, starts, starts + ANCHOR_WORDS) >> place) << place) | starts.astype(np.uint64)
    span, width = window - ANCHOR_WORDS + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    anchor = (least[at] & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    text = words.text_of()[at]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    return at[new], np.diff(np.append(new, len(at))), anchor[new]


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts in
    a document with a smaller doc_id.

    Runs are judged on the documents as they come in.  Returns all columns of
    ``docs`` with the shortened text, and n_words and n_removed.  A text that
    loses nothing stays as it is, a null text null.  Rows with the same doc_id
    never shorten each other; a row without one neither loses words nor counts as
    earlier.  The counts are the last two columns; where ``docs`` has a column of
    that name, it stays and the count's name gets underscores.
    """
    names = docs.columns
    counts = []
    for count in ("n_words", "n_removed"):
        while count in names:
            count += "_"
        counts.append(count)
    own = F.struct(*(c for c in names if c != "text")).alias("_own")
    docs = docs.select("doc_id", "text", own, F.xxhash64("doc_id", "text").alias("_row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            words = split(texts)
            first, n, anchor = blocks(words, window)
            text = np.searchsorted(words.first, first, "right") - 1
            columns = [rows.column(0).take(pa.array(text)), rows.column(2).take(pa.array(text))]
            columns += [pa.array(x.astype(np.int64)) for x in (first - words.first[text], n)]
            columns += [pa.array(run_hashes(words.hashes, a, b).view(np.int64)) for a, b in ((anchor, anchor + ANCHOR_WORDS), (first, first + n + window - 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_row", "start", "n", "anchor", "block"])

    found = stored(docs.where("doc_id is not null").select("doc_id", "text", "_row").mapInArrow(cut, "doc_id long, _row long, start long, n long, anchor long, block long"), "blocks")
    firsts = found.groupBy("anchor", "block").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    around = firsts.groupBy("anchor").agg(F.min("least").alias("a"), F.max("most").alias("b"), F.min("block").alias("c"), F.max("block").alias("d")).where("a <> b")
    firsts = firsts.join(around.select("anchor", F.expr("c <> d").alias("ends")), "anchor").where("ends or least <> most")
    factors = found.join(firsts, ["anchor", "block"]).where("doc_id > least or ends")
    factors = stored(factors.select("doc_id", "_row", "start", "n", F.expr("doc_id > least").alias("whole")), "factors")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            words = split(texts)
            spans = rows.column(3)
            of = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy(zero_copy_only=False))
            start, n = (spans.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            at, of = ragged(start + words.first[of], n), np.repeat(of, n)
            columns = [pa.array(run_hashes(words.hashes, at, at + window).view(np.int64)), *(rows.column(k).take(pa.array(of)) for k in (0, 2)), pa.array((at - words.first[of]).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "_row", "start"])

    spans = lambda df: df.groupBy("_row").agg(F.collect_set(F.struct("start", "n")).alias("_spans"))  # as many as a text has blocks
    texts = docs.select("doc_id", "text", "_row")
    ends = texts.join(spans(factors.where("not whole")), "_row").select("doc_id", "text", "_row", "_spans")
    ends = stored(ends.mapInArrow(windows, "hash long, doc_id long, _row long, start long"), "factor_ends")
    earlier = ends.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least <> most")
    single = ends.join(earlier, "hash").where("doc_id > least").select("_row", "start", F.lit(1).cast("long").alias("n"))
    repeated = spans(factors.where("whole").select("_row", "start", "n").union(single))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, text=0):
            words = split(texts)
            spans = rows.column(1)
            of = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, n = (spans.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + words.first[of], 1)
            np.add.at(change, start + words.first[of] + n + window - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            kept = list(texts)
            for k in np.flatnonzero(removed).tolist():
                own = slice(words.first[k], words.first[k + 1])
                edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[own], [True]]).astype(np.int8)))
                runs = zip(words.starts[own][edges[::2]].tolist(), words.ends[own][edges[1::2] - 1].tolist(), strict=True)
                kept[k] = b" ".join(words.data[a:b] for a, b in runs).decode("utf-8", "surrogatepass")
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), *rows.columns[2:], pa.array(words.counts.astype(np.int64)), pa.array(removed)], ["text", "_own", "n_words", "n_removed"])

    joined = docs.join(repeated, "_row", "left").select("text", "_spans", "_own")
    out = joined.select("text", "_own", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"))
    columns = [F.col("text") if c == "text" else F.col("_own")[c].alias(c) for c in names]
    return joined.mapInArrow(remove, out.schema).select(*columns, F.col("n_words").alias(counts[0]), F.col("n_removed").alias(counts[1]))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
