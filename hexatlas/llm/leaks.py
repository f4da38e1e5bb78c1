"""Find benchmark passages in documents, edited ones included.

Every word put in, dropped or changed touches one place of a passage.  A passage
that may have k edits is therefore cut into k + 1 pieces: however the edits fall,
one piece stands in the document unchanged.  Pieces are looked up by hash at every
word of the documents, so no passage within the limit is missed.

What a piece finds is a candidate.  It is dropped when the words around it hold too
few of the passage's words, and is else settled by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hexatlas.llm.subwords import ragged
from hexatlas.llm.words import Words, mix, run_hashes, slices, split
from hexatlas.sources.tables import table_path

#: Passages handled in one pass over the documents; more of them take more passes.
BLOCK_ITEMS = 20_000
#: Leading bits of a piece's hash that are looked up first; most words of a document go there.
FIRST_BITS = 20
#: Candidates whose words are counted at once.
COUNTED = 2000


def edit_distance(passage: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least edits from ``passage`` to any stretch of ``text``, and that stretch."""
    reach = np.arange(len(text) + 1)
    row, start = np.zeros(len(text) + 1, np.int64), reach.copy()
    for k, word in enumerate(passage, 1):
        change = np.concatenate([[k], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        source = np.concatenate([[0], np.where(row[:-1] + (text != word) <= row[1:] + 1, start[:-1], start[1:])])
        best = np.minimum.accumulate((change - reach) * (len(text) + 1) + reach)  # words put in, from the left
        left = best % (len(text) + 1)
        row, start = change[left] + reach - left, source[left]
    end = int(np.argmin(row))
    return int(row[end]), int(start[end]), end


class Passages:
    """Passages with the hashes of their pieces, by the pieces' number of words."""

    def __init__(self, items: list[tuple[int | None, str]], edits: float):
        self.ids = [i for i, _ in items]
        self.words = split([t for _, t in items], fold_case=True)
        counts = self.words.counts
        self.most = (edits * counts).astype(np.int64)
        pieces = np.minimum(self.most + 1, counts)
        item = np.repeat(np.arange(len(items)), pieces)
        nth = np.arange(len(item)) - np.searchsorted(item, item)
        offset, end = (k * counts[item] // pieces[item] for k in (nth, nth + 1))
        at = self.words.first[item]
        keys = run_hashes(self.words.hashes, at + offset, at + end)
        self.pieces = {}
        for n in np.unique(end - offset).tolist():
            rows = np.flatnonzero(end - offset == n)
            rows = rows[np.argsort(keys[rows], kind="stable")]
            there = np.zeros(1 << FIRST_BITS, bool)
            there[keys[rows] >> np.uint64(64 - FIRST_BITS)] = True
            self.pieces[n] = there, keys[rows], item[rows], offset[rows]
        self.members = np.unique(self._member(self.words.hashes, self.words.text_of()))

    @staticmethod
    def _member(words: np.ndarray, items: np.ndarray) -> np.ndarray:
        return words ^ mix(items.astype(np.uint64) + np.uint64(1))

    def candidates(self, words: Words) -> np.ndarray:
        """Distinct (text, passage, word at which it would start) where a piece stands."""
        found = [np.zeros((3, 0), np.int64)]
        for n, (there, keys, items, offsets) in self.pieces.items():
            at, runs = words.runs(n)
            near = np.flatnonzero(there[runs >> np.uint64(64 - FIRST_BITS)])
            low, high = (np.searchsorted(keys, runs[near], side) for side in ("left", "right"))
            rows, at = ragged(low, high - low), np.repeat(at[near], high - low)
            found.append(np.stack([np.searchsorted(words.first, at, "right") - 1, items[rows], at - offsets[rows]]))
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def find(self, words: Words) -> list[tuple[int, int | None, int, int, int]]:
        """Text, passage id, first word, number of words and edits of every match."""
        found = {}
        every = self.candidates(words)
        for text, item, start in (every[:, k : k + COUNTED] for k in range(0, every.shape[1], COUNTED)):
            n, most = self.words.counts[item], self.most[item]
            low = np.maximum(start - most, words.first[text])
            high = np.minimum(start + n + most, words.first[text + 1])
            member = self._member(words.hashes[ragged(low, high - low)], np.repeat(item, high - low))
            shared = self.members[np.minimum(np.searchsorted(self.members, member), len(self.members) - 1)] == member
            shared = np.bincount(np.repeat(np.arange(len(item)), high - low)[shared], minlength=len(item))
            for k in np.flatnonzero(shared >= n - most).tolist():  # each edit costs one word at most
                own = self.words.hashes[self.words.first[item[k]] : self.words.first[item[k] + 1]]
                edits, a, b = edit_distance(own, words.hashes[low[k] : high[k]])
                if edits <= most[k]:
                    where = int(text[k]), int(item[k]), int(low[k] + a - words.first[text[k]])
                    found[where] = min((edits, b - a), found.get(where, (edits, b - a)))
        return [(text, self.ids[item], place, n, edits) for (text, item, place), (edits, n) in sorted(found.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2) -> DataFrame:
    """Where documents hold a passage of ``benchmark`` with at most ``edits`` of its
    words inserted, dropped or changed (case of A to Z aside).

    Columns used: doc_id, text; item_id, text.  Returns doc_id, item_id,
    first_word, n_words and edits, once a place; documents without a leak have no
    row.  Null and empty texts match nothing; rows that repeat a doc_id are
    searched each.  The passages are a query set: they go to every task in blocks
    of bounded size, one pass over the documents a block.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = Passages([tuple(r) for r in rows], edits)

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for rows, texts in slices(batches):
                hits = passages.find(split(texts, fold_case=True))
                columns = [pa.array([h[k] for h in hits], pa.int64()) for k in range(5)]
                yield pa.RecordBatch.from_arrays([rows.column(0).take(columns[0]), *columns[1:]], ["doc_id", "item_id", "first_word", "n_words", "edits"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
