"""Pack documents into training sequences of a fixed number of tokens.

What matters for packing is only how many pieces there are of each length, a
table of at most ``capacity`` rows whatever the corpus.  On that table, sets of
pieces that provably belong together are fixed first (Martello and Toth's
dominance reduction); the rest is packed best-fit, longest first.  The plan then
places the pieces of each length by their rank, in parallel.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hexatlas.llm.files import shuffle_partitions, tokenizer_file
from hexatlas.llm.subwords import encoder
from hexatlas.session import staging_path
from hexatlas.sources.tables import table_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Plan:
    """Where the pieces of each length go.

    A step says: from rank ``rank`` on, pieces of ``length`` go to the sequences
    from ``sequence`` on, ``each`` to a sequence, the first at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.placed = np.zeros(capacity + 1, np.int64)
        self.steps: list[tuple[int, int, int, int, int]] = []
        self._reduce()
        self.fixed = self.sequences
        self._best_fit()

    def _place(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.steps.append((length, int(self.placed[length]), sequence, each, offset))
        self.placed[length] += n
        self.left[length] -= n

    def _fix(self, length: int, other: int, n: int) -> None:
        """Give ``n`` sequences a piece of ``length`` and, if not 0, one of ``other``."""
        self._place(length, n, self.sequences, 1, 0)
        if other:
            self._place(other, n, self.sequences, 1, length)
        self.sequences += n

    def _reduce(self) -> None:
        """Fix each set that dominates all others with its longest piece: any
        packing can be changed to hold it without more sequences."""
        changed = True
        while changed:
            changed = False
            for length in np.flatnonzero(self.left)[::-1].tolist():
                while n := int(self.left[length]):
                    room = self.capacity - length
                    self.left[length] -= 1  # the piece itself isn't its own partner
                    there = np.flatnonzero(self.left[: room + 1])
                    few = np.repeat(there[:3], np.minimum(self.left[there[:3]], 3))[:3]
                    other = int(there[-1]) if len(there) else 0
                    best_two = 0
                    if other and length + other < self.capacity and few[:2].sum() <= room and (len(few) < 3 or few.sum() > room):
                        second = np.searchsorted(there, room - there, "right") - 1
                        pairs = there + there[second]
                        own = (second >= 0) & ((there[second] != there) | (self.left[there] > 1))
                        best_two = int(pairs[own].max(initial=0)) if own.all() else self.capacity
                    else:
                        best_two = 0 if len(few) < 2 or few[:2].sum() > room else self.capacity
                    self.left[length] += 1
                    if other and length + other < self.capacity and best_two > other:
                        break
                    n = n if not other else n // 2 if other == length else min(n, int(self.left[other]))
                    self._fix(length, other, n)
                    changed = True

    def _best_fit(self) -> None:
        """Each piece, longest first, goes where it leaves the least room."""
        room = defaultdict(list)  # sequences from, to, by their free tokens
        free = np.zeros(self.capacity + 1, bool)
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while n := int(self.left[length]):
                fit = length + int(np.argmax(free[length:]))
                if free[fit]:
                    start, stop = room[fit].pop()
                    free[fit] = bool(room[fit])
                else:
                    fit, start = self.capacity, self.sequences
                    stop = start - (-n // (fit // length))
                    self.sequences = stop
                each = min(fit // length, n)
                used = min(stop - start, n // each)
                self._place(length, used * each, start, each, self.capacity - fit)
                for rest, a, b in ((fit - each * length, start, start + used), (fit, start + used, stop)):
                    if a < b and rest:
                        room[rest].append((a, b))
                        free[rest] = True

    def arrays(self) -> tuple[np.ndarray, ...]:
        steps = np.array(sorted(self.steps), np.int64).reshape(-1, 5).T
        return (steps[0] << 40) + steps[1], *steps[1:]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut only where they
    exceed ``capacity``.  Null text counts as empty: one piece of one token."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows, out = batch.slice(at, 1000), []
                ids, counts = encoder(tokenizer).encode(rows.column(1).to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                stop = 0
                for doc_id, n in zip(rows.column(0).to_pylist(), (counts + 1).tolist(), strict=True):
                    first, stop = stop, stop + n
                    for piece, start in enumerate(range(0, n, capacity)):
                        part = ids[first + start : min(first + start + capacity, stop)]
                        out.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to a table of pieces with a ``length`` of 1 to
    ``capacity``; other columns stay.

    The table is sorted by length and written once, so that a row's place in its
    file gives its rank among the pieces of its length; one length may hold any
    share of the rows.  The driver sees counts by file and length only.  An
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    path = staging_path(spark, "pieces_by_length")
    order = ["length", *(c for c in ("doc_id", "piece") if c in pieces.columns)]
    pieces.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order).write.parquet(path)
    stored = spark.read.schema(pieces.schema).parquet(path)
    located = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    runs = located.groupBy("_file", "length").agg(F.count("*").alias("n"), F.min("_row").alias("first")).collect()
    counts, rank = defaultdict(int), {}
    for run in sorted(runs):
        rank[run["_file"], run["length"]] = counts[run["length"]] - run["first"]
        counts[run["length"]] += run["n"]
    keys, ranks, sequences, each, offsets = Plan(counts, capacity).arrays()
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            files = batch.column("_file").to_pylist()
            at = batch.column("_row").to_numpy(zero_copy_only=False) + np.fromiter(map(rank.__getitem__, zip(files, length.tolist(), strict=True)), np.int64, len(length))
            step = np.searchsorted(keys, (length << 40) + at, "right") - 1
            nth = at - ranks[step]
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name not in ("_file", "_row")]
            columns += [pa.array(sequences[step] + nth // each[step]), pa.array(offsets[step] + nth % each[step] * length)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = spark.createDataFrame([], pieces.schema).select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return located.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenize documents and lay them out in sequences of ``capacity`` tokens.

    Columns used: doc_id and text.  Returns a row a piece: doc_id, piece, start
    (in its document), length, ids_crc32, sequence_id, offset (in its sequence).
    """
    spark = docs.sparkSession
    path = staging_path(spark, "pieces")
    cut_documents(docs, tokenizer, end_id, capacity).write.parquet(path)  # tokenized once, read by several steps
    return pack_pieces(spark.read.schema(PIECES).parquet(path), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out all documents in sequences of 4,096 tokens."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
