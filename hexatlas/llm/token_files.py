"""Token ids of a corpus as bit-packed binary files.

Each id takes the least number of bits that the vocabulary needs.  A file holds
blocks of a fixed number of ids, then an index: where each block starts, and
each document's id and first token.  Any range of ids is read by fetching its
blocks and unpacking them with array operations.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hexatlas.llm.files import file_system, publish, shuffle_partitions, tokenizer_file
from hexatlas.llm.subwords import encoder
from hexatlas.session import staging_path
from hexatlas.sources.tables import table_path

BLOCK_IDS = 1 << 16
MAGIC = b"TOKBITS1"
#: bits, ids, blocks, documents, leading documents without an id, magic
TAIL = "<5q8s"
TAIL_SIZE = struct.calcsize(TAIL)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after another in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    rows = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(rows[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of what :func:`pack` made."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    rows = np.zeros((n, 32), np.uint8)
    rows[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return np.packbits(rows, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """Random access to one packed file."""

    def __init__(self, uri: str):
        system, path = file_system(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        self.bits, self.n_ids, blocks, docs, self.no_id, magic = struct.unpack(TAIL, self._at(size - TAIL_SIZE, TAIL_SIZE))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        index = np.frombuffer(self._at(size - TAIL_SIZE - 8 * (blocks + 1 + 2 * docs + 1), 8 * (blocks + 2 * docs + 2)), "<i8")
        self.blocks, self.doc_ids, self.starts = np.split(index, [blocks + 1, blocks + 1 + docs])

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids ``start`` to ``stop`` of the file."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        data = self._at(int(self.blocks[first]), int(self.blocks[last + 1] - self.blocks[first]))
        held = min(self.n_ids, (last + 1) * BLOCK_IDS) - first * BLOCK_IDS
        return unpack(data, self.bits, held)[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def documents(self, group: int = 1024) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, first token and token ids of every document, in order."""
        for at in range(0, len(self.doc_ids), group):
            starts = self.starts[at : at + group + 1].tolist()
            ids = self.ids(starts[0], starts[-1])
            for k, doc_id in enumerate(self.doc_ids[at : at + group].tolist()):
                yield None if at + k < self.no_id else doc_id, starts[k], ids[starts[k] - starts[0] : starts[k + 1] - starts[0]]


def write_token_files(docs: DataFrame, uri: str, tokenizer: str, end_id: int) -> list[dict]:
    """Encode every text and write the ids under ``uri``, in order of doc_id.

    Columns used: doc_id (no id sorts first; equal ids stay together, in an
    order of their texts) and text (null counts as empty).  ``end_id`` follows
    each document.  One file a partition; returns and writes the manifest: path,
    documents, tokens and tokens before it of each file.  An empty table gives
    an empty manifest.
    """
    bits = max(end_id, encoder(tokenizer).tokenizer.get_vocab_size() - 1, 1).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        part = TaskContext.get().partitionId()
        path = f"{uri}/tokens-{part:06d}.bin"
        doc_ids, sizes, no_id, at = [], [np.zeros(1, np.int64)], 0, [0]

        def fill(out) -> None:
            nonlocal batch, no_id
            rest = np.zeros(0, np.uint32)

            def put(ids: np.ndarray) -> None:
                data = pack(ids, bits)
                out.write(data)
                at.append(at[-1] + len(data))

            while batch is not None:
                for start in range(0, batch.num_rows, 1000):
                    rows = batch.slice(start, 1000)
                    no_id += rows.column(0).null_count
                    doc_ids.append(rows.column(0).fill_null(0).to_numpy(zero_copy_only=False))
                    ids, counts = encoder(tokenizer).encode(rows.column(1).to_pylist())
                    ids = np.concatenate([rest, np.insert(ids, np.cumsum(counts), end_id)])
                    sizes.append(counts + 1)
                    full = len(ids) - len(ids) % BLOCK_IDS
                    for k in range(0, full, BLOCK_IDS):
                        put(ids[k : k + BLOCK_IDS])
                    rest = ids[full:]
                batch = next(batches, None)
            if len(rest):
                put(rest)
            starts = np.cumsum(np.concatenate(sizes))
            out.write(np.concatenate([at, *doc_ids, starts]).astype("<i8").tobytes())
            out.write(struct.pack(TAIL, bits, int(starts[-1]), len(at) - 1, len(starts) - 1, no_id, MAGIC))
            sizes[:] = [starts]

        publish(path, fill)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "docs": [len(sizes[0]) - 1], "tokens": [int(sizes[0][-1])]})

    order = ["doc_id", "tie"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    shards = rows.select("doc_id", "text").mapInArrow(write, "part long, path string, docs long, tokens long").collect()
    manifest, before = [], 0
    for shard in sorted(shards):
        manifest.append({"path": shard.path, "docs": shard.docs, "tokens": shard.tokens, "start": before})
        before += shard.tokens
    publish(f"{uri}/manifest.json", lambda out: out.write(json.dumps(manifest).encode()))
    return manifest


def read_token_digests(spark: SparkSession, manifest: list[dict]) -> DataFrame:
    """Read the files of a manifest back: each document's first token in the
    corpus, its number of tokens and the CRC-32 of its ids as 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True):
                rows = [(i, start + s, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for i, s, ids in TokenFile(path).documents()]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.createDataFrame([(m["path"], m["start"]) for m in manifest], "path string, start long")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids and return what the files hold."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    manifest = write_token_files(docs, staging_path(spark, "token_files"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_digests(spark, manifest)
