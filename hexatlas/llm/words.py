"""Words of many texts as arrays of 64-bit hashes.

A word is a run of characters other than ASCII white space.  Texts are joined
and hashed together: running sums of ``byte * base ** position`` give the hash
of every word, and running sums over word hashes that of every run of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hexatlas.llm.subwords import _powers

#: Bytes and texts handled at once; a longer text is handled alone.  Arrays of larger
#: slices are fetched from the system anew each time, which takes longer than the work.
SLICE_BYTES, SLICE_TEXTS = 1 << 18, 4000
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_ODD = np.uint64(0xFF51AFD7ED558CCD)
#: Bytes whose words are hashed at once: hashing takes about 50 bytes of memory a byte.
HASHED_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; one to one."""
    x = (x ^ (x >> np.uint64(33))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each start and end, wherever it stands."""
    length = 1 << max(20, len(values).bit_length())
    up, down = (_powers if length == 1 << 20 else _powers.__wrapped__)(length)  # only the common length is kept
    scan = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=scan[1:])
    return mix((scan[ends] - scan[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts, in order: ``hashes``, byte ranges in ``data`` (the
    texts joined by line ends) and each text's first word (``first`` has one
    entry more than there are texts)."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``n`` words that stays in its text."""
        at = np.arange(max(0, len(self.hashes) - n + 1))
        at = at[at + n <= self.first[1:][self.text_of()[at]]]
        return at, run_hashes(self.hashes, at, at + n)


def split(texts: list[str | None], fold_case: bool = False, apart: np.ndarray = SPACES) -> Words:
    """Words of texts; a null text has none.  ``fold_case`` lowers A to Z; ``apart``
    tells of each byte whether it separates words, as the line end must."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join([*parts, b""])
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~apart[raw]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # whole words, at least one
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + HASHED_BYTES, "right")))
        part = raw[low : ends[stop - 1]]
        hashes[at:stop] = run_hashes(mix((LOWER[part] if fold_case else part).astype(np.uint64) + np.uint64(1)), starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut batches so that the texts in column ``text`` stay within the limits
    above; each slice comes with its texts."""
    for batch in batches:
        texts = batch.column(text).to_pylist()
        start = size = 0
        for k, value in enumerate(texts):
            size += len(value or "")
            if size >= SLICE_BYTES or k + 1 - start >= SLICE_TEXTS or k + 1 == len(texts):
                yield batch.slice(start, k + 1 - start), texts[start : k + 1]
                start, size = k + 1, 0
