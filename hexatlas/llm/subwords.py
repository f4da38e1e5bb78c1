"""Exact sub-word encoding that asks the tokenizer once per distinct word.

A byte-pair tokenizer with a word-splitting step never merges across a change
between letters, digits, marks and white space.  Texts are therefore cut at
such changes with array operations, every piece is looked up by a 64-bit hash
in a table of fixed size, and only pieces that are not in the table go to the
tokenizers library.  The ids are those that the library gives for whole texts.

A piece's hash comes from a prefix scan: reading a character maps a state x to
``x * B + c``, such maps compose, and a running sum over the text holds the
composition of all of them, from which the state at each piece's end follows.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

LETTER, DIGIT, SPACE, MARK, OTHER = 1, 2, 3, 4, 5
APOSTROPHE = 39
#: Characters handled at once: bounds the arrays' memory.
SLICE_CHARS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT, "Z": SPACE, "M": MARK}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[*range(9, 14), 0x85]] = SPACE
    table[0x130] = MARK  # its lower case ends with a mark
    return table


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


#: A Latin letter before a blank: no token spans this place.
WORD_END = re.compile(r"[A-Za-z](?= )")


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... for every (start, length), one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class SubwordEncoder:
    """Encodes texts with one tokenizer file; bounded memory, made for reuse.

    ``slots`` fixes the size of the table of known pieces; a piece may push
    out another, which costs time when that one returns but never changes ids.
    """

    def __init__(self, path: str, slots: int = 1 << 22, pool: int = 1 << 24):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        one = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = one(" a\n b") == one("a") + one("b")
        self.folds_case = one("QX") == one("qx")
        self.shift = np.uint64(64 - (slots.bit_length() - 1))
        self.slot_key = np.zeros(slots, np.uint64)
        self.slot_ids = np.zeros(slots, np.int64)  # where the ids start in the pool, times 2**20, plus their number
        self.pool, self.used, self.pool_limit = np.zeros(pool, np.uint32), 0, pool * 3 // 4

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Store these pieces' ids; where they start in the pool, how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int32, len(found))
        total = int(counts.sum())
        if self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(self.pool) + total, np.uint32)])
        self.pool[self.used : self.used + total] = np.fromiter(itertools.chain.from_iterable(found), np.uint32, total)
        firsts = self.used + np.cumsum(counts) - counts
        slots, one = np.unique(hashes >> self.shift, return_index=True)  # of pieces that share a slot, one stays
        self.slot_key[slots], self.slot_ids[slots] = hashes[one], (firsts << 20 | counts)[one]
        self.used += total
        return firsts, counts

    def _pieces(self, text: str, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Code points, and start, end and hash of each piece of joined texts."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(points)
        kind = _classes()[points]
        space = kind == SPACE
        cut = np.ones(n, bool)
        np.not_equal(kind[1:], kind[:-1], out=cut[1:])
        marks = np.flatnonzero(kind[1:] == MARK) + 1  # they may join what stands before them
        cut[marks] = space[marks - 1]
        after = np.flatnonzero((kind[:-1] == MARK) | (points[:-1] == APOSTROPHE)) + 1  # 's, 'll and the like
        cut[after] = space[after]
        if not self.drops_space:  # white space stays with what follows it
            cut[1:] &= ~space[:-1]
        cut[starts[starts < n]] = True
        at = np.flatnonzero(cut)
        ends = np.append(at[1:], n)
        if self.drops_space:
            at, ends = at[~space[at]], ends[~space[at]]
            if self.folds_case:
                capital = (points >= 65) & (points <= 90)
                capital[marks - 1] = False  # a capital and its mark may compose otherwise than a small letter
                points = points + np.uint32(32) * capital
        up, down = _powers(1 << max(20, n.bit_length()))
        value = (points + np.uint64(1)) * _SPREAD
        value ^= value >> np.uint64(29)
        value *= up[:n]
        scan = np.zeros(n + 1, np.uint64)
        np.cumsum(value, out=scan[1:])
        hashes = (scan[ends] - scan[at]) * down[at]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _SPREAD
        hashes |= np.uint64(1)
        return points, at, ends, hashes

    def _slice(self, texts: list[str], want_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes
        joined = "".join(texts)
        if not joined or any(s in joined for s in self.special):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(counts.sum())), counts
        if self.used > self.pool_limit:
            self.slot_key[:] = 0
            self.used = 0
        points, at, ends, hashes = self._pieces(joined, starts)
        slots = hashes >> self.shift
        firsts, counts = np.divmod(self.slot_ids[slots], 1 << 20)
        new = np.flatnonzero(self.slot_key[slots] != hashes)
        if len(new):
            unique, one, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw = points.tobytes()
            pieces = [raw[4 * a : 4 * b].decode("utf-32-le", "surrogatepass") for a, b in zip(at[new[one]].tolist(), ends[new[one]].tolist(), strict=True)]
            learnt = self._learn(unique, pieces)
            firsts[new], counts[new] = learnt[0][back], learnt[1][back]
        total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        edges = total[np.searchsorted(at, np.append(starts, len(points)))]
        return self.pool[ragged(firsts, counts)] if want_ids else self.pool[:0], np.diff(edges)

    def _run(self, texts: list[str | None], want_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        done, batch, size = [], [], 0
        parts = []
        for text in texts:
            chunks = self._chunks(text or "")
            parts.append(len(chunks))
            for chunk in chunks:
                batch.append(chunk)
                size += len(chunk)
                if size >= SLICE_CHARS:
                    done.append(self._slice(batch, want_ids))
                    batch, size = [], 0
        done.append(self._slice(batch, want_ids))
        total = np.concatenate([[0], *(d[1] for d in done)]).cumsum()
        return np.concatenate([d[0] for d in done]), np.diff(total[np.concatenate([[0], np.cumsum(parts, dtype=np.int64)])])

    def _chunks(self, text: str) -> list[str]:
        """A very long text in parts, cut where a word and a blank meet."""
        chunks, at = [], 0
        while len(text) - at > SLICE_CHARS and (cut := WORD_END.search(text, at + SLICE_CHARS)):
            chunks.append(text[at : cut.end()])
            at = cut.end()
        return [*chunks, text[at:]]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and the number of each text's ids."""
        return self._run(texts, True)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of each text's ids."""
        return self._run(texts, False)[1]


@functools.cache
def encoder(path: str) -> SubwordEncoder:
    """This process's encoder for a tokenizer file; workers reuse it between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    return SubwordEncoder(path)
