"""Ranked search, near-duplicates and conversation trees against brute force.

All texts and chats are made up for these tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hexatlas.llm import prefixes, ranking, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "text string, doc_id long, n_words int, score string, band string, node int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, n, vocabulary=300):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark, rows, parts=3):
    """A table of documents; its further columns carry names that operators use themselves."""
    return spark.createDataFrame([(t, i, 7, "x", "y", 3) for i, t in rows], DOCS).repartition(parts)


def ordered(values):
    return sorted((tuple(v) for v in values), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, long = prose(rng, 200), prose(rng, 20_000, 9000)
    found = [base, base, base.upper(), f"{base} one more", f"first {base}", long, f"{long} end", "", None, " \n\t", "one", "One", "one two three", "W1,w2;W1-Déjà İ", "a b c d", "a b c d e"]
    changed = base.split()
    for k in range(6):  # each step close to the one before, the ends far apart
        changed = [*changed[:k * 30], f"new{k}", *changed[k * 30 + 1 :]]
        found.append(" ".join(changed))
    found += [prose(rng, rng.randrange(5, 150)) for _ in range(60)]
    found = list(enumerate(found))
    return [*found, found[1], (3, "w1 w2 another text of an id that repeats"), (None, f"{base} none"), (None, None)]


def best_documents(rows, items, limit):
    texts = [(i, Counter(TERM.findall(lower(t)))) for i, t in rows]
    n_docs, total = sum(1 for _, c in texts if c), sum(sum(c.values()) for _, c in texts)
    holders = Counter(t for _, c in texts for t in c)
    want = []
    for item, text in items:
        scored = []
        for i, c in texts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(1, total)
            weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score = sum(weigh(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in TERM.findall(lower(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0))
        want += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scored)[:limit], 1)]
    return want


def test_ranking_matches_brute_force(spark, rows, monkeypatch):
    rng = random.Random(6)
    items = [(k, prose(rng, rng.randrange(1, 90))) for k in range(12)] + [(20, None), (21, "nowhere"), (22, "W1 w1 déjà"), (None, "w5 w6")]
    table = spark.createDataFrame([(t, i, 0) for i, t in [*items, items[0]]], "text string, item_id long, rank int")
    monkeypatch.setattr(ranking, "BLOCK_CELLS", 5000)  # several blocks a task
    for limit, block in ((20, 2000), (3, 5)):
        monkeypatch.setattr(ranking, "BLOCK_ITEMS", block)
        got = ranking.rank_documents(frame(spark, rows), table, limit).collect()
        assert ordered(got) == ordered(best_documents(rows, items, limit))


def test_masks_tell_columns_apart():
    rng = np.random.default_rng(1)
    for words_asked in (0, 1, 9, 64, 200):
        there = rng.random((words_asked, 50)) < 0.02
        got, columns = ranking.masks(there), [tuple(c) for c in there.T]
        assert all((got[a] == got[b]) == (columns[a] == columns[b]) for a, b in combinations(range(50), 2))


def groups_of(rows, size, percent=80):
    sets = []
    for _, t in rows:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = lambda g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None)
    return [(i, len(s), least(g)) for (i, _), s, g in zip(rows, sets, group, strict=True)]


def tree_of(chats):
    """conv_id -> turns, as nodes (conv_id, depth, parent, members, children, leaves, saved, ends)."""
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = lambda p: [q for q in members if q[: len(p)] == p]
    children = lambda p: [q for q in below(p) if len(q) == len(p) + 1]
    found = []
    for p, m in members.items():
        ends = ",".join(map(str, sorted(c for c in m if len(chats[c]) == len(p))))
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q)
        found.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children(p)), sum(not children(q) for q in below(p)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_tree_matches_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    chats = {}
    for c in range(3, 60):
        old = rng.choice([[], *chats.values()])
        chats[c] = old[: rng.randrange(len(old) + 1)] + [(rng.choice(["user", "assistant"]), f"é{rng.randrange(3)}") for _ in range(rng.randrange(0, 5))]
    chats[70] = [("user", f"long {k}") for k in range(40)]
    chats[71], chats[72] = chats[70][:33], list(chats[70])
    chats[73] = [("", ""), ("user", "")]
    turns = [(t, c, k, r, 0) for c, ts in chats.items() for k, (r, t) in enumerate(ts)]
    turns += [("lost", None, 1, "user", 0)]
    turns = [(t or None, c, None if (c, k) == (70, 0) else k, r or None, z) for t, c, k, r, z in turns]
    table = spark.createDataFrame(turns, "text string, conv_id long, turn int, role string, depth int").repartition(5)
    monkeypatch.setattr(prefixes, "PIECE_IDS", 2)
    everyone = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    assert ordered(prefixes.prefix_digests(table, everyone).collect()) == ordered(tree_of(chats))
    tree, ends = prefixes.prefix_tree(table, cost="1")
    assert {(r.conv_id, r.depth) for r in ends.collect()} == {(c, len(t)) for c, t in chats.items() if t}
    assert tree.where("depth = 0").first().saved == sum(map(len, chats.values())) - tree.where("depth > 0").count()


def test_tree_numbers_turns_of_a_conversation_over_many_partitions(spark):
    turns = [(1, k // 2, "user", f"{k:03d}") for k in range(400)] + [(2, 0, "user", "000")]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    rows = prefixes.numbered(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(7)).collect()
    spark.conf.unset(merge)
    assert len({r.part for r in rows}) > 1
    assert all(r.n == int(r.text) for r in rows)


def test_long_texts_are_hashed_in_parts_alike(monkeypatch):
    text = prose(random.Random(3), 3000)
    whole = words.split([text, "a b"])
    monkeypatch.setattr(words, "HASHED_BYTES", 100)
    parts = words.split([text, "a b"])
    assert (whole.hashes == parts.hashes).all() and len(whole.hashes) == 3002
    assert (words.split(["x" * 500]).hashes == words.split(["x" * 500, "y"]).hashes[:1]).all()
