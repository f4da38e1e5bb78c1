"""Training-data operators against brute force, round trips and odd rows.

All texts are made up for these tests.
"""

import base64
import hashlib
import math
import random
import re
import tempfile
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from hexatlas.llm import chat, leaks, licenses, packing, quality, repeats, similar, token_counts, token_files, warc
from hexatlas.llm.files import tokenizer_file
from hexatlas.llm.subwords import encoder
from hexatlas.llm.words import split

TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base, passage = prose(rng, 300), prose(rng, 80)
    edited = base.split()
    edited[150] = "changed"
    texts = [base, base, " ".join(edited), base.upper(), passage, f"{prose(rng, 90)} {passage} {prose(rng, 70)}", f"{passage}\n{prose(rng, 60)}"]
    texts += ["", None, " \t\n", "one", "one two", "Déjà vu <|endoftext|> İ", "a b c d e f g h i", "a b c d e f g h", "same line\n" * 40]
    texts += [prose(rng, rng.randrange(5, 200)) for _ in range(20)] + [prose(rng, 9000)]
    texts += [" ".join(f"s{k}" for k in range(n)) for n in (15, 13)]
    found = list(enumerate(texts, 1))
    return [*found, found[0], (3, "another text of an id that repeats"), (None, passage), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # columns beyond those used carry names that the operators use themselves
    return spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, start string, n_words int").repartition(3)


def ordered(values):
    return sorted((tuple(v) for v in values), key=str)


@given(st.lists(st.text(alphabet="abXY  \n'stre09½éñ.,!’́̈İΣ中가  🙂", max_size=40), max_size=8))
@settings(max_examples=150, deadline=None)
def test_encoder_gives_the_library_ids(texts):
    for name in TOKENIZERS:
        own = encoder(tokenizer_file(name))
        ids, counts = own.encode(texts)
        want = [e.ids for e in own.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert ids.tolist() == [i for w in want for i in w] and counts.tolist() == list(map(len, want))


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=50))
@settings(deadline=None)
def test_bit_packing_round_trip(bits, ids):
    ids = np.array([i % (1 << bits) for i in ids], np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == math.ceil(len(ids) * bits / 8)
    assert token_files.unpack(data, bits, len(ids)).tolist() == ids.tolist()


def test_token_files_and_counts(spark, docs, rows):
    path = tokenizer_file(TOKENIZERS[0])
    library = Tokenizer.from_file(path)
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    manifest = token_files.write_token_files(docs, tempfile.mkdtemp(prefix="tokens-"), path, end_id=2)
    got = token_files.read_token_digests(spark, manifest).orderBy("start").collect()
    assert ordered((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == ordered((i, len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes())) for i, x in want)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    ids = [r.doc_id for r in got if r.doc_id is not None]
    assert ids == sorted(ids)
    counts = token_counts.count_tokens(docs, path, limit=100).collect()
    assert ordered(counts) == ordered((i, len((t or "").encode()), len(x), len(x) > 100) for (i, t), (_, x) in zip(rows, want, strict=True))


def test_packing_has_no_gaps_and_reaches_the_bound(docs, rows):
    got = packing.pack_documents(docs, tokenizer_file(TOKENIZERS[1]), capacity=512).collect()
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    assert len({r.doc_id for r in got}) == len({i for i, _ in rows})
    assert len(sequences) <= math.ceil(sum(r.length for r in got) / 512) + 1


@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
@settings(max_examples=200, deadline=None)
def test_reduction_keeps_an_optimal_packing(lengths):
    def best(items, rooms):
        if not items:
            return True
        tried = set()
        for k, room in enumerate(rooms):
            if room >= items[0] and room not in tried:
                tried.add(room)
                if best(items[1:], [*rooms[:k], room - items[0], *rooms[k + 1 :]]):
                    return True
        return False

    plan = packing.Plan(Counter(lengths), 12)
    least = next(n for n in range(1, 10) if best(sorted(lengths, reverse=True), [12] * n))
    assert least <= plan.sequences <= least + (plan.sequences > plan.fixed)


def test_repeats_match_brute_force(docs, rows):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - 49):
            if i is not None:
                first[tuple(w[k : k + 50])] = min(i, first.get(tuple(w[k : k + 50]), i))
    want = []
    for i, w in words:
        gone = {j for k in range(len(w) - 49) if i is not None and first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        want.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = repeats.remove_repeats(docs.drop("n_words")).collect()
    assert any(r.n_removed for r in got)
    assert ordered((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in got) == ordered(want)


def test_similar_groups_match_brute_force(docs, rows):
    sets = []
    for _, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = lambda g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None)
    got = similar.similar_groups(docs).collect()
    assert ordered(got) == ordered((i, len(s), least(g)) for (i, _), s, g in zip(rows, sets, group, strict=True))


def test_near_copies_under_one_id_are_linked(spark):
    text = prose(random.Random(5), 90)
    rows = [(1, text), (1, f"{text} end"), (2, "something else of five words")]
    got = similar.rooted_rows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.root for r in got if r.doc_id == 1}) == 1 and len({r.root for r in got}) == 2


def test_linked_sets_of_all_small_sizes_share_a_list():
    rng = np.random.default_rng(6)
    for percent in (60, 80, 90):
        index = similar.Index(percent)
        for n, m in combinations(range(1, 41), 2):
            for shared in range(1, n + 1):
                if 100 * shared >= percent * (n + m - shared):
                    pool = rng.choice(1 << similar.BITS, n + m - shared, replace=False).astype(np.uint64)
                    both = np.concatenate([np.sort(pool[:n]), np.sort(pool[n - shared :])])
                    owners, keys = index.keys(both, np.array([0, n, n + m]), np.arange(2))
                    assert np.isin(keys[owners == 0], keys[owners == 1]).any(), (percent, n, m, shared)


def test_leaks_with_edits_are_found(spark):
    rng = random.Random(2)
    items = [(k, prose(rng, rng.randrange(15, 60), 3000)) for k in range(60)] + [(99, None), (98, "too short")]
    texts = []
    for k, text in items[:60]:
        words = text.split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "edited"
        texts.append((k, f"{prose(rng, 50, 3000)} {' '.join(words)} {prose(rng, 50, 3000)}"))
    clean = [(1000 + k, prose(rng, 300, 3000)) for k in range(50)] + [(2000, None), (2001, "")]
    got = leaks.find_leaks(spark.createDataFrame(texts + clean, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in got)
    assert len({r.doc_id for r in got}) == 60


def test_leaks_are_found_wherever_the_edits_fall():
    rng = random.Random(4)
    for n, most in ((5, 1), (9, 1), (10, 2), (16, 3), (19, 3)):
        passage = [f"p{k}" for k in range(n)]
        texts = []
        for places in combinations(range(n), most):
            for edit in (lambda w: [], lambda w: ["changed"], lambda w: ["more", w]):
                words = [x for k, w in enumerate(passage) for x in (edit(w) if k in places else [w])]
                texts.append(" ".join([prose(rng, 9), *words, prose(rng, 9)] if len(texts) % 2 else words))
        found = leaks.Passages([(7, " ".join(passage)), (8, prose(rng, 30))], 0.2).find(split(texts, fold_case=True))
        assert [(f[0], f[1]) for f in found] == [(k, 7) for k in range(len(texts))]
        assert max(f[4] for f in found) == most


def test_archives_round_trip(spark):
    pages = [(1, "http://a/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (5, "u", "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "<p>é</p>"), (7, "u", "z" * 9000)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), tempfile.mkdtemp(prefix="warc-"), "2024-01-01T00:00:00Z", file_bytes=500)
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    latest = {"<p>é</p>": 5, "": 4, "z" * 9000: 7}
    want = [(i, len((h or "").encode()), digest(h or ""), *(("revisit", latest[h or ""]) if i and i < latest[h or ""] else ("response", None))) for i, _, h in pages]
    assert ordered(warc.read_archives(files).collect()) == ordered(want)


def test_rows_follow_their_own_chat_layout(spark):
    """Made-up chats of several layouts in one table: none is lost, and rows without any are listed."""
    rows = [
        (1, [("human", "q"), ("bot", None)], None, None, None),
        (2, None, "p", "r", None),
        (3, None, "p", None, None),
        (4, None, None, None, None),
        (5, [], None, None, None),
        (6, [("user", "m")], "p", "r", "c"),
        (7, None, "p", None, "c"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, messages array<struct<role string, content string>>, prompt string, response string, completion string")
    got = {}
    for r in sorted(chat.to_turns(table).collect()):
        got.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert got == {
        1: [(0, "user", "q"), (1, "assistant", None)],
        2: [(0, "user", "p"), (1, "assistant", "r")],
        3: [(0, "user", "p"), (1, "assistant", None)],
        6: [(0, "user", "p"), (1, "assistant", "r")],
        7: [(0, "user", "p"), (1, "assistant", "c")],
    }
    assert [r.conv_id for r in chat.without_turns(table).orderBy("conv_id").collect()] == [4, 5]


def test_repeats_keep_the_callers_columns(spark):
    text = " ".join(f"w{k}" for k in range(60))
    table = spark.createDataFrame([(1, text, "own", 3, "x"), (2, "a " + text, None, 4, "y")], "doc_id long, text string, n_words string, _row int, _own string")
    got = repeats.remove_repeats(table)
    assert got.columns == ["doc_id", "text", "n_words", "_row", "_own", "n_words_", "n_removed"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, text, "own", 3, "x", 60, 0), (2, "a", None, 4, "y", 61, 60)]


def test_chat_layouts_and_escapes(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nno", "a<||b|>", "<", "", "\\<|"]
    rows = spark.createDataFrame([(1, k, "assistant" if k % 2 else "us\ner", t) for k, t in enumerate(texts)] + [(1, 9, None, None)], "conv_id long, turn int, role string, text string")
    got = chat.read_chats(chat.format_chats(chat.to_turns(rows))).first()
    assert [tuple(t) for t in got.turns] == [("assistant" if k % 2 else "us\ner", t) for k, t in enumerate(texts)] + [("", "")]
    assert got.learnt == texts[1::2]
    lists = spark.createDataFrame([(1, [("human", "q"), ("gpt", "a")], "x")], "conv_id long, conversations array<struct<from string, value string>>, source string")
    pairs = spark.createDataFrame([(1, "q", "a")], "conv_id long, prompt string, completion string")
    assert ordered(chat.to_turns(lists).collect()) == ordered(chat.to_turns(pairs).collect()) == [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    with pytest.raises(ValueError):
        chat.to_turns(spark.createDataFrame([(1, 2)], "conv_id long, other int"))


def test_quality_measures_and_order(docs, rows):
    got = quality.measure_quality(docs.select("doc_id", "text"))
    want = []
    for i, t in rows:
        w = WORD.findall(t or "")
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        want.append((i, len(w), len({j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)})))
    assert ordered(got.select("doc_id", "n_words", "n_repeat_words").collect()) == ordered(want)
    kept = got.where("kept").select("doc_id").collect()
    assert ordered(kept) == ordered(quality.good_documents(docs.select("doc_id", "text")).select("doc_id").collect())


def test_license_places_and_notices(spark):
    texts = ["See the MIT License and mit-license.", "x\nReleased under the MIT License.\ny", "mit\nlicense", "permit license", None, "", "Licensed under CC BY-NC 4.0."]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got[:6]] == [(7, 2, 2, 5, "mit"), (7, 1, 4, 4, "mit"), (2, 1, 0, 0, "mit"), (2, 0, None, None, ""), (0, 0, None, None, ""), (0, 0, None, None, "")]
    assert got[1].labels == "mit,mit-license" and got[6].labels == "cc-by-nc-4.0"


def test_license_labels_need_the_name_and_pass_line_ends(spark):
    cases = {
        "Licensed under CC BY 4.0.": "",
        "Licensed under CC BY-NC-SA 4.0.": "",
        "Released under the Apache License.": "apache",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "gpl",
        "Licensed under the Apache License, Version 1.0.": "apache",
        "# Licensed under the Apache\n# License, Version 2.0.": "apache,apache-2.0",
        "This work is licensed under a Creative\nCommons Attribution 4.0\nInternational License.": "cc-by-4.0",
        f"{'word ' * 40}\nLicensed under CC\nBY-NC 4.0.\n{'word ' * 40}": "cc-by-nc-4.0",
        "Er kam mit.\nLicensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "Under the MIT License or the Apache License, Version 2.0, licensed to you": "apache,apache-2.0,mit,mit-license",
    }
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert dict(zip(cases, (r.labels for r in got), strict=True)) == cases


def test_pipeline_decides_on_rows_not_ids(spark):
    rng = random.Random(8)
    base, other, passage, clean = (prose(rng, n, 3000) for n in (90, 80, 30, 70))
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([(None, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    similar_rows = [(1, base), (2, f"{base} end"), (2, other), (None, f"{base} more"), (None, clean), (3, ""), (4, "")]
    kept = corpus_pipeline.keep_one_of_similar(spark, table(similar_rows), folder).collect()
    assert ordered(kept) == ordered([(1, base), (2, other), (None, clean), (3, ""), (4, "")])
    kept = corpus_pipeline.drop_leaks(spark, table([(None, f"{other} {passage}"), (None, clean), (5, passage), (5, base)]), folder).collect()
    assert ordered(kept) == ordered([(None, clean), (5, base)])


def test_empty_tables(spark, docs):
    none = docs.select("doc_id", "text").where("false")
    path = tokenizer_file(TOKENIZERS[1])
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    results = [repeats.remove_repeats(none), similar.similar_groups(none), packing.pack_documents(none, path), token_counts.count_tokens(none, path, 1), quality.measure_quality(none), licenses.find_licenses(none), leaks.find_leaks(none, items), leaks.find_leaks(docs, items.where("false"))]
    assert [r.count() for r in results] == [0] * len(results)
    assert token_files.write_token_files(none, tempfile.mkdtemp(prefix="none-"), path, 1) == []


def test_fine_sketches_never_differ_in_more_bits_than_their_sets():
    rng = np.random.default_rng(3)
    for n, m, shared in ((600, 600, 590), (700, 5000, 650), (3000, 3100, 0), (513, 513, 513)):
        pool = rng.choice(1 << 40, n + m, replace=False).astype(np.uint64)
        one, other = np.sort(pool[:n]), np.sort(np.concatenate([pool[:shared], pool[n : n + m - shared]]))
        a, b, small = similar.fine_sketches(np.concatenate([one, other, one[:9]]), np.array([0, n, n + m, n + m + 9])).to_pylist()
        assert small is None
        assert similar.bits_apart(a, b) == similar.bits_apart(b, a) <= len(np.setxor1d(one, other))
    assert similar.bits_apart(a, b) == 0
