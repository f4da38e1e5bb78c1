"""Quality rules for documents, cheapest rejection first.

Rules are SQL conditions on measures of the text.  A document is out at the first
rule that it breaks, so rules should come in the order of what they reject per
second; both are measured on a bounded sample.  The order never changes which
documents stay.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from hexatlas.sources.tables import table_path

SPACE = r"[\\x20\\x09-\\x0D]+"
TEXT = "coalesce(text, '')"
WORDS = f"filter(split({TEXT}, '{SPACE}'), w -> w <> '')"
LINES = rf"filter(split({TEXT}, '\\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def repeated_words(words: str) -> str:
    """SQL for the number of words in five-word windows that occur twice or more.

    Windows are sorted by hash, those with an equal neighbour keep their places,
    and each place covers five words or as many as there are to the next.
    """
    window = "xxhash64(h[i], h[i + 1], h[i + 2], h[i + 3], h[i + 4])"
    covered = "aggregate(transform(p, (v, k) -> if(k = size(p) - 1, 5, least(5, p[k + 1] - v))), 0, (a, x) -> a + x)"
    places = "array_sort(transform(filter(s, (x, k) -> (k > 0 and s[k - 1].g = x.g) or (k < size(s) - 1 and s[k + 1].g = x.g)), x -> x.i))"
    windows = "sort_array(transform(sequence(0, size(h) - 5), i -> struct(" + window + " as g, i as i)))"
    repeats = let("s", windows, f"if(size(array_distinct(s.g)) = size(s), 0, {let('p', places, covered)})")
    return let("h", f"transform({words}, w -> xxhash64(w))", f"if(size(h) < 5, 0, {repeats})")


#: What rules may speak of; SQL over a column ``text`` (null counts as empty).
MEASURES = {
    "n_words": f"size({WORDS})",
    "word_chars": f"length(regexp_replace({TEXT}, '{SPACE}', ''))",
    "n_symbols": f"length({TEXT}) - length(translate({TEXT}, '#*$%&|<>', ''))",
    "n_lines": f"size({LINES})",
    "n_dup_lines": let("a", LINES, "size(a) - size(array_distinct(a))"),
    "n_repeat_words": repeated_words(WORDS),
}
#: Conditions under which a document is rejected.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE = ("few_words", "repeated_words")


def rule_order(docs: DataFrame, rules: dict[str, str], sample_rows: int = 500) -> list[str]:
    """Names of the rules by rejections per second on ``sample_rows`` documents."""
    rows = docs.select("text").take(sample_rows)  # reads no further than it needs
    sample = docs.sparkSession.createDataFrame(rows, "text string")
    gain = {}
    for name, rule in rules.items():
        start = time.perf_counter()
        rejected = sample.where(inlined(rule)).count()
        gain[name] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=gain.get, reverse=True)


def inlined(rule: str) -> str:
    """A rule with its measures written out, so that only those it needs are taken."""
    return re.sub("|".join(rf"\b{m}\b" for m in MEASURES), lambda m: f"({MEASURES[m[0]]})", rule)


def cascade(rules: dict[str, str], order: list[str]) -> str:
    """SQL that is true for documents which pass all rules; stops at the first broken."""
    return "case " + " ".join(f"when {rules[name]} then false" for name in order) + " else true end"


def good_documents(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Documents that pass every rule, as they are.  A null text counts as empty."""
    order = rule_order(docs, rules)
    return docs.where(cascade({k: inlined(v) for k, v in rules.items()}, order))


def measure_quality(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """doc_id, all measures, base_failed and kept of every document."""
    order = rule_order(docs, rules)
    measured = docs.select("doc_id", *(F.expr(sql).cast("long").alias(name) for name, sql in MEASURES.items()))
    base = " or ".join(f"({RULES[name]})" for name in BASE)
    return measured.select("*", F.expr(base).alias("base_failed"), F.expr(f"not ({base}) and {cascade(rules, order)}").alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of all documents."""
    found = measure_quality(spark.read.parquet(table_path(folder, "documents")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines")
