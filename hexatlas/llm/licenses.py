"""Find licence notices in documents.

A run of words, over line ends too, carries a licence's label when it names that
licence and holds at least a given share of the distinct words of its notice.  This
is an exact set-similarity join: words are ordered by how rare they are in the whole
corpus, and a run can only reach the share if it has one of a notice's few rarest
words (prefix), has words enough (length), and has enough of the notice left after
the first word that both share (position).  Runs are therefore taken around these
rarest words only, and what passes is compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hexatlas.sources.tables import table_path

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Phrases whose words, standing consecutively, give a label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short notices as they are commonly put into texts.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "mit-license": "Released under the MIT License.",
}
#: Patterns of what tells a licence from others with much the same notice.
NAMES = {
    "apache-2.0": r"apache (\S+ ){0,3}2 0",
    "cc-by-4.0": "creative commons attribution (cc by )?4 0",
    "cc-by-nc-4.0": "cc by nc 4 0",
    "gpl-3.0": r"gnu general public license (\S+ ){0,10}v?3",
    "mit-license": "(the mit|mit license)",  # "mit" alone is also a German word
}


def clean(text: Column) -> Column:
    """Lower-cased A to Z; every run of other ASCII signs becomes a blank, line ends stay."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_replace(lower, r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def word_ranks(docs: DataFrame, notices: dict[str, str]) -> dict[str, list[str]]:
    """Each notice's distinct words, rarest in the corpus first."""
    words = docs.sparkSession.createDataFrame(list(notices.items()), "label string, text string")
    sets = {r.label: set(r.words) for r in words.select("label", F.split(F.trim(clean(F.col("text"))), " +").alias("words")).collect()}
    asked = sorted(set().union(*sets.values()))
    there = F.array_intersect(F.split(clean(F.col("text")), r"[ \n]+"), F.array(*map(F.lit, asked)))
    counts = dict(map(tuple, docs.select(F.explode(there).alias("word")).groupBy("word").count().collect()))
    return {label: sorted(own, key=lambda w: (counts.get(w, 0), w)) for label, own in sets.items()}


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, percent: int = 80, names: dict[str, str] = NAMES) -> DataFrame:
    """Phrases and notices in every document.

    Columns used: doc_id and text (null counts as empty).  Returns n_words; n_base,
    first_word and last_word of the phrases' places; base_labels; labels, which also
    has those of notices with their name and ``percent`` of their words close together;
    and score, the largest share of any notice that was compared (0 to 1; a phrase
    counts as 1).  A notice without an entry in ``names`` needs the share only.
    """
    ranks = word_ranks(docs, notices)
    need = {label: -(-len(words) * percent // 100) for label, words in ranks.items()}
    prefix = {label: words[: len(words) - need[label] + 1] for label, words in ranks.items()}

    rows = docs.select("doc_id", clean(F.col("text")).alias("lines"))
    rows = rows.withColumn("flat", F.concat(F.lit(" "), F.trim(F.regexp_replace("lines", r"[ \n]+", " ")), F.lit(" ")))
    blanks = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" ")))
    rows = rows.withColumn("n_words", F.when(F.length("flat") > 2, blanks(F.col("flat")) - 1).otherwise(0).cast("long"))

    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        inside = F.contains("flat", F.lit(f" {phrase} "))
        counts.append(F.when(inside, F.regexp_count("flat", F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(inside, blanks(F.substring_index("flat", f" {phrase} ", 1))))
        after = F.concat(F.lit(" "), F.substring_index("flat", f" {phrase} ", -1))
        lasts.append(F.when(inside, F.col("n_words") - blanks(after) + 1 - len(phrase.split())))
        labels.append(F.when(inside, F.lit(label)))

    rare = sorted(set().union(*prefix.values()))
    reach = max(map(len, ranks.values()), default=0)
    rows = rows.withColumn("words", F.when(F.col("flat").rlike(f" ({'|'.join(rare)}) "), F.split(F.trim("flat"), " ")))
    places = F.filter(F.sequence(F.lit(1), F.size("words")), lambda k: F.element_at("words", k).isin(rare))
    runs = F.transform(places, lambda k: F.slice("words", F.greatest(k - reach, F.lit(1)), F.least(k - 1, F.lit(reach)) + 1 + reach))
    runs = F.transform(runs, lambda run: F.struct(F.array_distinct(run).alias("words"), F.concat(F.lit(" "), F.array_join(run, " "), F.lit(" ")).alias("text")))
    rows = rows.withColumn("runs", F.when(F.col("words").isNotNull(), runs))

    def share(label: str) -> Column:
        own = F.array(*map(F.lit, ranks[label]))
        size, least = len(ranks[label]), need[label]

        def near(run: Column) -> Column:  # length, name, then position of the first shared word
            words = run["words"]
            named = run["text"].rlike(f" {names[label]} ") if label in names else F.lit(True)
            return (F.size(words) >= least) & named & F.exists(F.array(*map(F.lit, prefix[label])), lambda w: F.array_contains(words, w) & (size - F.array_position(own, w) + 1 >= least))

        return F.coalesce(F.array_max(F.transform(F.filter("runs", near), lambda run: F.size(F.array_intersect(own, run["words"])) / F.lit(size))), F.lit(0.0))

    rows = rows.select("*", *(share(label).alias(f"share_{k}") for k, label in enumerate(ranks)))
    shares = [F.col(f"share_{k}") for k in range(len(ranks))]
    more = [F.when(s * 100 >= percent - 1e-9, F.lit(label)) for s, label in zip(shares, ranks, strict=True)]
    joined = lambda columns: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*columns)))), ",")
    base = sum(counts[1:], counts[0])
    return rows.select(
        "doc_id", "n_words", base.cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"), F.greatest(*lasts).cast("long").alias("last_word"),
        joined(labels).alias("base_labels"), joined([*labels, *more]).alias("labels"),
        F.when(base > 0, 1.0).otherwise(F.greatest(*shares, F.lit(0.0))).alias("score"),
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return find_licenses(spark.read.parquet(table_path(folder, "documents")))
