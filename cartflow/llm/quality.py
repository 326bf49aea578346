"""Rule-based quality filter: text statistics held against a threshold table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from cartflow.llm.text import text_or_empty, words


class Rule(NamedTuple):
    """Bounds for ``measure / per`` (or for ``measure`` alone)."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "be", "have",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "est", "pour", "dans",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "nicht", "ist", "ein", "eine",
    "el", "los", "las", "del", "y", "en", "se", "por", "con", "una", "su", "para",
)

RULES = (
    Rule("short_words", "word_chars", "n_words", at_least=2.5),
    Rule("long_words", "word_chars", "n_words", at_most=12.0),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    # A tenth and more of running prose; lists and keyword dumps have hardly any.
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.03),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
)

#: Documents below this many words, or with more than this share of their
#: words in repeated three-word windows, fail before any rule is read.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def broken(rule: Rule) -> Column:
    """True where the rule's value lies outside its bounds.

    A ratio over nothing breaks no rule.
    """
    value = F.col(rule.measure).cast("double")
    if rule.per:
        value = F.try_divide(value, F.col(rule.per))
    outside = F.lit(False)
    if rule.at_least is not None:
        outside = outside | (value < rule.at_least)
    if rule.at_most is not None:
        outside = outside | (value > rule.at_most)
    return F.coalesce(outside, F.lit(False))


def verdict(rules: tuple[Rule, ...] = RULES) -> list[Column]:
    """``base_failed``, ``broken_rules`` and ``kept`` from the statistics."""
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    names = F.array_compact(F.array(*(F.when(broken(r), F.lit(r.name)) for r in rules)))
    return [base.alias("base_failed"), names.alias("broken_rules"),
            (~base & (F.size(names) == 0)).alias("kept")]


def score_quality(docs: DataFrame, text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: struct ``doc`` (its columns) and its statistics.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier line), ``n_stop_words`` (repeats counted) and
    ``n_repeat_words`` (words inside a three-word window that occurs twice or
    more, its first occurrence included), then ``base_failed``,
    ``broken_rules`` and ``kept``.

    Each document is judged on its own row without a shuffle, so copies and
    repeated rows get equal verdicts and a frequent source costs nothing
    extra.  Null and blank texts have no words and fail.  Windows are compared
    by 64-bit hash within one document.  The numbers of judged and kept
    documents are observed as ``quality_rules``.
    """
    body = text_or_empty(F.col("doc")[text])
    split = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).select(
        "doc", words(body).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long")
        .alias("n_symbols"))
    n = F.size("words")
    windows = F.transform(
        F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"),
            i.alias("i")))
    measured = split.select(
        "doc", "n_symbols", n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(F.split(F.lower(F.array_join("words", " ")), " "),
                        lambda word: word.isin(*STOP_WORDS))).alias("n_stop_words"),
        F.sort_array(windows).alias("windows"))
    # Equal windows are neighbours once sorted.
    repeated = F.filter("windows", lambda w, k: (
        F.coalesce(F.get("windows", k + 1)["h"] == w["h"], F.lit(False))
        | F.coalesce(F.get("windows", k - 1)["h"] == w["h"], F.lit(False))))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))
    counted = measured.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
        covered.cast("long").alias("n_repeat_words"))
    # Counting here also keeps later filters from being moved below the
    # statistics, where each would compute them again for every word.
    return counted.select("*", *verdict(rules)).observe(
        "quality_rules", F.count(F.lit(1)).alias("judged"), F.count_if("kept").alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with their own columns."""
    return score_quality(docs, text, rules).where("kept").select("doc.*")
