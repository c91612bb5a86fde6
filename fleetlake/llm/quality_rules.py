"""Quality rules as weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at one measure of a text and votes that the text is good, that it is
bad, or abstains in between.  Expectation-maximisation estimates, without labels, how
often each rule is right about good and about bad texts.  A text is kept by its
posterior probability of being good, so one failed rule does not reject it.

Everything is a DataFrame expression.  The estimation works on the distinct vote
patterns with their counts, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialise

SPACE = r"[ \x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad``, and abstains between; ``measure`` is SQL over the measures."""

    name: str
    measure: str
    good: float
    bad: float


RULES = (
    Rule("few_words", "try_divide(50, n_words)", 0.7, 1.0),
    Rule("odd_word_length", "abs(try_divide(word_chars, n_words) - 6)", 3.0, 5.0),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.05, 0.2),
    Rule("not_letters", "1 - try_divide(n_letters, word_chars)", 0.07, 0.2),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.25),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", 0.05, 0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.15, 0.35),
    Rule("unended_sentences", "n_words / (1 + n_stops)", 25.0, 60.0),
)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_chars(text: str, kept: str) -> Column:
    """How many characters of column ``text`` are in the regular-expression class ``kept``."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def words_in_repeated_windows(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the text."""

    def covered(places: Column) -> Column:
        nexts = F.concat(F.slice(places, 2, F.greatest(F.size(places), F.lit(1))), F.array(F.lit(2**31 - 1)))
        return F.aggregate(F.zip_with(places, nexts, lambda a, b: F.least(b - a, F.lit(3))), F.lit(0).cast("long"),
                           lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(ordered, lambda e: F.sort_array(F.filter(
            F.transform(e, lambda x, k: F.when((F.get(e, k - 1)["h"] == x["h"]) | (F.get(e, k + 1)["h"] == x["h"]),
                                               x["i"])), lambda i: i.isNotNull())))

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    count = bind(words, lambda w: F.when(F.size(w) >= 4, bind(hashed(w), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), bind(repeated(h), covered)))))
    return F.coalesce(count, F.lit(0).cast("long"))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and the counts that the rules use.  A null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    counted = docs.select(
        "doc_id", text.alias("text"),
        bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       words_in_repeated_windows(w).alias("n_repeat_words"))).alias("words"),
        bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
             ).alias("lines"))
    return counted.select(
        "doc_id", "words.n_words", F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        count_chars("text", SYMBOLS).alias("n_symbols"), "lines.n_dup_lines", "words.n_repeat_words", "lines.n_lines",
        count_chars("text", r"\p{L}").alias("n_letters"), count_chars("text", r"\p{Lu}").alias("n_capitals"),
        count_chars("text", "!").alias("n_exclamations"), count_chars("text", ".!?").alias("n_stops"))


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 to abstain, also where the measure divides by zero."""
    value = F.expr(rule.measure)
    return F.when(value <= rule.good, 1).when(value >= rule.bad, -1).otherwise(0)


@dataclass(frozen=True)
class Accuracies:
    """The share of good texts, and per rule how often its votes are right on good and on bad texts."""

    prior: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def posterior(self, votes: list[str]) -> Column:
        """The probability that a text with these votes is good; abstentions say nothing."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, good, bad in zip(votes, self.on_good, self.on_bad):
            odds = odds + (F.when(F.col(name) == 1, math.log(good / (1 - bad)))
                           .when(F.col(name) == -1, math.log((1 - good) / bad)).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def estimate_accuracies(patterns: DataFrame, votes: list[str], right_on_good: float = 0.99,
                        right_on_bad: float = 0.3, belief: float = 10.0, tolerance: float = 1e-3) -> Accuracies:
    """Expectation-maximisation over vote patterns (one column per rule, and ``texts``, their number).

    Starts from rules that hardly ever blame a good text and that each see three bad
    texts in ten, since a bad text usually has one fault and passes the other rules.
    That belief stays in the estimates with the weight of ``belief`` texts, so a rule
    that hardly votes keeps it.  Ends when no estimate moves by more than ``tolerance``.
    """
    now = Accuracies(0.5, (right_on_good,) * len(votes), (right_on_bad,) * len(votes))
    good, bad = F.col("texts") * F.col("p"), F.col("texts") * (1 - F.col("p"))
    sums = [F.sum(good), F.sum("texts")]
    for name in votes:
        sums += [F.sum(F.when(F.col(name) == 1, good)), F.sum(F.when(F.col(name) != 0, good)),
                 F.sum(F.when(F.col(name) == -1, bad)), F.sum(F.when(F.col(name) != 0, bad))]
    while True:
        found = [x or 0.0 for x in patterns.withColumn("p", now.posterior(votes)).agg(*sums).first()]
        share = lambda right, cast, start: (right + start * belief) / (cast + belief)
        new = Accuracies(share(*found[:2], 0.5),
                         tuple(share(*found[i:i + 2], right_on_good) for i in range(2, len(found), 4)),
                         tuple(share(*found[i + 2:i + 4], right_on_bad) for i in range(2, len(found), 4)))
        moved = max(abs(a - b) for a, b in zip((now.prior, *now.on_good, *now.on_bad),
                                               (new.prior, *new.on_good, *new.on_bad)))
        now = new
        if moved <= tolerance:
            return now


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep_from: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the measures, each rule's vote, probability and kept.

    Texts of fewer than 50 words, null texts among them, and texts of which over half
    the words lie in repeated 3-word windows fail outright (base_failed) and teach the
    estimation nothing.  The others are kept if the probability of being good is at least ``keep_from``.
    """
    votes = [f"vote_{r.name}" for r in rules]
    measured = measure_texts(docs.select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = materialise(measured.select("*", failed.alias("base_failed"),
                                        *(vote(r).alias(v) for r, v in zip(rules, votes))), "votes")
    patterns = materialise(voted.filter(~F.col("base_failed")).groupBy(votes).agg(F.count("*").alias("texts")), "patterns")
    probability = estimate_accuracies(patterns, votes).posterior(votes)
    return (voted.withColumn("probability", probability)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= keep_from)))
