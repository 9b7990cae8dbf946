"""Judging documents by rules that vote or abstain, on DataFrame functions alone.

A document need not pass every rule. Expectation-maximisation over all documents' votes estimates
how often each rule votes for and against good and poor documents, and from that how probably each
document is good.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import SPACES, SPACES_PATTERN
from strata.session import ensure_checkpoint_dir
from strata.tables import load_table

SYMBOLS = "#*$%&|<>"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: For each rule a ratio, the value up to which it votes for a document and the value from which it
#: votes against it. In between, and where the ratio is NULL, it abstains.
RULES = {
    "few_symbols": ("n_symbols / n_words", 0.02, 0.15),
    "mostly_lower_case": ("n_upper / word_chars", 0.15, 0.4),
    "few_exclamations": ("n_exclaimed / n_words", 0.02, 0.2),
    "few_repeated_lines": ("greatest(n_dup_lines - 1, 0) / n_lines", 0.1, 0.3),
    "few_repeated_words": ("n_repeat_words / n_words", 0.15, 0.35),
    "usual_word_length": ("abs(word_chars / n_words - 6)", 2.5, 5.0),
    # Texts of any length that use words as freely have as many distinct ones for this power of all.
    "varied_words": ("power(n_words, 0.7) / n_distinct", 0.5, 0.9),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where value is computed once although `use` names it many times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _removed(text: Column, characters: str) -> Column:
    """How many of the given characters a text has."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that the text has twice or more, the first one included.

    Windows are sorted by hash with their places, so equal ones are neighbours; the work grows as
    n log n with the text. Two windows of one text share a 64-bit hash by chance once in about
    10^10 texts of 40,000 words.
    """
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    ordered = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))

    def covered(w: Column) -> Column:
        like = lambda x, k: F.coalesce(F.get(w, k)["h"] == x["h"], F.lit(False))
        twice = F.filter(w, lambda x, k: like(x, k + 1) | ((k > 0) & like(x, F.greatest(k - 1, F.lit(0)))))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(_once(ordered, covered))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the counts that rules look at, for every whole text; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES_PATTERN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.translate("text", SPACES, "")),
        "n_symbols": _removed(F.col("text"), SYMBOLS),
        "n_upper": _removed(F.col("text"), UPPER_CASE),
        "n_exclaimed": _removed(F.col("text"), "!"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_distinct": F.size(F.array_distinct("words")),
        "n_repeat_words": _once(F.col("words"), _repeat_words),
    }
    return documents.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines")).select(
        "doc_id", *[c.cast("long").alias(name) for name, c in counts.items()]
    )


def vote(name: str) -> Column:
    expression, good, poor = RULES[name]
    ratio = F.expr(expression)
    return F.when(ratio <= good, 1).when(ratio >= poor, -1).otherwise(0).cast("int")


def _log_odds(rates: dict) -> Column:
    """Log-odds that a document is good, from its votes and how often good and poor ones get them."""
    total = F.lit(rates["prior"])
    for name in RULES:
        column = F.col(name)
        total = total + F.when(column == 1, rates[name][1]).when(column == -1, rates[name][-1]).otherwise(rates[name][0])
    return total


def estimate_rates(votes: DataFrame, rounds: int = 12) -> dict:
    """Log ratios, good to poor documents, of how often each rule votes 1, 0 and -1.

    votes: one row for each combination of votes with its number `n`; with 7 rules there are at
    most 3^7 of them, whatever the number of documents. Each round is one aggregation to one row.
    Estimation starts from documents with a vote against them being poor. A few votes are
    added to every count so that no rule is ever taken as certain.
    """
    import math

    good = F.when(F.least(*[F.col(r) for r in RULES]) < 0, 0.1).otherwise(0.95)
    rates: dict = {}
    for _ in range(rounds):
        sums = [F.sum(F.col("n") * F.col("good")).alias("good"), F.sum("n").alias("all")]
        for r in RULES:
            for v in (1, 0, -1):
                sums += [F.sum(F.when(F.col(r) == v, F.col("n") * F.col("good"))).alias(f"{r}{v}g"), F.sum(F.when(F.col(r) == v, F.col("n"))).alias(f"{r}{v}")]
        got = votes.withColumn("good", good).agg(*sums).first()
        n_good, n = got["good"] or 0.0, got["all"] or 0
        rates = {"prior": math.log((n_good + 1) / (n - n_good + 1))}
        for r in RULES:
            rates[r] = {}
            for v in (1, 0, -1):
                g, a = got[f"{r}{v}g"] or 0.0, got[f"{r}{v}"] or 0
                rates[r][v] = math.log((g + 1) / (n_good + 3)) - math.log((max(a - g, 0.0) + 1) / (n - n_good + 3))
        good = 1 / (1 + F.exp(-_log_odds(rates)))
    return rates


def judge_quality(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """For each document its counts, votes, `good` (the probability that it is good) and `kept`.

    `base_failed` marks texts of fewer than 50 words and texts of which more than half the words lie
    in repeated 3-word windows. They take no part in the estimate and are not kept, nor are empty
    and NULL texts, which have too few words. Repeated rows and NULL ids are judged as any other row.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measure(documents).withColumn("base_failed", failed).select("*", *[F.when(F.col("n_words") > 0, vote(r)).otherwise(0).alias(r) for r in RULES]).checkpoint()
    votes = judged.where("not base_failed").groupBy(*RULES).agg(F.count("*").alias("n")).checkpoint()
    good = 1 / (1 + F.exp(-_log_odds(estimate_rates(votes))))
    return judged.withColumn("good", good).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= least))


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, votes and the verdict for every document."""
    return judge_quality(load_table(spark, tables_dir, "documents"))
