"""Weakly supervised quality filter: simple rules vote, and their reliability is learned without labels.

Each rule looks at one signal of a text and votes good, bad, or abstains. Expectation-maximisation over
the counts of vote patterns estimates how often each rule casts each vote on good and on
bad texts. A document is kept by its posterior probability of being good, so
one odd signal does not reject it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.expressions import let, windows, words
from panelmart.sources.tables import read_table

REPEAT_WORDS = 8

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it with as was on be by this are or an at from "
    "der die und das den von zu mit ist des im ein eine nicht auf für "
    "le la les de et des du en un une est que dans pour qui sur pas au avec "
    "el los las y del se por con una su para no"
).split()

#: Each rule: (name, condition of a vote for good, condition of a vote for bad); otherwise it abstains.
RULES = (
    ("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    ("repeated_lines", "n_lines >= 3 and n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    ("repeated_words", "n_words >= 50 and n_repeat_words = 0", "n_repeat_words > 0.15 * n_words"),
    ("word_length", "word_chars between 3.5 * n_words and 8 * n_words", "word_chars not between 2.5 * n_words and 12 * n_words"),
    ("stutters", "n_words >= 20 and n_stutters <= 0.02 * n_words", "n_stutters > 0.2 * n_words"),
    ("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    ("function_words", "n_function_words >= 0.1 * n_words", "n_function_words < 0.03 * n_words"),
    ("sentences", "n_sentence_ends between 0.02 * n_words and 0.3 * n_words", "n_sentence_ends < 0.005 * n_words"),
)


def _repeated_words(size: int) -> str:
    """How many of the words `w` lie in a window of `size` words that occurs twice or more."""
    hashes = f"transform({windows('w', str(size))}, i -> xxhash64(slice(w, i, {size})))"
    ordered = "array_sort(transform(h, (x, i) -> struct(x AS x, i AS i)))"
    again = "(k > 0 and s[greatest(k - 1, 0)].x = e.x) or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].x = e.x)"
    starts = f"array_sort(transform(filter(s, (e, k) -> {again}), e -> e.i))"
    covered = f"aggregate(transform(p, (x, k) -> if(k = size(p) - 1, {size}, least({size}, p[least(k + 1, size(p) - 1)] - x))), 0, (a, x) -> a + x)"
    count = let("s", ordered, let("p", starts, covered))
    return let("h", hashes, f"if(size(array_distinct(h)) = size(h), 0, {count})")


def quality_signals(docs: DataFrame) -> DataFrame:
    """Counts for each row of `docs` (doc_id, text), over whole texts; null counts as empty.

    n_words, word_chars (characters in words), n_symbols (of #*$%&|<>), n_lines (with a word), n_dup_lines (equal to an earlier
    line), n_repeat_words (inside a run of 8 words that occurs again), n_stutters (words equal to the one before), n_capitals, n_function_words, n_sentence_ends.
    """
    lines = r"filter(split(t, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"
    known = ", ".join(f"'{w}'" for w in dict.fromkeys(FUNCTION_WORDS))
    signals = {
        "n_words": "size(w)",
        "word_chars": "length(array_join(w, ''))",
        "n_symbols": "length(regexp_replace(t, '[^#*$%&|<>]+', ''))",
        "n_lines": "size(l)",
        "n_dup_lines": "size(l) - size(array_distinct(l))",
        "n_repeat_words": _repeated_words(REPEAT_WORDS),
        "n_stutters": "size(filter(w, (x, i) -> i > 0 and x = w[greatest(i - 1, 0)]))",
        "n_capitals": r"length(regexp_replace(t, '\\P{Lu}+', ''))",
        "n_function_words": f"size(filter(w, x -> lower(x) in ({known})))",
        "n_sentence_ends": r"size(filter(w, x -> right(x, 1) in ('.', '!', '?')))",
    }
    fields = ", ".join(f"bigint({e}) AS {name}" for name, e in signals.items())
    row = let("t", "coalesce(text, '')", let("w", words("t"), let("l", lines, f"struct({fields})")))
    return docs.select("doc_id", F.expr(row).alias("s")).select("doc_id", "s.*")


def fit_votes(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 60) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over (votes, count) pairs, votes being 1 (good), -1 (bad) or 0.

    Returns the prior log-odds of a good text and, for each rule, the log-odds that each vote adds. Starts
    from the majority of votes; a rule's vote never counts against its own meaning.
    """
    if not patterns:
        return 0.0, []
    rules = len(patterns[0][0])
    good = [min(0.95, max(0.05, 0.7 + 0.25 * sum(v))) for v, _ in patterns]
    prior, weights = 0.0, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(rules)]
    for _ in range(rounds):
        yes = sum(g * n for g, (_, n) in zip(good, patterns, strict=True))
        total = sum(n for _, n in patterns)
        prior = math.log((yes + 1) / (total - yes + 1))
        for r in range(rules):
            cast = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            for g, (votes, n) in zip(good, patterns, strict=True):
                cast[votes[r]][0] += g * n
                cast[votes[r]][1] += (1 - g) * n
            odds = {v: math.log(a / (yes + 3)) - math.log(b / (total - yes + 3)) for v, (a, b) in cast.items()}
            weights[r] = {-1: min(0.0, odds[-1]), 0: odds[0], 1: max(0.0, odds[1])}
        good = [1 / (1 + math.exp(-max(-50, min(50, prior + sum(w[v] for w, v in zip(weights, votes, strict=True)))))) for votes, _ in patterns]
    return prior, weights


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The signals of each row of `docs`, with base_failed, quality (posterior probability of a good text) and kept.

    A text fails outright with fewer than 20 words, or when over 30 % of its words repeat; texts that fail are not kept
    and take no part in learning. Null and empty texts fail. Repeated rows are judged alike.
    """
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    signals = quality_signals(docs).withColumn("base_failed", base)
    for name, yes, no in RULES:
        signals = signals.withColumn(f"vote_{name}", F.expr(f"case when {yes} then 1 when {no} then -1 else 0 end"))
    signals = signals.checkpoint()
    votes = [f"vote_{name}" for name, _, _ in RULES]
    counted = signals.where("not base_failed").groupBy(*votes).count().collect()  # at most 3 ** len(RULES) rows
    prior, weights = fit_votes([(tuple(r)[:-1], r["count"]) for r in counted])
    total = F.lit(prior)
    for vote, weight in zip(votes, weights, strict=False):
        total = total + F.when(F.col(vote) == 1, weight[1]).when(F.col(vote) == -1, weight[-1]).otherwise(weight[0])
    judged = signals.withColumn("quality", 1 / (1 + F.exp(-total)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop(*votes)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
