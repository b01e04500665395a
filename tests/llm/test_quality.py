import random
import re
from collections import Counter

from panelmart.llm.quality import fit_votes, judge_quality, quality_signals


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(grams)
    covered = {k for i, g in enumerate(grams) if seen[g] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_signals_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a b c d e f g h " * 3, "x " * 40, "é b c # *\n\n# *\n"]
    for _ in range(60):
        part = [rng.choice(["uno", "Due", "tré", "#4", "\n", "5|"]) for _ in range(rng.randrange(60))]
        texts.append(" ".join(part + part[: rng.randrange(30)]))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: tuple(r[n] for n in names) for r in quality_signals(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_fit_votes_finds_reliable_rules():
    rng, patterns = random.Random(1), Counter()
    accuracy = (0.95, 0.9, 0.85, 0.5)  # the last rule guesses
    for _ in range(20000):
        truth = 1 if rng.random() < 0.8 else -1
        patterns[tuple(truth if rng.random() < a else -truth for a in accuracy)] += 1
    prior, weights = fit_votes(list(patterns.items()))
    assert prior > 0.8
    assert weights[0][1] > weights[1][1] > weights[2][1] > weights[3][1]
    assert abs(weights[3][1]) < 0.3


def test_judges_planted_texts(spark):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "house", "river", "walked", "green.", "evening", "window"]) for _ in range(80))
    junk = lambda: " ".join(rng.choice(["HDR", "XX|", "##", "&&&", "BUY"]) + str(rng.randrange(999)) for _ in range(80))
    rows = [(i, prose()) for i in range(80)] + [(i, junk()) for i in range(80, 100)] + [(100, None), (101, "too short")]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(80))
    assert judge_quality(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
