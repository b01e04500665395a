import random

from panelmart.llm.toxicity import drop_toxic, fit_toxicity, maximal_segments, score_toxicity


def brute_force(scores):
    """Take the best segment, then the same to its left and right."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return brute_force(scores[:a]) + [(a, b)] + [(x + b, y + b) for x, y in brute_force(scores[b:])]


def test_segments_equal_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        scores = [rng.choice([-1.0, 1.0]) * rng.uniform(0.1, 3) for _ in range(rng.randrange(14))]
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == brute_force(scores)


def test_learns_planted_words(spark):
    """The texts and the insults in them are made up for this test."""
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(rng.randrange(20, 120))]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grumblefink", "snorkwit", "bleakling"]) + rng.choice(["", "s", "ish"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 4] + [(3, None), (None, 1)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    truth = {i: t for i, _, t in rows}
    assert sum((got[i] >= 0.5) == t for i, t in truth.items() if i % 4 == 0) >= 147  # of 150 that it has not seen
    assert got[900] < 0.5 and got[901] < 0.5
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s < 0.5}
    unlabelled = fit_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, unlabelled).where("score >= 0.5").count() == 0
