import random

import numpy as np
import pytest

from corpus_pipeline import remove_near_copies
from panelmart.llm import near_duplicates
from panelmart.llm.near_duplicates import near_duplicate_groups, signatures


def brute_force(rows, percent=85):
    """Components over all pairs, from sets of word tuples."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets[i] = grams
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.random()
        if kind < 0.5:
            words[at] = f"new{rng.randrange(10**6)}"
        elif kind < 0.75:
            del words[at]
        else:
            words.insert(at, f"more{rng.randrange(10**6)}")
    return words


@pytest.mark.parametrize("list_pairs", [near_duplicates.LIST_PAIRS, 3])
def test_groups_equal_brute_force(spark, monkeypatch, list_pairs):
    monkeypatch.setattr(near_duplicates, "LIST_PAIRS", list_pairs)
    rng = random.Random(4)
    rows = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "ONE  two"), (905, "one two three"), (906, "é É x")]
    next_id = 0
    for size, length in ((120, 120), (40, 60), (5, 300)):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        texts = [base]
        for _ in range(size):  # copies of the original and copies of copies
            source = base if rng.random() < 0.6 else rng.choice(texts)
            texts.append(edited(rng, source, rng.randrange(0, 7)))
        texts += [base[: length - k] for k in range(0, 24, 2)]  # cut short, nothing added
        rows += [(next_id + k, " ".join(t)) for k, t in enumerate(texts)]
        next_id += len(texts)
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows)


def test_work_grows_with_documents_not_pairs(spark, monkeypatch):
    """Pages of one template in two variants, each with a word of its own."""
    words = [f"w{i}" for i in range(120)]
    other = [f"other{i}" if i in (20, 50, 80) else w for i, w in enumerate(words)]
    made, links = {}, near_duplicates._links

    def counted(*args):
        found = links(*args).checkpoint()
        made[size] = found.count()
        return found

    monkeypatch.setattr(near_duplicates, "_links", counted)
    for size in (300, 900):
        rows = [(i, " ".join([*(other if i % 3 == 0 else words), f"own{i}"])) for i in range(size)]
        groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert {r.doc_id: r.component_id for r in groups} == {i: 0 if i % 3 == 0 else 1 for i in range(size)}
    assert made[900] <= 3.5 * made[300] and made[900] < 20 * 900


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c"), (3, None)], "doc_id bigint, text string")
    got = sorted(map(str, (tuple(r) for r in near_duplicate_groups(docs).collect())))
    assert got == sorted(map(str, [(None, 1, None, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    b = np.concatenate((a[:3000], rng.integers(0, 2**63, 1000, dtype=np.uint64)))
    signed = signatures(np.concatenate((a, b)), np.array([0, 4000]), 1024)
    assert abs((signed[0] == signed[1]).mean() - 3000 / 5000) < 0.06


def test_rows_that_landed_twice_stay_once(spark):
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in ("river", "house", "meadow")]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[2]), (3, texts[2]), (None, "x"), (None, "x"), (4, None), (4, None)]
    kept = remove_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2]), (None, "x"), (4, None)], key=repr)
