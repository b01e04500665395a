import hashlib
import random

import pytest

from panelmart.llm.fingerprints import fingerprint_documents, fingerprint_report, fingerprints, within_radius

ODD = [None, "", " \n ", "one", "two words", "x" * 50_000, "数据 🙂🙂 é́ ab", "Tab\tand\x0bmore"]


def made_texts(rng, n):
    return ODD + [" ".join(f"word{rng.randrange(400)}" for _ in range(rng.randrange(1, 200))) for _ in range(n)]


def distance(a, b):
    return sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b, strict=True))


def test_edited_copies_and_next_documents(spark, scratch):
    rng = random.Random(6)
    texts = made_texts(rng, 120)
    texts += texts[20:30]
    ids = rng.sample(range(-500, 5000), len(texts))
    rows = [(i, t, "x", 0) for i, t in zip(ids, texts, strict=True)]
    spark.createDataFrame(rows, "doc_id bigint, text string, edited string, row int").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in fingerprint_report(spark, scratch).collect()}
    order = sorted(ids, reverse=True)
    text = {i: t or "" for i, t in zip(ids, texts, strict=True)}
    assert sorted(got) == sorted(ids)
    for k, i in enumerate(order):
        following, half = text[order[(k + 1) % len(order)]], len(text[i]) // 2
        edited = text[i][: len(text[i]) - half] + following[:half]
        assert got[i].n_chars == len(text[i]) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        one, two, three = (int(x, 16) for x in (got[i].fingerprint, got[i].edited_fingerprint, got[order[(k + 1) % len(order)]].fingerprint))
        assert got[i].near_edited == 1 - (one ^ two).bit_count() / 128 and got[i].near_next == 1 - (one ^ three).bit_count() / 128
        near = sum((one ^ int(got[j].fingerprint, 16)).bit_count() <= 3 for j in ids) - 1
        assert got[i].n_near == (near if i % 50 == 0 else None)
    by_text = {}
    for i in ids:
        assert by_text.setdefault(text[i], got[i].fingerprint) == got[i].fingerprint
    long = [i for i in ids if len(text[i].split()) > 40]
    assert sum(got[i].near_edited > got[i].near_next for i in long) >= 0.97 * len(long)


def test_bits_are_majorities(spark):
    """A text that repeats one term many times has that term's hash as its fingerprint."""
    rows = [(1, " ".join(["a b c"] * 1 + ["same"] * 999)), (2, "same same same"), (3, None)]
    got = {r.doc_id: (r.f0, r.f1) for r in fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    expected = spark.sql("SELECT xxhash64('same', 'same', 'same'), xxhash64('same', 'same', 'same', 1)").first()
    assert got[1] == tuple(expected) and got[3] == (0, 0)
    assert distance(got[1], got[2]) < 64


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (2, 4), (7, 8)])
def test_search_equals_all_comparisons(spark, radius, blocks):
    rng = random.Random(radius)
    prints = {(rng.getrandbits(64) - 2**63, rng.getrandbits(64) - 2**63) for _ in range(20)}
    for f0, f1 in list(prints):
        for _ in range(15):
            flips = [sum(1 << k for k in rng.sample(range(63), rng.randrange(0, 6))) for _ in range(2)]
            prints.add((f0 ^ flips[0], f1 ^ flips[1]))
    queries = rng.sample(sorted(prints), 60)
    table = spark.createDataFrame([(*p, 1) for p in prints], "f0 bigint, f1 bigint, n bigint")
    found = within_radius(spark.createDataFrame(queries, "f0 bigint, f1 bigint"), table, radius, blocks).collect()
    expected = sorted((*q, *p, distance(q, p)) for q in queries for p in prints if distance(q, p) <= radius)
    assert sorted((r.q0, r.q1, r.f0, r.f1, r.distance) for r in found) == expected


def test_repeated_null_and_no_rows(spark):
    rows = [(None, "a b"), (None, "a b"), (1, "one two"), (1, "one two"), (1, "other"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in fingerprint_documents(docs).collect())
    expected = [(None, "a b", "a "), (None, "a b", "a "), (1, "one two", "one "), (1, "one two", "one "), (1, "other", "oth"), (2, "", "")]
    assert got == sorted((str(i), len(t), hashlib.sha256(e.encode()).hexdigest()) for i, t, e in expected)
    assert fingerprint_documents(docs.limit(0)).count() == 0
    alone = fingerprint_documents(docs.where("text = 'other'")).first()
    assert (alone.f0, alone.f1) == (alone.n0, alone.n1)
