"""Each stage and the whole run on a small made-up corpus."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

EXTRA = {"row_id": 7, "row_key": "k", "row_spans": "s", "repeated_id": 3, "key": "mine", "spans": 1.5}


@pytest.fixture(scope="module")
def corpus():
    """Documents (doc_id, text): clean ones 0-199, toxic 200-259, copies of 0-9 as 300-309, a benchmark passage in 400, an address in 401."""
    rng = random.Random(9)
    word = [f"{a}{b}" for a in ("riv", "hou", "mead", "ston", "lant", "cour") for b in ("er", "se", "ow", "es", "ern", "age", "ing")]
    texts = {i: " ".join(rng.choice(word) for _ in range(80)) for i in range(200)}
    for i in range(200, 260):  # stand-ins for insults, made up for the test
        texts[i] = " ".join(rng.choice(word) if rng.random() < 0.7 else rng.choice(["grulk", "snarvel", "blort"]) for _ in range(80))
    texts |= {300 + i: texts[i] + " once" for i in range(10)}
    item = " ".join(f"question{i}" for i in range(15))
    return texts | {400: f"{texts[20][:200]} {item}", 401: f"write to jane.doe@example.org {texts[21][:100]}"}, item


@pytest.fixture()
def tables(spark, corpus, scratch):
    texts, item = corpus
    rows = [(i, t, len(t), *EXTRA.values()) for i, t in texts.items()]
    names = "doc_id bigint, text string, n_chars int, row_id int, row_key string, row_spans string, repeated_id int, key string, spans double"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(200 <= i < 260)) for i in texts if i < 260]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages(spark, corpus, tables):
    texts, _ = corpus
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    removed = {
        pipeline.remove_toxic: set(range(200, 260)),
        pipeline.remove_near_copies: set(range(300, 310)),
        pipeline.remove_benchmark: {400},
        pipeline.mask_personal_data: set(),
    }
    for stage, gone in removed.items():
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        rows = {r.doc_id: r for r in kept.collect()}
        assert set(rows) == set(texts) - gone
        assert all(tuple(r)[3:] == tuple(EXTRA.values()) for r in rows.values())
        masked = {i for i, r in rows.items() if r.text != texts[i]}
        assert masked == ({401} if stage is pipeline.mask_personal_data else set())
    assert rows[401].text.startswith("write to [email] ") and rows[401].n_chars == len(rows[401].text)


def test_run(spark, corpus, tables):
    packed = pipeline.run(spark, tables).collect()
    whole = Counter()
    for r in packed:
        whole[r.doc_id] += r.length
    assert set(whole) == set(corpus[0]) - set(range(200, 260)) - set(range(300, 310)) - {400}
    assert all(whole[r.doc_id] == r.doc_tokens for r in packed)
