import random
import re

from panelmart.llm.repeated_passages import remove_repeated_passages


def brute_force(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    out = {}
    for i, w in words.items():
        gone = {x for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for x in range(k, k + 50)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(8)
    draw = lambda n: [rng.choice("abcdefgh") + rng.choice(["", "É", "x", " "]) for _ in range(n)]
    passages = [draw(n) for n in (49, 50, 51, 80, 200)]
    texts = {0: None, 1: "", 2: " \n ", 3: "a " * 120, 4: "a " * 60}
    for i in range(5, 120):
        parts = draw(rng.randrange(30))
        for p in rng.sample(passages, rng.randrange(3)):
            parts += p[rng.randrange(3) : len(p) - rng.randrange(3)] + draw(rng.randrange(40))
        texts[i] = rng.choice([" ", "\n", " \t"]).join(parts)
    texts[120], texts[121] = texts[60], texts[119]
    rows = [(i, t, 3) for i, t in texts.items()] + [(60, texts[60], 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    got = [(r.doc_id, (r.n_words, r.n_removed, r.text)) for r in remove_repeated_passages(docs).collect()]
    assert len(got) == len(rows)
    assert dict(got) == brute_force(texts)
    alone = docs.selectExpr("if(doc_id = 60, null, doc_id) AS doc_id", "text")
    assert all(r.n_removed == 0 for r in remove_repeated_passages(alone).where("doc_id is null").collect())
    assert remove_repeated_passages(docs.limit(0)).count() == 0
