import random
import re

from panelmart.llm.decontamination import find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute_force(text, items):
    w, hit, found = ascii_words(text), set(), set()
    for item, body in items:
        own = ascii_words(body)
        n = min(10, len(own))
        grams = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if n and tuple(w[i : i + n]) in grams:
                hit |= set(range(i + 1, i + n + 1))
                found.add(str(item))
    return len(w), sorted(hit), sorted(found)


def test_hits_equal_brute_force(spark):
    rng = random.Random(9)
    draw = lambda n: [rng.choice(["ab", "É", "é", "x1", "Zed", "q", "über", "k-l"]) + rng.choice("abcdefgh") for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate([30, 12, 10, 9, 3, 25])] + [(50, None), (51, "!!"), (52, ""), (0, "again other words")]
    texts = [None, "", "...", "one"]
    for _ in range(60):
        parts = draw(rng.randrange(0, 40))
        for _, body in rng.sample(items[:6], 2):
            own = body.split()
            a = rng.randrange(len(own))
            parts += own[a : a + rng.randrange(1, 20)] + draw(rng.randrange(3))
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts).replace("zed", "ZED"))
    texts += texts[-2:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in find_leaks(docs, bench).collect()}
    assert got == {i: brute_force(t, items) for i, t in enumerate(texts)}
    assert find_leaks(docs.limit(0), bench).count() == 0
    assert {tuple(r.hit_words) for r in find_leaks(docs, bench.limit(0)).collect()} == {()}
