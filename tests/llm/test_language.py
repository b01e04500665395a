import random

import numpy as np

from panelmart.llm import language
from panelmart.llm.language import bucket_counts, fit_language, identify_language


def test_long_texts_are_counted_whole(monkeypatch):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdé 🙂") for _ in range(5000))
    whole = bucket_counts(text)
    assert whole.sum() == 3 * len(text) - 3
    monkeypatch.setattr(language, "PIECE", 700)
    assert np.array_equal(bucket_counts(text), whole)


def test_learns_languages(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["tion", "eau", "é", "ou"]}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 5)))
    rows = [(i, " ".join(word(lang) for _ in range(rng.randrange(5, 60))), lang) for i in range(600) for lang in [rng.choice(list(syllables))]]
    rows += [(900, None, "aa"), (901, "123 !!", "aa"), (902, "", None), (903, "ka to", None), (904, "² ½ ①", None)]
    rows += [(1000 + i, " ".join(rng.choice(["zażółć", "gęślą", "jaźń", "łódź"]) for _ in range(9)), "rare") for i in range(9)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, lang_pred string")
    model = fit_language(docs.where("doc_id % 3 != 0"))
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()}
    unseen = [(i, lang) for i, _, lang in rows if i % 3 == 0 and (i < 900 or lang == "rare")]
    assert sum(got[i] == lang for i, lang in unseen) >= 0.98 * len(unseen)
    assert got[900] == got[901] == got[902] == got[904] == "und"
    assert [lang for i, lang in got.items() if i >= 1000] == ["rare"] * 9
    assert identify_language(docs, fit_language(docs.limit(0))).where("lang_pred != 'und'").count() == 0
