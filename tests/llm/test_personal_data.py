import random
import re

from panelmart.llm.personal_data import exact_spans, find_personal_data, redact

PATTERNS = {
    0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    2: r"[0-9]([\x20-]?[0-9])+",
    3: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in re.findall("[0-9]", text)]
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind != 3 or 9 <= len(digits) <= 15


def brute_force(text):
    return sorted((m.start(), k, m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0]))


def test_exact_spans_equal_plain_patterns():
    rng = random.Random(10)
    parts = ["a", "b_", "@", "@", ".", "x.y", "é", " ", "-", "+", "1", "0", "25", "255", "256", ".", "(", ")", "4111111111111111", "%"]
    for _ in range(30000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert exact_spans(text) == brute_force(text), text


def test_long_runs_take_little_time():
    for text in ("a" * 10**6, "1" * 300_000, "a@" * 200_000, "+1" * 200_000, "1." * 200_000):
        exact_spans(text)


def planted(rng, i):
    """Invented text; half of it holds an invented credential."""
    secret = "".join(rng.choice("0123456789abcdef") for _ in range(24))
    words = [rng.choice(["river", "house", "over", "page 12", "in 1998,", "room 7", "walked"]) for _ in range(30)]
    if i % 2:
        words.insert(rng.randrange(30), rng.choice([f"password={secret}", f'token = "{secret}"']))
    return " ".join(words), secret if i % 2 else None


def test_learns_credentials_and_redacts(spark):
    rng = random.Random(6)
    texts = [planted(rng, i) for i in range(300)]
    rows = [(i, t, "x", 5) for i, (t, _) in enumerate(texts)]
    rows += [(900, None, None, None), (901, "", "x", 1), (902, "write to é.b@c.org or b@c.org, 10.0.0.1", "x", 1), (902, "other 10.0.0.2", "x", 1), (None, "b@c.org", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, n_chars int")
    found = {(r.doc_id, len(r.spans)): [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    for i, (text, secret) in enumerate(texts):
        own = next(v for k, v in found.items() if k[0] == i)
        assert [text[a:b] for a, kind, b in own if kind == 4] == ([secret] if secret else [])
    cleaned = redact(docs)
    assert cleaned.columns == docs.columns
    got = cleaned.collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r.text for r in got if r.doc_id != 902}
    assert by_id[900] is None and by_id[901] == "" and by_id[None] == "[email]"
    assert sorted(r.text for r in got if r.doc_id == 902) == ["other [ip]", "write to é[email] or [email], [ip]"]
    for i, (text, secret) in enumerate(texts):
        assert by_id[i] == (text.replace(secret, "[secret]") if secret else text)
    assert redact(docs.limit(0)).count() == 0


def test_credentials_without_digits(spark):
    """All credentials and texts are made up for the test."""
    rng = random.Random(8)
    rows = [planted(rng, i)[0] for i in range(300)]
    phrases = ["correct-horse-battery", "violet-anchor-meadow", "SilverLanternHarbour"]
    rows += [f'the river password = "{p}" over the house' for p in phrases]
    plain = ["He said: walked over the river", "Note: the house", "the password is on the table", "see https://example.org/river/house/over"]
    rows += plain * 5
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.doc_id: [rows[r.doc_id][s.start : s.end] for s in r.spans] for r in find_personal_data(docs).collect()}
    assert [found[300 + i] for i in range(3)] == [[p] for p in phrases]
    assert all(not found[i] for i in range(303, len(rows)))
    assert "[secret]" in redact(docs).where("doc_id = 300").first().text
