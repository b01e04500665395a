from panelmart.llm.urls import judge_pages


def page(canonical=None, refresh=None, body=""):
    head = f'<link href="{canonical}" rel="canonical">' if canonical else ""
    head += f'<META http-equiv=refresh content="0; url={refresh}">' if refresh else ""
    return f"<html><head>{head}</head><body><article>{body}</article></body></html>"


def test_rules_and_aliases(spark):
    long = "the same words " * 40
    rows = [
        (1, "http://A.Example.org/es/x?q#f", page()),
        (2, "https://example.org/en/12", page()),
        (3, "https://example.org/en/2", page()),
        (4, "https://x.com/de/1", page()),
        (5, "https://x.net/a", page(canonical="http://x.com/de/1/?utm_source=feed")),  # alias of a blocked page
        (6, "https://y.net/b", page(refresh="//www.x.net/a.html")),  # and one step further
        (7, "https://z.net/c", page(canonical="http://x.com/de/9")),
        (8, "https://x.com/de/9", page(refresh="http://q.com/fr/1")),
        (9, "https://q.com/fr/1", page()),  # an allowed alias outweighs the blocked one
        (10, "https://n.net/d", page(body=long)),
        (11, "https://k.com/de/5", page(body=long)),
        (12, None, None),
        (13, "no address", page()),
        (14, "https://x.net/e", page(body="short")),
        (15, "https://org", page()),
        (15, "https://org", page()),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages).collect()}
    assert got == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"),
        2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"),
        4: ("x.com", "/de/1", "com/de/", "block"),
        5: ("x.net", "/a", None, "block"),
        6: ("y.net", "/b", None, "block"),
        7: ("z.net", "/c", None, "allow"),
        8: ("x.com", "/de/9", "com/de/", "block"),
        9: ("q.com", "/fr/1", "com/fr/", "allow"),
        10: ("n.net", "/d", None, "allow"),
        11: ("k.com", "/de/5", "com/de/", "block"),
        12: ("", "", None, "allow"),
        13: ("", "", None, "allow"),
        14: ("x.net", "/e", None, "allow"),
        15: ("org", "", None, "allow"),
    }
    mirrors = {r.page_id: r.verdict for r in judge_pages(pages, same_content=True).collect()}
    assert mirrors == {i: "block" if i == 10 else r[3] for i, r in got.items()}
    assert judge_pages(pages).count() == len(rows)
    assert judge_pages(pages.limit(0)).count() == 0
