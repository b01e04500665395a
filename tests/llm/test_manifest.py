import hashlib
import random
import zlib

import pytest

from panelmart.llm.manifest import build_manifest, document_digest, folded, manifest_report, prove

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, at int"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """Root of a list of digests and the siblings of each, level by level."""
    proofs, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(above):
            run = k // 16 * 16
            proofs[i] += [d for j, d in enumerate(nodes[run : run + 16], run) if j != k]
        nodes = [h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        above = [k // 16 for k in above]
    return nodes[0], proofs


def by_hand(rows):
    """What the report returns for rows (doc_id, text, lang, source, n_chars), from whole trees in memory."""
    trees = {}
    for r in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0])):
        trees.setdefault(r[3], []).append(r)
    tops = [climb([leaf(*r) for r in tree]) for tree in trees.values()]
    root, upper = climb([t[0] for t in tops])
    out = {}
    for (subroot, proofs), above, tree in zip(tops, upper, trees.values(), strict=True):
        for r, proof in zip(tree, proofs, strict=True):
            lowered = "".join(c.lower() if c.isascii() else c for c in r[1] or "")
            same = zlib.crc32(str(r[0]).encode()) % 5 or r[1] is None or lowered == r[1]
            out[r[0]] = (leaf(*r), subroot, root, h("".join(proof + above)), bool(same))
    return out


@pytest.fixture()
def rows():
    rng = random.Random(2)
    sources = [None] * 3 + ["web"] * 20 + ["é"] + ["Zoo", "zoo"] * 2
    texts = [None, "", "plain", "Some Text", "ÉCOLE École", "x" * 5000]
    made = [(i * 7 - 50, rng.choice(texts), rng.choice([None, "en"]), rng.choice(sources), rng.choice([None, 5])) for i in range(900)]
    made += [(i * 7 - 51, "Many", "en", f"site{i}", 4) for i in range(40)]
    rng.shuffle(made)
    return made


def test_report_equals_whole_trees(spark, rows, scratch):
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    expected = by_hand(rows)
    got = manifest_report(spark, scratch).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) == expected[r.doc_id]
        assert (r.folded_root == r.root) == r.verified


def test_proofs_of_some_documents(spark, rows, monkeypatch):
    monkeypatch.setattr("panelmart.llm.manifest.BLOCK", 100)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    manifest = build_manifest(docs.select("doc_id", "source", document_digest().alias("leaf")))
    proved = prove(manifest, manifest.leaves.where("doc_id % 11 = 0")).select("doc_id", folded("leaf").alias("root")).collect()
    assert {r.doc_id for r in proved} == {r[0] for r in rows if r[0] % 11 == 0}
    assert {r.root for r in proved} == {manifest.root} == {next(iter(by_hand(rows).values()))[2]}


def test_repeated_null_and_no_rows(spark):
    rows = [(1, "a", "en", "web", 1), (1, "a", "en", "web", 1), (1, "b", "en", "web", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    manifest = build_manifest(docs.select("doc_id", "source", document_digest().alias("leaf")))
    assert [r[0] for r in prove(manifest).select(folded("leaf")).collect()] == [manifest.root] * 4
    empty = build_manifest(docs.limit(0).select("doc_id", "source", document_digest().alias("leaf")))
    assert empty.root is None and prove(empty).count() == 0
    alone = build_manifest(docs.limit(1).select("doc_id", "source", document_digest().alias("leaf")))
    assert alone.root == leaf(*rows[0]) and prove(alone).first().proof == []
