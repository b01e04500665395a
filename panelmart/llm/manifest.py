"""A Merkle manifest of a dataset: one root that vouches for every document, and proofs for single documents.

Each source has a tree over its documents in the order of their ids; a last tree joins the sources. A node is the digest of up to
16 nodes below it.

Proofs are made for many documents at once. For each block of documents, the smallest set of nodes is worked out that the
block's own digests do not give (the octopus multiproof); those are fetched in one join. The block then derives the shared
inner nodes once and writes out the proof of each document. So no task holds more of a tree than its block and the
siblings on the way up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.positions import in_order
from panelmart.sources.tables import read_table

FANOUT = 16
BLOCK = FANOUT**3  # documents whose proofs are made together
TOP = -1  # the tree over the sources
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_digest(text: str | Column = "text") -> Column:
    """The leaf of a row of documents: sha256 of its fields, each with its length in bytes, and `-` for null.

    `text` may be that of another copy of the document.
    """
    values = [F.col(c) for c in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    parts = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(p, F.lit("-")) for p in parts]), 256)


@dataclass
class Manifest:
    """`leaves`: one row for each document, with its place in the trees and the columns kept with it.
    `nodes`: tree, level, at, digest of every node. `root` is null for no documents."""

    leaves: DataFrame
    nodes: DataFrame
    sources: int
    root: str | None


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above and including `nodes` (tree, at, n, digest), where n is how many nodes the tree has on that level."""
    levels, level = [nodes.select("tree", F.lit(0).alias("level"), "at", "digest")], 0
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        run = F.collect_list(F.struct("at", "digest"))
        joined = F.array_join(F.transform(F.array_sort(run), lambda x: x["digest"]), "")
        above = nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("up")).agg(joined.alias("run"), F.max("n").alias("n"))
        nodes = above.select("tree", F.col("up").alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), F.sha2("run", 256).alias("digest")).checkpoint()
        level, largest = level + 1, -(-largest // FANOUT)
        levels.append(nodes.select("tree", F.lit(level).alias("level"), "at", "digest"))
    return levels


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def build_manifest(digests: DataFrame) -> Manifest:
    """The manifest of `digests` (doc_id, source, leaf); other columns stay with the leaves.

    Sources come in bytewise order, null first, and documents by id, null first. Rows that repeat an id come in the order of their leaves.
    """
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first()]
    placed = in_order(digests.checkpoint(), order, [F.col("leaf")]).checkpoint()
    sources = placed.groupBy("source").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    sources = in_order(sources, [F.col("begin")]).select(F.col("source").alias("of"), "begin", "n", F.col("at").alias("tree")).checkpoint()
    located = placed.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    leaves = located.withColumn("block", F.floor(F.col("at") / BLOCK)).withColumn("at", F.col("at") - F.col("begin")).drop("begin")

    levels = _levels(leaves.select("tree", "at", "n", F.col("leaf").alias("digest")))
    below = _union(levels)
    count = sources.count()
    # the node without a sibling on the last level of each source is its subroot
    heights = sources.select("tree", F.col("n").alias("leaves"))
    last = F.lit(0)
    for k in range(len(levels) - 1):
        last = last + (F.col("leaves") > FANOUT**k).cast("int")
    tops = below.where("at = 0").join(heights, "tree").where(F.col("level") == last)
    subroots = tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(count).cast("long").alias("n"), "digest").checkpoint()
    above = _levels(subroots)
    root = above[-1].where("at = 0").select("digest").first()
    return Manifest(leaves, below.unionByName(_union(above)), count, root[0] if root else None)


def missing(at: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level of a tree of `n` leaves, the nodes that the leaves at the sorted places `at` need for their proofs and can't derive."""
    level = 0
    while n > 1:
        runs = np.unique(at // FANOUT)
        members = (runs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield level, np.setdiff1d(members[members < n], at, assume_unique=True)
        at, n, level = runs, -(-n // FANOUT), level + 1


def _held(table: pa.Table, sources: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """The trees of a block: number, places of its leaves, size; the tree over the sources comes last."""
    tree, at, n = (table.column(c).to_numpy() for c in ("tree", "at", "n"))
    found, first = np.unique(tree, return_index=True)
    for t, size in zip(found, n[first], strict=True):
        yield int(t), np.unique(at[tree == t]), int(size)
    yield TOP, found, sources


def _requests(sources: int):
    def request(table: pa.Table) -> pa.Table:
        rows = [(t, level, k) for t, at, n in _held(table, sources) for level, ks in missing(at, n) for k in ks.tolist()]
        tree, level, at = zip(*rows, strict=True) if rows else ((), (), ())
        block = pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64())
        return pa.table({"block": block, "tree": pa.array(tree, pa.int64()), "level": pa.array(level, pa.int32()), "at": pa.array(at, pa.int64())})

    return request


def _expand(sources: int, names: list[str]):
    """Derive what a block's leaves and the fetched nodes give, then write out each proof."""

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        known = {(t, level, k): d for t, level, k, d in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "at", "digest")), strict=True)}
        trees, places, found = (leaves.column(c).to_pylist() for c in ("tree", "at", "leaf"))
        known.update(((t, 0, k), d) for t, k, d in zip(trees, places, found, strict=True))
        parents, tops = {}, {}
        for tree, at, n in _held(leaves, sources):
            level = 0
            while n > 1:
                runs = np.unique(at // FANOUT)
                for run in runs.tolist():
                    digests = [known[tree, level, k] for k in range(run * FANOUT, min(n, (run + 1) * FANOUT))]
                    known[tree, level + 1, run] = hashlib.sha256("".join(digests).encode()).hexdigest()
                    parents[tree, level, run] = digests
                at, n, level = runs, -(-n // FANOUT), level + 1
            tops[tree] = known[tree, level, 0]
            if tree != TOP:
                known[TOP, 0, tree] = tops[tree]

        steps: dict[tuple, list] = {}

        def path(tree: int, level: int, at: int) -> list[dict[str, str]]:
            """Siblings of a node and of all above it, shared by all leaves below."""
            if (tree, level, at) not in steps:
                run = parents.get((tree, level, at // FANOUT))
                if run is None:  # the top of a tree
                    steps[tree, level, at] = [] if tree == TOP else path(TOP, 0, tree)
                else:
                    k = at % FANOUT
                    own = {"before": "".join(run[:k]), "after": "".join(run[k + 1 :])}
                    steps[tree, level, at] = [own, *path(tree, level + 1, at // FANOUT)]
            return steps[tree, level, at]

        proofs = [path(t, 0, k) for t, k in zip(trees, places, strict=True)]
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        columns = {c: leaves.column(c) for c in names}
        return pa.table(columns | {"subroot": pa.array([tops[t] for t in trees]), "proof": pa.array(proofs, pa.list_(step))})

    return expand


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """`leaves` (all of the manifest's, or some rows of them) with `subroot`, of their source's tree, and `proof`.

    A proof is a list of steps from the leaf to the root: the digests of the node's siblings `before` and `after` it, joined.
    """
    leaves = manifest.leaves if leaves is None else leaves
    wanted = leaves.select("block", "tree", "at", "n").groupBy("block")
    asked = wanted.applyInArrow(_requests(manifest.sources), "block bigint, tree bigint, level int, at bigint")
    fetched = asked.join(manifest.nodes, ["tree", "level", "at"])
    names = [c for c in leaves.columns if c not in ("block", "tree", "at", "n")]
    kinds = ", ".join(f"`{c}` {leaves.schema[c].dataType.simpleString()}" for c in names)
    schema = f"{kinds}, subroot string, proof array<struct<before: string, after: string>>"
    both = leaves.groupBy("block").cogroup(fetched.groupBy("block"))
    return both.applyInArrow(_expand(manifest.sources, names), schema)


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that `leaf` and its proof lead to: equal to the manifest's if the document is the one it vouches for."""
    return F.expr(f"aggregate({proof}, {leaf}, (h, s) -> sha2(concat(s.before, h, s.after), 256))")


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents, and a check of a received copy in which a fifth of the texts lost their capitals.

    Returns doc_id, leaf, subroot, root, proof_sha256 (of the siblings' digests, joined), folded_root (from the received copy) and verified.
    """
    docs = read_table(spark, data_dir, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, document_digest(lowered))
    digests = docs.select("doc_id", "source", document_digest().alias("leaf"), received.alias("received"))
    manifest = build_manifest(digests.withColumn("received", F.coalesce("received", "leaf")))
    proved = prove(manifest).select("doc_id", "leaf", "subroot", "proof", folded("received").alias("folded_root"))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.expr("sha2(array_join(transform(proof, s -> concat(s.before, s.after)), ''), 256)").alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.lit(manifest.root)).alias("verified"),
    )
