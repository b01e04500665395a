"""Document fingerprints by SimHash, and search for all fingerprints within a Hamming radius.

A document's terms are its runs of three words, each weighted by how often it occurs. A term's hash votes with that weight on every
bit of the fingerprint, for or against as its own bit says. So texts that share most of their terms get fingerprints that differ
in few bits.

For the search, fingerprints are cut into blocks. Two within the radius differ in at most `radius` blocks, so one table for each
choice of the other blocks finds every such pair by an equality join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.expressions import words
from panelmart.llm.positions import in_order
from panelmart.sources.tables import read_table

BITS = 128
RADIUS = 3
SEARCH_EVERY = 50  # documents whose id this divides are looked up in the report

_HASHES = ("xxhash64(a, b, c)", "xxhash64(a, b, c, 1)")
_STRETCH = 127  # terms counted together: each of the eight counters in a 64-bit sum then fits its byte, and the sum its sign
_EACH_BYTE = int("01" * 8, 16)


def fingerprints(texts: DataFrame, column: str = "text") -> DataFrame:
    """All other columns of `texts`, which must tell its rows apart, with `f0` and `f1`: the fingerprint of `column` as two 64-bit integers.

    Equal texts have equal fingerprints; in that of a null text or one without a word, no bit is set. The last terms of a text are
    shorter than three words. Rows are shuffled only if they aren't yet dealt by some of the other columns.
    """
    keys = [c for c in texts.columns if c != column]
    split = texts.select(*keys, F.expr(words(f"`{column}`")).alias("_words"))
    named = split.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_words").alias("w"))
    runs = "inline_outer(arrays_zip(w, slice(w, 2, size(w)), slice(w, 3, size(w)), sequence(0, size(w)))) AS (a, b, c, at)"
    own = [f"_{k}" for k in keys]
    terms = named.select(*own, F.expr(runs)).where("a is not null or at = 0")
    hashed = terms.selectExpr(*own, f"at div {_STRETCH} AS stretch", "a", *[f"{h} AS h{i}" for i, h in enumerate(_HASHES)])
    # votes for bits k, k + 8, ... k + 56 of hash i
    votes = [F.expr(f"sum(shiftrightunsigned(h{i}, {k}) & {_EACH_BYTE}L)").alias(f"v{i}_{k}") for i in (0, 1) for k in range(8)]
    counted = hashed.groupBy(*own, "stretch").agg(F.count("a").alias("n"), *votes)
    # a row for each of those sums, so that eight counters are added at a time
    parts = ", ".join(f"struct({i} AS i, {k} AS k, v{i}_{k} AS v)" for i in (0, 1) for k in range(8))
    parted = counted.select(*own, "n", F.expr(f"inline(array({parts}))"))
    whole = [F.expr(f"sum(shiftrightunsigned(v, {8 * j}) & 255)").alias(f"b{j}") for j in range(8)]
    totals = parted.groupBy(*own, "i", "k").agg(F.sum("n").alias("n"), *whole)
    won = " | ".join(f"if(n > 0 and 2 * b{j} > n, shiftleft(1L, k + {8 * j}), 0L)" for j in range(8))
    won = totals.select(*own, "i", F.expr(won).alias("bits"))
    halves = [F.expr(f"bit_or(if(i = {i}, bits, 0L))").alias(f"f{i}") for i in (0, 1)]
    return won.groupBy(*own).agg(*halves).select(*[F.col(f"_{k}").alias(k) for k in keys], "f0", "f1")


def likeness(a: tuple[str, str], b: tuple[str, str]) -> F.Column:
    """Share of equal bits of two fingerprints, each given by its two columns."""
    return F.expr(f"1 - (bit_count({a[0]} ^ {b[0]}) + bit_count({a[1]} ^ {b[1]})) / {BITS}D")


def _masks(radius: int, blocks: int) -> list[tuple[int, int]]:
    """For each choice of blocks - radius blocks, the bits of both halves of a fingerprint that lie in them."""
    width = BITS // blocks
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        bits = sum((2**width - 1) << (b * width) for b in chosen)
        masks.append(tuple(half - 2**64 if half >= 2**63 else half for half in (bits % 2**64, bits >> 64)))
    return masks


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS, blocks: int = 4) -> DataFrame:
    """All pairs of a row of `queries` (f0, f1) and a row of `prints` (f0, f1, n) that differ in at most `radius` bits.

    Returns q0, q1, f0, f1, n and distance. Both tables should hold each fingerprint once. `blocks` must be greater than `radius` and
    divide 128; more blocks give more tables with longer keys, which meet fewer fingerprints that are not near.
    """
    masks = _masks(radius, blocks)
    keys = ", ".join(f"struct({t} AS t, {{0}} & {a}L AS k0, {{1}} & {b}L AS k1)" for t, (a, b) in enumerate(masks))
    asked = queries.selectExpr("f0 AS q0", "f1 AS q1").selectExpr("q0", "q1", f"inline(array({keys.format('q0', 'q1')}))")
    tables = prints.selectExpr("f0", "f1", "n", f"inline(array({keys.format('f0', 'f1')}))")
    # a pair that meets in several tables counts in the first
    first = " ".join(f"WHEN (q0 ^ f0) & {a}L = 0 AND (q1 ^ f1) & {b}L = 0 THEN {t}" for t, (a, b) in enumerate(masks))
    near = asked.join(tables, ["t", "k0", "k1"]).withColumn("distance", F.expr("bit_count(q0 ^ f0) + bit_count(q1 ^ f1)"))
    return near.where(F.col("distance") <= radius).where(f"t = CASE {first} END").select("q0", "q1", "f0", "f1", "n", "distance")


def _next_documents(docs: DataFrame) -> DataFrame:
    """For each id: `next_id`, the next smaller one (the largest after the smallest), and `n`, the length of its longest text."""
    ids = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    placed = in_order(ids.checkpoint(), [F.col("doc_id")]).checkpoint()
    last = placed.count() - 1
    follows = placed.select(F.col("doc_id").alias("next_id"), F.when(F.col("at") == last, 0).otherwise(F.col("at") + 1).alias("at"))
    return placed.join(follows, "at").select("doc_id", "next_id", "n")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents (doc_id, text) and of a copy whose second half gave way to the next document's beginning.

    Returns doc_id, n_chars, edited_sha256, f0, f1, e0, e1 (fingerprint of the edited copy), n0, n1 (of the next document). The next document has
    the next smaller id; the largest follows the smallest. Null texts count as empty. Rows with a null id have no next document: their
    copy only loses its half. Rows that repeat an id each count on their own; before them comes the greatest of their texts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")
    follows = _next_documents(known).checkpoint()
    asked = follows.select(F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"), F.expr("int(n div 2)").alias("most"))
    heads = known.join(asked, "doc_id").selectExpr("for_id", "left(text, most) AS head").groupBy("for_id").agg(F.max("head").alias("head"))
    both = known.join(heads, F.col("doc_id") == F.col("for_id")).select("doc_id", "text", "head")
    both = both.unionByName(docs.where("doc_id is null").withColumn("head", F.lit(""))) if _any_null(docs) else both
    edited = "concat(left(text, length(text) - length(text) div 2), left(head, int(length(text) div 2)))"
    rows = both.selectExpr("doc_id", "monotonically_increasing_id() AS row", "length(text) AS n_chars", "text", f"{edited} AS edited")
    rows = rows.selectExpr("doc_id", "row", "n_chars", "sha2(edited, 256) AS sha", "inline(array(struct(0 AS side, text AS text), struct(1 AS side, edited AS text)))")
    sides = [F.max(F.when(F.col("side") == s, F.col(f"f{i}"))).alias(f"{name}{i}") for s, name in enumerate("fe") for i in (0, 1)]
    prints = fingerprints(rows).groupBy("doc_id", "row", "n_chars", "sha").agg(*sides).checkpoint()
    nexts = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.max(F.struct("n_chars", "f0", "f1")).alias("next"))
    nexts = follows.select("doc_id", "next_id").join(nexts, "next_id").select(F.col("doc_id").alias("for_id"), "next")
    return prints.join(nexts, F.col("doc_id") == F.col("for_id"), "left").selectExpr(
        "doc_id", "bigint(n_chars) AS n_chars", "sha AS edited_sha256", "f0", "f1", "e0", "e1", "next.f0 AS n0", "next.f1 AS n1"
    )


def _any_null(docs: DataFrame) -> bool:
    return not docs.where("doc_id is null").isEmpty()


def _text(a: str, b: str) -> F.Column:
    return F.lower(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (a, b)]))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, how like it is to an edited copy's and the next document's, and how many others are near.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and n_near: the number of other
    documents within the radius, for the documents whose id 50 divides (else null).
    """
    prints = fingerprint_documents(read_table(spark, data_dir, "documents")).checkpoint()
    classes = prints.groupBy("f0", "f1").agg(F.count("*").alias("n")).checkpoint()
    asked = prints.where(f"doc_id % {SEARCH_EVERY} = 0").select("doc_id", "f0", "f1")
    near = within_radius(asked.select("f0", "f1").distinct(), classes).groupBy("q0", "q1").agg((F.sum("n") - 1).alias("n_near")).checkpoint()
    near = asked.join(near, (F.col("f0") == F.col("q0")) & (F.col("f1") == F.col("q1"))).select(F.col("doc_id").alias("near_id"), "n_near")
    return prints.join(near, F.col("doc_id") == F.col("near_id"), "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        _text("f0", "f1").alias("fingerprint"),
        _text("e0", "e1").alias("edited_fingerprint"),
        likeness(("f0", "f1"), ("e0", "e1")).alias("near_edited"),
        likeness(("f0", "f1"), ("n0", "n1")).alias("near_next"),
        "n_near",
    )
