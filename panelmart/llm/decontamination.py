"""Benchmark decontamination: find passages of benchmark items in training documents.

The distinct word windows of the benchmark form a hash set of one bit each, whose size has a fixed bound whatever the
benchmark's, so it can always be broadcast. Every window of every document is looked up in it in one scan. What it lets through is
verified against the windows themselves, in two independent fingerprints (96 bits together). Only that and one row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.expressions import let, windows, words
from panelmart.sources.tables import read_table

WINDOW_WORDS = 10
SEPARATORS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
CELLS = 1 << 20  # of 64 bits each: at most about 50 MB as a hash table; two million windows let 3 % of others through

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORDS = words(f"translate(text, '{_UPPER}', '{_LOWER}')", SEPARATORS)
_CELL = f"h1 & {CELLS - 1}L"
_BIT = f"shiftleft(1L, int(shiftright(h1, {CELLS.bit_length() - 1}) & 63L))"


def _fingerprints(size: str) -> str:
    """For the words `w`: a struct (start, size, h1, h2) for each window of `size` words."""
    entry = let("g", f"slice(w, i, {size})", f"struct(i AS start, int({size}) AS size, xxhash64(g) AS h1, hash(g) AS h2)")
    return f"transform({windows('w', size)}, i -> {entry})"


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of the items (item_id, text): size, h1, h2, and the sorted ids of the items that hold each.

    An item of fewer than `size` words, but not none, is one window.
    """
    own = let("w", _WORDS, _fingerprints(f"least(size(w), {size})"))
    found = benchmark.selectExpr("item_id", "size(" + _WORDS + ") AS n", "text").where("n > 0")
    found = found.select("item_id", F.explode(F.expr(own)).alias("window")).select("item_id", "window.*")
    return found.groupBy("size", "h1", "h2").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))


def window_bits(known: DataFrame) -> DataFrame:
    """The hash set of the windows in `known`: cell, and the bits set in it. It has at most CELLS rows."""
    return known.groupBy(F.expr(_CELL).alias("cell")).agg(F.expr(f"bit_or({_BIT})").alias("bits"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row for each row of `docs` (doc_id, text): doc_id, n_words, hit_words, items.

    hit_words holds the positions, from 1, of words inside any benchmark window that occurs in the
    document; items the sorted ids of the items those windows are from. Both are empty for clean, null and
    empty texts. Repeated rows are judged each on its own, and null item texts match nothing.
    """
    known = benchmark_windows(benchmark, size).checkpoint()
    lengths = sorted(r["size"] for r in known.select("size").distinct().collect())  # at most `size` values
    scanned = f"concat({', '.join(_fingerprints(str(n)) for n in lengths or [size])})"
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = rows.select("row", "doc_id", F.expr(let("w", _WORDS, f"struct(size(w) AS n_words, {scanned} AS windows)")).alias("d"))
    each = rows.select("row", "doc_id", "d.n_words", F.posexplode_outer("d.windows").alias("k", "window"))
    each = each.select("row", "doc_id", "n_words", "k", "window.*").withColumn("cell", F.expr(_CELL))
    each = each.join(F.broadcast(window_bits(known)), "cell", "left").withColumn("likely", F.expr(f"coalesce(bits & {_BIT}, 0L) != 0"))
    # the first row of a document stays for its other columns; where it can't match, its key is its own, so that equal texts spread
    likely = each.where("likely or k = 0 or k is null").selectExpr(
        "row", "doc_id", "n_words", "start", "if(likely, size, 0) AS size", "if(likely, h1, row) AS h1", "if(likely, h2, 0) AS h2"
    )
    hits = likely.join(known, ["size", "h1", "h2"], "left")
    found = F.collect_list(F.when(F.col("items").isNotNull(), F.struct("start", "size", "items"))).alias("hits")
    return hits.groupBy("row", "doc_id", "n_words").agg(found).selectExpr(
        "doc_id",
        "n_words",
        "array_sort(array_distinct(flatten(transform(hits, h -> sequence(h.start, h.start + h.size - 1))))) AS hit_words",
        "array_sort(array_distinct(flatten(transform(hits, h -> h.items)))) AS items",
    )


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, how many of their words, and from which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids, comma-joined) and contaminated.
    """
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )
