"""Near-duplicate groups by circulant MinHash, with every link confirmed on the full shingle sets.

Two fixed permutations of the 32-bit integers make all coordinates of a signature:
the first is applied to a document's shingles once, the second is shifted
circularly by one more place for each coordinate. Bands of coordinates put
similar documents into common buckets.

Pairs within a bucket are never enumerated. Documents with equal sets are one
class from the start. Each bucket names one pivot, and every class in it is compared with
the pivot exactly. Two classes that are similar to each other although one of them
is not similar to the pivot must share part of what sets them apart from the
pivot. Classes that share such a shingle form a list: a short list has its pairs compared, a long
one names a pivot of its own, and so on. Links inside a group of near copies are therefore
found through a few centres, at a cost that follows the number of classes, not of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.graph import connected_components
from panelmart.llm.words import Words, chunks
from panelmart.session import new_run_dir
from panelmart.sources.tables import read_table

SHINGLE_WORDS = 5
LIST_PAIRS = 256  # classes that share a shingle are compared pair by pair up to this many, beyond it with one of them first
LIST_GROWTH = 4  # what is left after that is compared pair by pair up to so many times more, and so on
BANDS, ROWS = 16, 4  # a pair of similarity 0.85 shares no bucket with probability below 1e-5


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Signatures of `size` coordinates, a row for each range of `shingles` that begins at one of `starts`."""
    placed = _permute(shingles.astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    out = np.empty((len(starts), size), dtype=np.uint32)
    for shift in range(size):
        out[:, shift] = np.minimum.reduceat(_permute(placed + np.uint32(shift), 0x21F0AAAD, 0x735A2D97), starts)
    return out


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted fingerprints of its distinct shingles of `size` words, A-Z lower-cased.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    for part in chunks(texts):
        words = Words(texts[part], lower=True)
        windows = words.windows(size)
        for i in range(part.stop - part.start):
            a, b = words.bounds[i], words.bounds[i + 1]
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            else:
                yield np.array([words.sequence(i)] if b > a else [], dtype=np.uint64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for part in chunks(texts):
            sets = list(shingle_sets(texts[part]))
            sizes = np.array([len(s) for s in sets])
            bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
            if full := np.flatnonzero(sizes).tolist():
                starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                signed = signatures(np.concatenate([sets[i] for i in full]), starts, BANDS * ROWS)
                wide = np.ascontiguousarray(signed).view(np.uint64)  # two coordinates in each
                bands[full] = wide[:, 0::2] * np.uint64(0x9E3779B97F4A7C15) ^ wide[:, 1::2] ^ np.arange(BANDS, dtype=np.uint64)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[part.start : part.stop],
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for part in chunks(texts):
            sets = [s.view(np.int64) for s in shingle_sets(texts[part])]
            ids = batch.column("doc_id")[part.start : part.stop]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])


def _similar(shared: str, left: str, right: str, percent: int) -> F.Column:
    return F.expr(f"100 * {shared} >= {percent} * ({left} + {right} - {shared})")


def _links(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between classes (doc_id, bands): enough of them to join all that similarity joins."""
    buckets = classes.select("doc_id", F.explode("bands").alias("bucket"))
    # the pivot is the class that shares its buckets with most others: the centre of a group of copies
    # tables by bucket are materialised before they are joined, so that the rows of a crowded bucket can spread over tasks
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    member = buckets.join(crowded, "bucket").checkpoint()
    degree = member.groupBy("doc_id").agg(F.sum("n").alias("degree"))
    ranked = member.join(degree, "doc_id").groupBy("bucket").agg(F.max(F.struct("degree", -F.col("doc_id"))).alias("top"))
    pivots = ranked.select("bucket", (-F.col("top.col2")).alias("pivot")).checkpoint()
    pairs = member.join(pivots, "bucket").where("doc_id != pivot").select("pivot", "doc_id").distinct()

    wanted = docs.select("doc_id", "text").join(member.select("doc_id").distinct(), "doc_id", "left_semi")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = wanted.mapInArrow(_sets, f"doc_id {id_type}, shingles array<bigint>").dropDuplicates(["doc_id"]).checkpoint()

    most = LIST_PAIRS
    links, more = _compare(pairs, sets, percent, most)
    while more is not None:
        most *= LIST_GROWTH
        found, more = _compare(_written(more), sets, percent, most)
        links = links.union(found)
    return _written(links)


def _written(rows: DataFrame) -> DataFrame:
    """`rows` kept as a table in the shared checkpoint folder. Unlike a checkpoint's, its size is known to later plans."""
    path = new_run_dir(rows.sparkSession, "near-duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _compare(pairs: DataFrame, sets: DataFrame, percent: int, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Links (u, v) among the classes that `pairs` (pivot, doc_id) compares with one pivot, and the pairs still to compare.

    Lists of up to `most` classes are settled here. A longer one names the class nearest to the old pivot as its own, with which all others are compared
    next: two similar classes stay together in some list until it is short enough or both are linked to a pivot.
    """
    around = (
        pairs.join(sets.withColumnRenamed("shingles", "own"), "doc_id")
        .join(sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("centre")), "pivot")
        .select(
            "pivot",
            "doc_id",
            F.size("own").alias("n"),
            F.size("centre").alias("n_centre"),
            F.array_except("own", "centre").alias("added"),
            F.array_except("centre", "own").alias("removed"),
        )
        .withColumn("apart", F.size("added") + F.size("removed"))
        .withColumn("linked", _similar("(n - size(added))", "n", "n_centre", percent))
        .checkpoint()
    )
    direct = around.where("linked").select(F.col("pivot").alias("u"), F.col("doc_id").alias("v"))

    # Similar sets X and Y differ in at most t (|X| + |Y|) shingles, t = (100 - percent) / (100 + percent). Let X be the one
    # nearer to the pivot, and one of them not linked to it. Then at least `common_near` of what sets X apart from the pivot,
    # and `common_far` of what sets Y apart, is in both. So the first apart - common + 1 of each, in one order, meet;
    # and after the first shingle that meets, enough must be left in both to reach the overlap that their sizes ask for.
    t = f"({100 - percent}D / {100 + percent})"
    largest = f"(n * 100D / {percent})"  # of a set similar to one of n shingles
    around = around.withColumns(
        {
            "common_near": F.expr(
                f"""greatest(1, ceil(apart - {t} * (n + {largest}) / 2 - 1e-9),
                floor((apart + {t} * (n_centre - if(linked, n, {largest}))) / 2 - 1e-9) + 1)"""
            ),
            "common_far": F.expr(f"greatest(1, ceil(apart - {t} * (n + {largest}) - 1e-9))"),
        }
    )

    def first(common: str, name: str) -> DataFrame:
        own = [F.col(c).alias(f"{c}_{name}") for c in ("n", "apart", "linked")]
        begin = F.posexplode(F.expr(f"slice(concat(added, removed), 1, int(apart - {common} + 1))")).alias(f"at_{name}", "shingle")
        return around.where(f"{common} <= apart").select("pivot", F.col("doc_id").alias(name), *own, begin)

    far, near = first("common_far", "v"), first("common_near", "u")
    lists = far.groupBy("pivot", "shingle").agg(F.count("*").alias("size"), F.min_by("v", F.struct("apart_v", "v")).alias("next"), F.every("linked_v").alias("all_linked"))
    long = lists.where((F.col("size") > most) & ~F.col("all_linked")).select("pivot", "shingle", "next").checkpoint()
    more = None
    if not long.isEmpty():
        more = far.join(long, ["pivot", "shingle"]).where("v != next").select(F.col("next").alias("pivot"), F.col("v").alias("doc_id")).distinct()
        far, near = (rows.join(long, ["pivot", "shingle"], "left_anti") for rows in (far, near))
    near = near.join(far, ["pivot", "shingle"])
    near = near.where(
        f"""not (linked_u and linked_v) and (apart_u < apart_v or apart_u = apart_v and u < v)
        and apart_v - apart_u <= {t} * (n_u + n_v) + 1e-6
        and least(apart_u - at_u, apart_v - at_v) >= (apart_u + apart_v - {t} * (n_u + n_v)) / 2 - 1e-6"""
    )
    near = near.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    indirect = (
        near.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")), "u")
        .join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")), "v")
        .select("u", "v", F.size("a").alias("n_a"), F.size("b").alias("n_b"), F.size(F.array_intersect("a", "b")).alias("shared"))
        .where(_similar("shared", "n_a", "n_b", percent))
    )
    return direct.union(indirect.select("u", "v")), more


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by `percent` of their union or more.

    Takes integer doc_id and text; other columns are ignored. Returns one row for each input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (doc_id = component_id). Null and empty texts have no shingles and link with nothing. Rows that repeat an id are
    one document and get the same component; a row with a null id is alone, has a null component and is kept.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles bigint, set_key binary, bands array<bigint>"
    signed = docs.select("doc_id", "text").mapInArrow(_sign, schema).checkpoint()
    whole = signed.where("set_key is not null and doc_id is not null")
    classes = whole.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")).checkpoint()
    groups = connected_components(_links(classes.select("doc_id", "bands"), docs, percent))
    named = (
        classes.select("set_key", F.col("doc_id").alias("class_id"))
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("set_key", F.coalesce("component", "class_id").alias("component"))
    )
    joined = signed.join(named, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
