"""Compression of vectors to short codes: a codebook for each part of the vector, fitted by Lloyd's rounds in whole numbers.

Each round assigns every part to its nearest entry and moves the entries to the means of their parts. A part whose entry did not
move keeps its exact distance and is compared only with the entries that did; all other parts are compared with every entry.
The result equals a full search, ties to the lower entry included.

Tasks return the sums of their parts for each entry, so that only the codebooks, whose size does not depend on the number of
vectors, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelmart.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
LARGEST = 2**25  # of a component as a whole number: squared distances then fit 64 bits
CHUNK = 4096  # vectors compared at once

NAMES = ["vec_id", "label", "embedding", "codes", "distances"]


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(256 x) of every component."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of `x` to each entry."""
    total = np.zeros((len(x), len(entries)), dtype=np.int64)
    for i in range(x.shape[1]):
        apart = x[:, i, None] - entries[None, :, i]
        total += apart * apart
    return total


def nearest(
    x: np.ndarray, entries: np.ndarray, moved: np.ndarray | None = None, codes: np.ndarray | None = None, distances: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of `x`, the lower of equals, and its squared distance.

    `codes` and `distances` are those found before the entries in `moved` (true for an entry that changed) moved.
    """
    codes = np.zeros(len(x), dtype=np.int64) if codes is None else codes.astype(np.int64)
    distances = np.zeros(len(x), dtype=np.int64) if distances is None else distances.copy()
    if moved is None:
        moved = np.ones(len(entries), dtype=bool)
    again = np.flatnonzero(moved[codes])
    if len(again):
        full = _distances(x[again], entries)
        best = full.argmin(axis=1)
        codes_again, distances_again = best, full[np.arange(len(again)), best]
    active, kept = np.flatnonzero(moved), np.flatnonzero(~moved[codes])
    if len(active) and len(kept):
        near = _distances(x[kept], entries[active])
        best = near.argmin(axis=1)
        found, apart = active[best], near[np.arange(len(kept)), best]
        better = (apart < distances[kept]) | (apart == distances[kept]) & (found < codes[kept])
        codes[kept[better]], distances[kept[better]] = found[better], apart[better]
    if len(again):
        codes[again], distances[again] = codes_again, distances_again
    return codes, distances


def _parts(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of a batch as whole numbers: row, part, component."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return whole_numbers(flat).reshape(batch.num_rows, -1, width)


def _assign(books: np.ndarray, moved: np.ndarray | None, types: list[pa.DataType]) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(start, CHUNK)
                x = _parts(batch, books.shape[2])
                n, parts = x.shape[:2]
                codes, distances = np.zeros((n, parts), dtype=np.uint8), np.zeros((n, parts), dtype=np.int64)
                if moved is not None:
                    codes[:] = np.frombuffer(b"".join(batch.column("codes").to_pylist()), dtype=np.uint8).reshape(n, parts)
                    distances[:] = batch.column("distances").flatten().to_numpy().reshape(n, parts)
                for p in range(parts):
                    before = () if moved is None else (moved[p], codes[:, p], distances[:, p])
                    codes[:, p], distances[:, p] = nearest(x[:, p], books[p], *before)
                made = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(distances), pa.list_(pa.int64()))]
                columns = [batch.column(c).cast(t) for c, t in zip(NAMES[:3], types, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, *made], names=NAMES)

    return assign


def _sums(shape: tuple[int, int, int]) -> Callable:
    """For each task: how many parts each entry has, and the sum of each of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(shape[:2], dtype=np.int64), np.zeros(shape, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _parts(batch, shape[2])
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), dtype=np.uint8).reshape(len(x), -1)
            for p in range(shape[0]):
                counts[p] += np.bincount(codes[:, p], minlength=shape[1])
                np.add.at(totals[p], codes[:, p], x[:, p])
        part, entry, place = (i.ravel() for i in np.indices(shape))
        columns = [part, entry, place, np.repeat(counts.ravel(), shape[2]), totals.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "place", "n", "total"])

    return add


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of `vectors` (vec_id, embedding, label) and the codebooks (part, entry, component) that decode them.

    One row for each vector: vec_id, label, codes (a byte for each part) and distances (the squared distance of each part to its
    entry). Null and empty vectors, and those with a null or non-finite component, are left out, as are vectors whose length is no
    multiple of `parts` or differs from that of the smallest vec_id. Codebooks begin with the vectors of the smallest
    vec_ids; with fewer vectors than `entries`, there are as many entries. Repeated rows count each on its own. Components
    beyond 131,072 count as that. At most 256 entries fit a code.
    """
    finite = f"forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and size(embedding) > 0 and size(embedding) % {parts} = 0"
    kept = vectors.select("vec_id", "label", "embedding").where("embedding is not null").where(finite)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    length = len(first[0][0]) if first else parts
    kept = kept.where(F.size("embedding") == length)
    start = np.array([r[0] for r in first if len(r[0]) == length], dtype=np.float64).reshape(-1, parts, length // parts)
    books = whole_numbers(start).transpose(1, 0, 2)

    fields = [kept.schema[c] for c in NAMES[:3]]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", codes binary, distances array<bigint>"
    types = [to_arrow_type(f.dataType) for f in fields]
    coded, moved = kept.mapInArrow(_assign(books, None, types), schema).checkpoint(), None
    for _ in range(rounds if first else 0):
        sums = coded.select("embedding", "codes").mapInArrow(_sums(books.shape), "part bigint, entry bigint, place bigint, n bigint, total bigint")
        rows = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect()
        after = books.copy()
        for r in rows:  # as many as the codebooks have components
            after[r.part, r.entry, r.place] = r.total // r.n
        books, moved = after, (after != books).any(axis=2)
        coded = coded.mapInArrow(_assign(books, moved, types), schema).checkpoint()
    return coded.select("vec_id", "label", "codes", "distances"), books


def decode(codes: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that `codes` stand for."""
    return np.concatenate([books[p, c] for p, c in enumerate(codes)]) / SCALE


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and a checksum of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    scored = coded.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), F.expr("aggregate(distances, 0L, (a, d) -> a + d)").alias("error"))
    labels = scored.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    joined = scored.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
