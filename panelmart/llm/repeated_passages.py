"""Removal of passages that repeat word for word across documents.

A window of 50 words is removed where a document with a smaller id holds it too. Comparing all windows would shuffle several times the
corpus, so each window is first represented by an anchor: the smallest fingerprint among its 10-word runs. Neighbouring windows
mostly share their anchor, and equal windows always do. Neighbours with one anchor form a stretch. A stretch that an earlier document
holds as a whole is settled at once. Only where one anchor has stretches of different words are the first holders compared window by window, by 96-bit
fingerprints of all their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelmart.llm.words import Words, chunks
from panelmart.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 10


def _window_anchors(texts: list[str | None]) -> Iterator[tuple[int, Words, int, np.ndarray]]:
    """(text number, words, first word, anchor of each window) for each text that is long enough for a window."""
    for part in chunks(texts):
        words = Words(texts[part])
        runs = words.windows(ANCHOR_WORDS)
        for i in range(part.stop - part.start):
            a, b = words.bounds[i], words.bounds[i + 1]
            if b - a >= WINDOW_WORDS:
                own = np.lib.stride_tricks.sliding_window_view(runs[a : b - ANCHOR_WORDS + 1], WINDOW_WORDS - ANCHOR_WORDS + 1)
                yield part.start + i, words, a, own.min(axis=1).view(np.int64)


def _stretches(kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of windows with one anchor: first window, number of windows, anchor, and a fingerprint of all words."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for i, words, first, own in _window_anchors(batch.column("text").to_pylist()):
                at = np.concatenate(([0], np.flatnonzero(own[1:] != own[:-1]) + 1))
                end = np.concatenate((at[1:], [len(own)]))
                whole = words.spans(first + at, first + end - 1 + WINDOW_WORDS).view(np.int64)
                found.append((np.full(len(at), i), at.astype(np.int32), (end - at).astype(np.int32), own[at], whole))
            if found:
                rows, *columns = map(np.concatenate, zip(*found, strict=True))
                ids = batch.column("doc_id").cast(kind).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["doc_id", "at", "n", "anchor", "whole"])

    return stretches


def _windows(kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("anchors").is_valid())
            shared, ids, hashed = batch.column("anchors"), batch.column("doc_id").cast(kind), None
            for i, words, first, own in _window_anchors(batch.column("text").to_pylist()):
                if hashed is None or hashed[0] is not words:
                    hashed = words, words.windows(WINDOW_WORDS).view(np.int64), (words.windows(WINDOW_WORDS, salt=1) >> np.uint64(33)).astype(np.int32)
                at = np.flatnonzero(np.isin(own, shared[i].values.to_numpy(zero_copy_only=False)))
                columns = [pa.array(at.astype(np.int32)), pa.array(hashed[1][first + at]), pa.array(hashed[2][first + at])]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.full(len(at), i))), *columns], names=["doc_id", "at", "h1", "h2"])

    return windows


def _cut(kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                counts.append(len(words))
                if gone.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    at, n = (column.to_numpy(zero_copy_only=False) for column in gone.values.flatten())
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n - 1 + WINDOW_WORDS, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change)[: len(words)] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8"))
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(kind), *columns], names=["doc_id", "n_words", "n_removed", "text"])

    return cut


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from each row of `docs` (doc_id, text) the words inside any 50-word window that a smaller doc_id also holds.

    Returns doc_id, n_words, n_removed and text (the kept words, joined by one space). Words are divided by blanks and control characters
    and compared as they are. Null texts count as empty. Rows that repeat a document are cut alike and never against each other; a row
    with a null id is left whole and cuts nothing.
    """
    kind = docs.schema["doc_id"].dataType
    arrow, name = to_arrow_type(kind), kind.simpleString()
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    stretches = named.mapInArrow(_stretches(arrow), f"doc_id {name}, at int, n int, anchor long, whole long").checkpoint()
    held = [f("doc_id").alias(f"doc_{end}") for end, f in (("first", F.min), ("last", F.max))]
    differs = (F.min("whole") < F.max("whole")).alias("differs")
    repeated = stretches.groupBy("anchor").agg(*held, differs).where("doc_first < doc_last").select("anchor", "differs")
    first = stretches.groupBy("anchor", "whole").agg(F.min("doc_id").alias("first"))
    marked = stretches.join(repeated, "anchor").join(first, ["anchor", "whole"]).checkpoint()
    settled = marked.where("doc_id > first").select("doc_id", "at", "n")

    shared = marked.where("doc_id = first and differs").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    # a left join of all texts, as below, so that Spark shuffles them once for both
    windows = texts.join(shared, "doc_id", "left").mapInArrow(_windows(arrow), f"doc_id {name}, at int, h1 long, h2 int")
    first = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(first, ["h1", "h2"]).where("doc_id > first").select("doc_id", "at", F.lit(1).alias("n"))
    gone = settled.union(later).groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("gone"))
    result = f"doc_id {name}, n_words long, n_removed long, text string"
    return texts.join(gone, "doc_id", "left").mapInArrow(_cut(arrow), result)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and a digest of what is kept."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
