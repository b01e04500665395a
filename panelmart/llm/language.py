"""Language identification by averaged subword embeddings.

Every run of one to three characters of the whole lower-cased text is hashed to a bucket with an embedding; their
average goes through a linear softmax. Both are trained by stochastic gradient descent on a bounded sample. A temperature and a
rejection threshold are set on a part of the sample kept out of the training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelmart.sources.tables import read_table

BUCKETS = 1 << 14
LEAST = 100  # texts of each language in a round of training; those of a rare one come again until there are so many
DIMENSIONS = 16
UNKNOWN = "und"
PIECE = 500_000  # characters hashed at once


def bucket_counts(text: str) -> np.ndarray:
    """How many one-, two- and three-character runs of the whole text fall in each bucket."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(codes), PIECE):
        part = codes[max(0, start - 2) : start + PIECE]
        value = np.zeros(len(part), dtype=np.uint32)
        for length in range(1, 4):
            value = value[: len(part) - length + 1] * np.uint32(0x01000193) + part[length - 1 :] + np.uint32(length)
            mixed = value * np.uint32(0x9E3779B1)
            skip = max(0, min(start, 2) - length + 1)  # runs that the piece before has counted
            counts += np.bincount(mixed[skip:] >> np.uint32(18), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Logits of each bucket (embedding times softmax weights), by language; probabilities below `threshold` are rejected."""

    languages: list[str]
    logits: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = bucket_counts(text)
        p = _softmax((counts @ self.logits / counts.sum())[None] / self.temperature)[0]
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, epochs: int = 12, rate: float = 2.0) -> np.ndarray:
    """Bucket logits from sparse rows (buckets, shares that add up to 1) and class numbers."""
    rng = np.random.default_rng(0)
    embed, weights = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, classes))
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, shares = rows[i]
            hidden = shares @ embed[buckets]
            error = -_softmax((hidden @ weights)[None])[0]
            error[y[i]] += 1
            error *= rate * (1 - done / steps)
            embed[buckets] += np.outer(shares * len(buckets) ** 0.5, weights @ error)
            weights += np.outer(hidden, error)
            done += 1
    return embed @ weights


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, counts = [], []
        for text in batch.column("text"):
            own = bucket_counts(text.as_py())
            buckets.append(np.flatnonzero(own).astype(np.int32))
            counts.append(own[buckets[-1]].astype(np.int32))
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(buckets, kind), pa.array(counts, kind)], names=["lang", "buckets", "counts"])


def fit_language(docs: DataFrame, per_language: int = 1_000) -> LanguageModel:
    """Learn from `docs` (doc_id, text, lang), about `per_language` of each language, chosen by the hash of their id; all of a rarer one.

    Rows without a language or a letter are left out. Without any, the model predicts `und` for all.
    """
    usable = docs.select("doc_id", "text", "lang").where(r"lang is not null and text rlike '\\p{L}'")
    sizes = docs.where("lang is not null").groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("n"))
    chosen = usable.join(F.broadcast(sizes), F.col("lang") == F.col("of"))  # one row for each language
    sample = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("n") < per_language * 1_000_000)
    sample = sample.select("text", F.col("lang").cast("string").alias("lang"))
    found = sample.mapInArrow(_features, "lang string, buckets array<int>, counts array<int>").collect()
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    found.sort(key=lambda r: (r["lang"], len(r["buckets"]), r["counts"]))
    languages = sorted({r["lang"] for r in found})
    y = np.array([languages.index(r["lang"]) for r in found])
    rows = [(np.array(r["buckets"]), np.array(r["counts"]) / sum(r["counts"])) for r in found]
    kept_out = np.arange(len(rows)) % 5 == 4
    taught = np.flatnonzero(~kept_out)
    taught = np.repeat(taught, np.ceil(LEAST / np.bincount(y[taught], minlength=len(languages))[y[taught]]).astype(int))
    logits = train([rows[i] for i in taught], y[taught], len(languages))
    model = LanguageModel(languages, logits)
    if kept_out.any():
        z = np.array([shares @ logits[buckets] for (buckets, shares), out in zip(rows, kept_out, strict=True) if out])
        truth = y[kept_out]
        loss = {t: -np.log(_softmax(z / t)[np.arange(len(z)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
        p = _softmax(z / model.temperature)
        wrong = p.max(axis=1)[p.argmax(axis=1) != truth]
        # reject what is less certain than nearly all errors, but never more than a coin's toss between two languages
        model.threshold = float(min(0.5, np.quantile(wrong, 0.95))) if len(wrong) else 0.5
    return model


def _identify(model: LanguageModel, kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            guesses = [model.predict(text.as_py()) for text in batch.column("text")]
            languages, scores = [g[0] for g in guesses], [g[1] for g in guesses]
            accepted = [g != UNKNOWN and s >= model.threshold for g, s in guesses]
            columns = [batch.column("doc_id").cast(kind), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    return identify


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest learned language of each row of `docs` (doc_id, text): doc_id, lang_pred, score and accepted.

    lang_pred is `und` for texts that are null or have no letter. accepted is false where the calibrated score is too low to
    rely on. Repeated rows are judged alike.
    """
    kind = docs.schema["doc_id"].dataType
    schema = f"doc_id {kind.simpleString()}, lang_pred string, score double, accepted boolean"
    return docs.select("doc_id", "text").mapInArrow(_identify(model, to_arrow_type(kind)), schema)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are marked held_out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_language(docs, fit_language(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
