"""Toxic passages by maximum-scoring segments over token log-odds.

Words and word beginnings get log-odds of toxic against other labelled documents, smoothed by a Dirichlet
prior from the whole sample. A linear scan finds every maximal segment whose scores add up to more than
their surroundings. Extreme-value statistics tell how unlikely a segment of that score is in clean text as long as the
document, and a logistic curve turns the document's evidence into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelmart.llm.near_duplicates import shingle_sets, signatures
from panelmart.sources.tables import read_table

PREFIXES = (4, 5, 6)  # inflected and compound forms share their beginnings
OTHER_WORD = -0.5  # score of a word without evidence; it ends a passage after a dozen or so
WORD = re.compile(r"\w+")
MEMO = 300_000
COPY_KEYS = 6  # two copies of similarity 0.5 stay in the sample together with a chance of 1 in 64


@dataclass
class ToxicityModel:
    """Log-odds by feature, the extreme-value parameters rate and scale, and the logistic curve."""

    weights: dict[str, float]
    rate: float = 1.0
    scale: float = 0.1
    slope: float = 1.0
    intercept: float = 0.0

    def __post_init__(self):
        self.memo: dict[str, float] = {}

    def word(self, word: str) -> float:
        """The strongest log-odds among the word and its beginnings."""
        if len(self.memo) > MEMO:
            self.memo.clear()
        known = [self.weights[f] for f in features(word) if f in self.weights]
        self.memo[word] = score = max(known, default=OTHER_WORD)
        return score

    def scores(self, words: list[str]) -> list[float]:
        memo, word = self.memo.get, self.word
        return [word(w) if (s := memo(w)) is None else s for w in words]

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Negative log of the expected number of such segments in clean text, added up over those rarer than one."""
        surprise = [self.rate * s - np.log(self.scale * n_words) for _, _, s in segments]
        return float(sum(x for x in surprise if x > 0))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.intercept, -30, 30))))


def features(word: str) -> list[str]:
    return [word, *[f"{word[:n]}*" for n in PREFIXES if len(word) >= n]]


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in one pass."""
    total, found = 0.0, []  # of (sum before, sum after, start, end)
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        left, start = before, i
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= left:
                k -= 1
            if k < 0 or found[k][1] >= total:
                break
            left, start = found[k][0], found[k][2]
            del found[k:]
        found.append((left, total, start, i + 1))
    return [(start, end, after - before) for before, after, start, end in found]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each feature, by label; sent on whenever a task has gathered many."""

    def rows() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(names, pa.string()), *[pa.array([counts[k][n] for n in names], pa.int64()) for k in (0, 1)]]
        return pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update({f for w in set(WORD.findall((text.as_py() or "").lower())) for f in features(w)})
            if len(counts[0]) + len(counts[1]) > 1_000_000:
                yield rows()
                counts = (Counter(), Counter())
    yield rows()


def _copy_keys(kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys that near copies are likely to share: minima over shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist())
            keys = np.array([signatures(s, np.array([0]), COPY_KEYS)[0] if len(s) else np.zeros(COPY_KEYS, np.uint32) for s in sets])
            keys = keys.reshape(-1, COPY_KEYS).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(kind), *[pa.array(k) for k in keys.T]], names=["doc_id", *[f"k{i}" for i in range(COPY_KEYS)]]
            )

    return sign


def _scan(model: ToxicityModel, kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    segment = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, evidence, passages = [], [], []
            for value in batch.column("text"):
                text = (value.as_py() or "").lower()
                scores = model.scores(WORD.findall(text))
                found = maximal_segments(scores) if scores and max(scores) > 0 else []
                spans = [m.span() for m in WORD.finditer(text)] if found else []
                lengths.append(len(scores))
                evidence.append(model.evidence(found, len(scores)))
                passages.append([{"start": spans[a][0], "end": spans[b - 1][1], "score": s} for a, b, s in found])
            score = pa.array([model.probability(e) for e in evidence], pa.float64())
            columns = [batch.column("doc_id").cast(kind), pa.array(lengths, pa.int64()), pa.array(evidence, pa.float64()), score]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(passages, pa.list_(segment))], names=["doc_id", "n_words", "evidence", "score", "passages"])

    return scan


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of `docs` (doc_id, text): doc_id, n_words, evidence, score (probability of toxic) and passages.

    passages holds every maximal segment with its start and end in the lower-cased text. Null and empty texts have no passage and
    the lowest score; repeated rows are scored alike.
    """
    kind = docs.schema["doc_id"].dataType
    schema = f"doc_id {kind.simpleString()}, n_words long, evidence double, score double, passages array<struct<start:long,end:long,score:double>>"
    return docs.select("doc_id", "text").mapInArrow(_scan(model, to_arrow_type(kind)), schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = []
            for value in batch.column("text"):
                scores = model.scores(WORD.findall((value.as_py() or "").lower()))
                evidence.append(model.evidence(maximal_segments(scores), len(scores)) if scores and max(scores) > 0 else 0.0)
            yield batch.filter(pa.array([model.probability(e) < threshold for e in evidence], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> ToxicityModel:
    """Learn from labelled documents: `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    At most `max_documents` are used, those with the smallest hash of their id and one of each group of copies. Null
    labels are left out; without both labels, every document gets a low score.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    # one of each group of copies stays, or every word of a much copied toxic text would look toxic
    kind, names = docs.schema["doc_id"].dataType, [f"k{i}" for i in range(COPY_KEYS)]
    single = sample.select("doc_id", "text").mapInArrow(
        _copy_keys(to_arrow_type(kind)), ", ".join([f"doc_id {kind.simpleString()}", *[f"{k} long" for k in names]])
    )
    for key in names:
        single = single.groupBy(key).agg(F.min_by(F.struct(*single.columns), F.xxhash64("doc_id")).alias("one")).select("one.*")
    sample = sample.join(F.broadcast(single.select("doc_id")), "doc_id").checkpoint()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    model = ToxicityModel({}, slope=0.0, intercept=-3.0)
    if len(sizes) < 2:
        return model
    counts = sample.select("text", "toxic").mapInArrow(_count, "feature string, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    prior = "(0.5 + 0.01 * (clean + toxic))"
    odds = f"ln((toxic + {prior}) / ({sizes[1]} + 1)) - ln((clean + {prior}) / ({sizes[0]} + 1))"
    error = f"sqrt(1 / (toxic + {prior}) + 1 / (clean + {prior}))"
    known = counts.where("toxic >= 3").selectExpr("feature", f"{odds} AS odds", f"({odds}) / {error} AS z").where("z >= 3.2 and odds >= 1.5")
    model.weights = {r["feature"]: r["odds"] for r in known.collect()}

    # the rate solves E[exp(rate * score)] = 1 over the words of clean text; the scale is matched to the segments seen there
    clean = score_toxicity(sample.where("toxic = 0"), model).select("n_words", "passages")
    words = clean.agg(F.sum("n_words")).first()[0] or 0
    seen = clean.select(F.explode("passages.score").alias("s")).groupBy(F.round("s", 2).alias("s")).count().collect()  # segments by score, in hundredths
    heights = np.array([*[r["s"] for r in seen], float(np.median(list(model.weights.values()) or [1.0]))])
    times = np.array([*[r["count"] for r in seen], 1])
    share = 1 / (words + 1)
    low, high = 1e-3, 20.0
    for _ in range(60):
        model.rate = (low + high) / 2
        excess = share * (times * np.exp(np.minimum(model.rate * heights, 600))).sum() + np.exp(model.rate * OTHER_WORD) - 1
        low, high = (low, model.rate) if excess > 0 else (model.rate, high)
    order = np.argsort(heights)
    middle = float(heights[order][np.searchsorted(np.cumsum(times[order]), times.sum() / 2)])
    model.scale = float(np.clip(times[heights >= middle].sum() * share * np.exp(min(model.rate * middle, 50)), 1e-3, 1.0))

    scored = score_toxicity(sample, model).select("doc_id", "evidence").join(F.broadcast(chosen), "doc_id")
    x, y = np.array(scored.select("evidence", "toxic").collect(), dtype=float).T
    model.slope, model.intercept = _logistic(np.log1p(x), y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with targets drawn in a little and a small penalty on the slope."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    design, beta = np.column_stack((x, np.ones_like(x))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag([1e-2, 1e-6])
        step = np.linalg.solve(hessian, design.T @ (target - p) - np.array([1e-2, 0]) * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(beta[0], 0)), float(beta[1])


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the rest are marked held_out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
