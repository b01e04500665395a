"""Personal data in texts: exact patterns, and further spans by weak supervision.

Email addresses, IP addresses, payment cards and phone numbers are found by fixed patterns and always reported. Other tokens that hold a
digit, or follow a key name or an assignment, are candidates for credentials. Labelers (formats, a gazetteer of key names, the context) vote on each or
abstain. Expectation-maximisation over the counts of vote patterns of the whole corpus estimates how reliable they are,
and its posteriors train the span classifier that decides.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelmart.llm.quality import fit_votes
from panelmart.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
FEATURES = 1 << 12

_DIGIT = re.compile(r"[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_TOKEN = re.compile(r"""[^\s"'<>(),;=:]++""")
_KEYS = r"(?:password|passwd|pwd|passphrase|token|secret|credential|api[ _-]?key|access[ _-]?key|private[ _-]?key)"
_KEY_NAMES = re.compile(rf"""(?i){_KEYS}["' ]*[=:]?["' ]*$""")
_ASSIGNED = re.compile(r"""[=:]["' ]*$""")
#: Where a value may begin: after a key name or an assignment, but not after the scheme of an address.
_VALUE = re.compile(rf"""(?i)(?:{_KEYS}["' ]*[=:]?|[=:](?!//))["' ]*""")
_FORMATS = re.compile(r"AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|gho|xox[bp])[_-][0-9A-Za-z_-]{16,}|(?=.*[a-f])[0-9a-f]{16,}|[0-9A-Za-z+/]{32,}={0,2}")
_SWITCH = re.compile(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
CONTEXT = 24


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so that a long run without one costs nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of email and IP addresses, cards and phone numbers, in order."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def _vote(token: str, before: str) -> str:
    """A character for each labeler: + for a credential, - against, 0 for none."""
    switches = len(_SWITCH.findall(token))
    return "".join(
        (
            "+" if _FORMATS.fullmatch(token) else "-" if token.strip(".,!?-").isdigit() else "0",
            "+" if _KEY_NAMES.search(before) else "0",
            "+" if _ASSIGNED.search(before) else "-",
            "+" if switches >= 4 else "-" if switches <= 1 else "0",
            "+" if len(token) >= 16 else "-" if len(token) < 8 else "0",
        )
    )


def _describe(token: str, before: str) -> list[int]:
    """Hashed features of a token's shape and of what stands before it."""
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", token[:64]))))
    last = re.findall(r"\w+", before.lower())[-1:] or [""]
    parts = (f"s{shape[:6]}", f"n{min(len(token), 64) // 4}", f"m{min(len(shape), 24) // 3}", f"w{last[0]}", f"c{before.rstrip()[-1:]}", f"p{token[:4]}", "b")
    return [zlib.crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Tokens outside the exact spans that hold a digit or stand where a value may begin, with their votes and features."""
    values = {m.end() for m in _VALUE.finditer(text)}
    if not values and not _DIGIT.search(text):
        return
    k, until = 0, -1
    for m in _TOKEN.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            until, k = max(until, taken[k][2]), k + 1
        if m.start() >= until and (m.start() in values or _DIGIT.search(m[0])):
            before = text[max(0, m.start() - CONTEXT) : m.start()]
            yield {"start": m.start(), "end": m.end(), "votes": _vote(m[0], before), "features": _describe(m[0], before)}


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_CANDIDATE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("features", pa.list_(pa.int32()))])


def _find(kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, more = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                own = exact_spans(text)
                exact.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
                more.append(list(candidate_spans(text, own)))
            columns = [batch.column("doc_id").cast(kind), pa.array(exact, pa.list_(_SPAN)), pa.array(more, pa.list_(_CANDIDATE))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "exact", "candidates"])

    return find


def _decide(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact spans with the candidates that the classifier finds likelier personal than not."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for exact, candidates in zip(batch.column("exact").to_pylist(), batch.column("candidates").to_pylist(), strict=True):
                more = [{"start": c["start"], "kind": 4, "end": c["end"]} for c in candidates if weights[c["features"]].sum() > 0]
                spans.append(sorted(exact + more, key=lambda s: (s["start"], s["kind"])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN))], names=["doc_id", "spans"])

    return decide


def train_classifier(rows: list[list[int]], targets: np.ndarray, epochs: int = 15) -> np.ndarray:
    """Logistic regression on hashed features against soft targets, by stochastic gradient descent."""
    weights, rng = np.zeros(FEATURES), np.random.default_rng(0)
    features = np.array(rows)
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 32)):
            error = targets[part] - 1 / (1 + np.exp(-np.clip(weights[features[part]].sum(axis=1), -30, 30)))
            np.add.at(weights, features[part], error[:, None] * (0.3 / (1 + epoch)))
    return weights


def find_personal_data(docs: DataFrame, max_candidates: int = 20_000) -> DataFrame:
    """Spans of personal data in each row of `docs` (doc_id, text): doc_id and spans, an array of (start, kind, end).

    Positions count characters from 0, ends are exclusive; kind is a place in KINDS. Exact spans are always there. The classifier for
    the others learns from at most `max_candidates` distinct pairs of votes and features, those with the smallest hash; votes are
    counted over all. Null and empty texts have no spans; repeated rows are searched each on its own.
    """
    kind = docs.schema["doc_id"].dataType
    schema = f"""doc_id {kind.simpleString()}, exact array<struct<start:int,kind:int,end:int>>,
        candidates array<struct<start:int,end:int,votes:string,features:array<int>>>"""
    found = docs.select("doc_id", "text").mapInArrow(_find(to_arrow_type(kind)), schema).checkpoint()
    spread = found.select(F.explode("candidates").alias("c")).select("c.votes", "c.features")
    counted = spread.groupBy("votes").count().collect()  # at most 3 to the number of labelers
    weights = np.full(FEATURES, -1.0)
    if counted:
        values = {"+": 1, "-": -1, "0": 0}
        patterns = [(tuple(values[v] for v in r["votes"]), r["count"]) for r in counted]
        prior, reliability = fit_votes(patterns)
        odds = {r["votes"]: prior + sum(w[v] for w, v in zip(reliability, own, strict=True)) for r, (own, _) in zip(counted, patterns, strict=True)}
        sample = spread.distinct().orderBy(F.xxhash64("votes", "features"), "votes", "features").limit(max_candidates).collect()
        posterior = np.array([1 / (1 + np.exp(-np.clip(odds[r["votes"]], -30, 30))) for r in sample])
        weights = train_classifier([r["features"] for r in sample], posterior)
    result = f"doc_id {kind.simpleString()}, spans array<struct<start:int,kind:int,end:int>>"
    return found.mapInArrow(_decide(weights), result)


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with every span of personal data in text replaced by its kind in brackets, such as [email].

    Other columns stay as they are, and so do texts without such data. Rows are matched by doc_id; if an id repeats
    with different texts, the rows are told apart by their text.
    """
    key = F.to_json(F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    # the row travels as one value, so that no column of the caller's can clash with those used here
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("key"))
    found = find_personal_data(packed.select(F.col("key").alias("doc_id"), F.col("doc.text").alias("text"))).where("size(spans) > 0")
    found = found.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("found"), "spans")
    joined = packed.join(found, F.col("key") == F.col("found"), "left")
    names = ", ".join(f"'[{k}]'" for k in KINDS)
    # a span that begins inside the one before it is covered by that one's mark
    clean = f"""aggregate(spans, struct('' AS done, 0 AS at),
        (a, s) -> if(s.start < a.at, struct(a.done AS done, greatest(a.at, s.end) AS at),
            struct(concat(a.done, substring(doc.text, a.at + 1, s.start - a.at), array({names})[s.kind]) AS done, s.end AS at)),
        a -> concat(a.done, substring(doc.text, a.at + 1)))"""
    text = F.expr(f"if(spans is null, doc.text, {clean})").alias("text")
    return joined.select(*[text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of each exact kind, a digest of the exact spans, and all spans.

    A span reads kind:start:end; spans are in order of start, then kind, and comma-joined.
    """
    names = ", ".join(f"'{k}'" for k in KINDS)
    text = f"array_join(transform({{}}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')"
    exact = "filter(spans, s -> s.kind < 4)"
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = {i})))").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *counts, F.expr(f"sha2({text.format(exact)}, 256)").alias("base_sha256"), F.expr(text.format("spans")).alias("spans")
    )
