"""Hierarchical packing of tokenised documents into sequences of several lengths.

A document fills whole sequences of the longest tier as far as it reaches; its rest goes to the pool of the shortest tier
that holds it. Each tier packs its pool largest first, fills what gap remains from the pools of shorter
tiers, and closes the last gap by cutting a document. So every sequence is exactly full but for one per
task. Full sequences of one tier form step groups of equal token counts.

Documents are packed where they are read: nothing is shuffled, and a task holds a few sequences at a time.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelmart.sources.tables import read_table

TIERS = (256, 512, 1024, 2048)
POOL = 8  # sequences' worth of documents that a tier gathers before it packs them
STEP_TOKENS = 32_768
END_ID = 1
VOCABULARY = "byte_bpe_50k"
SPECIAL = "<|endoftext|>"

#: How the vocabulary's byte-level tokenizer divides a text before it merges bytes.
PRETOKENS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def load_encoder(folder: str) -> Callable[[str], list[int]]:
    """Token ids of a text under the vocabulary in `folder`, which every executor must hold.

    The ranks give the ids of ordinary text about four times as fast; texts that spell out the special token need the full definition.
    """
    import tiktoken
    import tokenizers

    with open(f"{folder}/{VOCABULARY}.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
    full = tokenizers.Tokenizer.from_file(f"{folder}/{VOCABULARY}.json")

    def encode(text: str) -> list[int]:
        if SPECIAL in text:
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


class Packer:
    """Packs token arrays as they come. A piece is (length, document, start, ids); `done` gathers (tier, pieces)."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.pools: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.sizes = dict.fromkeys(self.tiers, 0)
        self.done: list[tuple[int, list[tuple]]] = []
        self.count = 0

    def add(self, document: object, ids: np.ndarray) -> None:
        longest, start = self.tiers[-1], 0
        while len(ids) - start >= longest:
            self.done.append((longest, [(longest, self.count, document, start, ids[start : start + longest])]))
            start += longest
        if start < len(ids):
            self._wait((len(ids) - start, self.count, document, start, ids[start:]))
        self.count += 1
        for tier in self.tiers:
            if self.sizes[tier] >= POOL * tier:
                while self.sizes[tier] >= POOL // 2 * tier:
                    self._fill(tier)

    def finish(self) -> None:
        """Pack what still waits; only the very last sequence may be short."""
        longest = self.tiers[-1]
        while True:
            for tier in self.tiers[:-1]:
                for piece in self.pools[tier]:
                    insort(self.pools[longest], piece, key=lambda p: p[:2])
                self.sizes[longest] += self.sizes[tier]
                self.pools[tier], self.sizes[tier] = [], 0
            if self.sizes[longest] < longest:
                break
            self._fill(longest)
        if rest := self.pools[longest]:
            self.done.append((longest, rest))
            self.pools[longest], self.sizes[longest] = [], 0

    def _wait(self, piece: tuple) -> None:
        tier = next(t for t in self.tiers if t >= piece[0])
        insort(self.pools[tier], piece, key=lambda p: p[:2])
        self.sizes[tier] += piece[0]

    def _take(self, tier: int, at: int) -> tuple:
        self.sizes[tier] -= self.pools[tier][at][0]
        return self.pools[tier].pop(at)

    def _fill(self, tier: int) -> None:
        room, pieces = tier, []
        for source in reversed([t for t in self.tiers if t <= tier]):
            while room and (at := bisect_right(self.pools[source], room, key=lambda p: p[0])):
                pieces.append(self._take(source, at - 1))
                room -= pieces[-1][0]
        if room:  # whatever waits is longer than the gap: cut the shortest of this tier
            length, number, document, start, ids = self._take(tier, 0)
            pieces.append((room, number, document, start, ids[:room]))
            self._wait((length - room, number, document, start + room, ids[room:]))
        self.done.append((tier, pieces))


def _pack(folder: str, id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = load_encoder(folder), Packer()
        first = TaskContext.get().partitionId() << 40
        made, by_tier = 0, dict.fromkeys(TIERS, 0)

        def rows() -> pa.RecordBatch:
            nonlocal made
            columns: list[list] = [[] for _ in range(9)]
            for tier, pieces in packer.done:
                offset, step = 0, first + (by_tier[tier] * tier // STEP_TOKENS) * len(TIERS) + TIERS.index(tier)
                for length, _, (doc_id, total), start, ids in pieces:
                    row = (doc_id, start, length, ids.tobytes(), total, first + made, offset, tier, step)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                made, by_tier[tier] = made + 1, by_tier[tier] + 1
            packer.done = []
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
                packer.add((doc_id, len(ids)), ids)
                if len(packer.done) >= 1000:
                    yield rows()
        packer.finish()
        yield rows()

    return pack


NAMES = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "tier", "step_group"]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every row of `docs` (doc_id, text) into sequences; one row for each piece of a document.

    doc_id; start (the document's ids before the piece), length, token_ids (little-endian unsigned 32-bit), doc_tokens
    (all of the document, with the end id 1); sequence_id, offset in it, tier (its full length) and step_group (sequences of one tier
    to train on together). Null and empty texts are an end id alone; repeated rows are packed each on its own.
    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, tier long, step_group long"
    pack = _pack(tokenizer_dir or os.environ["TOKENIZER_DIR"], to_arrow_type(docs.schema["doc_id"].dataType))
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document is packed, with a checksum of its token ids in their place."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_group"
    )
