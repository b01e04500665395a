import os
import random
from collections import defaultdict

import numpy as np
import tokenizers

from panelmart.llm.packing import TIERS, Packer, load_encoder, pack_documents

ODD = [None, "", " ", "\n\n  \n", "it's  we'll\t\tgo ", "<|endoftext|> and <|endoftext|>", "数据 é́ 🙂🙂", "a" * 30000, " " * 30000 + "x", "1" * 5000, " \x00\x1f"]


def full_encoder():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return lambda text: tokenizers.Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_fast_encoder_equals_full_definition():
    fast, full = load_encoder(os.environ["TOKENIZER_DIR"]), full_encoder()
    for text in ODD:
        assert fast(text or "") == full(text)


def test_round_trip(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["alpha", "beta", "x", "9"]) for _ in range(int(10 ** rng.uniform(0, 3.8)))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, start int").repartition(3)
    rows = pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.token_ids) // 4 > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, r.tier))
    full = full_encoder()
    for i, text in enumerate(texts):
        own = [x for _, ids, _ in sorted(pieces[i]) for x in ids]
        assert own == full(text) + [1]
        assert {n for _, _, n in pieces[i]} == {len(own)}
        assert [s for s, _, _ in sorted(pieces[i])] == np.cumsum([0] + [len(x) for _, x, _ in sorted(pieces[i])])[:-1].tolist()
    short = 0
    for own in sequences.values():
        end = 0
        for offset, length, _ in sorted(own):
            assert offset == end
            end += length
        short += end != own[0][2]
        assert end <= own[0][2] and own[0][2] in TIERS
    assert short <= 3  # one for each task
    assert pack_documents(docs.limit(0)).count() == 0


def test_packer_fills_every_sequence_but_one():
    rng, packer, total = random.Random(7), Packer((4, 8, 16)), 0
    for i in range(500):
        n = rng.randrange(1, 40)
        packer.add(i, np.arange(n))
        total += n
    packer.finish()
    sizes = [(tier, sum(p[0] for p in pieces)) for tier, pieces in packer.done]
    assert sum(n for _, n in sizes) == total
    assert sum(tier != n for tier, n in sizes) <= 1
    assert {tier for tier, _ in sizes} == {4, 8, 16}
