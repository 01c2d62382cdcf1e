import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mendspark.llm import jobs, packing


def check_sequences(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_pieces_hold_the_ids_of_whole_texts(spark, odd_documents):
    rows = jobs.pack_documents(odd_documents).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    check_sequences(rows, packing.CAPACITY)
    for doc_id in range(2, 11):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == packing.CAPACITY for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    assert len([r for r in rows if r.doc_id == 1]) == 3


def test_special_tokens_and_odd_white_space_encode_as_in_whole_texts():
    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(5)
    encode = packing.ChunkEncoder(os.path.join(folder, jobs.TOKENIZER), remember=100)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pool = [chr(c) for c in (*range(0x180), *range(0x2000, 0x2030), 0x3000, 0x1680, 0xFEFF)] + ["<|endoftext|>", "  ", "'s", "\n\n", "the"]
    for _ in range(500):
        text = "".join(draw.choice(pool) for _ in range(draw.randint(0, 40)))
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_plans_need_few_more_sequences_than_the_tokens_fill():
    draw = random.Random(6)
    for most in (2048, 900, 1400):
        counts = defaultdict(int)
        for _ in range(20_000):
            counts[min(most, int(draw.expovariate(1 / 600)) + 1)] += 1
        runs = packing.plan(dict(counts))
        placed = (runs["last_rank"] - runs["first_rank"] + 1).groupby(runs["length"]).sum()
        assert placed.to_dict() == dict(counts)
        sequences = (runs["sequence"] + runs["last_rank"] - runs["first_rank"]).max() + 1
        assert sequences <= 1.01 * sum(length * n for length, n in counts.items()) / 2048 + 1
    assert packing.plan({}).empty


def test_no_documents(no_documents):
    assert jobs.pack_documents(no_documents).count() == 0


@pytest.mark.parametrize("text", [" " * 2_000_000 + "word", "a\n" + "\n" * 2_000_000, "abcdefghij" * 200_000 + " <|endoftext|>"])
def test_very_long_runs_encode_as_whole_texts(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    assert packing.ChunkEncoder(path)(text) == np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
