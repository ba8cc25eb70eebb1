"""First-fit packing: no padding, no token lost, and ids as the tokenizer gives them."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from depthbook.llm.first_fit import first_fit, pack_documents, pack_group, packing_report
from depthbook.llm.word_tokens import vocabulary_path, word_encoder


def test_first_fit_equals_a_plain_search():
    rng = random.Random(2)
    for n in (0, 1, 2, 7, 300):
        lengths = [rng.randrange(1, 101) for _ in range(n)]
        room, expected = [100] * n, []
        for length in lengths:
            expected.append(next(i for i, left in enumerate(room) if left >= length))
            room[expected[-1]] -= length
        assert first_fit(lengths, 100) == expected


@pytest.mark.parametrize("seed", range(8))
def test_groups_hold_every_token_once_without_padding(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 2, 40, 64, 65, rng.randrange(1, 300)]) for _ in range(rng.choice([1, 2, 3, 200]))]
    sequences = pack_group(lengths, 64)
    covered = sorted((n, i) for pieces in sequences for n, start, length in pieces for i in range(start, start + length))
    assert covered == [(n, i) for n, length in enumerate(lengths) for i in range(length)]
    sizes = [sum(length for _, _, length in pieces) for pieces in sequences]
    assert all(size & (size - 1) == 0 and 0 < size <= 64 for size in sizes)
    assert sum(size < 64 for size in sizes) <= 6


def test_ids_equal_those_of_the_tokenizer():
    """Over all characters, and invented texts with contractions, marks and special tokens."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = [f"a{chr(n)}b {chr(n)}1" for n in range(0x11000) if not 0xD800 <= n < 0xE000]
    rng = random.Random(4)
    texts += ["".join(rng.choices("etaoinshrdlucmß", k=rng.randrange(2, 14))) for _ in range(50_000)]
    texts += ["", " ", "They'll say it's 1234!! ''s", "ΟΔΟΣ Σ", "été ́x", "a<|endoftext|>b", "<|start", "ǅ İstanbul ß ﬁ", "x" * 3000, "日本語 テスト", "a\x85b\xa0c d"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in word_encoder(vocabulary_path()).encode(texts)]
    assert found == [encoded.ids for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_documents_come_back_whole(spark):
    rng = random.Random(9)
    texts = [None, "", "short", "word " * 9000] + [" ".join(rng.choices(["tape", "quote", "depth", "12", "Ärger"], k=rng.randrange(1, 900))) for _ in range(150)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "no id", "x"), (7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    found = pack_documents(docs, per_group=40).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length
        documents[r.doc_id].append((r.start, r.length, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        pieces = sorted(documents[doc_id])
        assert {p[3] for p in pieces} == {len(ids) // 4}
        if doc_id == 7:
            # The row is there twice, perhaps cut in different places.
            assert sum(p[1] for p in pieces) == 2 * len(ids) // 4 and all(ids[4 * s : 4 * (s + n)] == part for s, n, part, _ in pieces)
        else:
            assert b"".join(p[2] for p in pieces) == ids and [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_an_empty_table_gives_no_rows(spark):
    assert packing_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
