"""Encoding, token shards and token counts against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from cinelex.llm import byte_bpe, minimal_hash, piece_counts, token_shards
from cinelex.llm.queries import byte_bpe_round_trip, piece_token_counts, token_shards_round_trip


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")


def library_ids(ranks, text):
    encoding = byte_bpe._encoding(byte_bpe.read_ranks(ranks), byte_bpe.SPLIT_PATTERN)
    return encoding.encode_ordinary(text)


def test_encode_and_decode_odd_texts(spark, odd_documents, ranks):
    encoded = byte_bpe.encode(odd_documents, ranks)
    assert encoded.columns == ["doc_id", "ids"]
    rows = byte_bpe.decode(encoded, ranks).collect()
    texts = {row.doc_id: row.text for row in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == library_ids(ranks, text)


def test_safe_parts_do_not_change_ids(ranks):
    random.seed(5)
    alphabet = ["a", "bc", " ", "  ", "\n", "'s", "1", "é", "!", "\t", " ", "\x1c", "東"]
    for size in (50, 400):
        text = "".join(random.choices(alphabet, k=size))
        parts = byte_bpe.safe_parts(text, part_chars=7)
        assert "".join(parts) == text and len(parts) > 3
        assert sum((library_ids(ranks, part) for part in parts), []) == library_ids(ranks, text)


def test_very_long_white_space_encodes(ranks):
    encoding = byte_bpe._encoding(byte_bpe.read_ranks(ranks), byte_bpe.SPLIT_PATTERN)
    for text in ("a" + " " * 5000 + "b", "a" + " " * 5000, "\n" * 5000 + "b"):
        assert np.frombuffer(byte_bpe.encode_text(encoding, text), "<u4").tolist() \
            == encoding.encode_ordinary(text)
    text = "start" + " " * 2_000_000 + "end"
    assert encoding.decode(np.frombuffer(byte_bpe.encode_text(encoding, text), "<u4").tolist()) == text


def test_empty_tables(spark, odd_documents, ranks, tokenizer_dir, scratch):
    none = odd_documents.limit(0)
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0
    assert piece_counts.count_tokens(none, [("a", 0.0)]).count() == 0
    token_shards.write_shards(none, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), scratch + "/none")
    assert token_shards.read_shards(spark, scratch + "/none").count() == 0
    assert token_shards.TokenStore(spark, scratch + "/none").get(3) is None


def test_minimal_hash_is_one_to_one():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(n).choice(10**12, n, replace=False).astype(np.int64) - 10**6
        slots = minimal_hash.slots(minimal_hash.build(keys), keys)
        assert sorted(slots.tolist()) == list(range(n))


def test_token_shards_hold_every_document(spark, odd_documents, tokenizer_dir, scratch):
    tokenizer_file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    token_shards.write_shards(odd_documents, tokenizer_file, scratch + "/shards", end_id=0)
    rows = token_shards.read_shards(spark, scratch + "/shards").collect()
    texts = {row.doc_id: row.text for row in odd_documents.collect()}
    rows.sort(key=lambda row: row.start)
    assert len(rows) == odd_documents.count() and rows[0].doc_id is None
    assert [row.doc_id for row in rows[1:]] == sorted(row.doc_id for row in rows[1:])
    start = 0
    store = token_shards.TokenStore(spark, scratch + "/shards")
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
        if row.doc_id is not None:
            assert store.get(row.doc_id).tolist() == ids
    assert store.get(10**9) is None and store.get(-5) is None


def library_counts(pieces, texts):
    """Counts by a library's own unigram tokenizer over the same pieces."""
    vocabulary = [("<unk>", 0.0)] + [(f"<0x{byte:02X}>", -1e9) for byte in range(256)] + pieces
    model = models.Unigram(vocabulary, 0, True)
    tokenizer = Tokenizer(model)
    return [len(tokenizer.encode(text).ids) for text in texts]


def test_best_segmentation_matches_brute_force():
    random.seed(3)
    for _ in range(200):
        pieces = {"".join(random.choices("ab▁"[:2], k=random.randint(1, 4))): float(-random.randint(1, 6))
                  for _ in range(8)}
        counter = piece_counts.PieceCounter(list(pieces.items()))
        text = "".join(random.choices("abc", k=9))

        def paths(at):
            if at == len(text):
                yield 0.0, 0
            options = [(len(p), s) for p, s in pieces.items() if text.startswith(p, at)]
            if at < len(text) and all(length > 1 for length, _ in options):
                options.append((1, counter.unknown))
            for length, score in options:
                for rest, count in paths(at + length):
                    yield score + rest, count + 1

        score, count = counter.best(text)
        every = list(paths(0))
        assert score == max(every)[0] and (score, count) in every


def test_piece_counts_match_the_library(spark, odd_documents, tokenizer_dir):
    pieces = piece_counts.read_pieces(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    rows = piece_counts.count_tokens(odd_documents, pieces).collect()
    texts = {row.doc_id: row.text for row in odd_documents.collect()}
    marked = ["▁" + texts[row.doc_id].replace(" ", "▁") if texts[row.doc_id] else "" for row in rows]
    # The library penalises unknown characters by its lowest score, byte pieces included,
    # so only texts without any are comparable.
    known = {piece for piece, _ in pieces}
    same = [(row.n_tokens, text) for row, text in zip(rows, marked) if set(text) <= known]
    assert len(same) > 8
    assert [count for count, _ in same] == library_counts(pieces, [text for _, text in same])


def test_queries_cover_every_document(spark, sf0001):
    for query in (byte_bpe_round_trip, token_shards_round_trip, piece_token_counts):
        rows = query(spark, sf0001)
        assert rows.count() == rows.select("doc_id").distinct().count() == 200
