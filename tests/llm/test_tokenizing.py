import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from shardtide.llm import byte_bpe, queries
from shardtide.llm.queries import tokenizer_file
from shardtide.llm.token_counts import count_tokens
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    RANK_FILE,
    collect_multiset,
    create_documents_df,
    sample,
)

TEXT_FRAGMENTS = [
    *("the", "It's", "'LL", "aaaa", "1234", "!?"),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"),
    *(" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", "　", "\x00"),
    *("ΟΔΟΣ", "İ", "e", "́", "漢字", "😀", "½", "ß"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n))) for n in range(200)),
]


def reference_token_counts(name, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False)
        yield doc_id, len((text or "").encode()), len(ids)


def reference_token_ids(ranks, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    counts_df = count_tokens(create_documents_df(spark, ROWS), tokenizer_file(name))
    assert collect_multiset(counts_df, "*") == Counter(
        reference_token_counts(name, ROWS)
    )


def test_sample_corpus_token_counts_match_reference(spark, sample_dir):
    _, rows = sample(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts("word_bpe_49k.json", rows)
    ]
    assert collect_multiset(queries.token_counts(spark, sample_dir), "*") == Counter(
        expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    ranks = byte_bpe.read_ranks(tokenizer_file(name))
    expected = [
        (row[0], len(ids) // 4, ids, (row[1] or "").encode())
        for row, ids in zip(ROWS, reference_token_ids(ranks, [row[1] for row in ROWS]))
    ]
    assert collect_multiset(
        byte_bpe.round_trip(create_documents_df(spark, ROWS), ranks), "*"
    ) == Counter(expected)


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    _, rows = sample(sample_dir, "SELECT doc_id, text, sha256(text) FROM documents")
    all_ids = reference_token_ids(
        byte_bpe.read_ranks(RANK_FILE), [text for _, text, _ in rows]
    )
    expected = [
        (doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), digest)
        for (doc_id, _, digest), ids in zip(rows, all_ids)
    ]
    assert collect_multiset(
        queries.byte_bpe_round_trip(spark, sample_dir), "*"
    ) == Counter(expected)


def test_merge_ties_break_leftmost_across_word_lengths_and_cache_evictions(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHE_BYTES", 0)
    rng = random.Random(0)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(60)})
    vocabulary = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(tokens, len(tokens)),
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    codec = byte_bpe._Codec(
        ranks, byte_bpe._build_merge_table(ranks), byte_bpe.SPLIT_PATTERN
    )
    for sizes in (range(40), [255, 256, 257, 3, 900], [0]):
        texts = ["".join(rng.choices("aab", k=size)) for size in sizes]
        assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            ranks, texts
        )


def test_pretokenization_matches_tiktoken_for_unicode_letters_and_numbers():
    # A merge with a character's leading byte shows whether it is part of the preceding pre-token.
    merges = [
        bytes([prefix_byte, lead_byte])
        for prefix_byte in b"a1"
        for lead_byte in range(0xC2, 0xF5)
    ]
    vocabulary = [*(bytes([byte]) for byte in range(256)), *merges]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(0x80, 0x110000)))
    )
    texts = [
        "".join(
            f"a{character}\n1{character}\n"
            for character in characters[start : start + 500]
        )
        for start in range(0, len(characters), 500)
    ]
    codec = byte_bpe._Codec(
        ranks, byte_bpe._build_merge_table(ranks), byte_bpe.SPLIT_PATTERN
    )
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        ranks, texts
    )


def test_decode_handles_null_unknown_and_truncated_token_ids(spark):
    ranks = byte_bpe.read_ranks(RANK_FILE)
    (ids,) = reference_token_ids(ranks, ["hello world"])
    rows = [(1, ids), (2, None), (3, ids + b"\xff" * 4), (None, ids[:-1])]
    encoded_df = create_df(spark, "doc_id long, token_ids binary", rows).coalesce(1)
    decoded_df = byte_bpe.decode(encoded_df, ranks)
    assert dict(decoded_df.collect()) == {
        1: b"hello world",
        2: b"",
        3: None,
        None: None,
    }


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark):
    empty_df = create_documents_df(spark, [])
    assert count_tokens(empty_df, tokenizer_file("word_bpe_49k.json")).isEmpty()
    assert byte_bpe.encode(empty_df, byte_bpe.read_ranks(RANK_FILE)).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(empty_df, {b"a": 0})
