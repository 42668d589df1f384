from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shardtide.llm.pre_tokens import load_tokenizer
from shardtide.llm.queries import tokenizer_file
from shardtide.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, create_documents_df

MODEL_FILE = tokenizer_file("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
TOKENIZER_STEPS = load_tokenizer(".model", Path(MODEL_FILE).read_bytes())
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "12",
    " ",
    " " * 17,
    "▁",
    "\n",
    "\t",
    "<s>",
    "</s>",
    "<unk>",
    "漢",
    "😀",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_per_word_token_counts_sum_to_full_text_count(text):
    assert sum(
        map(TOKENIZER_STEPS.pieces, TOKENIZER_STEPS.split(text.encode()))
    ) == len(REFERENCE_TOKENIZER.encode(text))


def test_token_counts_match_sentencepiece(spark):
    result_df = count_tokens(create_documents_df(spark, EDGE_CASE_ROWS), MODEL_FILE)
    expected = [
        (doc_id, len(REFERENCE_TOKENIZER.encode(text or "")))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert collect_multiset(result_df, "doc_id", "n_tokens") == Counter(expected)


def test_rejects_unknown_tokenizer_format():
    with pytest.raises(ValueError, match="must end in"):
        load_tokenizer(".txt", b"")
