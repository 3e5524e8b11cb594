"""Tests for chunked token counting against tokenizing each text in a single call."""

import random

import pytest
import sentencepiece
import tokenizers

from spokehouse.llm import queries
from spokehouse.llm.token_counts import count_tokens
from tests.llm.corpora import to_multiset, create_documents_df, read, values

FRAGMENTS = [
    *[
        "the",
        "Inter",
        "national",
        "it's",
        "1234",
        "é",
        "é",
        "漢字",
        "\U0001f600",
        "ﬁ",
        "...",
    ],
    *[
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\r\n",
        "\t",
        "▁",
        "<s>",
        "</s>",
        "<|endoftext|>",
        "<0x0A>",
    ],
]


def make_reference_token_counter(path):
    if path.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@pytest.mark.parametrize("piece_chars", [1, 13])
def test_chunking_does_not_change_token_counts(spark, tokenizer_dir, name, piece_chars):
    rng = random.Random(piece_chars)
    path = tokenizer_dir / name
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(500)]
    docs_df = create_documents_df(spark, texts).coalesce(2)
    counts_df = count_tokens(docs_df, path, batch_bytes=300, piece_chars=piece_chars)
    assert values(counts_df, "n_tokens") == list(
        map(make_reference_token_counter(path), texts)
    )


def test_query_matches_reference_token_counts(spark, corpus_dir, tokenizer_dir):
    token_counter = make_reference_token_counter(tokenizer_dir / "piece_bpe_32k.model")
    docs = [
        (doc_id, text or "")
        for doc_id, text in read(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text.encode()), token_counter(text), token_counter(text) > 4096)
        for doc_id, text in docs
    ]
    assert to_multiset(queries.token_counts(spark, corpus_dir)) == to_multiset(expected)


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="known kinds"):
        count_tokens(create_documents_df(spark, []), "vocabulary.txt")
