"""Exact token counts, for budgeting a training run and finding texts that exceed a context window.

Texts are encoded in batches of similar byte size, and the Python worker returns only the counts.
Long texts are first split into chunks at boundaries that no token can span, so tokenizer memory
scales with chunk size rather than text size.
"""

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from spokehouse.llm.arrays import lengths_to_offsets, slices_by_weight
from spokehouse.llm.columns import BatchFunction, map_texts, sanitize_text

MAX_VOCABULARY_BYTES = 128 * 2**20


class _SentencePieceTokenizer:
    """A SentencePiece model loaded from a ``.model`` file."""

    _SPACE_SIGN = "▁"

    def __init__(self, model_bytes: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        )
        piece_ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(piece_id) for piece_id in piece_ids]
        self._joinable = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def next_cut(self, text: str, start: int) -> int | None:
        """Find the next split point between two characters that are not adjacent in any token."""
        for position in range(start, len(text) - 1):
            context = text[position - 1 : position + 2]
            escaped = context.replace(" ", self._SPACE_SIGN)
            if escaped[:2] not in self._joinable and self._is_read_as(context, escaped):
                return position
        return None

    def _is_read_as(self, text: str, escaped: str) -> bool:
        """Return False if normalisation alters characters, or unknown ones may merge in a token."""
        model = self._model
        return model.normalize(text).endswith(
            escaped
        ) and model.unk_id() not in model.encode(text)


class _HuggingFaceTokenizer:
    """A Hugging Face ``tokenizers`` model loaded from a ``.json`` file."""

    _BETWEEN_WORDS = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

    def __init__(self, model_bytes: bytes):
        self._model = model = tokenizers.Tokenizer.from_buffer(model_bytes)
        model.no_truncation()
        model.no_padding()
        probe = model.normalizer.normalize_str("a b") if model.normalizer else "a b"
        pre_tokens = (
            model.pre_tokenizer.pre_tokenize_str(probe)
            if model.pre_tokenizer
            else [probe]
        )
        added_tokens = model.get_added_tokens_decoder().values()
        consumes_spaces = any(
            " " in token.content or token.rstrip for token in added_tokens
        )
        self._keeps_words_apart = len(pre_tokens) > 1 and not consumes_spaces

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(ids)
            for ids in self._model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def next_cut(self, text: str, start: int) -> int | None:
        """Find the next single space between words, provided tokens never span multiple words."""
        match = self._keeps_words_apart and self._BETWEEN_WORDS.search(text, start)
        return match.start() if match else None


_Tokenizer = _SentencePieceTokenizer | _HuggingFaceTokenizer
_TOKENIZERS = {".model": _SentencePieceTokenizer, ".json": _HuggingFaceTokenizer}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text_column: str = "text",
    batch_bytes: int = 2**20,
    piece_chars: int = 4096,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the exact token count of each full text.

    ``tokenizer_file`` is a ``.model`` or ``.json`` file on the driver. No BOS or EOS tokens are
    added, and nothing is truncated or padded. Texts are split at the first safe boundary after
    every ``piece_chars`` characters; a span with no safe boundary is encoded whole. Null and empty
    texts count as 0, duplicate rows are counted separately, other columns are preserved, and empty
    input returns no rows.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _TOKENIZERS:
        raise ValueError(
            f"{path.name} is not one of the known kinds: {', '.join(_TOKENIZERS)}"
        )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path.name} is larger than {MAX_VOCABULARY_BYTES} bytes")
    if piece_chars < 1:
        raise ValueError("piece_chars must be at least 1")
    tokenizer_cls = _TOKENIZERS[path.suffix]
    model_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def create_token_counter() -> BatchFunction:
        return partial(
            _count_batch_tokens,
            tokenizer_cls(model_broadcast.value),
            batch_bytes,
            piece_chars,
        )

    return docs.withColumns(
        {
            "n_bytes": octet_length(sanitize_text(text_column)).cast("long"),
            "n_tokens": map_texts(
                text_column, create_token_counter, "long", batch_bytes
            ),
        }
    )


def _count_batch_tokens(
    tokenizer: _Tokenizer, batch_bytes: int, piece_chars: int, texts: pa.Array
) -> pa.Array:
    chunks_by_text = [
        list(_chunk_text(tokenizer, text, piece_chars)) for text in texts.to_pylist()
    ]
    prefixes, chunks = map(
        list, zip(*(chunk for text_chunks in chunks_by_text for chunk in text_chunks))
    )
    token_counts = -np.array(tokenizer.lengths(prefixes), dtype=np.int64)
    for batch in slices_by_weight(
        np.array([len(chunk.encode()) for chunk in chunks]), batch_bytes
    ):
        token_counts[batch] += tokenizer.lengths(chunks[batch])
    return pa.array(
        np.add.reduceat(
            token_counts, lengths_to_offsets(list(map(len, chunks_by_text)))[:-1]
        )
    )


def _chunk_text(
    tokenizer: _Tokenizer, text: str, piece_chars: int
) -> Iterator[tuple[str, str]]:
    """Yield ``(prefix, chunk)`` pairs, where each chunk starts with its prefix.

    Tokenizers treat the start of a text specially, so every chunk after the first is prefixed with
    the character before its split point. The caller subtracts the prefix's token count.
    """
    start, prefix = 0, ""
    while (end := tokenizer.next_cut(text, start + piece_chars)) is not None:
        yield prefix, prefix + text[start:end]
        start, prefix = end, text[end - 1]
    yield prefix, prefix + text[start:]
