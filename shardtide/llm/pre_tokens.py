"""Tokenizer wrappers that expose pre-tokenization and subword counting as separate steps."""

import re

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Sentinel for any special token. A real pre-token is never empty.
_SPECIAL = ""
# SentencePiece encodes a space as this character.
_SPACE = "▁"
_SPACES_AND_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*")


class JsonTokenizer:
    """Wraps a `tokenizers` tokenizer. Each special token in the text counts as one token."""

    def __init__(self, definition: bytes) -> None:
        tokenizer = Tokenizer.from_str(definition.decode())
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if self._pre_tokenizer is None or any(
            token.normalized or token.single_word or token.lstrip or token.rstrip
            for token in added_tokens
        ):
            raise ValueError(
                "the tokenizer needs a pre-tokenizer, and only literal added tokens"
            )
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def split(self, text: bytes) -> tuple[str, ...]:
        """Return the normalized pre-tokens of a text, in no particular order."""
        segments = self._special.split(text.decode(errors="replace"))
        pre_tokens = [_SPECIAL] * (len(segments) - 1)
        for segment in segments:
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            pre_tokens += [
                token for token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return tuple(pre_tokens)

    def pieces(self, pre_token: str) -> int:
        """Return the token count of a pre-token."""
        return 1 if pre_token == _SPECIAL else len(self._model.tokenize(pre_token))


class SentencePieceTokenizer:
    """Wraps a SentencePiece model. Special tokens in the text are treated as ordinary text.

    SentencePiece has no pre-tokenizer. However, if no piece has a space after a non-space character,
    tokens never cross word boundaries, so each word and its leading spaces can be counted separately.
    """

    def __init__(self, definition: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=definition)
        vocab = set(map(self._model.id_to_piece, range(self._model.get_piece_size())))
        adds_prefix_space = (
            _SPACE in vocab and self._model.normalize("a") == f"{_SPACE}a"
        )
        if not adds_prefix_space or any(
            _SPACE in piece.lstrip(_SPACE) for piece in vocab
        ):
            raise ValueError(
                "the model must put a space before a text, and never join two words"
            )

    def split(self, text: bytes) -> tuple[str, ...]:
        """Return the normalized words of a text, each with its leading spaces."""
        return tuple(
            _SPACES_AND_WORD.findall(
                self._model.normalize(text.decode(errors="replace"))
            )
        )

    def pieces(self, pre_token: str) -> int:
        """Return the token count of a pre-token. The model re-adds the stripped leading space."""
        return 1 if pre_token == _SPACE else len(self._model.encode(pre_token[1:]))


def load_tokenizer(
    suffix: str, definition: bytes
) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a tokenizer from file contents, choosing the format by file suffix."""
    formats = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if suffix not in formats:
        raise ValueError(f"a tokenizer file must end in {' or '.join(formats)}")
    return formats[suffix](definition)
