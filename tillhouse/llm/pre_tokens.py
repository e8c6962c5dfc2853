"""Split text into pre-tokens, the spans that a tokenizer encodes independently of each other."""

import re
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.piece_model import WORD_START, PieceModel, default_model_path


class PreTokenizer(Protocol):
    def split(self, texts: list[str]) -> pa.LargeListArray:
        """Split each text into pre-tokens."""

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token."""


def load_pre_tokenizer(path: str | None = None) -> PreTokenizer:
    """Load a pre-tokenizer from a `tokenizers` .json file or a SentencePiece .model file."""
    path = path or default_model_path()
    return (
        JsonPreTokenizer(path)
        if path.endswith(".json")
        else PiecePreTokenizer(PieceModel.load(path))
    )


class PiecePreTokenizer:
    """Splits before each run of spaces, and around newlines unless a multi-character piece contains one."""

    def __init__(self, model: PieceModel):
        if any(first != WORD_START == second for first, second in model.inner_pairs):
            raise ValueError(
                "this model has pieces that span words, so words cannot be counted on their own"
            )
        self._model = model
        self._cuts_lines = not any("\n" in pair for pair in model.inner_pairs)

    def split(self, texts: list[str]) -> pa.LargeListArray:
        normalised = [
            self._model.processor.normalize(text).replace(WORD_START, " ").encode()
            for text in texts
        ]
        text_offsets = np.cumsum([0, *map(len, normalised)])
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_newline = (data == ord("\n")) & self._cuts_lines
        is_boundary[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, text_offsets), pre_tokens.cast(pa.string())
        )

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return [len(self._model.verbatim.encode(pre_token)) for pre_token in pre_tokens]


class JsonPreTokenizer:
    """Uses the tokenizer file's normaliser and pre-tokenizer. An empty pre-token represents an added token."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        added_tokens = sorted(
            self._tokenizer.get_added_tokens_decoder().values(),
            key=lambda token: -len(token.content),
        )
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "added tokens that depend on their neighbours are not supported"
            )
        self._raw_added = _compile_alternation(
            [token.content for token in added_tokens if not token.normalized]
        )
        self._normalised_added = _compile_alternation(
            [
                self._normalise(token.content)
                for token in added_tokens
                if token.normalized
            ]
        )

    def split(self, texts: list[str]) -> pa.LargeListArray:
        return pa.array(
            [self._split_text(text) for text in texts], pa.large_list(pa.string())
        )

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return [
            len(self._tokenizer.model.tokenize(pre_token)) if pre_token else 1
            for pre_token in pre_tokens
        ]

    def _split_text(self, text: str) -> list[str]:
        normalised = map(self._normalise, self._raw_added.split(text))
        parts = list(chain.from_iterable(map(self._normalised_added.split, normalised)))
        splitter = self._tokenizer.pre_tokenizer
        words = (
            [word for part in parts for word, _ in splitter.pre_tokenize_str(part)]
            if splitter
            else parts
        )
        return [*filter(None, words), *[""] * (len(parts) - 1)]

    def _normalise(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)


def _compile_alternation(literals: list[str]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, literals)) or "(?!)")
