"""A picklable SentencePiece model that is shipped to executors in the task closure."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_START = "▁"

# Appended to a serialised model, this overrides its normalizer_spec with: no character map, no dummy prefix and no
# removal of extra whitespace.
_NO_NORMALISATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


def default_model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer's path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece wrapper that pickles only the model bytes; each task builds derived state lazily."""

    serialised: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        return cls(Path(path or default_model_path()).read_bytes())

    def __reduce__(self):
        return type(self), (self.serialised,)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """Processor for encoding complete texts."""
        return SentencePieceProcessor(model_proto=self.serialised, num_threads=1)

    @cached_property
    def verbatim(self) -> SentencePieceProcessor:
        """Processor with normalisation disabled, for encoding substrings of `processor.normalize` output."""
        return SentencePieceProcessor(
            model_proto=self.serialised + _NO_NORMALISATION, num_threads=1
        )

    @cached_property
    def scores(self) -> dict[str, float]:
        """Mapping of piece to score, excluding control, unknown, byte and unused pieces."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            idx
            for idx in range(model.get_piece_size())
            if not any(check(idx) for check in special_checks)
        )
        return {model.id_to_piece(idx): model.get_score(idx) for idx in normal_ids}

    @cached_property
    def inner_pairs(self) -> frozenset[str]:
        """Character bigrams that occur within a piece. Any other bigram forces a token boundary."""
        return frozenset(
            piece[pos : pos + 2]
            for piece in self.scores
            for pos in range(len(piece) - 1)
        )

    @cached_property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model, the only type that supports n-best encoding."""
        try:
            return bool(self.processor.nbest_encode("a", nbest_size=2))
        except RuntimeError:
            return False
