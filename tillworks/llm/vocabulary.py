"""A SentencePiece subword vocabulary, stored as plain values that can be serialized to executors."""

import os
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The non-special pieces, with `SPACE_MARK` replaced by a space, and their scores (higher is more frequent)."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]

    @classmethod
    def load(cls, file_name: str, model_dir: str | None = None) -> "Vocabulary":
        """Load a model's vocabulary from `model_dir`, which defaults to the TOKENIZER_DIR environment variable.

        The model must use byte fallback, prepend one space to the text and apply no other normalization.
        """
        model = SentencePieceProcessor(
            model_file=os.path.join(model_dir or os.environ["TOKENIZER_DIR"], file_name)
        )
        probe = "ﬁ  A\t"
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
        if not preserves_text or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{file_name} normalizes text or has no byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = (piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(ids))
        return cls(tuple(pieces), tuple(model.get_score(ids)))
