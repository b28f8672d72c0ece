"""Public tokenizer vocabularies, read on Spark's driver and shipped with the task code."""

from __future__ import annotations

import os

#: Marks the start of a word in sentence-piece vocabularies.
WORD_START = "▁"


def tokenizer_file(name: str) -> str:
    """Path of ``name`` in the folder that the environment variable TOKENIZER_DIR gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a sentence-piece model (no control, unknown or byte pieces)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
