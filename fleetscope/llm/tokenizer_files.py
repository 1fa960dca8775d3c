"""Vocabularies of public tokenizers."""

from __future__ import annotations

import os
from functools import lru_cache

import ahocorasick

#: SentencePiece writes the space before a word as this character.
SPACE = "▁"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``folder`` or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def pieces(path: str) -> tuple[str, ...]:
    """Text pieces of a SentencePiece model, in the order of the vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple(model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


@lru_cache(maxsize=4)
def piece_automaton(path: str) -> ahocorasick.Automaton:
    """Finds all pieces in a text, each by its place in ``pieces()``."""
    found = ahocorasick.Automaton()
    for i, piece in enumerate(pieces(path)):
        found.add_word(piece, i)
    found.make_automaton()
    return found
