"""Byte-level vocabularies write every byte as a printable character.

Printable bytes stand for themselves, the others for the characters from 256 on.
"""

from __future__ import annotations

_CHARACTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
_BYTES = {character: byte for byte, character in _CHARACTERS.items()}


def as_piece(text: str) -> str:
    """A text as such a vocabulary writes it."""
    return text.encode().decode("latin-1").translate(_CHARACTERS)


def as_bytes(piece: str) -> bytes:
    """The bytes that a piece of the vocabulary stands for."""
    return piece.translate(_BYTES).encode("latin-1")
