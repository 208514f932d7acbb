"""Texts in parts that tokenizers encode on their own.

The byte-level and piece tokenizers used here never join a character that is
not white space with a space after it.  So a text may be cut before each space
that follows such a character; the ids of the whole text are those of the parts,
one after the other.  Parts are mostly words, and words repeat, so that work on
each different part is done once.
"""

from __future__ import annotations

import re
from itertools import count

CUT = re.compile(r"(?<=\S)(?= )")
BLANK_BEFORE_SPACE = re.compile(r"\s ")

# How byte-level tokenizers split text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that stand for the bytes 0 to 255 in byte-level vocabularies:
# visible Latin-1 characters stand for themselves, others for the next from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_others = count(0x100)
BYTE_CHARACTERS = [chr(b if b in VISIBLE else next(_others)) for b in range(256)]


def spaced_parts(text: str) -> list[str]:
    """The parts of ``text``; they join to the text again."""
    if text.isascii() and BLANK_BEFORE_SPACE.search(text) is None:
        first, *rest = text.split(" ")
        parts = [" " + word for word in rest]
        return [first, *parts] if first else parts
    return CUT.split(text) if text else []
