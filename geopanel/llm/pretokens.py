"""Splits long texts into short chunks that a byte-level BPE encodes independently.

The split pattern of byte-level BPE starts a new word at every space that is
followed by a character other than white space.  Cutting there never changes
the ids, and the chunks repeat so often that their ids can be remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import regex

# What byte-level BPE treats as one word: English contractions, letters,
# digits or other signs with at most one space before them, white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")

# The letters, numbers and white space below U+0250.  For texts without other
# characters, the standard library's faster engine finds the same words.
_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_SPACES = "\\t-\\r \u0085\u00a0"
_LATIN_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+"
                  rf"| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_BEYOND_LATIN = re.compile("[^\u0000-\u024f]")
_latin_words = re.compile(_LATIN_PATTERN).findall
_all_words = regex.compile(WORD_PATTERN).findall

_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?= \S)")
_SEGMENT = 1 << 18
_LONGEST_REMEMBERED = 48


def words(text: str) -> list[str]:
    """The words of a text as byte-level BPE splits it."""
    return _all_words(text) if _BEYOND_LATIN.search(text) else _latin_words(text)


class _Remembered(dict):
    """Ids by chunk; ``before`` is put in front of a chunk before it is encoded."""

    def __init__(self, encode: Callable[[str], bytes], before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(self.before + chunk)
        if len(chunk) <= _LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids


class ChunkedEncoder:
    """Encodes whole texts through ``encode``, which maps a chunk to its ids.

    Ids are little-endian unsigned 32-bit numbers in a byte string.  Strings
    in ``special`` become their own id wherever they occur.  At most ``limit``
    chunks are remembered, so memory stays bounded whatever the texts hold.
    """

    def __init__(self, encode: Callable[[str], bytes], special: dict[str, int],
                 limit: int = 700_000):
        self.plain = _Remembered(encode, "")
        self.spaced = _Remembered(encode, " ")
        self.special = {k: np.array([v], dtype="<u4").tobytes() for k, v in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.limit = limit

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of ``text`` in order, a segment at a time."""
        parts = [text]
        if self.marks and any(s in text for s in self.special):
            parts = self.marks.split(text)
        for part in parts:
            if part in self.special:
                yield self.special[part]
            elif part:
                yield from self._encode_part(part)

    def _encode_part(self, text: str) -> Iterator[bytes]:
        for segment in segments(text):
            if len(self.plain) + len(self.spaced) > self.limit:
                self.plain.clear()
                self.spaced.clear()
            if _LOOSE_SPACE.search(segment):
                yield b"".join([self.plain[c] for c in _CUT.split(segment)])
            else:
                first, *rest = segment.split(" ")
                head = self.plain[first] if first else b""
                yield head + b"".join([self.spaced[c] for c in rest])


def segments(text: str, size: int = _SEGMENT) -> Iterator[str]:
    """Cuts a text of more than ``size`` characters where a spaced word begins."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level BPE files write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(rest)}
