"""Small invented documents that the text tests share."""

from __future__ import annotations

import random

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "do", "ki", "lu", "mer", "no", "pas", "ri", "ta", "vel"]


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(words))


def document(doc_id: int | None, text: str | None, lang: str | None = "xx") -> tuple:
    return doc_id, text, lang, "made-up", None if text is None else len(text)


def odd_documents() -> list[tuple]:
    """Null, empty, blank, one-word, repeated and very long texts."""
    return [
        document(1, None), document(2, ""), document(3, " \n\t "), document(4, "One"),
        document(5, "Same words here again"), document(6, "Same words here again"),
        document(7, prose(7, 40_000)), document(8, "é" * 30_000), document(9, "日本語 テキスト 😀"),
        document(10, "a " * 5_000), document(11, "x\x0by\x0cz  \r\n end  "), document(12, None, None),
    ]
