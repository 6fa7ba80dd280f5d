"""Words of UTF-8 texts."""

from __future__ import annotations

#: ASCII other than letters and digits separates words; A-Z become a-z. Other characters belong to words.
_LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text, without punctuation; none if the text is null."""
    return (text or b"").translate(_LETTERS).split()
