"""Words of texts, as several text operators count them."""

from __future__ import annotations

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_TO_SPACES = bytes(c if c in _KEPT or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """What stands between white space and ASCII signs, with A-Z in lower case.

    Texts are handled as UTF-8, where only ASCII bytes are below 128.
    """
    return (text or "").encode().lower().translate(_TO_SPACES).split()
