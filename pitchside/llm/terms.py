"""Terms of texts by a set of ASCII characters; all letters beyond ASCII belong to terms."""

from __future__ import annotations

from collections.abc import Callable

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def splitter(kept: bytes) -> Callable[[bytes | None], list[bytes]]:
    """A function from a text in UTF-8 to its terms in order: runs of ``kept`` and non-ASCII characters.

    A-Z count as lower case. A null text has no terms.
    """
    table = bytes(b if b >= 0x80 or b in kept else 0x20 for b in bytes(range(256)).lower())
    # lower() changes A-Z alone, so the table maps each byte of a term to its lower case.
    table = bytes(l if t != 0x20 else 0x20 for l, t in zip(bytes(range(256)).lower(), table))
    return lambda text: text.translate(table).split() if text else []
