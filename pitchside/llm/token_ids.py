"""Token ids of whole texts, from a tokenizer file of the tokenizers library.

Texts repeat their words, and where a tokenizer drops white space before it merges, a word's
ids do not depend on its neighbours. Each task therefore keeps the ids of words it has met.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: Words whose ids a task keeps; beyond that it starts anew.
KEPT_WORDS = 500_000
#: Characters of a kept word at most; a longer one is encoded each time.
KEPT_LETTERS = 200
#: Characters that Python's split drops as white space and tokenizers keep.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Letters, and ASCII punctuation without apostrophes behind them: a word of one or two pieces.
PIECES = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
#: A tokenizer that splits this text as expected is used piece by piece.
PROBE = "Don't STOP, \n ÉTÉ!? (x1) naïve...  straße; a_b"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text. ``path`` defaults to word_bpe_49k.json in $TOKENIZER_DIR.

    It is read where the job is planned and travels with the tasks: a few megabytes at most.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(text: str) -> Callable[[str], bytes]:
    """A function from a text to its ids without special tokens, as little-endian unsigned 32-bit integers.

    ``text`` is the tokenizer as JSON. The ids equal those of ``Tokenizer.encode`` on the whole text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)

    def whole(value: str) -> bytes:
        return np.array(tokenizer.encode(value, add_special_tokens=False).ids, "<u4").tobytes()

    known = _Words(tokenizer, whole)
    lowers = whole("ABC d<X>") == whole("abc d<x>")

    def by_word(value: str) -> bytes:
        if SEPARATORS.search(value) or "<|" in value:
            return whole(value)
        if len(known) > KEPT_WORDS:
            known.clear()
        if value.isascii() and lowers:
            value = value.lower()
        return b"".join(map(known.__getitem__, value.split()))

    return by_word if by_word(PROBE) == whole(PROBE) else whole


def vocabulary_size(text: str) -> int:
    """Number of ids of a tokenizer given as JSON, special tokens included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text).get_vocab_size()


class _Words(dict):
    """Ids by word; a word that is not there yet is encoded when it is asked for."""

    def __init__(self, tokenizer, whole: Callable[[str], bytes]):
        from tokenizers import pre_tokenizers

        super().__init__()
        self.merge, self.whole = tokenizer.model.tokenize, whole
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.characters: dict[int, str] = {}
        self.tails: dict[str, bytes] = {"": b""}

    def __missing__(self, word: str) -> bytes:
        found = PIECES.fullmatch(word)
        if not found:
            ids = self.whole(word)
        else:
            letters, tail = found.groups()
            lower = letters.lower()
            if not letters.isascii():
                if not letters.isalpha() or "Σ" in letters or len(lower) != len(letters) or not unicodedata.is_normalized("NFC", letters):
                    return self.whole(word)
                for c in set(lower):
                    if ord(c) not in self.characters:
                        self.characters[ord(c)] = self.as_bytes(c)[0][0]
                lower = lower.translate(self.characters)
            if tail not in self.tails:
                self.tails[tail] = self.whole(tail)
            ids = array("I", [t.id for t in self.merge(lower)]).tobytes() + self.tails[tail]
        if len(word) <= KEPT_LETTERS:
            self[word] = ids
        return ids
