"""Token ids of whole texts, from public tokenizer files."""

from __future__ import annotations

import json
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

# Words and word pieces whose ids are remembered by a worker process.
KNOWN_WORDS = 400_000
KNOWN_PIECES = 200_000
# Up to this character, lower-casing and character classes are the same in Python as in the tokenizer.
LAST_LATIN = "\u024f"


class WordTokenizer(dict):
    """Gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, word by word where that is safe.

    Where a tokenizer's split pattern drops white space, tokens never span words, so the ids of a text are
    those of its words one after the other. The words met lately are kept here with their ids. Other tokenizers, and texts
    that may hold special tokens, go through the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        split = ((settings.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        self.by_word = split.get("behavior") == "Removed" and bool(split.get("invert"))
        self.spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        lowers = any(n.get("type") == "Lowercase" for n in (settings.get("normalizer") or {}).get("normalizers", []))
        self.pattern = regex.compile(split["pattern"]["Regex"]) if self.by_word and lowers else None
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        simple = self.pattern is not None and (
            text.isascii() or max(text) <= LAST_LATIN and is_normalized("NFC", text)) and text.isprintable()
        if simple:
            text = text.lower()
            # A word of letters is one piece; others are cut as the tokenizer cuts them.
            pieces = (text,) if text.isalpha() else self.pattern.findall(text)
            ids = b"".join([self.pieces.get(p) or self._piece(p) for p in pieces])
        else:
            ids = self._whole(text)
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else self.spelling.pre_tokenize_str(piece)[0][0]
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(spelled)])
        self.pieces[piece] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not self.by_word or "<|" in text:
            return self._whole(text)
        if len(self) > KNOWN_WORDS:
            self.clear()
        if len(self.pieces) > KNOWN_PIECES:
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=1)
def load(path: str) -> WordTokenizer:
    """The tokenizer, loaded once per worker process."""
    return WordTokenizer(path)
