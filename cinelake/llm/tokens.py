"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Blanks and line breaks with the Latin letters after them, up to an ASCII sign or digit, or else with all up to the
#: next blank. Byte-level pre-tokenizers always cut where such a piece begins.
PIECE = re.compile(r"[ \n]*(?:[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[!-@\[-`{-~])|[^ \n]+)|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
#: A piece that a byte-level pre-tokenizer never cuts further.
ONE_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: The character that stands for each byte in byte-level vocabularies: itself if visible, else the next one from 256 on.
BYTE_NAMES = "".join(chr(b if b in _VISIBLE else 256 + b - sum(v < b for v in _VISIBLE)) for b in range(256))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text; jobs send it to the executors, which then need no file of their own."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does for the whole text.

    A byte-level tokenizer without a normalizer encodes each word with the blanks before it by itself, so
    words met before are looked up: the encoder is a dictionary of their ids. Between one and two times ``remembered``
    words are kept, those met last. A new word of Latin letters goes straight to the tokenizer's model, which spares most
    of its cost. Texts with other white space or with the name of an added token, which stands
    for that token, are encoded in one piece, and so are all texts by other kinds of tokenizers.
    """

    def __init__(self, definition: str, remembered: int = 200_000):
        super().__init__()
        parts = json.loads(definition)
        pre = parts.get("pre_tokenizer") or {}
        self._by_word = parts.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._added = [t["content"] for t in parts.get("added_tokens") or []]
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._remembered = remembered
        self._earlier: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        ids = self._earlier.get(piece)
        if ids is None:
            if ONE_WORD.fullmatch(piece):
                tokens = self._model.tokenize(codecs.charmap_decode(piece.encode(), "strict", BYTE_NAMES)[0])
                ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            else:
                ids = self._encode(piece)
        self[piece] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if not self._by_word or OTHER_SPACE.search(text) or any(name in text for name in self._added):
            return self._encode(text)
        if len(self) > self._remembered:
            self._earlier = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python process; tasks that follow one another there share the words met before."""
    return TextEncoder(definition)
