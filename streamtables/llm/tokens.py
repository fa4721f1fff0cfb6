"""Fast encoding of whole texts with a byte-level BPE file of the tokenizers library.

In texts made of ASCII and Latin-1 letters, digits and punctuation, words are
cut apart here by the file's own pattern and each distinct word is encoded
once by the library's BPE model; words are remembered between texts, up to a
bound. All other texts go through the library's full encoder.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

# Distinct words remembered by one Python worker, about 230 bytes each.
REMEMBERED = 350_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"[{_LETTERS}\t\n\r !-~]*")
# The patterns of the two kinds of file, for the characters above: words with
# the space before them, or words alone with digits apart.
_SHORT = "'s|'t|'re|'ve|'m|'ll|'d"
_WITH_SPACE = re.compile(f"{_SHORT}| ?[{_LETTERS}]+| ?[0-9]+| ?[^\\s{_LETTERS}0-9]+|\\s+(?!\\S)|\\s+")
_WITHOUT_SPACE = re.compile(f"{_SHORT}|[{_LETTERS}]+|[0-9]|[^\\s{_LETTERS}0-9]+")


def _byte_names() -> dict[int, int]:
    """Byte-level BPE writes each byte as a visible character: itself, or 256 and up in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class KnownWords(dict):
    """Ids of words as bytes; a word asked for the first time is encoded and kept."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenize, self.names = tokenizer.model.tokenize, _byte_names()

    def __missing__(self, word: str) -> bytes:
        written = word
        if not (word.isascii() and word.isalpha()):
            written = word.encode().decode("latin-1").translate(self.names)
        ids = self[word] = array("I", [token.id for token in self.tokenize(written)]).tobytes()
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as handle:
            content = handle.read()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        steps = json.loads(content)
        self.lower = "Lowercase" in json.dumps(steps["normalizer"])
        self.words = (_WITHOUT_SPACE if "Removed" in json.dumps(steps["pre_tokenizer"])
                      else _WITH_SPACE).findall
        self.known = KnownWords(self.tokenizer)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        find = self.known.__getitem__
        return [b"".join(map(find, self.words(text.lower() if self.lower else text)))
                if _PLAIN.fullmatch(text) else self._whole(text) for text in texts]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path)
