"""Encoding whole texts into token ids, fast, in Spark tasks.

The byte-pair vocabularies used here split a text at white space before they
merge, so a word can be encoded once and looked up afterwards. A text whose
words are not separated by exactly one space or line feed is encoded as a
whole, so the ids always equal those of ``Tokenizer.encode`` on the full text.

Most new words are plain letters. They go straight to the vocabulary's merge
model, which is several times cheaper than a full call for each.
"""

from __future__ import annotations

import os
import string
from array import array

import numpy as np
from tokenizers import Tokenizer

WORDS_KEPT = 200_000

# Byte-level vocabularies write each byte as one printable character: itself if it
# is one, else the next character from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {
    byte: 0x100 + n for n, byte in enumerate(b for b in range(0x100) if b not in _PRINTABLE)
}
_LAST_LETTER = "ɏ"  # Latin letters, on which all Unicode versions agree
_PROBES = ("a", "ozone", "Éà", "ßtraße", "ñandú", "Whatever")


class _Words(dict):
    """Ids of words, each with the space or line feed before it; None if it can't be encoded alone.

    Two generations are kept: a full one becomes the old one, and what is used
    again moves on from there. So common words stay and memory is bounded.
    """

    def __init__(self, encode, kept: int):
        super().__init__()
        self._encode = encode
        self._kept = kept
        self._old: dict[str, bytes | None] = {}

    def __missing__(self, word: str) -> bytes | None:
        if word in self._old:
            ids = self._old[word]
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def age(self) -> None:
        if len(self) > self._kept:
            self._old = dict(self)
            self.clear()


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    Up to twice ``words_kept`` words are remembered, at about 250 bytes each.
    """

    _loaded: dict[tuple[str, int], TextEncoder] = {}

    def __init__(self, path: str, words_kept: int = WORDS_KEPT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # Some vocabularies drop white space; then a line feed has no ids.
        self._feed = self._encode_text("\n")
        self._lower = self._encode_text(" QUARTZ") == self._encode_text(" quartz")
        # How the model sees the space before a word; None if it needs full calls.
        self._space: str | None = None
        for space in (chr(_BYTE_LETTERS[0x20]), ""):
            if all(
                self._merge(space + self._plain(w)) == self._encode_text(" " + w)
                and self._merge(self._plain(w)) == self._encode_text(w)
                for w in _PROBES
            ):
                self._space = space
                break
        self._words = _Words(self._encode_word, words_kept)

    @staticmethod
    def default_path(name: str) -> str:
        """A vocabulary file in the folder that TOKENIZER_DIR names."""
        return os.path.join(os.environ["TOKENIZER_DIR"], name)

    @classmethod
    def load(cls, path: str, words_kept: int = WORDS_KEPT) -> TextEncoder:
        """The encoder of a vocabulary file, kept for later tasks of this worker."""
        key = (path, words_kept)
        if key not in cls._loaded:
            cls._loaded[key] = cls(path, words_kept)
        return cls._loaded[key]

    def _encode_text(self, text: str) -> bytes:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, dtype="<u4").tobytes()

    def _plain(self, letters: str) -> str:
        if self._lower:
            letters = letters.lower()
        if letters.isascii():
            return letters
        return letters.encode().decode("latin-1").translate(_BYTE_LETTERS)

    def _merge(self, plain: str) -> bytes:
        return array("I", [token.id for token in self._model.tokenize(plain)]).tobytes()

    def _encode_word(self, word: str) -> bytes | None:
        if word[0] not in " \n":  # punctuation after letters, which has tokens of its own
            return self._encode_text(word)
        if len(word) < 2 or word[1].isspace() or word[-1].isspace():
            return None
        stem = word.rstrip(string.punctuation)
        if stem[1:].isalpha():
            if len(stem) < len(word):
                return self._words[stem] + self._words[word[len(stem) :]]
            if self._space is not None and max(stem) <= _LAST_LETTER:
                if word[0] == " ":
                    return self._merge(self._space + self._plain(word[1:]))
                return self._feed + self._merge(self._plain(word[1:]))
        return self._encode_text(word) if word[0] == " " else self._feed + self._encode_text(word[1:])

    def encode(self, texts: list[str]) -> list[bytes]:
        ids_of, skip = self._words.__getitem__, len(self._feed)
        out: list[bytes] = []
        for text in texts:
            if "\0" in text:  # it separates words below
                out.append(self._encode_text(text))
                continue
            # "a b\nc" becomes "\na", " b", "\nc".
            words = ("\n" + text).replace(" ", "\0 ").replace("\n", "\0\n")[1:].split("\0")
            try:
                out.append(b"".join(map(ids_of, words))[skip:])
            except TypeError:  # a word that can't be encoded alone
                out.append(self._encode_text(text))
            self._words.age()
        return out
