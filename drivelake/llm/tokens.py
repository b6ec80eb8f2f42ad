"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

The vocabulary must split text at white space and drop it. A text's ids are then its words'
ids in order, so each distinct word is encoded once per worker and looked up afterwards. The
words are reduced first: the file must also lower-case text and split letters from other signs,
so "The" is "the", and "end." is "end" and ".".
"""

from __future__ import annotations

from functools import cache
from unicodedata import is_normalized

#: Byte-level vocabularies write printable Latin-1 bytes as themselves, the rest from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {b: 0x100 + k for k, b in enumerate(sorted({*range(0x100)} - PRINTABLE))}
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WORD_BYTES, CACHED_WORDS = 48, 500_000


class WordIds(dict):
    """Little-endian unsigned 32-bit ids by word; encodes a word when it is first asked for.

    Words over ``WORD_BYTES`` are encoded each time, and the table starts afresh at
    ``CACHED_WORDS`` words, so its memory is bounded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        if self._encoded("Stop NOËL.") != self._letters(b"stop") + self._letters("noël".encode()) + self._encoded("."):
            raise ValueError("the vocabulary must be byte-level, lower-case text and drop white space")

    def _encoded(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([self.packed[i] for i in ids])

    def _letters(self, word: bytes) -> bytes:
        """The ids of lower-case letters, which are one piece for the model as they stand."""
        signs = word.decode() if word.isascii() else word.decode("latin-1").translate(BYTE_SIGNS)
        return b"".join([self.packed[t.id] for t in self.model.tokenize(signs)])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha() and word.islower():
            packed = self._letters(word)
        elif (letters := word.rstrip(SIGNS)) != word and letters.decode().isalpha():
            packed = self[letters] + self[word[len(letters):]]
        elif text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            packed = self._letters(word)
        else:
            packed = self._encoded(text)
        if len(word) <= WORD_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        data = text.encode()
        # Only special tokens, which are written in such brackets, tell capitals from small letters.
        words = (data if b"<|" in data else data.lower()).split()
        return b"".join(map(self.__getitem__, words))


@cache
def word_ids(path: str) -> WordIds:
    """The table of this Python process for the vocabulary at ``path``."""
    return WordIds(path)
