"""Token ids of whole texts, with every distinct word tokenized once per process."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Words remembered at once in a process.
REMEMBERED = 700_000

#: Latin letters with a full stop or comma behind them: lower-casing is all that a normalizer does to them.
PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+)([.,]*)")

#: Control characters that str.split takes for white space and tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Ids of a text as little-endian 32-bit integers, for tokenizers that drop white space.

    Such a tokenizer treats the pieces between white space alike wherever they
    stand, so ids are looked up by word; unknown words go through the library's
    own normalizer, splitter and model.  Texts that hold an added token, such as
    the mark for the end of a text, go through the library whole.  ``path`` must be readable wherever texts are encoded.
    """

    def __init__(self, path: str):
        self.path = path
        self.tokenizer = None

    def __reduce__(self) -> tuple:
        return word_tokenizer, (self.path,)  # tasks of one process share the words that they know

    def load(self) -> None:
        self.tokenizer = Tokenizer.from_file(self.path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content for t in added if not t.normalized]
        self.added_normal = [self.normal(t.content) for t in added if t.normalized]
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.letters = str.maketrans({chr(c): self.seen(chr(c))[0] for c in range(0xDF, 0x130) if chr(c).isalpha()})

    def encode(self, text: str) -> bytes:
        if self.tokenizer is None:
            self.load()
        if self.holds_added(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = re.split("[\t-\r ]+", text) if SEPARATORS.search(text) else text.split()
        known = self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
                self.parts.clear()
            for word in words:
                if word not in known:
                    known[word] = b"".join(map(self.part, self.split(word)))
            return b"".join([known[w] for w in words])

    def holds_added(self, text: str) -> bool:
        """Whether an added token may be in the text, or in its normal form where the token is looked for there."""
        if any(token in text for token in self.added):
            return True
        return bool(self.added_normal) and any(map(self.normal(text).__contains__, self.added_normal))

    def normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text)

    def split(self, word: str) -> list[str]:
        """The parts that the tokenizer's model sees."""
        if plain := PLAIN.fullmatch(word):
            letters = plain[1].lower()
            return [letters if letters.isascii() else letters.translate(self.letters), *filter(None, plain.groups()[1:])]
        return self.seen(self.normal(word))

    def seen(self, normal: str) -> list[str]:
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def part(self, part: str) -> bytes:
        if part not in self.parts:
            self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(part)], "<u4").tobytes()
        return self.parts[part]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for ``path``."""
    return WordTokenizer(path)
