"""Token ids of texts, for tokenizers that ignore capitals and cut at white space and punctuation."""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

CACHE_BYTES = 192 << 20  # of both generations of known words
ENTRY_BYTES = 170  # of a dictionary entry, beside its contents
ENCODED_AT_ONCE = 4096
ID = np.dtype("<u4")
PUNCTUATION = ".,;:!?#*$%&|()\""
SPECIAL = b"<|"  # starts the tokenizer's own marks, which only count as written


class WordEncoder:
    """Ids of whole texts, put together from the ids of their words.

    Most words of a corpus repeat, so each is encoded once and then looked up.
    Many new words are a known one with other punctuation or capitals, which the
    tokenizer treats apart or drops. What is kept stays near ``CACHE_BYTES``: once
    the known words take half of it they become the older generation, from which
    words still in use move on, and the older ones before them go.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.older_words: dict[bytes, bytes] = {}
        self.older_parts: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of every UTF-8 text as little-endian 32-bit numbers."""
        split = [(text if SPECIAL in text else text.lower()).split() for text in texts]
        if self.size > CACHE_BYTES // 2:
            self.older_words, self.older_parts = self.words, self.parts
            self.words, self.parts, self.size = {}, {"": b""}, 0
        missing = set().union(*split).difference(self.words)
        new = {}
        for word in missing:
            if ids := self.older_words.get(word):  # looked up one by one: the older words are many more
                self._keep(word, ids)
            else:
                new[word] = two_parts(word.decode())
        self._learn({part for parts in new.values() for part in parts if part not in self.parts})
        for word, (stem, marks) in new.items():
            self._keep(word, self.parts[stem] + self.parts[marks])
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def _keep(self, word: bytes, ids: bytes) -> None:
        self.words[word] = ids
        self.size += len(word) + len(ids) + ENTRY_BYTES

    def _learn(self, parts: set[str]) -> None:
        known = {part: self.older_parts[part] for part in parts if part in self.older_parts}
        self.parts |= known
        self.size += sum(len(part) + len(ids) + ENTRY_BYTES for part, ids in known.items())
        new = [part for part in parts if part not in known]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            some = new[at:at + ENCODED_AT_ONCE]
            for part, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                ids = encoding.ids
                self.parts[part] = pack(f"<{len(ids)}I", *ids)
                self.size += len(part) + 4 * len(ids) + ENTRY_BYTES


def two_parts(word: str) -> tuple[str, str]:
    """A word and the punctuation after it, if the tokenizer cuts there too: after a letter or digit."""
    stem = word.rstrip(PUNCTUATION)
    return (stem, word[len(stem):]) if stem and stem[-1].lower().isalnum() and "<|" not in word else (word, "")


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, kept from task to task."""
    return WordEncoder(tokenizer_json)
