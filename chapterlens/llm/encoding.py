"""Token ids of texts, for tokenizers that part words from punctuation and drop white space and case."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched

import numpy as np

#: Words that a worker process remembers, and the longest of them; past that it starts over.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 60
#: Letters whose lower case and normal form are plain, then ASCII punctuation but for the apostrophe, which can begin a contraction.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordIds:
    """The ids of words and texts as little-endian unsigned 32-bit numbers.

    Most of a corpus are words seen before.  New ones are encoded together, by
    the tokenizer's merges alone where a word consists of plain letters.
    """

    def __init__(self, tokenizer: str):
        """``tokenizer`` is the JSON definition, so that executors need no file."""
        from tokenizers import Tokenizer

        rules = json.loads(tokenizer)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        letters = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.merges = Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "pre_tokenizer": letters}))
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = rules["model"]["end_of_word_suffix"]
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}
        self.letters: dict[str, bytes] = {}

    def encode_any(self, text: str) -> bytes:
        """Ids by the tokenizer itself."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def learn(self, words: Iterable[bytes]) -> None:
        """Add the ids of new words."""
        split = {word: WORD_AND_MARKS.fullmatch(word.decode()) for word in words}
        new = list({m[1].lower() for m in split.values() if m}.difference(self.letters))
        if new:
            ids = np.array(self.merges.encode_batch_fast([new], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            raw = ids.tobytes()
            self.letters.update(zip(new, (raw[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        for word, m in split.items():
            if not m:
                self.words[word] = self.encode_any(word.decode())
            elif not m[2]:
                self.words[word] = self.letters[m[1].lower()]
            else:
                if m[2] not in self.letters:
                    self.letters[m[2]] = self.encode_any(m[2])
                self.words[word] = self.letters[m[1].lower()] + self.letters[m[2]]

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Ids of whole texts; only ASCII white space parts words here, the tokenizer sees to any other."""
        for some in batched(texts, 100):
            split = [text.split() for text in some]
            new = set().union(*split).difference(self.words)
            self.learn(new)
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
                self.letters.clear()
            for word in new:
                if len(word) > REMEMBERED_LENGTH:
                    self.words.pop(word, None)
                    self.letters.clear()


@cache
def word_ids(tokenizer: str) -> WordIds:
    """One for each worker process, so that later tasks know the words of earlier ones."""
    return WordIds(tokenizer)
