"""Token counts of texts by byte-pair merging, without making any token.

A piece vocabulary is a ranking of merges.  The symbols of a word form a linked
list, and a heap holds the neighbours that the vocabulary can join.  The pair
that ranks first is joined until none is left: the count is the number of first
symbols less the number of merges.  A character that the vocabulary lacks counts
as its UTF-8 bytes.

Merges never cross two neighbouring characters that stand side by side in no
piece, so a text falls apart into words there, and a worker process remembers
the counts of the words that it has seen.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chapterlens.llm.texts import whole_texts

SPACE = "▁"
SPACED_WORD = re.compile(" +[^ ]*")
#: Words that a worker process remembers, and the longest of them; past that it starts over.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 60


class PieceCounts(dict[str, int]):
    """Number of tokens by word, for a word that follows a space."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rank = {
            pieces.id_to_piece(i): -pieces.get_score(i)
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
        }
        self.neighbours = {piece[i : i + 2] for piece in self.rank for i in range(len(piece) - 1)}
        self.ends: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        count, start, symbols = 0, 0, SPACE + word.replace(" ", SPACE)
        for i in range(1, len(symbols) + 1):
            if symbols[i - 1 : i + 1] not in self.neighbours:
                part = symbols[start:i]
                if len(part) == len(symbols) or start == 0 and i == 1:
                    count += self.count_part(part)
                elif start == 0 and " " not in word:
                    count += self[part[1:]]
                else:
                    count += self.count_end(part)
                start = i
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = count
        return count

    def count_end(self, part: str) -> int:
        """Tokens of a part that follows no space, mostly punctuation."""
        if part not in self.ends:
            if len(self.ends) >= REMEMBERED_WORDS // 4:
                self.ends.clear()
            if len(part) > REMEMBERED_LENGTH:
                return self.count_part(part)
            self.ends[part] = self.count_part(part)
        return self.ends[part]

    def count_part(self, symbols: str) -> int:
        """First symbols less merges."""
        if symbols in self.rank and len(symbols) < 3:
            return 1
        rank, size = self.rank, len(symbols)
        count = sum(1 if symbol in rank else len(symbol.encode()) for symbol in symbols)
        parts: list[str | None] = [*symbols, None]
        before, after = list(range(-1, size)), list(range(1, size + 2))
        heap = [(rank[pair], i, pair) for i in range(size - 1) if (pair := symbols[i : i + 2]) in rank]
        heapify(heap)
        while heap:
            _, left, joined = heappop(heap)
            right = after[left]
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined:
                continue
            count -= 1
            parts[left], parts[right] = joined, None
            after[left] = following = after[right]
            before[following] = left
            if following < size and (pair := joined + parts[following]) in rank:
                heappush(heap, (rank[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := parts[previous] + joined) in rank:
                heappush(heap, (rank[pair], previous, pair))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            return sum(self[word[1:]] for word in SPACED_WORD.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


@cache
def piece_counts(model: bytes) -> PieceCounts:
    """One for each worker process, so that later tasks know the words of earlier ones."""
    return PieceCounts(model)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each document, by the pieces of a byte-pair model file."""
    with open(model_file, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(model)
        for batch in batches:
            texts = batch["text"]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()),
                 pa.array(map(counts.count, texts.to_pylist()), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return whole_texts(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
