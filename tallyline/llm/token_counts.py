"""Number of byte-pair tokens of whole texts, without making the tokens.

Each merge joins two neighbouring symbols, so a word has as many tokens as it has bytes, less its merges.  A heap holds
the neighbouring pairs that can merge, lowest rank first; a linked list holds the symbols that are left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import slices

# How byte-level vocabularies cut a text into words before merging; white space as Unicode defines it.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Words up to this many characters are remembered, in two generations of this many words.
SHORT, REMEMBERED = 32, 250_000


def byte_of_letter() -> dict[str, int]:
    """Letters that stand for bytes in a byte-level vocabulary: printable Latin-1 ones for themselves, then from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter(dict):
    """Tokens of each word under a tokenizer file; looking a word up counts it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_of_letter()
        # Symbols are numbered: bytes first, then what merges make.  Two merges may make the same symbol.
        number = {letter: byte for letter, byte in letters.items()}
        self.ranks, self.joined = {}, []
        for rank, (a, b) in enumerate(content["model"]["merges"]):
            self.ranks[number[a] << 32 | number[b]] = rank
            self.joined.append(number.setdefault(a + b, len(number)))
        self.older: dict[str, int] = {}
        added = sorted((token["content"] for token in content["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __missing__(self, word: str) -> int:
        count = self.older.get(word)
        if count is None:
            data = word.encode()
            count = len(data) - self.merges(data)
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = count
        return count

    def merges(self, word: bytes) -> int:
        """How many merges a word takes: always the pair of lowest rank, and the first of equal ones."""
        if len(word) < 2:
            return 0
        rank_of, joined, last = self.ranks.get, self.joined, len(word)
        # The list of symbols, each at the place of its first byte; -1 where none begins any more, and after the end.
        symbols, after, before = [*word, -1], list(range(1, last + 1)), list(range(-1, last - 1))
        bits = last.bit_length()  # a heap entry is a rank, then a place in so many bits
        heap = [rank << bits | i for i, pair in enumerate(pairwise(word)) if (rank := rank_of(pair[0] << 32 | pair[1])) is not None]
        heapify(heap)
        merges = 0
        while heap:
            rank = heappop(heap)
            i, rank = rank & (1 << bits) - 1, rank >> bits
            right, symbol = after[i], symbols[i]
            if symbol < 0 or rank_of(symbol << 32 | symbols[right]) != rank:
                continue  # one of the two has merged with another since
            symbol = symbols[i] = joined[rank]
            symbols[right] = -1
            merges += 1
            after[i] = right = after[right]
            if right < last:
                before[right] = i
                if (rank := rank_of(symbol << 32 | symbols[right])) is not None:
                    heappush(heap, rank << bits | i)
            left = before[i]
            if left >= 0 and (rank := rank_of(symbols[left] << 32 | symbol)) is not None:
                heappush(heap, rank << bits | left)
        return merges

    def count(self, text: str) -> int:
        """Tokens of a text; each added token that it holds counts as one."""
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORD.findall(part))) for part in parts)


@cache
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text: its UTF-8 bytes, and its tokens under a byte-level vocabulary.

    ``tokenizer_path`` names the vocabulary's JSON file, which every executor can read.  No begin or end tokens count.
    A null text counts as empty, with no bytes and no tokens.  Repeated rows and rows without a doc_id are counted as
    rows of their own; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer_path)
        for batch in slices(batches, max_bytes=1 << 20):
            counts = [tokens.count(text) if text else 0 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sized = texts.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
