"""Pack tokenized documents into training sequences of binary lengths, so that no sequence crosses documents.

A document of n tokens is cut by the binary digits of n: as many pieces of the longest length as fit, then one
piece for each power of two in the rest.  Every piece is a sequence of its own and needs no padding; sequences of
one length form a bucket, from which batches of equal shape are drawn.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.hashing import slices

MAX_LENGTH = 2048
END_ID = 1
# The fast encoder runs out of stack on much longer runs of white space; the tokenizer file's own library does not.
LONG_SPACE = 10_000
# How the byte-level vocabulary cuts text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_bpe(ranks_path: str) -> Callable[[str], list[int]]:
    """Encoder of a vocabulary of byte-pair ranks.

    The tokenizer file beside the ranks (same name, .json) names the added tokens; where a text holds one, it gets that
    token's id, and the text before and after it is encoded apart.
    """
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    whole_path = os.path.splitext(ranks_path)[0] + ".json"
    with open(whole_path, encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return Tokenizer.from_file(whole_path).encode(text, add_special_tokens=False).ids
        # The search for added tokens costs more than a look whether there is any.
        return encoding.encode(text, allowed_special="all") if any(token in text for token in added) else encoding.encode_ordinary(text)

    return encode


def binary_pieces(n: int, max_length: int = MAX_LENGTH) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens, longest first.  ``max_length`` is a power of two."""
    pieces = [(start, max_length) for start in range(0, n - max_length + 1, max_length)]
    start = len(pieces) * max_length
    while start < n:
        length = 1 << ((n - start).bit_length() - 1)
        pieces.append((start, length))
        start += length
    return pieces


def pack_documents(
    docs: DataFrame, ranks_path: str, max_length: int = MAX_LENGTH, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id, offset.

    ``ids`` (left out without ``with_ids``) are the token ids of the piece, ``ids_crc32`` is their checksum as
    little-endian 32-bit numbers.  ``length`` names the bucket.  ``sequence_id`` is unique.  A null text counts
    as empty and gives one sequence, the end token.  Rows that repeat a document or lack a doc_id are packed as
    rows of their own; other columns are left out.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two: {max_length}")
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(ranks_path)
        for batch in slices(batches, max_bytes=1 << 20):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), end_id], "<i4")
                for start, length in binary_pieces(len(ids), max_length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, length, zlib.crc32(piece.tobytes()), len(ids), *[piece] * with_ids))
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(pack, fields).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences below ``path``, one folder for each length, for readers that draw batches of one shape."""
    sequences.write.partitionBy("length").parquet(path)
