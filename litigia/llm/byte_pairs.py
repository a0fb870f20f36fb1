"""Byte-level BPE: texts to packed token ids and back to their bytes."""

from __future__ import annotations

import base64
import re
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from litigia.llm.batches import map_texts

#: The split pattern that the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts above this many characters are encoded piece by piece.
PIECE_CHARS = 20_000
#: A single space between two printable ASCII characters always begins a new match of the split pattern.
SAFE_BOUNDARY = re.compile(r"(?<=[!-~]) (?=[!-~])")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def encoding_of(data: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(data), special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """The text cut at safe boundaries into pieces of about `size` characters.

    The ids of the pieces, joined, are the ids of the text. A stretch
    without a safe boundary stays whole, however long.
    """
    cut, out = 0, []
    while len(text) - cut > size:
        boundary = SAFE_BOUNDARY.search(text, cut + size)
        if boundary is None:
            break
        out.append(text[cut : boundary.start()])
        cut = boundary.start()
    return [*out, text[cut:]]


def pack(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


def unpack(packed: bytes) -> list[int]:
    return np.frombuffer(packed, dtype="<u4").tolist()


def encode(docs: DataFrame, rank_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns, `ids` and `decoded` of every document's whole text.

    `ids` holds the token ids packed as little-endian unsigned 32-bit
    integers, a quarter of the size of an array of longs; `decoded` holds
    the bytes that decoding those packed ids gives back. Special strings in
    a text are ordinary text. Null and empty texts have no ids; repeated
    rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def start():
        encoding = encoding_of(shared.value)

        def run(texts: list[str]) -> list[list[bytes]]:
            packed = [pack([i for piece in pieces(text) for i in encoding.encode_ordinary(piece)]) for text in texts]
            return [packed, [encoding.decode_bytes(unpack(ids)) for ids in packed]]

        return run

    return map_texts(docs, list(keep), "ids binary, decoded binary", start)
