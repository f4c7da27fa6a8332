"""Byte-level byte-pair encoding and decoding of whole texts.

Encoding forms a monoid: two encoded byte strings join into the encoding of
their concatenation. Each piece of the split pattern is encoded by halving it
down to short leaves and joining the halves up the tree. A join encodes a
window around the boundary anew and widens it until the tokens outside cannot
change, so a piece of a million characters costs about as much per character
as a word. Decoding joins the tokens' bytes in the same way.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

# Contractions, letters, digits, other signs and white space, each with the
# space before it: the split pattern the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_BYTES = 24
CACHED_WORDS = 400_000
CACHED_LENGTH = 64

PIECE = regex.compile(PATTERN)
# A piece always ends before a space that something other than white space follows.
WORD_START = re.compile(r" (?=\S)")
SPACE_RUNS = [" " + chr(c) for c in range(0x3001) if chr(c).isspace()]


class Encoder:
    """Encodes byte strings by a table of token ranks, where the rank is the id."""

    def __init__(self, ranks_file: bytes):
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        # The pattern is not used: leaves and windows are single pieces.
        self.merges = Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.stable = lru_cache(1 << 17)(self._stable)

    def leaf(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours of a short byte string until none has a rank."""
        return self.merges._encode_single_piece(data)

    def _stable(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        return self.leaf(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the concatenation of two encoded byte strings.

        A token sequence is the encoding of its bytes exactly if every two
        neighbours are stable. Inside both sides they are, so it is enough
        that the window's ends are stable against the tokens next to it.
        """
        if not left or not right:
            return left or right
        width = 1
        while True:
            window = self.leaf(b"".join(
                self.tokens[t] for t in left[-width:] + right[:width]))
            if ((width >= len(left) or self.stable(left[-width - 1], window[0]))
                    and (width >= len(right) or self.stable(window[-1], right[width]))):
                return left[:-width] + window + right[width:]
            width *= 2

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) <= LEAF_BYTES:
            return self.leaf(data)
        half = len(data) // 2
        return self.join(self.encode(data[:half]), self.encode(data[half:]))


class WordIds(dict):
    """Ids of ``before`` + word as little-endian bytes, worked out when first asked for."""

    def __init__(self, encoder: Encoder, before: str):
        super().__init__()
        self.encoder, self.before = encoder, before
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        # Words often differ only in the signs behind them, so their pieces are kept too.
        parts = []
        for piece in PIECE.findall(self.before + word):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("i", self.encoder.encode(piece.encode())).tobytes()
                if len(piece) <= CACHED_LENGTH:
                    if len(self.pieces) >= CACHED_WORDS:
                        self.pieces.clear()
                    self.pieces[piece] = ids
            parts.append(ids)
        coded = b"".join(parts)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = coded
        return coded


@lru_cache(2)
def _worker_state(ranks_file: bytes) -> tuple[WordIds, WordIds, pa.Array]:
    """What a Python worker keeps between batches and tasks."""
    encoder = Encoder(ranks_file)
    return (WordIds(encoder, ""), WordIds(encoder, " "),
            pa.array(encoder.tokens, pa.large_binary()))


def _text_ids(text: str, first: WordIds, later: WordIds) -> bytes:
    uneven = any(map(text.__contains__, SPACE_RUNS))
    head, *words = WORD_START.split(text) if uneven else text.split(" ")
    return first[head] + b"".join(map(later.__getitem__, words))


def list_array(parts: list[bytes]) -> pa.Array:
    """An Arrow array of int lists from each list's little-endian bytes."""
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def ranks_path(folder: str | None = None) -> str:
    """The default rank file in ``folder``, or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(docs: DataFrame, ranks: str | None = None, text: str = "text",
           ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as ``ids`` (array of int).

    ``ranks`` is the path of a rank file on the driver. A null or empty text
    has no ids. A column that is already called ``ids`` is replaced; all
    others, and repeated rows, stay.
    """
    with open(ranks or ranks_path(), "rb") as f:
        ranks_file = f.read()

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        first, later, _ = _worker_state(ranks_file)
        return list_array([_text_ids(t.as_py() or "", first, later) for t in texts])

    return docs.withColumn(ids, ids_of(F.col(text)))


def decode(encoded: DataFrame, ranks: str | None = None, ids: str = "ids",
           data: str = "data") -> DataFrame:
    """Add the bytes that ``ids`` stand for as ``data``; null ids give no bytes.

    Ids may cut a character in two, so the result is binary; a whole text's
    bytes are its UTF-8.
    """
    with open(ranks or ranks_path(), "rb") as f:
        ranks_file = f.read()

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        tokens = _worker_state(ranks_file)[2]
        joined = tokens.take(lists.flatten())
        ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1] if len(joined) \
            else np.zeros(1, np.int64)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        at = ends[np.cumsum([0, *counts])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists),
                                     [None, pa.py_buffer(at), joined.buffers()[2]])

    return encoded.withColumn(data, bytes_of(F.col(ids)))


def round_trip_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document: token count, and SHA-256 of its ids and of its decoded bytes."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
