"""Token ids of a corpus as ORC files, in document order.

ORC keeps integers run-length encoded in stripes, with minimum and maximum
for every few rows and a Bloom filter on the document id. Readers take
stripes in parallel, and a search for some documents skips the others.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cellflow.llm.bpe import list_array
from cellflow.llm.scratch import Scratch
from cellflow.llm.words import chunks

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CACHED_WORDS = 800_000
JOINED_WORDS = 200
# Letters, then ASCII signs other than the apostrophe: the tokenizer parts nearly all of these.
SIGNS_BEHIND = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}


class WordIds(dict):
    """Ids of words met so far, as little-endian bytes; what a Python worker keeps between batches and tasks."""

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.marks = sorted((i, str(t.content)) for i, t in self.tokenizer.get_added_tokens_decoder().items())
        self.parts_signs = cache(self._parts_signs)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The texts' ids, without special tokens."""
        words = [_words(text or "") for text in texts]
        new = set().union(*words).difference(self)
        if new:
            if len(self) + len(new) > CACHED_WORDS:
                self.clear()
                new = set().union(*words)
            self._learn(new)
        return [b"".join(map(self.__getitem__, part)) for part in words]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _parts_signs(self, letter: str) -> bool:
        """Whether signs behind this letter are encoded apart from it.

        Normalizing turns a few letters, such as the capital dotted I, into a
        letter and a mark, and the tokenizer joins the mark with the signs.
        """
        return self._ids(letter + ",") == self._ids(letter) + self._ids(",")

    def _learn(self, words: set[str]) -> None:
        """Encode new words; where it gives the same, letters and signs apart."""
        split, parts = {}, set()
        for word in words:
            found = SIGNS_BEHIND.fullmatch(word)
            if found and self.parts_signs(found[1][-1]):
                letters, signs = found.groups()
                # The tokenizer lower-cases all text.
                split[word] = letters.lower() if letters.isascii() else letters, signs
                parts.update(split[word])
            else:
                parts.add(word)
        new = [part for part in parts if part not in self]
        self._encode([new[at:at + JOINED_WORDS] for at in range(0, len(new), JOINED_WORDS)])
        for word, (letters, signs) in split.items():
            self[word] = self[letters] + self[signs]

    def _encode(self, groups: list[list[str]]) -> None:
        """Encode each group as one text, with a reserved token between words, which costs less than one by one."""
        if not self.marks:
            groups = [[word] for group in groups for word in group]
        mark, text = self.marks[-1] if self.marks else (-1, "")
        coded = self.tokenizer.encode_batch_fast([text.join(group) for group in groups], add_special_tokens=False)
        for group, found in zip(groups, coded):
            ids = np.array(found.ids, "<i4")
            cuts = np.flatnonzero(ids == mark) * 4
            data = ids.tobytes()
            # A word that holds the reserved token's text gives one cut too many.
            if len(cuts) == len(group) - 1:
                ends = [*cuts.tolist(), len(data)]
                self.update(zip(group, (data[a:b] for a, b in zip([0, *(cuts + 4).tolist()], ends))))
            else:
                self.update((word, np.array(self._ids(word), "<i4").tobytes()) for word in group)


@lru_cache(2)
def _worker_state(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def _words(text: str) -> list[str]:
    """The text cut at white space; the tokenizer takes four separators for signs that Python takes for blanks."""
    return text.split(" ") if any(map(text.__contains__, "\x1c\x1d\x1e\x1f")) else text.split()


def with_token_ids(docs: DataFrame, tokenizer_path: str | None = None,
                   end_id: int = END_ID) -> DataFrame:
    """Add ``ids``: the whole text's token ids, then ``end_id``; a null text has only that.

    The tokenizer drops white space and never joins words over it, so texts are
    cut there, and a word that was met before is not encoded again.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<i4").tobytes()

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        known, parts = _worker_state(tokenizer_json), []
        column = texts.to_pylist()
        for a, b in chunks(column):
            parts += [coded + end for coded in known.encode(column[a:b])]
        return list_array(parts)

    return docs.withColumn("ids", ids_of("text"))


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Write (doc_id, seq, ids) as ORC files in ascending doc_id order.

    ``seq`` ascends over all files in the order written. Null ids come first;
    rows that share an id follow in the order of their texts. An empty table
    gives files without rows.
    """
    ranged = (docs.select("doc_id", "text").repartitionByRange("doc_id")
              .sortWithinPartitions("doc_id", "text"))
    (with_token_ids(ranged, tokenizer_path)
     .select("doc_id", F.monotonically_increasing_id().alias("seq"), "ids")
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; filters on doc_id skip stripes and row groups that cannot match."""
    return spark.read.schema("doc_id long, seq long, ids array<int>").orc(path)


@F.arrow_udf(LongType())
def crc32_of_ids(lists: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list as little-endian 32-bit integers."""
    ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
    data = memoryview(lists.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
    return pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def token_offsets(tokens: DataFrame) -> DataFrame:
    """Per written row: how many ids stand before it in the files, its own count and checksum.

    Counts are summed per written file first, so no task sees more than one
    file's rows, without their ids.
    """
    rows = tokens.select(
        "doc_id", "seq", F.shiftright("seq", 33).alias("part"),
        F.size("ids").cast("long").alias("n_tokens"), crc32_of_ids("ids").alias("ids_crc32"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = (tokens.groupBy(F.shiftright("seq", 33).alias("part"))
            .agg(F.sum(F.size("ids")).alias("n"))
            .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0))
                    .alias("part_start")))
    within = F.sum("n_tokens").over(before.partitionBy("part").orderBy("seq"))
    return (rows.withColumn("within", F.coalesce(within, F.lit(0))).join(F.broadcast(sums), "part")
            .select("doc_id", (F.col("part_start") + F.col("within")).alias("start"),
                    "n_tokens", "ids_crc32"))


def write_and_index(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as token files in the shared folder and return their index, read back."""
    spark = docs.sparkSession
    path = f"{Scratch(spark).path}/tokens"
    write_tokens(docs, path, tokenizer_path)
    return token_offsets(read_tokens(spark, path))
