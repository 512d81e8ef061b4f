"""Encoding documents with a byte-level BPE vocabulary, and decoding them.

Spark splits texts into words, each with the white space before it; no token
of such a vocabulary reaches across these borders. A task encodes each distinct
word once, however often its documents hold it, and puts the ids back by the
words' positions. Moving words between machines to share one table would cost
far more than encoding a word again in another task, so nothing is shuffled.
Decoding looks every id up in the table of pieces, again by position.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedina.llm.inputs import read_table, tokenizer_file
from schedina.sources.storage import ship_package

#: Unicode's white space beyond ASCII
WIDE_SPACE = "\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: a word with the white space before it; after a wide space, further white space belongs to the same run
WORD = rf"\s*+\S++(?:(?<=[{WIDE_SPACE}])\s++\S*+)*+|\s++"
#: words kept between tasks, and words or ids handled at a time; both bound a worker's memory
REMEMBERED, ITEMS = 1 << 19, 1 << 17


class WordIds(dict):
    """Ids of every distinct word met so far, packed as 32-bit numbers."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def of(self, words: list[str]) -> list[bytes]:
        """The ids of each word; only words not seen before are encoded."""
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in words if w not in self]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.update(zip(part, (array("i", e.ids).tobytes() for e in encoded)))
        return [self[w] for w in words]


def _sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)


def _parts(batches: Iterator[pa.RecordBatch], lists: str) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose ``lists`` hold about ITEMS items; a longer list is in a part of few rows."""
    for batch in batches:
        part = np.cumsum(_sizes(batch.column(lists)), dtype=np.int64) // ITEMS
        borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(borders, borders[1:]):
            yield batch.slice(start, end - start)


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + sizes[i]``, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _ids_of_lists(words: pa.ListArray, table: WordIds) -> pa.LargeListArray:
    """One list of ids for each list of words."""
    coded = pc.dictionary_encode(pc.list_flatten(words))
    ids = table.of(coded.dictionary.to_pylist())
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.int32)
    at = coded.indices.to_numpy(zero_copy_only=False)
    taken = sizes[at]
    before = np.concatenate([[0], np.cumsum(taken)])
    borders = np.concatenate([[0], np.cumsum(_sizes(words))])
    values = flat[_gather((np.cumsum(sizes) - sizes)[at], taken)]
    return pa.LargeListArray.from_arrays(pa.array(before[borders], pa.int64()), pa.array(values, pa.int32()))


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``ids`` (array of int) in place of ``text``; other columns stay.

    ``vocabulary`` is the content of a byte-level BPE file of the tokenizers
    library; ids are those of its encoder without added special tokens, while a
    special token's string inside a text becomes that token. Null and empty
    texts give an empty array. Every row is encoded by itself, so repeated rows
    and ids don't matter.
    """
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept = shared.value  # one object in each Python worker, so later tasks find the words of earlier ones
        if "words" not in kept:
            kept["words"] = WordIds(kept["vocabulary"])
        for batch in _parts(batches, "ids"):
            ids = _ids_of_lists(batch.column(batch.num_columns - 1), kept["words"]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    rest = docs.drop("text", "ids")
    words = F.regexp_extract_all(F.coalesce(docs["text"], F.lit("")), F.lit(WORD), F.lit(0))
    rows = docs.select(*[docs[c] for c in rest.columns], words.alias("ids"))
    return rows.mapInArrow(encoded, T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def piece_bytes(vocabulary: bytes) -> list[bytes]:
    """The bytes each id stands for.

    The vocabulary writes bytes that aren't printable Latin-1 characters as the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    held = json.loads(vocabulary)
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in held["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in held["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with the decoded ``text`` after its columns; special tokens are written out.

    Bytes that form no character become U+FFFD. A null or empty array gives an
    empty text.
    """
    ship_package()
    pieces = encoded.sparkSession.sparkContext.broadcast(piece_bytes(vocabulary))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces.value, pa.large_binary())
        for batch in _parts(batches, "ids"):
            ids = batch.column("ids")
            joined = table.take(pc.list_flatten(ids))
            at = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
            borders = np.concatenate([[0], np.cumsum(_sizes(ids))])
            content, ends = memoryview(joined.buffers()[2] or b""), at[borders]
            texts = [str(content[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rows = encoded.drop("text")
    return rows.mapInArrow(decoded, T.StructType([*rows.schema, T.StructField("text", T.StringType())]))


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids under the 50k byte-level vocabulary and of the text decoded from them."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
