"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

A sentencepiece BPE model is written straight from the vocabulary: every byte of a token
becomes one character, a token's score is its negative rank, and the normaliser leaves text
as it is. Merging by best score is then merging by lowest rank. Each match of the split
pattern is encoded on its own; ids are decoded through the vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from riskline.llm.shared import read

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as character 0x2800 + b: 256 characters in a row, none of them white space.
_BYTE_CHARACTERS = {b: 0x2800 + b for b in range(256)}

MEMO_ENTRIES = 200_000  # encoded pieces that a worker remembers
ROWS_PER_BATCH = 500  # of results that a worker hands back at once


def read_ranks(path: str | None = None) -> list[bytes]:
    """The vocabulary's tokens by rank, from lines of a base64 token and its rank.

    Without a path, ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_CHARACTERS)


def sentencepiece_model(ranks: list[bytes]) -> bytes:
    """The serialised sentencepiece model; a piece's id is its rank."""
    model = proto.ModelProto()
    for rank, token in enumerate(ranks):
        model.pieces.add(piece=_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)  # required, never met
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder(dict):
    """Text to ids. The dictionary holds recent pieces with their ids as 32-bit integers."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.model.encode(_characters(piece.encode())), np.int32).tobytes()
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text or ""))), np.int32)


@lru_cache(1)
def _encoder(model: bytes, pattern: str) -> Encoder:
    return Encoder(model, pattern)


def encode(docs: DataFrame, ranks: list[bytes], id_column: str = "doc_id", text_column: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row's whole text, without special tokens.

    A null text counts as empty and has no ids. Rows stay as they are, repeats and null ids
    included; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(ranks))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                found = [encoder.encode(text.as_py()) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: list[bytes]) -> DataFrame:
    """Add ``data``, the bytes that ``ids`` stand for (UTF-8, where whole texts were encoded)."""
    tokens = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                data = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                        for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    rows = encoded.select("doc_id", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, data binary")


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks()
    return decode(encode(read(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
