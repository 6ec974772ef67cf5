"""Byte-level BPE encoding and decoding with a sentencepiece model built from ranks.

A rank file lists byte strings and their merge ranks. It becomes a
sentencepiece BPE model as it stands: every byte maps to one character, every
token to the piece of those characters, scored by its negative rank, without
any normalization. Texts are split by the tokenizer's pattern and each part is
encoded on its own; a part that is a token itself takes its id directly.
Decoding looks the bytes of each id up again, so it returns the exact bytes.

A null text has no ids. Encoders live in the Python workers and keep the ids of
parts they have seen, up to a fixed number; very long parts are not kept.
"""

from __future__ import annotations

import base64
import functools
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from dimflow.sources.tables import table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
KEPT_PARTS = 200_000
KEPT_LENGTH = 64
BATCH_TEXTS = 200
CHARACTER = {b: chr(256 + b) for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(CHARACTER)


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialized sentencepiece BPE model of ``ranks``; piece ``i + 1`` is the i-th token by rank."""
    from sentencepiece import sentencepiece_model_pb2 as spm
    model = spm.ModelProto()
    model.trainer_spec.model_type = spm.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=spm.ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=as_piece(token), score=-float(rank))
    return model.SerializeToString()


class Encoder(dict):
    """Maps parts of a text to tuples of ids, encoding those not seen yet."""

    def __init__(self, model: bytes, ranks: dict[bytes, int]):
        import sentencepiece
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks = ranks
        self.ids = [0, *sorted(ranks.values())]

    def __missing__(self, part: str) -> tuple[int, ...]:
        raw = part.encode()
        whole = self.ranks.get(raw)
        ids = (whole,) if whole is not None else tuple(self.ids[i] for i in self.pieces.encode(as_piece(raw)))
        if len(part) <= KEPT_LENGTH:
            if len(self) >= KEPT_PARTS:
                self.clear()
            self[part] = ids
        return ids


@functools.lru_cache(maxsize=2)
def encoder(rank_lines: bytes) -> Encoder:
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_lines.splitlines())}
    return Encoder(piece_model(ranks), ranks)


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids",
                 pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of each text in place of the text."""
    with open(rank_path, "rb") as f:
        rank_lines = f.read()
    kept = [f for f in docs.schema.fields if f.name not in (text, ids)]

    def run(batches):
        import regex
        split, known = regex.compile(pattern).findall, encoder(rank_lines)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                rows = batch.slice(at, BATCH_TEXTS)
                tokens = [np.fromiter(chain.from_iterable(map(known.__getitem__, split(t))), np.int32) if t else
                          np.zeros(0, np.int32) for t in rows.column(rows.schema.get_field_index(text)).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens)))
                yield pa.RecordBatch.from_arrays([*(rows.column(rows.schema.get_field_index(f.name)) for f in kept), lists],
                                                 [*(f.name for f in kept), ids])

    return (docs.select(*[f"`{f.name}`" for f in kept], f"`{text}`")
            .mapInArrow(run, StructType([*kept, StructField(ids, ArrayType(IntegerType()))])))


def decode_ids(encoded: DataFrame, rank_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's ids stand for."""
    with open(rank_path, "rb") as f:
        rank_lines = f.read()
    kept = [f for f in encoded.schema.fields if f.name != text]

    def run(batches):
        tokens = {rank: token for token, rank in encoder(rank_lines).ranks.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                rows = batch.slice(at, BATCH_TEXTS)
                lists = rows.column(rows.schema.get_field_index(ids))
                raw = [b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else b""
                       for row in lists]
                yield pa.RecordBatch.from_arrays([*(rows.column(rows.schema.get_field_index(f.name)) for f in kept),
                                                  pa.array(raw, pa.binary())], [*(f.name for f in kept), text])

    return encoded.mapInArrow(run, StructType([*kept, StructField(text, BinaryType())]))


def encode_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode every text: number of tokens and digests of ids and decoded bytes."""
    named = docs.select("doc_id", "text")
    rows = decode_ids(encode_texts(named, rank_path), rank_path)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; the rank file lies in ``tokenizer_dir``
    or, by default, in the folder that ``TOKENIZER_DIR`` names."""
    return encode_digests(table(spark, folder, "documents"), rank_path(tokenizer_dir))


def rank_path(tokenizer_dir: str | None = None) -> str:
    import os
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
