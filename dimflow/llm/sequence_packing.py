"""Packs tokenized documents into training sequences of one length with little padding.

Each task tokenizes its documents and packs them where they are, without a
shuffle, in blocks of a bounded number of tokens. Overlong documents are first
cut into full windows. What is left goes, longest first, into the open window
that it fills best; a segment tree over remaining capacity finds that window.
Only documents in windows that stay loose are cut further, so that those
windows fill up too. The last tokens of a task end in sequences whose lengths
are powers of two, which need no padding.

Every row is a document of its own, also where ids repeat or are null. A null
or empty text is its end mark alone. An empty table gives no pieces. Other
columns of the documents are not read. Rows come out alike in every run over
stored documents, because a retried task reads the same rows again.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from dimflow.llm.known_ids import KnownIds
from dimflow.sources.tables import table

VOCABULARY_FILE = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 4_000_000
# A window with more free tokens than this share of its length is loose.
LOOSE = 1 / 128
BATCH_PIECES = 10_000
MARKS = ".,;:!?"

Piece = tuple[int, int, int]        # document, first token, length


@functools.lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> KnownIds:
    """Ids of words, one map for all tasks of a worker.

    The vocabulary drops white space and merges nothing across it, so the ids of
    a text are those of its words one after another. Whether it ignores case and
    keeps marks at the end of a word apart is asked of its own rules.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    normal, cut = tokenizer.normalizer, tokenizer.pre_tokenizer
    return KnownIds(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)],
                    any_case=normal is not None and normal.normalize_str(ascii_uppercase) == ascii_lowercase,
                    ends="".join(m for m in MARKS if cut is not None and len(cut.pre_tokenize_str("a" + m)) == 2))


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, window: int, free: int) -> None:
        self.windows[free].append(window)
        self._count(free, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The window with the least capacity of at least ``length``, and that capacity."""
        node, counts = self.leaves + length, self.counts
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.windows[free].pop(), free

    def _count(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Pieces of at most ``window`` tokens in windows, by best fit from the longest on."""
    packed: list[list[Piece]] = []
    tree = OpenWindows(window)
    for piece in sorted(pieces, key=lambda p: -p[2]):
        found = tree.take_tightest(piece[2])
        at, free = found if found else (len(packed), window)
        if found:
            packed[at].append(piece)
        else:
            packed.append([piece])
        if free > piece[2]:
            tree.add(at, free - piece[2])
    return packed


def cut_to(pieces: list[Piece], lengths: Iterator[int]) -> list[list[Piece]]:
    """Pieces one after another in sequences of exactly ``lengths``; the last may end early."""
    out: list[list[Piece]] = []
    free = 0
    for document, start, length in pieces:
        while length:
            if not free:
                free = next(lengths)
                out.append([])
            taken = min(free, length)
            out[-1].append((document, start, taken))
            start, length, free = start + taken, length - taken, free - taken
    return out


def pack_block(pieces: list[Piece], window: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of one block, and the pieces left for the next one (none after the ``last``)."""
    full, loose = [], []
    for packed in best_fit(pieces, window):
        if window - sum(p[2] for p in packed) <= LOOSE * window:
            full.append(packed)
        else:
            loose += packed
    total = sum(p[2] for p in loose)
    whole, rest = divmod(total, window)
    lengths = [window] * whole + ([1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1] if last else [rest])
    cut = cut_to(loose, iter(lengths))
    if last or not rest:
        return full + cut, []
    return full + cut[:-1], cut[-1]


PIECES = [StructField(n, LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]


def packed_documents(docs: DataFrame, vocabulary_path: str, window: int = WINDOW, end_id: int = END_ID,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``tokens`` holds the piece's ids as little-endian 32-bit numbers; ``start`` is
    its first token's place in the document, which has ``doc_tokens`` with the end
    mark; ``offset`` is its place in sequence ``sequence_id``.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema = StructType([StructField(key, source.schema["key"].dataType), *PIECES, StructField("tokens", BinaryType())])

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = word_ids(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        keys, ids, pieces, held = [], [], [], 0

        def rows(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out = []
            for packed in sequences:
                offset = 0
                for document, start, length in packed:
                    out.append((keys[document], start, length, len(ids[document]), sequence, offset,
                                ids[document][start:start + length].tobytes()))
                    offset += length
                sequence += 1
            for at in range(0, len(out), BATCH_PIECES):
                columns = zip(*out[at:at + BATCH_PIECES])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        types = None
        for batch in batches:
            types = [batch.schema.field("key").type, *[pa.int64()] * len(PIECES), pa.binary()]
            for name, content in zip(batch.column("key").to_pylist(), batch.column("text")):
                words = (content.as_py() or "").replace("\n", " ").split(" ")
                tokens = np.frombuffer(known.join(words) + end, "<u4")
                keys.append(name)
                ids.append(tokens)
                pieces += [(len(ids) - 1, at, min(window, len(tokens) - at)) for at in range(0, len(tokens), window)]
                held += len(tokens)
                if held >= BLOCK_TOKENS:
                    sequences, rest = pack_block(pieces, window, last=False)
                    yield from rows(sequences)
                    left = sorted({p[0] for p in rest})
                    place = {document: i for i, document in enumerate(left)}
                    keys, ids = [keys[d] for d in left], [ids[d] for d in left]
                    pieces, held = [(place[d], start, length) for d, start, length in rest], 0
        yield from rows(pack_block(pieces, window, last=True)[0])

    return source.mapInArrow(run, schema)


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences, with a checksum in place of each piece's tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    packed = packed_documents(table(spark, folder, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
