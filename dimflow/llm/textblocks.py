"""Whole texts as flat byte arrays, for vectorised work inside Arrow tasks.

A batch of texts becomes one ``uint8`` array with offsets, straight from the
Arrow buffers, so words, lines and hashes of many documents cost a few numpy
calls and no per-document Python. Batches are cut into slices of about
``max_bytes``; a longer text is a slice of its own, never split or shortened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from dimflow.session import work_dir

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps
    neither recompute it nor depend on the executors that made it."""
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its columns named by position, so that no added column can clash."""
    return df.toDF(*[f"_column{i}" for i in range(len(df.columns))])


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets of each; null is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``(rows, bytes, offsets)`` for runs of rows of about ``max_bytes`` of text."""
    for batch in batches:
        data, offsets = string_bytes(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def with_measures(df: DataFrame, column: str, fields: list[StructField],
                  measure: Callable[[np.ndarray, np.ndarray], list], keep_text: bool = False) -> DataFrame:
    """``df`` with new columns computed from all texts of a slice at once.

    ``measure(bytes, offsets)`` returns one array per field. The text column is
    dropped unless ``keep_text``. New columns replace old ones of their names.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields
            if (keep_text or f.name != column) and (f.name == column or f.name.lower() not in new)]
    names = [f.name for f in kept]

    def run(batches):
        for rows, data, offsets in text_slices(batches, column):
            columns = [rows.column(rows.schema.get_field_index(n)) for n in names]
            made = [m if isinstance(m, (pa.Array, pa.ChunkedArray)) else pa.array(m)
                    for m in measure(data, offsets)]
            yield pa.RecordBatch.from_arrays(columns + made, names + [f.name for f in fields])

    source = df.select(*dict.fromkeys([*(f"`{n}`" for n in names), f"`{column}`"]))
    return source.mapInArrow(run, StructType(kept + fields))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs without ASCII white space, and the first word of each text.

    The third array has one entry more than there are texts, as offsets do.
    """
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines (split at ``\\n``), and the first line of each text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    return starts, ends, first


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2 ** 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes that depend on the bytes of each span and on nothing else."""
    _, down = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Cheap hashes of the ``width`` bytes from every place on; their upper bits are the better ones."""
    _, down = _power_tables(len(sums))
    return (sums[width:] - sums[:-width]) * down[:len(sums) - width]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and does it repeat an earlier one?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    often[order[:-1]] = same
    return often | later, later
