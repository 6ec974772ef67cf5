"""Remove every byte that a 50-byte string covers which an earlier document has too.

"Earlier" means a smaller document id. Strings are compared byte by byte, never
across documents, at every place and not only at word or line ends.

1. Texts are stored in blocks. In each 50-byte window, the 16-byte string with the
   least hash is its anchor, so equal windows have equal anchors wherever they
   stand. Neighbouring windows with one anchor form a context of 50 to 84 bytes.
2. Anchors are dealt out by hash. Of contexts that are the same throughout, all but
   those in the earliest document go. Anchors whose contexts differ, which happens
   where a shared passage begins, ends or was edited, stay open.
3. The contexts of open anchors meet in small texts whose suffix arrays are built
   by linear grouping (``suffix_order``). Suffixes that agree on 50 bytes stand
   together there, and all but those of the earliest document go.

A block sends a context once however often it occurs in it, so a passage that is
everywhere costs each anchor one short entry per block.

Null texts are empty. A null id counts as later than every other; rows with equal
ids take nothing from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.llm.suffix_order import places, suffix_orders
from dimflow.llm.textblocks import hash_sums, mix, repeated, rolling_hashes, span_hashes, stored, text_slices
from dimflow.sources.tables import table

MATCH, ANCHOR = 50, 16
BLOCK_BYTES = 4 << 20
SCAN_BYTES = 1 << 18
RANGE_BYTES = 32 << 20
SORT_BYTES = 1 << 20
TOGETHER = 24                       # contexts of one anchor in one suffix array
NO_ID = np.iinfo(np.int64).max
_CODEC = pa.Codec("zstd", compression_level=6)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _join(arrays: list[np.ndarray], kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays]).astype(kind, copy=False)


def _pack(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + (_CODEC.compress(raw, asbytes=True) if raw else b"")


def _unpack(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return _CODEC.decompress(packed[8:], size, asbytes=True) if size else b""


def _pack_numbers(numbers: np.ndarray, width: int) -> bytes:
    """The ``width`` lower bytes of each number, first bytes first, as they compress better together."""
    return _pack(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())


def _unpack_numbers(packed: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(_unpack(packed), np.uint8).reshape(width, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :width] = planes.T
    return numbers.view(np.uint64).ravel()


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of some megabytes: ids, offsets and compressed bytes."""
    schema = pa.schema([("ids", pa.binary()), ("offsets", pa.binary()), ("size", pa.int64()), ("packed", pa.binary())])

    def run(batches):
        for rows, data, offsets in text_slices(batches, "text", BLOCK_BYTES):
            ids = rows.column(rows.schema.get_field_index("doc_id")).fill_null(NO_ID).to_numpy()
            yield pa.RecordBatch.from_pylist([{"ids": ids.astype(np.int64).tobytes(), "offsets": offsets.astype(np.int64).tobytes(),
                                               "size": len(data), "packed": _pack(data.tobytes())}], schema)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "ids binary, offsets binary, size bigint, packed binary")
            .withColumn("block", F.monotonically_increasing_id()))


def open_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and bytes of a block's documents."""
    return tuple(np.frombuffer(x, kind) for x, kind in
                 ((row["ids"], np.int64), (row["offsets"], np.int64), (_unpack(row["packed"]), np.uint8)))


def _scan(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    windows = len(data) - MATCH + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = hash_sums(data)
    least = rolling_hashes(sums, ANCHOR) & ~_LOW
    least |= np.arange(len(least), dtype=np.uint64)
    span, width = 1, MATCH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    anchor = (least & _LOW).astype(np.int64)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    crossing = (inner[:, None] - np.arange(1, MATCH)).ravel()
    anchor[crossing[(crossing >= 0) & (crossing < windows)]] = -1
    first = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    end = np.append(first[1:], windows) + MATCH - 1
    at = anchor[first]
    first, end, at = first[at >= 0], end[at >= 0], at[at >= 0]
    return first, end, span_hashes(sums, at, at + ANCHOR), mix(span_hashes(sums, first, end) + (at - first).astype(np.uint64))


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, hash of the anchor, hash of the whole and document of every context."""
    found, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SCAN_BYTES, "right")) - 1)
        a, b = offsets[first], offsets[last]
        start, end, key, whole = _scan(data[a:b], offsets[first:last + 1] - a)
        found.append((start + a, end + a, key, whole))
        first = last
    if not found:
        found = [_scan(data, offsets)]
    start, end, key, whole = (np.concatenate(x) for x in zip(*found))
    return start, end, key, whole, np.searchsorted(offsets, start, "right") - 1


def _firsts(spots: np.ndarray, names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct (spot, name) in order, its place with the least id; and which of them each place has."""
    order = np.lexsort((ids, names, spots))
    new = np.ones(len(order), bool)
    new[1:] = (names[order[1:]] != names[order[:-1]]) | (spots[order[1:]] != spots[order[:-1]])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


class Contexts:
    """The contexts of a block: places, documents, spots (range and anchor) and names (48-bit hashes)."""

    def __init__(self, row: dict, ranges: int):
        self.ids, self.offsets, self.data = open_block(row)
        self.start, self.end, key, whole, self.doc = contexts(self.data, self.offsets)
        self.spot = ((key >> _HALF) * np.uint64(ranges) & ~_LOW) | key & _LOW
        self.name = whole >> np.uint64(16)
        self.first, self.which = _firsts(self.spot, self.name, self.ids[self.doc])
        # The distinct contexts of range r are edges[r] to edges[r + 1].
        self.edges = np.searchsorted(self.spot[self.first] >> _HALF, np.arange(ranges + 1, dtype=np.uint64))

    def judged(self, replies: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """Which contexts an earlier document has, and which are to be compared."""
        gone, open_ = np.zeros(len(self.first), bool), np.zeros(len(self.first), bool)
        for reply in replies or []:
            a, b = self.edges[reply["part"]:reply["part"] + 2]
            for flags, raw in ((gone, reply["gone"]), (open_, reply["open"])):
                flags[a:b] = np.unpackbits(np.frombuffer(raw, np.uint8), count=b - a)
        ids = self.ids[self.doc]
        gone = gone[self.which] | (ids > ids[self.first][self.which])
        return gone, open_[self.which] & ~gone


def ask(blocks: DataFrame, ranges: int) -> DataFrame:
    """What each block tells each range: its distinct contexts and the first document with each."""
    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("anchors", pa.binary()), ("names", pa.binary()),
                        ("known", pa.binary()), ("docs", pa.binary())])

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                c = Contexts(row, ranges)
                anchors, names, docs = c.spot[c.first] & _LOW, c.name[c.first], c.ids[c.doc[c.first]]
                for part, (a, b) in enumerate(zip(c.edges[:-1], c.edges[1:])):
                    if b > a:
                        known, at = np.unique(docs[a:b], return_inverse=True)
                        yield pa.RecordBatch.from_pylist([{
                            "part": part, "block": row["block"], "anchors": _pack_numbers(np.diff(anchors[a:b], prepend=np.uint64(0)), 4),
                            "names": _pack_numbers(names[a:b], 6),
                            "known": _pack(known.tobytes()), "docs": _pack_numbers(at, 4)}], schema)

    return blocks.mapInArrow(run, "part int, block bigint, anchors binary, names binary, known binary, docs binary")


def answer(asked: DataFrame) -> DataFrame:
    """For each block and range one bit per context: an earlier document has it (``gone``),
    or it is the first of its kind but others have its anchor (``open``)."""
    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("gone", pa.binary()), ("open", pa.binary())])

    def run(rows: pa.Table) -> pa.Table:
        told = [np.cumsum(_unpack_numbers(x, 4), dtype=np.uint64) for x in rows["anchors"].to_pylist()]
        anchors = _join(told, np.uint64)
        names = _join([_unpack_numbers(x, 6) for x in rows["names"].to_pylist()], np.uint64)
        ids = _join([np.frombuffer(_unpack(k), np.int64)[_unpack_numbers(d, 4).astype(np.int64)]
                     for k, d in zip(rows["known"].to_pylist(), rows["docs"].to_pylist())])
        first, which = _firsts(anchors, names, ids)
        heads = np.flatnonzero(np.concatenate([[True], anchors[first[1:]] != anchors[first[:-1]]]))
        several = np.minimum.reduceat(ids[first], heads) < np.maximum.reduceat(ids[first], heads)
        gone = ids > ids[first][which]
        open_ = np.repeat(several, np.diff(np.append(heads, len(first))))[which] & ~gone
        edges = np.concatenate([[0], np.cumsum([len(t) for t in told])])
        return pa.Table.from_pylist([
            {"part": part, "block": block, "gone": np.packbits(gone[a:b]).tobytes(), "open": np.packbits(open_[a:b]).tobytes()}
            for part, block, a, b in zip(rows["part"].to_pylist(), rows["block"].to_pylist(), edges[:-1], edges[1:])
            if gone[a:b].any() or open_[a:b].any()], schema)

    return asked.groupBy("part").applyInArrow(run, "part int, block bigint, gone binary, open binary")


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as separate spans, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def open_contexts(blocks: DataFrame, ranges: int) -> DataFrame:
    """The texts to compare, by range; ``blocks`` has the ``replies`` of all ranges."""
    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("starts", pa.binary()), ("sizes", pa.binary()),
                        ("anchors", pa.binary()), ("docs", pa.binary()), ("texts", pa.binary())])

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                c = Contexts(row, ranges)
                left = np.flatnonzero(c.judged(row["replies"])[1])
                left = left[np.argsort(c.spot[left], kind="stable")]
                edges, raw = np.searchsorted(c.spot[left] >> _HALF, np.arange(ranges + 1, dtype=np.uint64)), c.data.tobytes()
                for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if b > a:
                        i = left[a:b]
                        start, end = c.start[i], c.end[i]
                        yield pa.RecordBatch.from_pylist([{
                            "part": part, "block": row["block"], "starts": _pack_numbers(start, 8),
                            "sizes": _pack_numbers(end - start, 1), "anchors": _pack_numbers(c.spot[i] & _LOW, 4),
                            "docs": _pack_numbers(c.ids[c.doc[i]], 8),
                            "texts": _pack(b"".join(raw[x:y] for x, y in zip(start.tolist(), end.tolist())))}], schema)

    return blocks.mapInArrow(
        run, "part int, block bigint, starts binary, sizes binary, anchors binary, docs binary, texts binary")


def later_windows(data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places in ``data`` where 50 bytes begin that a context of an earlier document has too.

    Contexts of one anchor are compared; they are sorted by anchor.
    """
    sizes = np.diff(offsets)
    changes = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    within = np.arange(len(anchors)) - np.repeat(changes, np.diff(np.append(changes, len(anchors))))
    begins = within % TOGETHER == 0                             # a new text of contexts
    # Symbols: bytes from 2 on, 1 after a context, 0 after the last one of a text.
    symbols = np.ones(len(data) + len(sizes), np.int64)
    place = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)
    symbols[place] = data.astype(np.int64) + 2
    stops = offsets[1:] + np.arange(len(sizes))
    symbols[stops[np.append(begins[1:], True)]] = 0
    texts = np.append(np.concatenate([[0], stops[:-1] + 1])[begins], len(symbols))
    sorted_ = suffix_orders(symbols, texts)

    origin = np.full(len(symbols), -1)
    origin[place] = np.arange(len(data))
    left = np.zeros(len(symbols), np.int64)
    left[place] = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    at = origin[sorted_[left[sorted_] >= MATCH]]
    owner = np.searchsorted(offsets, at, "right") - 1
    text_of = np.cumsum(begins)[owner]
    new = np.ones(len(at), bool)
    for a in range(1, len(at), 1 << 16):                        # neighbours that agree on all bytes
        b = min(a + (1 << 16), len(at))
        here = at[a - 1:b, None] + np.arange(MATCH)
        rows = data[here]
        new[a:b] = (rows[1:] != rows[:-1]).any(axis=1) | (text_of[a:b] != text_of[a - 1:b - 1])
    heads = np.flatnonzero(new)
    least = np.minimum.reduceat(docs[owner], heads)
    # One anchor may have several texts: equal strings in them share their earliest document.
    strings = mix(span_hashes(hash_sums(data), at[heads], at[heads] + MATCH) + anchors[owner[heads]])
    order = np.lexsort((least, strings))
    same = np.concatenate([[True], strings[order[1:]] != strings[order[:-1]]])
    least[order] = least[order[same]][np.cumsum(same) - 1]
    return at[docs[owner] > least[np.cumsum(new) - 1]]


def picked(data: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts numbered ``which`` in that order, and their offsets."""
    sizes = offsets[which + 1] - offsets[which]
    return data[places(offsets[which], sizes)], np.concatenate([[0], np.cumsum(sizes)])


def may_repeat(data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Contexts with a 50-byte string whose hash occurs again under the same anchor."""
    windows = np.diff(offsets) - MATCH + 1
    at, owner = places(offsets[:-1], windows), np.repeat(np.arange(len(windows)), windows)
    often, _ = repeated(mix(span_hashes(hash_sums(data), at, at + MATCH) + anchors[owner]))
    return np.flatnonzero(np.bincount(owner[often], minlength=len(windows)))


def compare(open_: DataFrame) -> DataFrame:
    """Spans that go from the contexts of open anchors."""
    schema = pa.schema([("block", pa.int64()), ("starts", pa.binary()), ("ends", pa.binary())])

    def run(rows: pa.Table) -> pa.Table:
        column = lambda name, width: [_unpack_numbers(x, width) for x in rows[name].to_pylist()]
        told = column("starts", 8)
        row_of = np.repeat(np.arange(len(told)), [len(t) for t in told])
        starts, sizes, docs = _join(told), _join(column("sizes", 1)), _join(column("docs", 8))
        anchors = _join(column("anchors", 4), np.uint64)
        data = np.frombuffer(b"".join(map(_unpack, rows["texts"].to_pylist())), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        order = np.argsort(anchors, kind="stable")
        # Whole anchors at a time, about SORT_BYTES of text together.
        changes = np.flatnonzero(np.diff(anchors[order], prepend=anchors[order[0]] ^ np.uint64(1)))
        begin = np.cumsum(sizes[order])[changes] // SORT_BYTES
        cuts = np.append(changes[np.flatnonzero(np.diff(begin, prepend=-1))], len(order))
        place, row = [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            which = order[a:b]
            which = which[may_repeat(*picked(data, offsets, which), anchors[which])]
            if len(which):
                texts, ends = picked(data, offsets, which)
                at = later_windows(texts, ends, anchors[which], docs[which])
                owner = np.searchsorted(ends, at, "right") - 1
                place.append(at - ends[owner] + starts[which[owner]])
                row.append(row_of[which[owner]])
        place, row = _join(place), _join(row)
        by_row = np.argsort(row, kind="stable")
        place, edges, out = place[by_row], np.searchsorted(row[by_row], np.arange(len(rows) + 1)), []
        for block, a, b in zip(rows["block"].to_pylist(), edges[:-1], edges[1:]):
            if b > a:
                cut, until = _merged(place[a:b], place[a:b] + MATCH)
                out.append({"block": block, "starts": cut.tobytes(), "ends": until.tobytes()})
        return pa.Table.from_pylist(out, schema)

    return open_.groupBy("part").applyInArrow(run, "block bigint, starts binary, ends binary")


def cut_blocks(blocks: DataFrame, ranges: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (the other bytes) of every document.

    ``blocks`` has the ``replies`` of all ranges and the ``cuts`` found by comparison.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", span), ("kept", pa.binary())])

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                c = Contexts(row, ranges)
                ids, offsets, data, same = c.ids, c.offsets, c.data, c.judged(row["replies"])[0]
                starts, ends = (_join([own[same], *(np.frombuffer(x[name], np.int64) for x in row["cuts"] or [])])
                                for own, name in ((c.start, "starts"), (c.end, "ends")))
                # No span crosses documents, but one may end where the next document's begins.
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, starts, 1)
                np.add.at(depth, ends, -1)
                gone = np.cumsum(depth[:-1]) > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                opens = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]]))) if len(data) else np.zeros(0, np.int64)
                closes = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1 if len(data) else opens
                first = np.searchsorted(opens, offsets)
                out = []
                for i, (doc, a, b) in enumerate(zip(ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist())):
                    x, y = opens[first[i]:first[i + 1]] - a, closes[first[i]:first[i + 1]] - a
                    out.append({"doc_id": None if doc == NO_ID else doc, "n_bytes": b - a,
                                "removed": [{"start": s, "end": e} for s, e in zip(x.tolist(), y.tolist())],
                                "kept": data[a:b][~gone[a:b]].tobytes()})
                yield pa.RecordBatch.from_pylist(out, schema)

    return blocks.mapInArrow(
        run, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` of every row of ``docs(doc_id, text)``."""
    blocks = stored(text_blocks(docs), "passage-blocks")
    ranges = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES
    replies = stored(answer(ask(blocks, ranges)).groupBy("block")
                     .agg(F.collect_list(F.struct("part", "gone", "open")).alias("replies")), "passage-replies")
    judged = blocks.join(replies, "block", "left")
    cuts = stored(compare(open_contexts(judged, ranges)).groupBy("block")
                  .agg(F.collect_list(F.struct("starts", "ends")).alias("cuts")), "passage-cuts")
    return cut_blocks(judged.join(cuts, "block", "left"), ranges)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one has already, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
