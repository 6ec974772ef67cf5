"""Join texts whose sets of word shingles have a Jaccard similarity of 0.8 or more.

1. Every text becomes the set of its distinct five-word shingles (64-bit hashes).
   Equal sets are one class from here on, however many copies there are.
2. Classes that agree on one of ``BANDS`` combinations of minimum hashes are put
   together. A pair at exactly 0.8 agrees on none with a chance of 5e-9, a closer
   pair with less, so no link is lost in practice; texts that merely share a
   passage hardly ever meet.
3. The classes put together are compared in tiles. A large group is cut into bands
   of set sizes, which only have to meet the next band, and bands into tiles of
   bounded size. In a tile each set has a bitmap of hashed shingles: the bits in
   which two bitmaps differ bound the overlap from above, and only pairs that may
   reach the threshold have their sorted arrays intersected. Pairs already
   connected are not compared again, so thousands of near copies cost about one
   comparison each.
4. Connected links give every text the smallest id that it reaches.

Null texts and texts without words have no shingles and link with nothing. Rows
with equal ids are judged one by one; a null id takes part in no link.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.llm.graph import components
from dimflow.llm.textblocks import hash_sums, mix, numbered, span_hashes, stored, string_bytes, text_slices, word_spans
from dimflow.sources.tables import table

WORDS = 5
BANDS, ROWS = 48, 5
TILE_SHINGLES = 1_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = mix(np.arange(1, BANDS * ROWS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(101, 101 + ROWS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(hash_sums(data), starts, ends)
    size = max(0, len(hashes) - words + 1)
    rolled = np.zeros(size, np.uint64)
    for i in range(words):
        rolled = mix(rolled + hashes[i:i + size])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole]) + h)[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of minimum hashes; each product gives two 32-bit hashes."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 2048):
        products = shingles[at:at + 2048, None] * _FACTORS[None, :]
        np.minimum(least, products.view(np.uint32).min(axis=0), out=least)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    return mix((rows * _PLACES).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit digest of the set and its band keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for rows, data, offsets in text_slices(batches, "text"):
            sets = shingle_sets(data, offsets)
            keys = [band_keys(s) if len(s) else np.zeros(0, np.int64) for s in sets]
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column(rows.schema.get_field_index("doc_id")),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, digest binary, bands array<bigint>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``id`` and ``component`` of classes that agree on a band, directly or through others."""
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
              .where("hub < last").select("band", "hub"))
    met = banded.join(shared, "band").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    return components(met.distinct())


def tiles(members: DataFrame) -> DataFrame:
    """``id`` and ``tile`` (group, band and part of either side) of every tile that a class is in.

    ``members`` has id, n_shingles and component. A group of up to
    ``TILE_SHINGLES`` is one tile. Of a larger one, each part of a size band
    meets the parts of its own band and of the next.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(1.25)).cast("int")
    sums = members.groupBy("component", band.alias("band")).agg(F.sum("n_shingles").alias("words"))
    groups = (sums.groupBy("component")
              .agg(F.sum("words").alias("all_words"),
                   F.map_from_entries(F.collect_list(F.struct(
                       "band", F.ceil(F.col("words") / TILE_SHINGLES).cast("int")))).alias("parts")))
    rows = members.join(groups, "component").withColumn("band", band)
    parts = lambda b: F.coalesce(F.try_element_at("parts", b), F.lit(0))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts(F.col("band"))).cast("int"))
    side = lambda b, p: F.struct(b.alias("band"), p.alias("part"))
    own = side(F.col("band"), F.col("part"))
    each = lambda b, pair: F.when(parts(b) > 0, F.transform(F.sequence(F.lit(0), parts(b) - 1), pair)).otherwise(
        F.array().cast("array<struct<a:struct<band:int,part:int>,b:struct<band:int,part:int>>>"))
    pair = lambda x, y: F.struct(x.alias("a"), y.alias("b"))
    below, above = F.col("band") - 1, F.col("band") + 1
    met = F.concat(
        each(F.col("band"), lambda p: pair(side(F.col("band"), F.least(p, F.col("part"))),
                                           side(F.col("band"), F.greatest(p, F.col("part"))))),
        each(above, lambda p: pair(own, side(above, p))), each(below, lambda p: pair(side(below, p), own)))
    nowhere = side(F.lit(-1), F.lit(-1))
    return rows.select("id", F.explode(F.when(F.col("all_words") <= TILE_SHINGLES, F.array(pair(nowhere, nowhere)))
                                       .otherwise(met)).alias("sides"), "component", own.alias("own")).select(
        "id", F.struct("component", "sides").alias("tile"),
        F.when(F.col("sides.a") == F.col("sides.b"), 0).when(F.col("sides.a") == F.col("own"), 1).otherwise(2).alias("side"))


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set, with about four bits for each shingle of the middle set."""
    size = int(np.median([len(s) for s in sets]))
    bits = max(64, 1 << (4 * size - 1).bit_length())
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, shingles in zip(maps, sets):
        at = shingles & np.uint64(bits - 1)
        np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return maps


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, percent: int = 80) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile that similar pairs connect.

    Sides 0 compare with each other, sides 1 only with sides 2.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, ids, sides = [sets[i] for i in order], ids[order], sides[order]
    sizes = np.array([len(s) for s in sets], np.int64)
    maps, group, links = bitmaps(sets), np.arange(len(sets)), []
    for i in range(len(sets)):
        # No larger set can be similar from this size on.
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        others = np.arange(i + 1, end)
        others = others[(group[others] != group[i]) & ((sides[others] == 0) | (sides[others] != sides[i]))]
        if not len(others):
            continue
        differ = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
        total = sizes[others] + sizes[i]
        most = (total - differ) // 2                # shared shingles set the same bits
        others = others[100 * most >= percent * (total - most)]
        while len(others):
            j, others = others[0], others[1:]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
                others = others[group[others] != group[i]]
    return links


def similar_links(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """``a`` and ``b`` of links that connect what is similar within the tiles of ``placed``."""
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(placed, "id").select("id", "text", "tile", "side")

    def run(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        sets = [s for chunk in tile["text"].chunks for s in shingle_sets(*string_bytes(chunk))]
        filled = np.array([len(s) > 0 for s in sets], bool)
        found = spanning_links(ids[filled], [s for s in sets if len(s)], tile["side"].to_numpy()[filled])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return texts.groupBy("tile").applyInArrow(run, "a bigint, b bigint")


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(describe_sets(docs), "shingle-sets")
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                                                  F.first("bands").alias("bands")), "shingle-classes")
    groups = stored(candidate_groups(classes), "shingle-groups")
    placed = tiles(classes.select("id", "n_shingles").join(groups, "id"))
    linked = components(stored(similar_links(docs, placed), "shingle-links"))
    reached = (classes.join(linked, "id", "left")
               .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (sets.join(reached, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the smallest id.

    A row is known by a hash of its id and text, so rows that share an id or have
    none are compared like all others, and of equal rows one stays. Texts without
    words are similar to nothing.
    """
    plain = numbered(docs)
    at = dict(zip(docs.columns, plain.columns))
    row = F.xxhash64(at["doc_id"], at["text"])
    groups = similar_texts(plain.select(row.alias("doc_id"), F.col(at["text"]).alias("text"))).distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    kept = (plain.select(F.col(at["doc_id"]).alias("id"), row.alias("row")).join(groups, F.col("row") == F.col("doc_id"))
            .groupBy("component_id").agg(first.alias("first")).select("first.row"))
    return (plain.withColumn("row", row).join(kept, "row")
            .dropDuplicates(["row"]).select(*plain.columns).toDF(*docs.columns))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its shingles and the smallest id among its near copies."""
    return similar_texts(table(spark, folder, "documents"))
