"""A streaming source that polls each feed shard's newest item ID.

Each shard has its own position in the query's checkpoint: the highest ID
emitted so far and how many requests it has made. A trigger polls every shard;
a failed request is made again a limited number of times, and a shard whose
tries run out keeps its cursor and emits nothing, while the others go on. The
micro-batch holds every ID above a shard's cursor up to its newest head, made by
the executors from ranges. The cursor never moves back.

A shard without a start position begins at its first head, which emits nothing;
a start position of 0 begins at ID 1.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

HEAD_SCHEMA = "shard int, item_id long"
CHUNK = 10_000


class NoAnswer(Exception):
    """There is nothing to ask for now: the shard's position stays as it is."""


class IdRange(InputPartition):
    def __init__(self, shard: int, after: int, through: int):
        self.shard, self.after, self.through = shard, after, through


def file_heads(path: str) -> Callable[[int, int], int | None]:
    """A transport that reads ``{"<shard>": head or null}`` from a JSON file."""
    def ask(shard: int, request: int) -> int | None:
        with open(path, encoding="utf-8") as fh:
            return json.load(fh).get(str(shard))
    return ask


def recorded_heads(folder: str) -> Callable[[int, int], int | None]:
    """A transport that gives recorded answers again, each once and in order.

    ``folder`` holds Parquet files partitioned by ``shard`` with the number of each
    ``request`` and its ``head``. A shard's answers are read when it is first asked.
    """
    answers: dict[int, dict[int, int | None]] = {}

    def ask(shard: int, request: int) -> int | None:
        if shard not in answers:
            import pyarrow.dataset as ds
            rows = ds.dataset(folder, format="parquet", partitioning="hive").to_table(
                columns=["request", "head"], filter=ds.field("shard") == shard)
            answers[shard] = dict(zip(*(column.to_pylist() for column in rows.columns)))
        if request not in answers[shard]:
            raise NoAnswer
        return answers[shard][request]
    return ask


def head_source(ask: Callable[[int, int], int | None], shards: Sequence[int], start_after: dict | None = None,
                tries: int = 4, backoff_seconds: float = 5.0, polls_per_batch: int = 1, name: str = "feed_heads") -> type:
    """A streaming data source class that polls the heads of ``shards``.

    ``ask(shard, request)`` returns the newest ID; the request number lets recorded
    answers be given in order. None or an ``OSError`` is a failed request, made
    again after ``backoff_seconds`` until it has been tried ``tries`` times.
    ``start_after`` maps shards to start positions. Up to ``polls_per_batch`` polls
    of a shard go into one micro-batch. Register the class with
    ``spark.dataSource.register`` and read it with ``readStream.format(name)``.
    """
    starts = {int(k): v for k, v in (start_after or {}).items()}

    def poll(shard: int, position: dict) -> None:
        """Move a shard's position by one poll with all its tries."""
        for attempt in range(tries):
            if attempt:
                time.sleep(backoff_seconds)
            try:
                head = ask(shard, position["asked"])
            except OSError:
                head = None
            position["asked"] += 1
            if head is not None:
                if position["cursor"] is None:
                    position["first"] = position["cursor"] = head
                position["cursor"] = max(position["cursor"], head)
                return

    class HeadReader(DataSourceStreamReader):
        def __init__(self):
            self.positions: dict | None = None

        def initialOffset(self) -> dict:
            return {str(s): {"cursor": starts.get(s), "first": None, "asked": 0} for s in shards}

        def latestOffset(self) -> dict:
            known = self.initialOffset() | (self.positions or {})
            self.positions = {shard: dict(position) for shard, position in known.items()}
            for shard, position in self.positions.items():
                try:
                    for _ in range(polls_per_batch):
                        poll(int(shard), position)
                except NoAnswer:
                    continue
            return self.positions

        def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
            # After a restart Spark plans the last batch again before it asks for
            # new offsets, so the positions in the checkpoint are taken up here.
            if self.positions is None:
                self.positions = end
            parts = []
            for shard, position in end.items():
                after = start.get(shard, {}).get("cursor")
                after = position["first"] if after is None else after
                if after is not None:
                    edges = [*range(after, position["cursor"], CHUNK), position["cursor"]]
                    parts += [IdRange(int(shard), a, b) for a, b in zip(edges, edges[1:])]
            return parts

        def read(self, partition: IdRange) -> Iterator[tuple]:
            for item_id in range(partition.after + 1, partition.through + 1):
                yield (partition.shard, item_id)

        def commit(self, end: dict) -> None:
            pass

    class HeadSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return HEAD_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return HeadReader()

    return HeadSource


def read_heads(spark: SparkSession, source: type) -> DataFrame:
    """Register ``source`` and return its stream of ``(shard, item_id)``."""
    spark.dataSource.register(source)
    return spark.readStream.format(source.name()).load()
