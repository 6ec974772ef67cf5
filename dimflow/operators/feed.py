"""Feed ingestion as batch Spark jobs: polled heads to item IDs, fetch
results, validation, documents and rejects.

A shard's cursor only moves forward: a poll emits the IDs above the highest
head seen so far, up to its own head. The running maximum is computed in two
levels (within an hour of polls, then across hours) so a busy shard is spread
over many tasks instead of one.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.functions.items import repeated_keys_allowed, with_item
from dimflow.functions.text import blank_to_na, blank_to_null, epoch_text
from dimflow.operators.joins import shuffle_partitions
from dimflow.schemas import DOCUMENT_COLUMNS, ITEM_COLUMNS

# Source name stamped on every feed document.
SOURCE_NAME = "HackerNews"
# Widest ID range one exploded row may cover; wider ranges are cut in chunks
# so no single row holds a huge array.
RANGE_CHUNK = 4096
STATUS_RANK = {"ok": 3, "missing": 2, "error": 1}


def expand_ranges(df: DataFrame, after: str, through: str, out: str = "item_id",
                  chunk: int = RANGE_CHUNK) -> DataFrame:
    """One row per ID in ``(after, through]``; no rows when ``after >= through``.

    Ranges are first cut into chunks of at most ``chunk`` IDs, which are spread
    over the tasks and exploded there: memory per row stays bounded and many
    tasks share a range, however wide it is.
    """
    base = df.where(F.col(after).isNotNull() & F.col(through).isNotNull() & (F.col(through) > F.col(after)))
    n_chunks = F.floor((F.col(through) - F.col(after) - 1) / chunk)
    chunks = base.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks.cast("bigint"))))
    chunks = chunks.repartition(shuffle_partitions(df), after, "_c")
    lo = F.col(after) + 1 + F.col("_c") * chunk
    hi = F.least(lo + (chunk - 1), F.col(through))
    return chunks.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_c")


def cursor_before(polls: DataFrame) -> DataFrame:
    """Distinct polls with ``cursor``: the highest non-NULL head of the shard's
    earlier polls (order: polled_at, then head), NULL before the first head, and
    ``previous``: the time of the poll before."""
    d = polls.select("shard", "polled_at", "head").dropDuplicates()
    d = d.withColumn("_bucket", F.date_trunc("HOUR", F.col("polled_at")))
    within = Window.partitionBy("shard", "_bucket").orderBy("polled_at", F.col("head").asc_nulls_first()) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max("head").over(within)).withColumn("_in_at", F.max("polled_at").over(within))
    buckets = d.groupBy("shard", "_bucket").agg(F.max("head").alias("_bmax"), F.max("polled_at").alias("_last"))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = buckets.select("shard", "_bucket", F.max("_bmax").over(earlier).alias("_before"),
                            F.max("_last").over(earlier).alias("_before_at"))
    out = d.join(prefix, ["shard", "_bucket"], "left")
    return out.select("shard", "polled_at", "head", F.greatest("_before", "_in").alias("cursor"),
                      F.greatest("_before_at", "_in_at").alias("previous"))


def poll_ids(polls: DataFrame) -> DataFrame:
    """``(shard, polled_at, item_id)`` for every ID a poll emits under the cursor rules."""
    c = cursor_before(polls)
    return expand_ranges(c, "cursor", "head").select("shard", "polled_at", "item_id")


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work over every core when the input arrives in
    fewer partitions than the cluster has cores (a few large files); inputs
    already split finer are left as they are, with no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def validate_items(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every fetch row with ``valid``, ``reason`` and the typed item fields, and the columns to ``keep``.

    To keep only valid or only invalid rows, store this result first (see
    ``store_validated``): a filter on ``valid`` would otherwise be pushed below
    the validation and evaluate it twice.
    """
    v = with_item(spread(items), out="_i")
    return v.select("item_id", "fetched_at", F.col("_i.reason").isNull().alias("valid"),
                    F.col("_i.reason").alias("reason"), *[F.col(f"_i.{c}").alias(c) for c in ITEM_COLUMNS], *keep)


def document_exprs(run_ts: str, prefix: str = "") -> dict[str, Column]:
    """The common document of a valid item, by document column name."""
    def c(n: str) -> Column:
        return F.col(f"{prefix}{n}")
    return {
        "article_id": c("id").cast("string"),
        "title": blank_to_na(c("title")),
        "url": blank_to_na(c("url")),
        "published_at": F.when(c("time").isNotNull() & (c("time") != 0), epoch_text(c("time")))
                         .otherwise(F.lit(run_ts)),
        "source_name": F.lit(SOURCE_NAME),
        "content": blank_to_na(c("text")),
        "author": blank_to_null(c("by")),
    }


def document_columns(run_ts: str, prefix: str = "") -> list[Column]:
    """The common document of a valid item as aliased columns."""
    return [e.alias(n) for n, e in document_exprs(run_ts, prefix).items()]


def to_documents(valid: DataFrame, run_ts: str) -> DataFrame:
    """Valid typed items to common documents; parent, type, score and
    descendants are dropped and every item type is kept."""
    return valid.select("item_id", "fetched_at", *document_columns(run_ts))


def _status_rank(status: Column) -> Column:
    out = F.lit(0)
    for s, r in STATUS_RANK.items():
        out = F.when(status == s, F.lit(r)).otherwise(out)
    return out


def latest_fetch(items: DataFrame) -> DataFrame:
    """Per item ID the fetch with the latest ``fetched_at``; ties prefer ok over
    missing over error, then the greater payload. A partial aggregate (max of a
    struct), so an ID fetched many times does not load one task."""
    best = F.max(F.struct("fetched_at", _status_rank(F.col("status")).alias("r"), "payload", "status"))
    return items.groupBy("item_id").agg(best.alias("_b")).select(
        "item_id", F.col("_b.status").alias("status"), F.col("_b.payload").alias("payload"),
        F.col("_b.fetched_at").alias("fetched_at"))


def fetch_emitted(emitted: DataFrame, items: DataFrame) -> DataFrame:
    """Each emitted ID with its latest fetch, or status ``not_fetched``."""
    j = emitted.join(latest_fetch(items), "item_id", "left")
    return j.select("shard", "item_id", F.coalesce(F.col("status"), F.lit("not_fetched")).alias("status"),
                    "payload", "fetched_at")


INGEST_COLUMNS = ["item_id", "shard", "outcome", "reason", *DOCUMENT_COLUMNS]


def ingest_rows(fetched: DataFrame, run_ts: str) -> DataFrame:
    """Outcome per emitted ID (``document``, ``rejected`` or ``not_fetched``),
    its reason and, for documents, the seven document columns."""
    i = with_item(fetched, out="_i")
    reason = F.when(F.col("status") == "not_fetched", F.lit("not_fetched")).otherwise(F.col("_i.reason"))
    outcome = (F.when(F.col("status") == "not_fetched", "not_fetched")
                .when(F.col("_i.reason").isNull(), "document").otherwise("rejected"))
    docs = document_columns(run_ts, prefix="_i.")
    staged = i.select("item_id", "shard", outcome.alias("outcome"), reason.alias("reason"), *docs)
    is_doc = F.col("outcome") == "document"
    return staged.select("item_id", "shard", "outcome", "reason",
                         *[F.when(is_doc, F.col(c)).alias(c) for c in DOCUMENT_COLUMNS])


def ingest_batch(polls: DataFrame, items: DataFrame, run_ts: str) -> DataFrame:
    """Polls to IDs, fetch, validation and documents: one row per emitted ID."""
    return ingest_rows(fetch_emitted(poll_ids(polls), items), run_ts)


def first_valid(validated: DataFrame, latest: bool = False, key: str = "item_id") -> DataFrame:
    """Known items: per ``key`` (the requested ``item_id`` or the payload's
    ``id``) its first (or latest) valid fetch by ``fetched_at``, typed.

    ``validated`` is the output of ``validate_items`` (ideally stored, see
    ``store_validated``). Ties at one ``fetched_at`` go to the greater item
    fields, so the choice is deterministic. A partial aggregate of a struct,
    so many fetches of one item never meet in one task unaggregated.
    """
    v = validated.where("valid")
    pick = F.max if latest else F.min
    fields = [c for c in ITEM_COLUMNS]
    best = pick(F.struct("fetched_at", "item_id", *[c for c in fields if c != key]))
    out = v.groupBy(key).agg(best.alias("_b"))
    cols = ["item_id", "fetched_at", *fields]
    return out.select(*[F.col(key) if c == key else F.col(f"_b.{c}").alias(c) for c in cols])


def store_validated(items: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Validate every fetch row once and store the typed rows at ``path``.

    Jobs that join validated items read this table: validation is done once,
    a lost task re-reads stored rows instead of re-parsing payloads, and the
    joins plan over a plain scan.
    """
    with repeated_keys_allowed(items.sparkSession):
        validate_items(items, keep).write.mode("overwrite").parquet(path)
    return items.sparkSession.read.parquet(path)


def item_versions(validated: DataFrame) -> DataFrame:
    """Type-2 history of items over their valid fetches: one row per run of fetches in
    which no typed field changed. A state that comes back later is a new version.

    Of several valid fetches at one time the one with the greatest ``payload``
    counts. Fields are compared exactly, NULL equal to NULL.
    """
    best = F.max(F.struct("payload", *ITEM_COLUMNS)).alias("_b")
    fetches = validated.where("valid").groupBy("item_id", "fetched_at").agg(best).select(
        "item_id", "fetched_at", F.struct(*[F.col(f"_b.{c}").alias(c) for c in ITEM_COLUMNS]).alias("_state"))
    in_order = Window.partitionBy("item_id").orderBy("fetched_at")
    marked = fetches.select("*", F.lag("fetched_at").over(in_order).isNull().alias("_first"),
                            F.lag("_state").over(in_order).alias("_before"),
                            F.lead("fetched_at").over(in_order).isNull().alias("_last"))
    starts = (F.col("_first") | ~F.col("_state").eqNullSafe(F.col("_before"))).cast("int")
    numbered = marked.withColumn("version", F.sum(starts).over(in_order).cast("int"))
    return numbered.groupBy("item_id", "version").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("fetches"),
        F.bool_or("_last").alias("is_open"), F.first("_state").alias("_state")).select(
        "item_id", "version", "first_seen", "last_seen", "fetches", "is_open",
        *[F.col(f"_state.{c}").alias(c) for c in ("type", "by", "title", "url", "text", "score", "descendants")])


def reject_replay(batch_rows: DataFrame, validated: DataFrame, run_ts: str) -> DataFrame:
    """Rejected or unfetched IDs recovered from the first valid of all their fetches."""
    todo = batch_rows.where(F.col("outcome").isin("rejected", "not_fetched")).select("item_id")
    known = first_valid(validated.join(todo, "item_id", "left_semi"))
    j = todo.join(known, "item_id", "left")
    recovered = F.col("id").isNotNull()
    return j.select("item_id", recovered.alias("recovered"),
                    *[F.when(recovered, e).alias(n) for n, e in document_exprs(run_ts).items()])


def poll_health(polls: DataFrame) -> DataFrame:
    """Per shard: polls, repeats, failures, backward and stalled heads, head
    range and emitted span, first and last poll and the longest gap."""
    repeated = (polls.groupBy("shard", "polled_at", "head").agg((F.count(F.lit(1)) - 1).alias("_x"))
                     .groupBy("shard").agg(F.sum("_x").alias("repeated")))
    gaps = cursor_before(polls).withColumn("_gap", F.expr("timestampdiff(MICROSECOND, previous, polled_at)"))
    per = gaps.groupBy("shard").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("head").isNull()).alias("failed"),
        F.count_if(F.col("head").isNotNull() & (F.col("head") < F.col("cursor"))).alias("backward"),
        F.count_if(F.col("head").isNotNull() & (F.col("head") == F.col("cursor"))).alias("stalled"),
        F.min_by("head", F.when(F.col("head").isNotNull(), F.struct("polled_at", "head"))).alias("first_head"),
        F.max("head").alias("max_head"),
        F.min("polled_at").alias("first_poll"), F.max("polled_at").alias("last_poll"),
        (F.max("_gap") / 1e6).alias("max_gap_seconds"))
    out = per.join(repeated, "shard", "left")
    return out.select("shard", "polls", F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
                      "failed", "backward", "stalled", "first_head", "max_head",
                      (F.col("max_head") - F.col("first_head")).alias("emitted"),
                      "first_poll", "last_poll", F.col("max_gap_seconds").cast("double"))


def fetch_by_id(ids: DataFrame, id_col: str, make_fetcher, tasks: int, retries: int = 2,
                backoff_seconds: float = 1.0) -> DataFrame:
    """Fetch each ID's payload on the executors.

    ``make_fetcher()`` is called once per task and returns ``fetch(id) ->
    str | None`` (the body text, None for a JSON-null body) that may raise on
    transport errors. Each ID is tried up to ``retries + 1`` times; the
    result is ``status`` ``ok``, ``missing`` or ``error`` with ``payload`` and
    ``fetched_at``. ``tasks`` caps how many fetches run at once. Filter the IDs
    before calling: nothing is pushed through the fetch.
    """
    def run(batches):
        fetch = make_fetcher()
        for pdf in batches:
            status, payload, when = [], [], []
            for item_id in pdf[id_col]:
                result, state = None, "error"
                for attempt in range(retries + 1):
                    try:
                        body = fetch(int(item_id))
                        result = body
                        state = "ok" if body is not None and body.strip() != "null" else "missing"
                        break
                    except Exception:
                        if attempt < retries:
                            time.sleep(backoff_seconds)
                status.append(state)
                payload.append(result if state != "error" else None)
                when.append(datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))
            yield pdf.assign(status=status, payload=payload, fetched_at=pd.Series(when, dtype="datetime64[us]"))

    schema = ids.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema}, status string, payload string, fetched_at timestamp_ntz"
    return ids.repartition(tasks).mapInPandas(run, out_schema)


def item_urls(ids: DataFrame, id_col: str, template: str) -> DataFrame:
    """Add ``url``: each item's address from a ``format_string`` template such
    as ``https://host/item/%d.json``."""
    return ids.withColumn("url", F.format_string(template, F.col(id_col)))


def ingest_fetched(ids: DataFrame, make_fetcher, run_ts: str, tasks: int, retries: int = 2) -> DataFrame:
    """IDs to ingestion rows through a live fetcher: executor-side fetch with
    bounded retries, then validation and mapping in the JVM. ``ids`` holds
    ``shard`` and ``item_id``; works on batch and streaming frames."""
    fetched = fetch_by_id(ids.select("shard", "item_id"), "item_id", make_fetcher, tasks, retries)
    return ingest_rows(fetched, run_ts)
