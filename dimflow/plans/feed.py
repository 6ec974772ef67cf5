"""Feed jobs over ``feed_polls`` (head polls per shard) and ``feed_items``
(raw fetch results): emitted IDs, fetches, validation, documents and
ingestion with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dimflow.operators import feed as fd
from dimflow.operators import threads
from dimflow.operators.sketches import approx_distinct, approx_quantiles
from dimflow.functions.items import repeated_keys_allowed
from dimflow.functions.text import hour_start
from dimflow.schemas import DOCUMENT_COLUMNS
from dimflow.session import join_path, work_dir
from dimflow.sources.tables import table

RUN_TS = "2024-03-06 12:00:00"


def polls(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "feed_polls")


def items(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "feed_items")


def validated(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """All fetch rows validated once and stored under the job's work folder."""
    return fd.store_validated(items(spark, folder), join_path(work_dir(spark, job), "validated"))


def feed_poll_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Item IDs each poll emits under a cursor that never moves back."""
    return fd.poll_ids(polls(spark, folder))


def feed_item_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched payload validated against the item model; rejects are
    written with their reason to a quarantine table."""
    base = work_dir(spark, "feed_item_validate")
    v = fd.store_validated(items(spark, folder), join_path(base, "validated"))
    v.where(~F.col("valid")).select("item_id", "fetched_at", "reason").write.mode("overwrite").parquet(
        join_path(base, "quarantine"))
    return v


def feed_items_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid fetched item as a common document (repeated fetches repeat)."""
    v = validated(spark, folder, "feed_items_to_documents").where("valid")
    return fd.to_documents(v, RUN_TS)


def feed_item_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Each emitted ID with its latest fetch, or a not-fetched status."""
    return fd.fetch_emitted(fd.poll_ids(polls(spark, folder)), items(spark, folder))


def run_ingest(spark: SparkSession, polls_df: DataFrame, items_df: DataFrame, run_ts: str,
               out: str) -> DataFrame:
    """Batch ingestion: stores documents and rejects, returns the stored rows.

    Rows are computed once and written to a staging table; the document and
    quarantine tables are then split from it, so both come from one fetch.
    """
    staged = join_path(out, "staged")
    with repeated_keys_allowed(spark):
        fd.ingest_batch(polls_df, items_df, run_ts).write.mode("overwrite").parquet(staged)
    stored = spark.read.parquet(staged)
    stored.where(F.col("outcome") == "document").select("item_id", *DOCUMENT_COLUMNS) \
          .write.mode("overwrite").parquet(join_path(out, "documents"))
    stored.where(F.col("outcome") != "document").select("item_id", "shard", "outcome", "reason") \
          .write.mode("overwrite").parquet(join_path(out, "quarantine"))
    return stored.select(*fd.INGEST_COLUMNS)


def feed_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Polls to IDs, fetch, validation and documents; rejects quarantined; both stored."""
    return run_ingest(spark, polls(spark, folder), items(spark, folder), RUN_TS,
                      work_dir(spark, "feed_ingest_batch"))


class RejectedItem(ValueError):
    """A feed item that stops ingestion."""

    def __init__(self, item_id: int, reason: str):
        super().__init__(f"rejected feed item {item_id}: {reason}")
        self.item_id, self.reason = item_id, reason


def feed_ingest_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion that stops at the first rejected item and commits nothing.

    If any emitted ID is rejected, the call raises ``RejectedItem`` naming the
    item and its reason and no document is written; otherwise the documents are
    written and returned as in batch ingestion.
    """
    with repeated_keys_allowed(spark):
        rows = fd.ingest_batch(polls(spark, folder), items(spark, folder), RUN_TS)
        first_bad = rows.where(F.col("outcome") == "rejected").select("item_id", "reason").first()
        if first_bad is not None:
            raise RejectedItem(first_bad["item_id"], first_bad["reason"])
        out = work_dir(spark, "feed_ingest_fail_fast")
        docs = rows.where(F.col("outcome") == "document")
        docs.write.mode("overwrite").parquet(join_path(out, "documents"))
    return spark.read.parquet(join_path(out, "documents")).select(*fd.INGEST_COLUMNS)


def feed_reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected or unfetched IDs replayed against all their fetches."""
    base = work_dir(spark, "feed_reject_replay")
    rows = run_ingest(spark, polls(spark, folder), items(spark, folder), RUN_TS, join_path(base, "ingest"))
    v = fd.store_validated(items(spark, folder), join_path(base, "validated"))
    return fd.reject_replay(rows, v, RUN_TS)


def feed_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per-shard polling summary: failures, repeats, backward heads, ID range."""
    return fd.poll_health(polls(spark, folder))


def feed_fetch_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: exact count and max, approximate median and 90th percentile
    of the delay between an item's time and its first valid fetch."""
    emitted = fd.poll_ids(polls(spark, folder))
    known = fd.first_valid(validated(spark, folder, "feed_fetch_lag_quantiles"))
    j = emitted.join(known, "item_id", "inner").where(F.col("time").isNotNull() & (F.col("time") != 0))
    lag = (F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', fetched_at)") / 1e6
           - F.col("time").cast("double"))
    lags = j.select("shard", lag.alias("lag"))
    q = approx_quantiles(lags, "shard", "lag")
    return q.select("shard", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_max").cast("double").alias("max_lag"))


def feed_distinct_authors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct authors of valid fetched items per hour of fetch time."""
    v = validated(spark, folder, "feed_distinct_authors_approx").where(F.col("valid") & (F.col("by") != ""))
    hourly = v.select(hour_start(F.col("fetched_at")).alias("hour_start"), "by")
    return approx_distinct(hourly, "hour_start", "by").withColumnRenamed("distinct", "authors")


def comment_root_story(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid comment or poll option resolved to the root of its parent chain."""
    base = work_dir(spark, "comment_root_story")
    v = fd.store_validated(items(spark, folder), join_path(base, "validated"))
    return threads.root_chains(fd.first_valid(v, latest=True, key="id"), base)


def story_descendant_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated descendant counts of stories against the comments found beneath them."""
    base = work_dir(spark, "story_descendant_check")
    v = fd.store_validated(items(spark, folder), join_path(base, "validated"))
    known = fd.first_valid(v, latest=True, key="id")
    chains = threads.root_chains(known, base)
    return threads.descendant_check(known, chains)


def daily_top_discussions(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten most discussed stories, with their comments and distinct commenters."""
    base = work_dir(spark, "daily_top_discussions")
    known = fd.first_valid(fd.store_validated(items(spark, folder), join_path(base, "validated")), latest=True, key="id")
    return threads.top_discussions(known, threads.root_chains(known, base))


def feed_item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every item over its repeated fetches."""
    base = work_dir(spark, "feed_item_history")
    return fd.item_versions(fd.store_validated(items(spark, folder), join_path(base, "validated"), keep=["payload"]))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_INT_FIELDS = ["id", "parent", "time", "score", "descendants"]
_STR_FIELDS = ["type", "by", "title", "url", "text"]


def _int_sql(f: str) -> str:
    k, s = f"json_type(j, '$.\"{f}\"')", f"json_extract_string(j, '$.\"{f}\"')"
    val = (f"CASE WHEN {k} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
           f"WHEN {k} = 'DOUBLE' THEN CASE WHEN TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE)) "
           f"THEN TRY_CAST(TRY_CAST({s} AS DOUBLE) AS BIGINT) END "
           f"WHEN {k} = 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '\\s*[+-]?[0-9]+\\s*') "
           f"THEN TRY_CAST(trim({s}) AS BIGINT) END "
           f"WHEN {k} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END END")
    ok = f"CASE WHEN {k} IS NULL OR {k} = 'NULL' THEN NULL ELSE ({val}) IS NOT NULL END"
    return f"({val}) AS v_{f}, {ok} AS ok_{f}"


def _str_sql(f: str) -> str:
    k, s = f"json_type(j, '$.\"{f}\"')", f"json_extract_string(j, '$.\"{f}\"')"
    return (f"CASE WHEN {k} = 'VARCHAR' THEN {s} END AS v_{f}, "
            f"CASE WHEN {k} IS NULL OR {k} = 'NULL' THEN NULL ELSE {k} = 'VARCHAR' END AS ok_{f}")


_VALIDATE_CTE = (
    "b AS (SELECT item_id, fetched_at, status, "
    "CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS j FROM feed_items), "
    "t AS (SELECT item_id, fetched_at, status, j, json_type(j) AS top, "
    + ", ".join(_int_sql(f) for f in _INT_FIELDS) + ", "
    + ", ".join(_str_sql(f) for f in _STR_FIELDS) + " FROM b), "
    "r AS (SELECT *, CASE WHEN status = 'error' OR j IS NULL THEN 'error' "
    "WHEN top <> 'OBJECT' OR len(json_keys(j)) = 0 THEN 'missing' "
    "WHEN ok_id IS NULL OR ok_type IS NULL THEN 'required' "
    "WHEN " + " OR ".join(f"ok_{f} = false" for f in _INT_FIELDS + _STR_FIELDS)
    + " OR v_time NOT BETWEEN -62135596800 AND 253402300799 THEN 'type' END AS reason FROM t), "
    "v AS (SELECT item_id, fetched_at, reason IS NULL AS valid, reason, "
    + ", ".join(f"CASE WHEN reason IS NULL THEN v_{f} END AS \"{f}\""
                for f in ["id", "type", "by", "time", "parent", "title", "url", "text", "score", "descendants"])
    + " FROM r)")

FEED_ITEM_VALIDATE_SQL = "WITH " + _VALIDATE_CTE + " SELECT * FROM v"

_DOC_SQL = (
    "CAST(id AS VARCHAR) AS article_id, "
    "CASE WHEN title IS NULL OR title = '' THEN 'N/A' ELSE title END AS title, "
    "CASE WHEN url IS NULL OR url = '' THEN 'N/A' ELSE url END AS url, "
    "CASE WHEN time IS NOT NULL AND time <> 0 THEN "
    "strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(time), '%Y-%m-%d %H:%M:%S') "
    "ELSE '2024-03-06 12:00:00' END AS published_at, 'HackerNews' AS source_name, "
    "CASE WHEN text IS NULL OR text = '' THEN 'N/A' ELSE text END AS content, "
    "CASE WHEN \"by\" = '' THEN NULL ELSE \"by\" END AS author")

FEED_ITEMS_TO_DOCUMENTS_SQL = ("WITH " + _VALIDATE_CTE + " SELECT item_id, fetched_at, " + _DOC_SQL
                               + " FROM v WHERE valid")

_POLL_IDS_CTE = """
d AS (SELECT DISTINCT shard, polled_at, head FROM feed_polls),
c AS (SELECT *, max(head) OVER (PARTITION BY shard ORDER BY polled_at, head NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cur FROM d),
e AS (SELECT shard, polled_at, CAST(unnest(generate_series(cur + 1, head)) AS BIGINT) AS item_id
      FROM c WHERE head IS NOT NULL AND cur IS NOT NULL AND head > cur)
"""

FEED_POLL_IDS_SQL = "WITH " + _POLL_IDS_CTE + " SELECT shard, polled_at, item_id FROM e"

_FETCH_CTE = _POLL_IDS_CTE + """,
l AS (SELECT item_id, arg_max({'status': status, 'payload': payload, 'fetched_at': fetched_at},
                              {'f': fetched_at, 'r': CASE status WHEN 'ok' THEN 3 WHEN 'missing' THEN 2
                                                              WHEN 'error' THEN 1 ELSE 0 END,
                               'p': payload}) AS b
      FROM feed_items GROUP BY item_id),
fe AS (SELECT e.shard, e.item_id, coalesce(l.b.status, 'not_fetched') AS status, l.b.payload AS payload,
              l.b.fetched_at AS fetched_at FROM e LEFT JOIN l USING (item_id))
"""

FEED_ITEM_FETCH_SQL = "WITH " + _FETCH_CTE + " SELECT * FROM fe"

FEED_POLL_HEALTH_SQL = """
WITH rep AS (SELECT shard, sum(c - 1) AS repeated FROM (SELECT shard, polled_at, head, count(*) AS c
             FROM feed_polls GROUP BY ALL) GROUP BY shard),
d AS (SELECT DISTINCT shard, polled_at, head FROM feed_polls),
c AS (SELECT *, max(head) OVER w AS cur, lag(polled_at) OVER (PARTITION BY shard ORDER BY polled_at, head NULLS FIRST) AS prev
      FROM d WINDOW w AS (PARTITION BY shard ORDER BY polled_at, head NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT shard, count(*) AS polls, CAST(any_value(rep.repeated) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE head IS NULL) AS failed,
       count(*) FILTER (WHERE head < cur) AS backward,
       count(*) FILTER (WHERE head = cur) AS stalled,
       arg_min(head, polled_at) FILTER (WHERE head IS NOT NULL) AS first_head,
       max(head) AS max_head,
       max(head) - arg_min(head, polled_at) FILTER (WHERE head IS NOT NULL) AS emitted,
       min(polled_at) AS first_poll, max(polled_at) AS last_poll,
       max(epoch_us(polled_at) - epoch_us(prev)) / 1e6 AS max_gap_seconds
FROM c JOIN rep USING (shard) GROUP BY shard
"""

FEED_INGEST_BATCH_SQL = "WITH " + _FETCH_CTE + """,
src AS (SELECT item_id AS src_id, status AS src_status,
               CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS j FROM fe
        WHERE status <> 'not_fetched'),
""" + _VALIDATE_CTE.replace(
    "b AS (SELECT item_id, fetched_at, status, "
    "CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS j FROM feed_items), ",
    "b AS (SELECT src_id AS item_id, NULL AS fetched_at, src_status AS status, j FROM src), ") + """
SELECT fe.item_id, fe.shard,
       CASE WHEN fe.status = 'not_fetched' THEN 'not_fetched' WHEN v.valid THEN 'document' ELSE 'rejected' END AS outcome,
       CASE WHEN fe.status = 'not_fetched' THEN 'not_fetched' ELSE v.reason END AS reason,
       """ + ", ".join(
    f"CASE WHEN v.valid THEN {expr} END AS {name}" for name, expr in [
        ("article_id", "CAST(v.id AS VARCHAR)"),
        ("title", "CASE WHEN v.title IS NULL OR v.title = '' THEN 'N/A' ELSE v.title END"),
        ("url", "CASE WHEN v.url IS NULL OR v.url = '' THEN 'N/A' ELSE v.url END"),
        ("published_at", "CASE WHEN v.time IS NOT NULL AND v.time <> 0 THEN strftime(TIMESTAMP '1970-01-01 00:00:00'"
                         " + to_seconds(v.time), '%Y-%m-%d %H:%M:%S') ELSE '2024-03-06 12:00:00' END"),
        ("source_name", "'HackerNews'"),
        ("content", "CASE WHEN v.text IS NULL OR v.text = '' THEN 'N/A' ELSE v.text END"),
        ("author", "CASE WHEN v.\"by\" = '' THEN NULL ELSE v.\"by\" END")]) + """
FROM fe LEFT JOIN v ON fe.item_id = v.item_id
"""

FEED_REJECT_REPLAY_SQL = (
    "WITH todo AS (SELECT item_id FROM (" + FEED_INGEST_BATCH_SQL + ") WHERE outcome IN ('rejected', 'not_fetched')), "
    + _VALIDATE_CTE + ", "
    "firsts AS (SELECT item_id, arg_min({'id': id, 'title': title, 'url': url, 'time': time, 'text': text, 'by': \"by\"}, "
    "fetched_at) AS x FROM v WHERE valid AND item_id IN (SELECT item_id FROM todo) GROUP BY item_id), "
    "k AS (SELECT item_id, x.id AS id, x.title AS title, x.url AS url, x.time AS time, x.text AS text, "
    "x.by AS \"by\" FROM firsts) "
    "SELECT todo.item_id, k.id IS NOT NULL AS recovered, "
    + ", ".join(f"CASE WHEN k.id IS NOT NULL THEN {e} END AS {n}" for n, e in [
        ("article_id", "CAST(k.id AS VARCHAR)"),
        ("title", "CASE WHEN k.title IS NULL OR k.title = '' THEN 'N/A' ELSE k.title END"),
        ("url", "CASE WHEN k.url IS NULL OR k.url = '' THEN 'N/A' ELSE k.url END"),
        ("published_at", "CASE WHEN k.time IS NOT NULL AND k.time <> 0 THEN strftime(TIMESTAMP '1970-01-01 00:00:00'"
                         " + to_seconds(k.time), '%Y-%m-%d %H:%M:%S') ELSE '2024-03-06 12:00:00' END"),
        ("source_name", "'HackerNews'"),
        ("content", "CASE WHEN k.text IS NULL OR k.text = '' THEN 'N/A' ELSE k.text END"),
        ("author", "CASE WHEN k.\"by\" = '' THEN NULL ELSE k.\"by\" END")])
    + " FROM todo LEFT JOIN k ON todo.item_id = k.item_id")

# Parent chains stated with a recursive walk that stops at a visited item.
_CHAINS_CTE = (
    "WITH RECURSIVE " + _VALIDATE_CTE + ", "
    "lat AS (SELECT id, arg_max({'parent': parent, 'type': type, 'descendants': descendants}, "
    "(fetched_at, item_id)) AS x FROM v WHERE valid GROUP BY id), "
    "known AS (SELECT id, x.parent AS parent, x.type AS type, x.descendants AS descendants FROM lat), "
    "walk(start, cur, depth, visited) AS ("
    "SELECT id, id, 0, [id] FROM known WHERE type IN ('comment', 'pollopt') AND parent IS NOT NULL "
    "UNION ALL SELECT w.start, k.id, w.depth + 1, list_append(w.visited, k.id) "
    "FROM walk w JOIN known c ON c.id = w.cur JOIN known k ON k.id = c.parent "
    "WHERE NOT list_contains(w.visited, k.id)), "
    "ends AS (SELECT start, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY start), "
    "chains AS (SELECT e.start AS id, e.root_id, CAST(e.depth AS INTEGER) AS depth, k.type AS root_type, "
    "k.parent IS NULL AS complete FROM ends e JOIN known k ON k.id = e.root_id)")

COMMENT_ROOT_STORY_SQL = _CHAINS_CTE + " SELECT * FROM chains"

STORY_DESCENDANT_CHECK_SQL = (
    _CHAINS_CTE + ", found AS (SELECT root_id, count(*) AS n FROM chains WHERE complete GROUP BY root_id) "
    "SELECT k.id, k.descendants AS stated, coalesce(f.n, 0) AS found, "
    "k.descendants IS NULL OR k.descendants <> coalesce(f.n, 0) AS differs "
    "FROM known k LEFT JOIN found f ON f.root_id = k.id WHERE k.type = 'story'")

DAILY_TOP_DISCUSSIONS_SQL = _CHAINS_CTE.replace(
    "'descendants': descendants}", "'descendants': descendants, 'author': \"by\", 'title': title, 'time': time, 'score': score}").replace(
    "x.descendants AS descendants FROM lat", "x.descendants AS descendants, x.author AS author, x.title AS title, "
    "x.time AS time, x.score AS score FROM lat") + """,
found AS (SELECT c.root_id, count(*) AS comments, count(DISTINCT nullif(k.author, '')) AS authors
          FROM chains c JOIN known k ON k.id = c.id
          WHERE c.complete AND c.root_type = 'story' AND k.type = 'comment' GROUP BY c.root_id)
SELECT DATE '1970-01-01' + CAST(floor(s.time / 86400) AS INTEGER) AS day,
       CAST(row_number() OVER (PARTITION BY floor(s.time / 86400) ORDER BY comments DESC, s.id) AS INTEGER) AS rank,
       s.id, s.title, s.score, comments, authors
FROM found JOIN known s ON s.id = found.root_id WHERE s.time IS NOT NULL AND s.time <> 0 QUALIFY rank <= 10
"""

FEED_ITEM_HISTORY_SQL = "WITH " + _VALIDATE_CTE.replace("item_id, fetched_at, ", "item_id, fetched_at, payload, ") + """,
f AS (SELECT * FROM v WHERE valid QUALIFY row_number() OVER (PARTITION BY item_id, fetched_at ORDER BY encode(payload) DESC) = 1),
s AS (SELECT *, row(id, type, "by", time, parent, title, url, text, score, descendants) AS st FROM f),
m AS (SELECT *, row_number() OVER w = 1 OR st IS DISTINCT FROM lag(st) OVER w AS starts, lead(fetched_at) OVER w IS NULL AS final
      FROM s WINDOW w AS (PARTITION BY item_id ORDER BY fetched_at)),
n AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY item_id ORDER BY fetched_at) AS INTEGER) AS version FROM m)
SELECT item_id, version, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetches,
       bool_or(final) AS is_open, first(type) AS type, first("by") AS "by", first(title) AS title, first(url) AS url,
       first(text) AS text, first(score) AS score, first(descendants) AS descendants
FROM n GROUP BY item_id, version
"""
