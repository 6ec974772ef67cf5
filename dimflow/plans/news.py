"""Daily reports over the common document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import trends
from dimflow.plans.documents import _wire_sql, common_document_store
from dimflow.plans.feed import FEED_INGEST_BATCH_SQL, RUN_TS


def source_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents published per source and day, and how many lack a title, content or author."""
    return trends.daily_completeness(common_document_store(spark, folder))


def daily_term_trends(spark: SparkSession, folder: str) -> DataFrame:
    """What the news turns to: the title terms that rose most each day, across all sources."""
    return trends.rising_terms(common_document_store(spark, folder))


_STORE_CTE = ("WITH store AS (SELECT title, published_at, source_name, content, author FROM (" + FEED_INGEST_BATCH_SQL
              + ") WHERE outcome = 'document' UNION ALL SELECT title, published_at, source_name, content, author FROM ("
              + _wire_sql(RUN_TS) + f""")
UNION ALL SELECT CASE WHEN title = '' THEN 'N/A' ELSE title END, '{RUN_TS}', 'Unknown',
  CASE WHEN content IS NULL OR content = '' THEN 'N/A' ELSE content END, author FROM blog_posts WHERE title IS NOT NULL),
dated AS (SELECT *, TRY_CAST(regexp_extract(published_at, '^ *([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS day FROM store)
""")

SOURCE_DAILY_REPORT_SQL = _STORE_CTE + """
SELECT trim(source_name) AS source, day, count(*) AS documents, count(*) FILTER (WHERE title = 'N/A') AS untitled,
       count(*) FILTER (WHERE content IS NULL OR content = 'N/A') AS without_content,
       count(*) FILTER (WHERE author IS NULL OR author = '') AS without_author
FROM dated GROUP BY ALL
"""

DAILY_TERM_TRENDS_SQL = _STORE_CTE + r""",
t AS (SELECT day, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS terms
      FROM dated WHERE day IS NOT NULL AND title <> 'N/A'),
n AS (SELECT day, count(*) AS total FROM t GROUP BY day),
c AS (SELECT day, term, count(*) AS documents FROM (SELECT day, unnest(terms) AS term FROM t) GROUP BY ALL),
r AS (SELECT c.day, c.term, c.documents, n.total, coalesce(p.documents, 0) AS before, coalesce(m.total, 1) AS total_before
      FROM c JOIN n ON n.day = c.day LEFT JOIN c p ON p.day = c.day - 1 AND p.term = c.term LEFT JOIN n m ON m.day = c.day - 1),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY documents * total_before - before * total DESC, term) AS INTEGER) AS rank
      FROM r WHERE documents * total_before > before * total)
SELECT day, rank, term, documents, documents / total AS share, documents / total - before / total_before AS rise
FROM k WHERE rank <= 20
"""
