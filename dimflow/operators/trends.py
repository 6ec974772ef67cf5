"""Daily figures over common documents: completeness by source, and rising title terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dimflow.operators.documents import NA


def published_day(published_at: Column) -> Column:
    """The date that a publication time starts with; NULL if there is none."""
    return F.regexp_extract(published_at, r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def daily_completeness(docs: DataFrame) -> DataFrame:
    """Documents per source and day, and how many lack a title, content or author."""
    content, author = F.col("content"), F.col("author")
    return docs.groupBy(F.trim("source_name").alias("source"), published_day(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("title") == NA).alias("untitled"),
        F.count_if(content.isNull() | (content == NA)).alias("without_content"),
        F.count_if(author.isNull() | (author == "")).alias("without_author"))


def rising_terms(docs: DataFrame, top: int = 20) -> DataFrame:
    """Per day the ``top`` title terms whose share of documents rose most over the day before.

    Terms are runs of letters, marks and digits in lower case, counted once a document.
    All rises of a day have the same denominator, so they are ranked by whole numerators.
    """
    titled = docs.select(published_day(F.col("published_at")).alias("day"), "title").where(
        F.col("day").isNotNull() & (F.col("title") != NA))
    terms = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)))
    used = titled.select("day", F.explode(terms).alias("term")).groupBy("day", "term").agg(F.count(F.lit(1)).alias("documents"))

    def day_before(column: str, within: Window) -> Column:
        follows = F.lag("day").over(within) == F.date_sub("day", 1)
        return F.coalesce(F.when(follows, F.lag(column).over(within)), F.lit(0))

    # One row per day: a calendar's length, whatever the number of documents.
    days = titled.groupBy("day").agg(F.count(F.lit(1)).alias("total"))
    days = days.withColumn("total_before", F.greatest(day_before("total", Window.orderBy("day")), F.lit(1)))
    used = used.withColumn("before", day_before("documents", Window.partitionBy("term").orderBy("day"))).join(days, "day")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    share = F.col("documents") / F.col("total")
    rose = used.withColumn("rose", exact("documents") * exact("total_before") - exact("before") * exact("total")).where("rose > 0")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rose"), "term"))
    return rose.withColumn("rank", place).where(F.col("rank") <= top).select(
        "day", "rank", "term", "documents", share.alias("share"),
        (share - F.col("before") / F.col("total_before")).alias("rise"))
