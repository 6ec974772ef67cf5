"""Table schemas of the actor dimension, the feed and the common document."""

from pyspark.sql import types as T

FILM = T.StructType([
    T.StructField("film", T.StringType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("filmid", T.StringType()),
])
FILMS = T.ArrayType(FILM)

ACTOR_FILMS = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("filmid", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
])

SNAPSHOT = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("filmid", T.StringType()),
    T.StructField("current_year", T.IntegerType()),
    T.StructField("quality_class", T.StringType()),
    T.StructField("films", FILMS),
    T.StructField("is_active", T.BooleanType()),
])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

HISTORY = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_date", T.IntegerType()),
    T.StructField("end_date", T.IntegerType()),
    T.StructField("current_year", T.IntegerType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

FEED_POLLS = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("head", T.LongType()),
])

FEED_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# The typed feed item: integer fields are 64-bit, text fields are strings.
ITEM_INT_FIELDS = ["id", "parent", "time", "score", "descendants"]
ITEM_STR_FIELDS = ["type", "by", "title", "url", "text"]
ITEM = T.StructType(
    [T.StructField(n, T.LongType()) for n in ["id"]]
    + [T.StructField(n, T.StringType()) for n in ["type", "by"]]
    + [T.StructField("time", T.LongType()), T.StructField("parent", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in ["title", "url", "text"]]
    + [T.StructField(n, T.LongType()) for n in ["score", "descendants"]]
)
ITEM_COLUMNS = [f.name for f in ITEM.fields]

DOCUMENT = T.StructType([T.StructField(n, T.StringType()) for n in [
    "article_id", "title", "url", "published_at", "source_name", "content", "author"]])
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT.fields]

WIRE_ARTICLES = DOCUMENT
BLOG_POSTS = T.StructType([T.StructField(n, T.StringType()) for n in ["url", "title", "content", "author"]])
