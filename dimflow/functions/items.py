"""Typed reading of JSON feed payloads, entirely with Spark's VARIANT functions.

The item model is lax about integers, as the feed's clients are: an integer
field accepts a JSON integer, a float or decimal with no fraction, a string
holding an integer (surrounding white space allowed) and true/false as 1/0,
within 64 bits. A text field accepts only a JSON string. A JSON null counts
as an absent field. Unknown fields are ignored.

Validation is a chain of small projections (parse once, then extract each
field, then type it) so every stage compiles to compact generated code.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dimflow.schemas import ITEM_COLUMNS, ITEM_INT_FIELDS, ITEM_STR_FIELDS

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the
# item time must fall in years 1 to 9999.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799
END_MARK = "end of payload"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Payloads that repeat a key are read (the last value counts) in any session.

    Spark takes this setting while it plans, so both building and running a
    frame with typed items belong in this block.
    """
    before = spark.conf.get(REPEATED_KEYS, None)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REPEATED_KEYS)
        else:
            spark.conf.set(REPEATED_KEYS, before)


def _lax_int(v: Column, k: Column) -> Column:
    """A VARIANT field ``v`` of type name ``k`` as a 64-bit integer, NULL when not one.

    A number must have no fraction and fit in 64 bits. It is read exactly as
    DECIMAL(38,18); a float is tested for a fraction as a double first, because
    the decimal would round a tiny one away.
    """
    num = F.try_variant_get(v, "$", "decimal(38,18)")
    txt = F.try_variant_get(v, "$", "string")
    is_num = k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    real = F.try_variant_get(v, "$", "double")
    whole = ~k.isin("DOUBLE", "FLOAT") | (real == F.rint(real))
    return (F.when(is_num & whole & (num == F.floor(num)), num.try_cast("bigint"))
             .when((k == "STRING") & txt.rlike(INTEGER_TEXT), F.trim(txt).try_cast("bigint"))
             .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("bigint")))


def _absent(v: Column) -> Column:
    return v.isNull() | (F.schema_of_variant(v) == "VOID")


def with_item(df: DataFrame, payload: str = "payload", status: str = "status", out: str = "_item") -> DataFrame:
    """Add struct ``out`` holding ``reason`` (NULL when valid; else ``error``,
    ``missing``, ``required`` or ``type``, the first that applies) and the typed
    item fields (set only when valid).

    The integer fields and the text fields are each typed by one lambda over
    an array of field values, so the generated code stays the same size
    however many fields the model has.
    """
    cols = df.columns
    # The parser stops after one value; inside an array, anything after the payload moves or breaks the mark.
    marked = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(f',"{END_MARK}"]')))
    s1 = df.withColumn("_m", marked).withColumn("_v", F.when(
        (F.try_variant_get("_m", "$[1]", "string") == END_MARK) & F.try_variant_get("_m", "$[2]", "variant").isNull(),
        F.try_variant_get("_m", "$[0]", "variant"))).drop("_m")
    s2 = s1.select(
        *cols, F.col("_v").isNull().alias("_unparsed"), F.schema_of_variant("_v").alias("_top"),
        F.array(*[F.try_variant_get("_v", f"$.{n}", "variant") for n in ITEM_INT_FIELDS]).alias("_ints"),
        F.array(*[F.try_variant_get("_v", f"$.{n}", "variant") for n in ITEM_STR_FIELDS]).alias("_strs"))
    ints = F.transform("_ints", lambda v: F.struct(
        _absent(v).alias("a"), _lax_int(v, F.schema_of_variant(v)).alias("x")))
    strs = F.transform("_strs", lambda v: F.struct(
        _absent(v).alias("a"),
        F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).alias("x")))
    s3 = s2.select(*cols, "_unparsed", "_top", ints.alias("_ix"), strs.alias("_sx"))
    def wrong(e: Column) -> Column:
        return ~e["a"] & e["x"].isNull()

    time_i = ITEM_INT_FIELDS.index("time")
    t = F.col("_ix")[time_i]["x"]
    bad = F.exists("_ix", wrong) | F.exists("_sx", wrong) | ~(t.isNull() | t.between(MIN_EPOCH, MAX_EPOCH))
    required = F.col("_ix")[ITEM_INT_FIELDS.index("id")]["a"] | F.col("_sx")[ITEM_STR_FIELDS.index("type")]["a"]
    reason = (F.when((F.col(status) == "error") | F.col("_unparsed"), "error")
               .when(~F.col("_top").startswith("OBJECT") | (F.col("_top") == "OBJECT<>"), "missing")
               .when(required, "required")
               .when(bad, "type"))
    s4 = s3.select(*cols, "_ix", "_sx", reason.alias("_reason"))

    def value(name: str) -> Column:
        if name in ITEM_INT_FIELDS:
            return F.col("_ix")[ITEM_INT_FIELDS.index(name)]["x"]
        return F.col("_sx")[ITEM_STR_FIELDS.index(name)]["x"]

    item = F.struct(F.col("_reason").alias("reason"),
                    *[F.when(F.col("_reason").isNull(), value(n)).alias(n) for n in ITEM_COLUMNS])
    return s4.select(*cols, item.alias(out))
