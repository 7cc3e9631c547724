"""Data quality checks over the raw tables: column profiles and orphaned references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StringType, StructType, TimestampType

from souk.functions.columns import conform
from souk.session import use_utc
from souk.sources.tables import RAW_TABLES, Tables, read_table

PROFILE_COLUMNS = ("table_name string, column_name string, n_rows bigint, n_nulls bigint, "
                   "n_distinct bigint, min_value string, max_value string, n_empty bigint")


def _as_text(c, dtype):
    if isinstance(dtype, TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def _nulls(value: Column, dtype: DataType) -> Column:
    """Where a value holds nulls, in a form without any: hashes skip nulls, so [1, null] and [null, 1] look alike to them."""
    if isinstance(dtype, ArrayType):
        return F.coalesce(F.transform(value, lambda x: F.hash(_nulls(x, dtype.elementType))), F.array())
    if isinstance(dtype, StructType):
        return F.array(value.isNull().cast("int"), *[F.hash(_nulls(value[f.name], f.dataType)) for f in dtype.fields])
    return value.isNull()


def distinct_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_distinct) for each column that has a value.

    Values are told apart by 96 bits of hashes. Each task first reduces a column to its
    distinct hashes, and only these are shuffled.
    """
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        values = (c, _nulls(c, f.dataType)) if isinstance(f.dataType, (ArrayType, StructType)) else (c,)
        cells.append(F.when(c.isNotNull(), F.struct(F.lit(f.name).alias("column_name"), F.xxhash64(*values).alias("a"), F.hash(*values).alias("b"))))
    return df.select(F.inline(F.array_compact(F.array(*cells)))).distinct().groupBy("column_name").agg(F.count("*").alias("n_distinct"))


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per top-level column: rows, nulls, distinct values, min, max, empty strings."""
    text = F.lit(None).cast("string")
    aggs, rows = [F.count("*").alias("__rows")], []
    for f in df.schema.fields:
        c = F.col(f.name)
        orderable = not isinstance(f.dataType, (ArrayType, MapType, StructType, BooleanType))
        is_text = isinstance(f.dataType, StringType)
        aggs.append(F.struct(
            F.lit(f.name).alias("column_name"), (F.count("*") - F.count(c)).alias("n_nulls"),
            (_as_text(F.min(c), f.dataType) if orderable else text).alias("min_value"),
            (_as_text(F.max(c), f.dataType) if orderable else text).alias("max_value"),
            (F.count(F.when(F.trim(c) == "", 1)) if is_text else F.lit(None).cast("long")).alias("n_empty")).alias(f.name))
        rows.append(F.col(f.name))
    long = df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("__rows").alias("n_rows"), F.inline(F.array(*rows)))
    return conform(long.join(distinct_counts(df), "column_name", "left").na.fill(0, ["n_distinct"]), PROFILE_COLUMNS)


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(df, n) for n, df in tables.items()])


def data_quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return data_quality_profile({n: read_table(spark, root, n) for n in RAW_TABLES})


# Foreign keys checked: (child reference name, parent table, parent key).
FOREIGN_KEYS = (
    ("products.merchant_id", "merchants", "merchant_id"),
    ("product_vectors.product_id", "products", "product_id"),
    ("purchases.lines.product_id", "products", "product_id"),
    ("site_events.product_id", "products", "product_id"),
    ("reviews.product_id", "products", "product_id"),
    ("purchases.shopper_id", "shoppers", "shopper_id"),
    ("site_events.shopper_id", "shoppers", "shopper_id"),
    ("reviews.shopper_id", "shoppers", "shopper_id"),
    ("payments.purchase_id", "purchases", "purchase_id"),
    ("site_events.purchase_id", "purchases", "purchase_id"),
    ("merchants.market_id", "markets", "market_id"),
    ("shoppers.market_id", "markets", "market_id"),
    ("purchases.market_id", "markets", "market_id"),
    ("site_events.market_id", "markets", "market_id"),
)


def _references(t: Tables, ref: str) -> DataFrame:
    table, _, column = ref.partition(".")
    df = getattr(t, table)
    if column == "lines.product_id":
        return df.select(F.explode("lines").alias("l")).select(F.col("l.product_id").alias("ref"))
    return df.select(F.col(column).alias("ref"))


def orphan_references_report(t: Tables) -> DataFrame:
    """Per foreign key: non-null references, and those (and distinct values) with no parent row."""
    parts = []
    for ref, parent, key in FOREIGN_KEYS:
        # Counted before the join, so that a hot product is one row of it.
        refs = _references(t, ref).filter(F.col("ref").isNotNull()).groupBy("ref").agg(F.count("*").alias("n"))
        keys = getattr(t, parent).select(F.col(key).alias("ref")).distinct() \
                                 .withColumn("__found", F.lit(True))
        orphan = F.col("__found").isNull()
        parts.append(refs.join(keys, "ref", "left").agg(
            F.lit(ref).alias("reference"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_refs"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("n_orphans"),
            F.count_if(orphan).alias("n_distinct_orphans")))
    return conform(reduce(DataFrame.unionByName, parts),
                   "reference string, n_refs bigint, n_orphans bigint, n_distinct_orphans bigint")


def orphan_references_report_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return orphan_references_report(Tables(spark, root))


def _orphan_sql(ref: str, parent: str, key: str) -> str:
    table, _, column = ref.partition(".")
    if column == "lines.product_id":
        src = f"(SELECT unnest(lines).product_id AS ref FROM {table})"
    else:
        src = f"(SELECT {column} AS ref FROM {table})"
    return (f"SELECT '{ref}' AS reference, count(*) AS n_refs, "
            f"count(*) FILTER (WHERE ref NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_orphans, "
            f"count(DISTINCT ref) FILTER (WHERE ref NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS n_distinct_orphans "
            f"FROM {src} WHERE ref IS NOT NULL")


ORPHAN_REFERENCES_REPORT_SQL = "\nUNION ALL\n".join(_orphan_sql(*fk) for fk in FOREIGN_KEYS)
