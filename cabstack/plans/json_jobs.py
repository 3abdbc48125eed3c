"""JSON jobs: product records from API payloads, brand prices, registry pull counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.functions.expressions import round_half_up
from cabstack.operators import sinks as W
from cabstack.session import work_dir
from cabstack.sources import payloads as P
from cabstack.sources.tables import read_table

KEPT_KEYS = ("brand", "price")


def explode_product_records(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per product element of every payload (envelope or bare array)."""
    return P.typed_products(P.product_elements(read_table(spark, root, "product_payloads")))


def latest_products(products: DataFrame) -> DataFrame:
    """Per product_id its latest record, whole, and how often it was seen."""
    values = ["title", "category", "brand", "price", "rating", "stock", "tags", "payload_id", "fetched_at"]
    latest = F.max_by(F.struct(*values), F.struct("fetched_at", "payload_id", "position"))
    return (products.where("product_id IS NOT NULL").groupBy("product_id")
            .agg(latest.alias("r"), F.count(F.lit(1)).alias("times_seen"))
            .select("product_id", *(F.col(f"r.{c}").alias(c) for c in values), "times_seen"))


def current_product_catalog(spark: SparkSession, root: str, path: str | None = None,
                            table: str = "product_catalog") -> DataFrame:
    """One record per product, from its latest download, stored as ``table``.

    Later downloads win; a value that the latest one lacks isn't filled from older ones."""
    elements = P.product_elements(read_table(spark, root, "product_payloads"), "fetched_at")
    return W.replace_table(latest_products(P.typed_products(elements)), table,
                           path or os.path.join(work_dir(spark, "products"), table))


def kept_product_columns(spark: SparkSession, root: str, keys=KEPT_KEYS, missing: str = P.DEFAULT_MISSING,
                         out_path: str | None = None) -> DataFrame:
    """Product records cut to a run-time list of keys, written as JSON lines."""
    recs = P.kept_columns(P.element_texts(read_table(spark, root, "product_payloads")), list(keys), missing)
    out_path = out_path or os.path.join(work_dir(spark, "products"), "products.jsonl")
    return spark.read.schema(recs.schema).json(W.write_json_lines(recs, out_path))


def brand_prices(records: DataFrame, missing: str = P.DEFAULT_MISSING) -> DataFrame:
    """Mean price per brand value, rounded half away from zero to 2 decimals in
    exact decimal arithmetic; prices that do not read as numbers are left out."""
    price = F.when(F.col("price") != F.lit(missing), F.col("price").try_cast("decimal(38,18)"))
    return (records.groupBy("brand").agg(F.avg(price).alias("_avg"))
            .select("brand", round_half_up("_avg", 2).cast("double").alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last()))


def product_brand_prices(spark: SparkSession, root: str, keys=KEPT_KEYS, missing: str = P.DEFAULT_MISSING,
                         out_root: str | None = None, table: str = "brand_prices") -> DataFrame:
    """The JSON job: extract product records, keep chosen keys (default for
    absent ones), write them as JSON lines, then store and return the mean
    price per brand."""
    out_root = out_root or work_dir(spark, "products")
    records = kept_product_columns(spark, root, keys, missing, os.path.join(out_root, "products.jsonl"))
    result = brand_prices(records, missing)
    stored = W.replace_table(result.coalesce(1), table, os.path.join(out_root, table))
    return stored.orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last())


def registry_pull_counts(spark: SparkSession, root: str, missing: str = "Not available") -> DataFrame:
    """Download count of every registry response: text with a default for an
    absent member, and as bigint when it is a whole number."""
    df = read_table(spark, root, "registry_responses")
    text, as_int = P.object_member("body", "pull_count", missing)
    return df.select("response_id", "repository", "fetched_at", text.alias("downloads"), as_int.alias("pull_count"))


# --- SQL statements of the same results (DuckDB JSON functions) --------------

_ELEMENTS_SQL = """
WITH p AS (
  SELECT payload_id, CAST(body AS JSON) AS j FROM product_payloads WHERE json_valid(body)),
l AS (
  SELECT payload_id,
         CASE WHEN json_type(j) = 'ARRAY' THEN j
              WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.products') = 'ARRAY' THEN json_extract(j, '$.products')
         END AS arr
  FROM p),
e AS (
  SELECT payload_id, CAST(pos AS INTEGER) AS position, json_extract(arr, '$[' || pos || ']') AS e
  FROM (SELECT payload_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos FROM l WHERE arr IS NOT NULL))
"""


def _member_text(key: str, missing: str = "N/A") -> str:
    return f"""CASE WHEN json_type(e) <> 'OBJECT' OR json_extract(e, '$.{key}') IS NULL THEN '{missing}'
            WHEN json_type(e, '$.{key}') = 'NULL' THEN NULL
            WHEN json_type(e, '$.{key}') = 'VARCHAR' THEN json_extract_string(e, '$.{key}')
            ELSE CAST(json_extract(e, '$.{key}') AS VARCHAR) END"""


EXPLODE_PRODUCT_RECORDS_SQL = _ELEMENTS_SQL + """
SELECT payload_id, position,
  CASE WHEN json_type(e) = 'OBJECT' THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS product_id,
  CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.title') END AS title,
  CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.category') END AS category,
  CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.brand') END AS brand,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR')
       THEN TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) END AS price,
  CASE WHEN json_type(e) = 'OBJECT' THEN TRY_CAST(json_extract_string(e, '$.rating') AS DOUBLE) END AS rating,
  CASE WHEN json_type(e) = 'OBJECT' THEN TRY_CAST(json_extract_string(e, '$.stock') AS BIGINT) END AS stock,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.tags') = 'ARRAY'
       THEN CAST(json_extract(e, '$.tags') AS VARCHAR[]) END AS tags
FROM e
"""

CURRENT_PRODUCT_CATALOG_SQL = f"""
SELECT product_id, title, category, brand, price, rating, stock, tags, payload_id, fetched_at, times_seen
FROM (SELECT r.*, p.fetched_at, count(*) OVER (PARTITION BY product_id) AS times_seen,
             row_number() OVER (PARTITION BY product_id ORDER BY p.fetched_at DESC, payload_id DESC, position DESC) AS k
      FROM ({EXPLODE_PRODUCT_RECORDS_SQL}) r JOIN product_payloads p USING (payload_id) WHERE product_id IS NOT NULL)
WHERE k = 1
"""

KEPT_PRODUCT_COLUMNS_SQL = _ELEMENTS_SQL + f"""
SELECT payload_id, position, {_member_text("brand")} AS brand, {_member_text("price")} AS price FROM e
"""

PRODUCT_BRAND_PRICES_SQL = _ELEMENTS_SQL + f"""
, k AS (SELECT {_member_text("brand")} AS brand, {_member_text("price")} AS price FROM e)
SELECT brand, round(sum(TRY_CAST(price AS DECIMAL(38, 18))) / count(TRY_CAST(price AS DECIMAL(38, 18))), 2)
       AS avg_price
FROM k GROUP BY brand ORDER BY avg_price DESC NULLS LAST, brand ASC NULLS LAST
"""

REGISTRY_PULL_COUNTS_SQL = """
WITH r AS (SELECT *, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                          THEN CAST(body AS JSON) END AS j FROM registry_responses)
SELECT response_id, repository, fetched_at,
  CASE WHEN j IS NULL THEN NULL
       WHEN json_extract(j, '$.pull_count') IS NULL THEN 'Not available'
       WHEN json_type(j, '$.pull_count') = 'NULL' THEN NULL
       WHEN json_type(j, '$.pull_count') = 'VARCHAR' THEN json_extract_string(j, '$.pull_count')
       ELSE CAST(json_extract(j, '$.pull_count') AS VARCHAR) END AS downloads,
  CASE WHEN j IS NULL THEN NULL
       WHEN json_type(j, '$.pull_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.pull_count') AS BIGINT)
       WHEN json_type(j, '$.pull_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.pull_count'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.pull_count') AS BIGINT) END AS pull_count
FROM r
"""
