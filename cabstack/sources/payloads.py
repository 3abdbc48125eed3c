"""JSON API payloads: product lists and container-registry responses.

Bodies are parsed with ``try_parse_json`` into VARIANT values, which keep the
difference between an absent member (SQL NULL from ``variant_get``) and an
explicit JSON null (``is_variant_null``) - a struct schema would lose it.
Unparseable bodies read as NULL and give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Member kept when the caller names none.
DEFAULT_MISSING = "N/A"


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def _wrapped(body: Column) -> Column:
    """A body as the only element of an array: JSON functions ignore text after a value, but
    within brackets it breaks the array or adds elements."""
    return F.concat(F.lit("["), body, F.lit("]"))


def product_list(body: str | Column = "body") -> Column:
    """array<variant>: the body when it is an array, else its ``products`` member
    when that is an array, else NULL."""
    parsed = _get(F.try_parse_json(_wrapped(F.col(body) if isinstance(body, str) else body)), "$", "array<variant>")
    v = F.when(F.size(parsed) == 1, parsed[0])
    return F.coalesce(_get(v, "$", "array<variant>"), _get(v, "$.products", "array<variant>"))


def product_elements(payloads: DataFrame, *also: str) -> DataFrame:
    """One row per element of every payload's product list: payload_id, the
    payload's columns ``also``, position (0-based) and the element as VARIANT ``e``."""
    return payloads.select("payload_id", *also, F.posexplode(product_list("body")).alias("position", "e")) \
        .withColumn("position", F.col("position").cast("int"))


def typed_products(elements: DataFrame) -> DataFrame:
    """Typed product columns after those that came with the element; a path into a
    non-object element reads as NULL, so such elements keep only the latter."""
    e = F.col("e")

    def g(path, typ):
        return _get(e, path, typ)
    return elements.select(
        *(c for c in elements.columns if c != "e"),
        g("$.id", "bigint").alias("product_id"),
        g("$.title", "string").alias("title"),
        g("$.category", "string").alias("category"),
        g("$.brand", "string").alias("brand"),
        F.when(F.schema_of_variant(g("$.price", "variant")) != "BOOLEAN", g("$.price", "double")).alias("price"),
        g("$.rating", "double").alias("rating"),
        g("$.stock", "bigint").alias("stock"),
        g("$.tags", "array<string>").alias("tags"),
    )


def element_texts(payloads: DataFrame) -> DataFrame:
    """One row per element of every payload's product list: payload_id,
    position (0-based) and the element's JSON text ``t``.  The JSON reader
    keeps each member's value as text, numbers printed as JSON numbers."""
    body = F.col("body")
    as_array = F.from_json(body, T.ArrayType(T.StringType()))
    in_envelope = F.from_json(body, T.StructType([T.StructField("products", T.ArrayType(T.StringType()))]))
    whole = F.size(F.from_json(_wrapped(body), T.ArrayType(T.StringType()))) == 1
    items = F.when(whole, F.coalesce(as_array, in_envelope["products"]))
    return (payloads.select("payload_id", F.posexplode(items).alias("position", "t"))
            .withColumn("position", F.col("position").cast("int")))


def kept_columns(texts: DataFrame, keys: list[str], missing: str = DEFAULT_MISSING) -> DataFrame:
    """payload_id, position, then one text column per kept key: ``missing`` when
    the element lacks the key, NULL when its value is JSON null, else the
    value as text."""
    m = F.from_json(F.col("t"), T.MapType(T.StringType(), T.StringType()))

    def kept(key):
        present = F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))
        return F.when(present, m.getItem(key)).otherwise(F.lit(missing))

    return texts.select("payload_id", "position", *[kept(k).alias(k) for k in keys])


def object_member(body: str | Column, key: str, missing: str) -> tuple[Column, Column]:
    """(text, bigint) of one member of a JSON object body.

    Text is ``missing`` when the object lacks the member, NULL when it is JSON
    null, else its value as text; the bigint form is set for integer numbers
    and digit strings.  Bodies that are empty or not objects give NULLs."""
    v = F.try_parse_json(F.col(body) if isinstance(body, str) else body)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    m = F.try_variant_get(v, f'$["{key}"]', "variant")
    txt = F.coalesce(F.try_variant_get(m, "$", "string"), F.to_json(m))
    text = (F.when(~is_obj, F.lit(None).cast("string"))
            .when(m.isNull(), F.lit(missing))
            .when(F.is_variant_null(m), F.lit(None).cast("string"))
            .otherwise(txt))
    kind = F.schema_of_variant(m)
    as_int = (F.when(~is_obj | m.isNull(), F.lit(None).cast("bigint"))
              .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL"),
                    F.when(txt.rlike(r"^-?[0-9]+$"), txt.try_cast("bigint")))
              .when(kind == "STRING", F.when(txt.rlike(r"^[0-9]+$"), txt.try_cast("bigint"))))
    return text, as_int
