"""Product payloads and registry responses against a plain-Python reading."""

from __future__ import annotations

import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cabstack.plans import json_jobs
from cabstack.sources import payloads as P

# Payload bodies made up for the test: an envelope, a bare array, a truncated
# body, an empty list, a non-object element and every brand/price variant.
BODIES = [
    (1, '{"products": [{"id": 1, "brand": "Acme", "price": 10}, {"id": 2, "price": "7.5"}], "total": 2}'),
    (2, '[{"id": 3, "brand": null, "price": null}, {"id": 4, "brand": " acme", "price": 12.5, "tags": ["a"]}, 5]'),
    (3, '{"products": [{"id": 5, "brand": "Acme"'),
    (4, '{"products": [], "total": 0}'),
    (5, '{"items": [{"id": 6}]}'),
    (6, '[{"id": 7, "brand": "Acme", "price": "N/A"}, {"id": 8, "brand": "Acme", "price": 1.005}]'),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(BODIES, "payload_id bigint, body string")


def test_explode_made_up(spark, payloads):
    rows = P.typed_products(P.product_elements(payloads)).orderBy("payload_id", "position").collect()
    got = [(r.payload_id, r.position, r.product_id, r.brand, r.price, r.tags) for r in rows]
    assert got == [(1, 0, 1, "Acme", 10.0, None), (1, 1, 2, None, 7.5, None),
                   (2, 0, 3, None, None, None), (2, 1, 4, " acme", 12.5, ["a"]), (2, 2, None, None, None, None),
                   (6, 0, 7, "Acme", None, None), (6, 1, 8, "Acme", 1.005, None)]


def test_absent_is_not_null(spark, payloads):
    rows = P.kept_columns(P.element_texts(payloads), ["brand", "price"]).orderBy("payload_id", "position")
    got = [(r.payload_id, r.position, r.brand, r.price) for r in rows.collect()]
    assert got == [(1, 0, "Acme", "10"), (1, 1, "N/A", "7.5"), (2, 0, None, None), (2, 1, " acme", "12.5"),
                   (2, 2, "N/A", "N/A"), (6, 0, "Acme", "N/A"), (6, 1, "Acme", "1.005")]


def test_brand_means_round_half_away_from_zero(spark, payloads):
    recs = P.kept_columns(P.element_texts(payloads), ["brand", "price"])
    got = {r.brand: r.avg_price for r in json_jobs.brand_prices(recs).collect()}
    # Acme: 10 and 1.005 -> 5.5025 -> 5.50; ' acme' 12.5; N/A: 7.5 (price text); NULL brand: no price
    assert got == {"Acme": 5.5, " acme": 12.5, "N/A": 7.5, None: None}


def _py_elements(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return []
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict) and isinstance(doc.get("products"), list):
        return doc["products"]
    return []


def test_product_counts_match_python(spark, sf001):
    pdf = spark.read.parquet(os.path.join(sf001, "product_payloads.parquet")).toPandas()
    want = sorted((int(pid), i) for pid, body in zip(pdf.payload_id, pdf.body) for i, _ in enumerate(_py_elements(body)))
    got = sorted((r.payload_id, r.position) for r in json_jobs.explode_product_records(spark, sf001).collect())
    assert got == want


def test_brand_prices_match_python(spark, sf001, scratch):
    pdf = spark.read.parquet(os.path.join(sf001, "product_payloads.parquet")).toPandas()
    groups: dict = {}
    for body in pdf.body:
        for e in _py_elements(body):
            brand = e.get("brand", "N/A") if isinstance(e, dict) else "N/A"
            price = e.get("price", "N/A") if isinstance(e, dict) else "N/A"
            g = groups.setdefault(brand, [])
            if price is None or price == "N/A" or isinstance(price, bool):
                continue
            try:
                g.append(Decimal(str(price)))
            except ArithmeticError:
                continue
    want = {b: (float((sum(v) / len(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if v else None)
            for b, v in groups.items()}
    got = {r.brand: r.avg_price for r in json_jobs.product_brand_prices(spark, sf001, out_root=scratch).collect()}
    assert got == want


def test_registry_matches_python(spark, sf001):
    pdf = spark.read.parquet(os.path.join(sf001, "registry_responses.parquet")).toPandas()
    want = {}
    for rid, body in zip(pdf.response_id, pdf.body):
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            want[int(rid)] = (None, None)
            continue
        if "pull_count" not in doc:
            want[int(rid)] = ("Not available", None)
            continue
        v = doc["pull_count"]
        if v is None:
            want[int(rid)] = (None, None)
        elif isinstance(v, str):
            want[int(rid)] = (v, int(v) if v.isdigit() else None)
        else:
            want[int(rid)] = (str(v), v if isinstance(v, int) else None)
    got = {r.response_id: (r.downloads, r.pull_count) for r in json_jobs.registry_pull_counts(spark, sf001).collect()}
    assert got == want


def test_json_field_default_for_absent_member(spark):
    from cabstack.functions.expressions import json_field
    # made-up API responses
    df = spark.createDataFrame([('{"pull_count": 5}',), ('{"stars": 1}',), ('{"pull_count": null}',), ("oops",)],
                               "payload string")
    got = [r[0] for r in df.select(json_field("payload", "pull_count", "Not available")).collect()]
    assert got == ["5", "Not available", None, None]
