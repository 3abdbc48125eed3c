"""Vector links and archive conversion on small rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstack.llm import vector_links, web_archive


@pytest.mark.parametrize("piece", [2048, 20])
def test_vector_links_equal_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(vector_links, "PIECE", piece)  # also with cells cut into pieces
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    made = [(centres[i % 12] + draw.normal(size=16) * (0.12 if i % 3 else 0.4)).tolist() for i in range(150)]
    made += [made[0], made[0], (np.array(made[1]) * 1e30).tolist(), [0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [1.0, 0.0], [2.0, 0.0]]
    rows = [(i, v, None if i == 7 else i % 2 if i < 150 else 0) for i, v in enumerate(made)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}

    def linked(a, b):
        (_, x, p), (_, y, q) = rows[a], rows[b]
        if a == b or p is None or p != q or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.array(x) / max(map(abs, x), default=1) if any(x) else np.array(x), np.array(y) / max(map(abs, y), default=1) if any(y) else np.array(y)
        return bool(x.any() and y.any() and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98)
    near = {i: [j for j in range(len(rows)) if linked(i, j)] for i in range(len(rows))}
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[i], *(root[j] for j in near[i])) if near[i] else i for i in range(len(rows))]
    assert got == {i: (len(near[i]), root[i], root[i] == i) for i in range(len(rows))}
    assert sum(map(len, near.values())) > 50


def test_links_at_the_limit_are_found_for_blocks_of_unequal_size(spark):
    draw, rows = np.random.default_rng(8), []
    for i in range(60):  # pairs just above the limit, each with a label of its own
        a, b = np.linalg.qr(draw.normal(size=(100, 2)))[0].T
        rows += [(2 * i, a.tolist(), i), (2 * i + 1, (0.9801 * a + np.sqrt(1 - 0.9801 ** 2) * b).tolist(), i)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert [r.n_links for r in got] == [1] * 120 and sorted(r.vec_id for r in got if r.kept) == list(range(0, 120, 2))


def test_vectors_far_from_all_others_stay_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PIECE", 500)  # several pieces
    made = np.random.default_rng(3).normal(size=(3000, 64))
    made[1::1000] = made[::1000] + made[1::1000] * 0.01
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int")
    keyed = vector_links._with_keys(rows).withColumns({"node": F.col("vec_id"), "copies": F.lit(1)})
    asked = vector_links._candidates(keyed, 0.98).join(keyed, ["label", "key"]).select("node").collect()
    assert {r.node for r in asked} >= {0, 1, 1000, 1001, 2000, 2001} and len(asked) < 100


def archive(version: int, captures) -> bytes:
    intro = f"{version} 0 Test\nfields\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(intro) + intro
    for url, date, block in captures:
        middle = b"" if version == 1 else b"200 - - 0 t.arc "
        out += b"\n%s 1.2.3.4 %s text/html %s%d\n" % (url.encode(), date.encode(), middle, len(block)) + block
    return out


def test_archives_survive_the_conversion(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s"
    body = "é\n\nWARC/1.1\r\n\r\nhttp://x 1.2.3.4 2020 text/html 3\n".encode()  # looks like a record's start
    bodies = [body, b"", body, bytes(range(256)), b"", b"z" * 500_000]
    captures = [(f"http://a/{i} b", f"2020010100000{i}", http % (len(b), b)) for i, b in enumerate(bodies)]
    archives = spark.createDataFrame([(archive(1, captures[:3]),), (archive(2, captures[3:]),), (None,), (b"",)], "content binary")
    web_archive.write_warc(archives, f"{scratch}/warc", order=F.col("date"))
    got = sorted(web_archive.read_warc(spark, f"{scratch}/warc").collect(), key=lambda r: r.uri)
    assert [r.payload_bytes for r in got] == list(map(len, bodies))
    assert [r.payload_digest for r in got] == list(map(web_archive.digest, bodies))
    assert [r.record_type for r in got] == ["response", "response", "revisit", "response", "revisit", "response"]
    assert (got[2].refers_to, got[4].refers_to) == (got[0].record_id, got[1].record_id)


def test_damaged_archives_are_refused():
    whole = archive(1, [("http://a", "20200101000000", b"abc")])
    for damaged in (whole[:-1], whole + b"\nnot a record line\n"):
        with pytest.raises(ValueError):
            list(web_archive.arc_records(damaged))
