"""Vector and archive operators against brute force on small tables."""

from __future__ import annotations

import hashlib

import numpy as np

from stratus.llm import vector_duplicates, vector_search, vectors as vector_helpers, web_archives

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors() -> list[tuple]:
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(300, 24))
    rows[100:160] = rows[0] + draw.normal(size=(60, 24)) * 0.15
    rows[160:170] = rows[1]
    out = [(i, [float(x) for x in np.float32(r)], i % 3 if i < 100 else 0) for i, r in enumerate(rows)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3, []]
    return out + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, out[5][1], None)]


def unit_rows() -> tuple[list[int], np.ndarray, list]:
    good = [r for r in vectors() if r[0] < 1000 or r[0] == 2000]
    x = np.array([r[1] for r in good])
    return [r[0] for r in good], x / np.linalg.norm(x, axis=1, keepdims=True), [r[2] for r in good]


def test_vector_links_equal_all_pairs(spark):
    ids, x, labels = unit_rows()
    near = x @ x.T >= 0.98
    want = {i: 0 for i, *_ in vectors()}
    want |= {ids[i]: sum(bool(near[i, j]) and i != j and labels[i] is not None and labels[i] == labels[j]
                         for j in range(len(ids))) for i in range(len(ids))}
    table = spark.createDataFrame(vectors(), SCHEMA)
    for rows in (4096, 20):
        found = vector_duplicates.link_vectors(table, list_rows=5, block_rows=rows).collect()
        assert {r.vec_id: r.n_links for r in found} == want
        assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in found)
    assert vector_duplicates.link_vectors(table.limit(0)).count() == 0


def test_search_finds_most_nearest_vectors(spark):
    ids, x, _ = unit_rows()
    table = spark.createDataFrame(vectors(), SCHEMA)
    found = vector_search.search(table, table.where("vec_id % 50 = 0"), list_rows=40).collect()
    hits = total = 0
    for q in [i for i, v in enumerate(ids) if v % 50 == 0]:
        scores = x @ x[q]
        best = sorted((-scores[j], ids[j]) for j in range(len(ids)) if j != q)[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == ids[q])
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[ids.index(v)]) < 1e-9 for _, v, s in own)
        hits, total = hits + len({v for _, v in best} & {v for _, v, _ in own}), total + 5
    assert hits >= 0.9 * total
    assert vector_search.search(table.limit(0), table.limit(0)).count() == 0


def test_search_visits_most_of_many_lists(spark):
    x = np.float32(np.random.default_rng(6).normal(size=(3000, 96)))
    table = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(x)], SCHEMA)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = vector_search.search(table, table.where("vec_id % 60 = 0"), sample=1000, list_rows=3, block_rows=30).collect()
    near = {(q, int(v)) for q in range(0, 3000, 60) for v in np.argsort(-(x @ x[q]))[1:6]}
    assert len(found) == len(near) == 250
    assert len(near & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(near)


def test_copies_of_a_vector_are_drawn_once(spark):
    table = spark.createDataFrame([([1.0, 2.0],)] * 200 + [([2.0, 1.0],)], "embedding array<float>")
    assert len(vector_helpers.sampled(table, "embedding", 2, 10)) == 2


def test_vectors_of_every_length_count(spark):
    rows = [(i, [1.0, float(i)], 0) for i in range(3)] + [(i, [1.0, 2.0, 3.0], 0) for i in (7, 8)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {r.vec_id: r.n_links for r in vector_duplicates.link_vectors(table).collect()} == {0: 0, 1: 0, 2: 0, 7: 1, 8: 1}
    found = vector_search.search(table, table.where("vec_id in (0, 7)")).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(0, 1, 1), (0, 2, 2), (7, 1, 8)}


def test_archives_read_back_whatever_the_split(spark, scratch):
    html = [None, "", "short", "<p>é</p>" * 500, "x" * 99, "y" * 100, "y" * 100, "x" * 99, "<p>é</p>" * 500]
    pages = spark.createDataFrame([(i, f"http://e.example/{i} ü", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = web_archives.write_archives(pages, f"{scratch}/archives", file_bytes=600)
    for size in (50, 1 << 20):
        found = {r.page_id: r for r in web_archives.read_archives(archives, range_bytes=size).collect()}
        assert sorted(found) == list(range(len(html)))
        for i, text in enumerate(html):
            data, first = (text or "").encode(), html.index(text)
            refers = first if len(data) >= 100 and first != i else None
            r = found[i]
            assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), refers)
            assert r.record_type == ("response" if refers is None else "revisit")
            assert refers is not None or bytes(r.payload) == data
    assert web_archives.write_archives(pages.limit(0), f"{scratch}/none").count() == 0
