"""Embedding links and web archives against brute force, on rows made up for these tests."""

import base64
import gzip
import hashlib

import numpy as np
import pytest

from shelfwise.llm import embedding_dedup, groups, warc
from shelfwise.session import fresh_path


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows, n = [], 0
    for c in centres:
        for _ in range(rng.integers(1, 12)):
            rows.append((n, (c + rng.normal(size=16) * 0.12).tolist(), int(n % 2), "clash"))
            n += 1
    nan, zero = [float("nan")] + [1.0] * 15, [0.0] * 16
    odd = [(None, 0), (nan, 0), (zero, 0), ([1.0, None], 0), (rows[0][1], None), ([1.0, 2.0], 0), ([2.0, 4.0], 0), ([], 1)]
    rows += [(n + i, v, label, "clash") for i, (v, label) in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")
    got = {r["vec_id"]: r for r in embedding_dedup.link_embeddings(table).collect()}
    x = np.array([r[1] for r in rows[:n]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n]])
    close = (x @ x.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(close, False)
    component = groups.local_components(n, *np.nonzero(close))
    assert close.sum() > 50 and len(got) == len(rows)
    assert [got[i]["n_links"] for i in range(n)] == close.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(n)] == component.tolist()
    assert [got[n + i]["n_links"] for i in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert embedding_dedup.link_embeddings(table.limit(0)).count() == 0


def test_large_groups_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(groups, "CHUNK_MEMBERS", 7)
    rows = [(i, [1.0, i / 1e6], 0) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.link_embeddings(table).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(49, 0)}


PAGES = [
    (3, "http://b.example/x", "same"), (1, "https://A.b.example/y?q=1#z", "same"), (2, None, None), (4, "http://b.example/x", ""),
    (5, "bad url\r\nwith: breaks", "é" * 9000), (6, "http://b.example/x", "same"), (None, "http://c.example/", "same"),
]


@pytest.mark.parametrize("multiples", [embedding_dedup.MULTIPLES, (1,)])
def test_pairs_are_found_in_a_crowded_label(spark, monkeypatch, multiples):
    monkeypatch.setattr(embedding_dedup, "MULTIPLES", multiples)
    rng = np.random.default_rng(8)
    n, size, pairs = 6000, 64, 300
    centre = np.eye(size)[0]
    spread = rng.normal(size=(n, size)) / np.sqrt(size)
    x = centre + spread / 3
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:pairs] = x[pairs : 2 * pairs] + rng.normal(size=(pairs, size)) * 0.19 / np.sqrt(size)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = np.triu(x @ x.T >= 0.98, 1)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.link_embeddings(table).collect()}
    assert near.sum() > 200
    assert [got[i] for i in range(n)] == (near | near.T).sum(axis=1).tolist()


def test_archive_gives_every_record_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archive_pages(pages).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert got[page_id]["payload_bytes"] == len(payload)
        assert got[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None, 6: 1, None: None}
    assert got[3]["record_type"] == "revisit" and got[1]["record_type"] == "response"


def test_archives_are_plain_gzip_and_lookups_find_single_pages(spark):
    pages = spark.range(2500).selectExpr("id AS page_id", "concat('http://h', id % 5, '.example/p') AS url", "'t' AS html")
    archive, index = fresh_path(spark, "warc"), fresh_path(spark, "index")
    warc.write_archive(pages, archive, min_revisit_bytes=2)
    warc.build_index(spark, archive, index)
    files = [r["path"] for r in warc.list_files(spark, archive).collect()]
    text = b"".join(gzip.decompress(warc.open_file(f).readall()) for f in files)
    assert text.count(b"WARC/1.1\r\nWARC-Type: response") == 2500
    wanted = pages.filter("page_id IN (0, 1234, 2499)").select("url", "page_id")
    found = warc.read_records(warc.look_up(spark, index, wanted), archive).collect()
    assert sorted(r["page_id"] for r in found) == [0, 1234, 2499]
