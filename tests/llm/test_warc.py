from __future__ import annotations

import hashlib
import random

from orderflow.llm.warc import read_archives, write_archives
from orderflow.session import run_dir

from .corpora import prose


def pages(seed: int) -> list[tuple]:
    """Made-up pages; some hold text that looks like the start of a record."""
    rng = random.Random(seed)
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 4\r\n\r\nab\r\n\r\n\r\n"
    long = [prose(rng, 300) for _ in range(5)]
    texts = [None, "", "short", "short", "WARC/1.1\r\n", fake, fake * 20, f"{long[0]}{fake}WARC/1.1\r\nWARC/1.1\r\n", "\r\n\r\nx\r\n\r\n", "漢字" * 900]
    texts += long + long + [long[0]] * 30 + [prose(rng, 50) for _ in range(40)]
    ids = rng.sample(range(10_000), len(texts))
    return [(i, rng.choice((None, f"http://a.example/{i}", "http://b.example/é?a b\r\nContent-Length: 3")), t) for i, t in zip(ids, texts)]


def expected(rows: list[tuple]) -> set[tuple]:
    last: dict[bytes, int] = {}
    payloads = {i: (html or "").encode() for i, _, html in rows}
    for i, data in payloads.items():
        last[data] = max(i, last.get(data, i))
    out = set()
    for i, data in payloads.items():
        to = last[data] if len(data) >= 1000 and last[data] != i else None
        out.add((i, len(data), hashlib.sha1(data).hexdigest(), "response" if to is None else "revisit", to))
    return out


def test_records_come_back_whole(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = pages(1)
    path = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3), path)
    try:
        for cut in (size, "20000b"):  # whole files, and many blocks of each
            spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
            found = read_archives(spark, path).collect()
            assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected(rows)
            assert len(found) == len(rows)
            kept = {r.page_id: r.payload for r in found if r.record_type == "response"}
            assert kept == {i: (html or "").encode() for i, _, html in rows if i in kept}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_records_do_not_depend_on_how_later_scans_cut_the_files(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = pages(2)
    path = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3), path)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
        found = read_archives(spark, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000b")
        found = found.collect()
        assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected(rows)
        assert len(found) == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_no_rows_and_rows_without_id(spark):
    path = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
    path = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([(None, None, "x" * 2000), (5, None, "x" * 2000), (5, None, "x" * 2000)], "page_id long, url string, html string"), path)
    found = read_archives(spark, path)
    assert sorted((r.page_id or 0, r.record_type) for r in found.collect()) == [(0, "response"), (5, "response"), (5, "response")]
