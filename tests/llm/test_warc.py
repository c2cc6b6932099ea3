import base64
import gzip
import hashlib
import random

from pyarrow.fs import FileSystem

from tablewright.llm import warc
from tablewright.session import run_folder

# Made-up pages for the test.
LONG = "".join(random.Random(1).choice("abcé\r\n<>") for _ in range(70_000))
PAGES = [(5, "http://a/é b\n", "same"), (3, "http://b", "same"), (9, None, "same"), (1, "u", None), (2, "u", ""), (7, "u", LONG), (8, "u", "x\r\n\r\nWARC/1.1"), (3, "again", "same"), (None, "v", "same"), (None, None, "alone")]


def test_round_trip_in_small_chunks(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as sha1", "2 as length")
    archives = warc.write_archives(warc.payload_chunks(pages, chunk_bytes=1000), run_folder(spark, "warc_test")).cache()
    rows = warc.read_archives(archives, chunk_bytes=777).collect()
    last = [r for r in rows if r.is_last]
    assert len(last) == len(PAGES)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    got = sorted((str(r.page_id), r.bytes_so_far, r.digest_so_far, r.record_type, r.refers_to) for r in last)
    first = {"same": 3, "": 1}
    want = []
    for page, _, html in PAGES:
        refers = first.get(html or "")
        refers = None if refers == page else refers
        want.append((str(page), len((html or "").encode()), digest(html), "revisit" if refers is not None else "response", refers))
    assert got == sorted(want, key=lambda x: tuple(map(str, x))) or sorted(map(str, got)) == sorted(map(str, want))
    body = b"".join(r.data for r in sorted((r for r in rows if r.page_id == 7), key=lambda r: r.chunk_no))
    assert body.decode() == LONG
    assert max(len(r.data) for r in rows) == 777


def test_files_are_plain_gzip_members(spark):
    pages = spark.createDataFrame([(1, "http://a", "body")], "page_id long, url string, html string")
    path = warc.write_archives(warc.payload_chunks(pages), run_folder(spark, "warc_test")).first().path
    files, name = FileSystem.from_uri(path)
    text = gzip.decompress(files.open_input_stream(name, compression=None).read())
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"\r\n\r\nbody\r\n\r\n")


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(warc.payload_chunks(pages), run_folder(spark, "warc_test"))).collect() == []


def test_short_payloads_can_be_kept_whole(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    assert {r.refers_to for r in warc.payload_chunks(pages, min_revisit_bytes=3).collect()} == {None}
