"""The pages in these tests are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import tracemalloc
from itertools import repeat

import pytest
from pyspark.errors import PythonException

from scorebook.llm.queries import archived_pages
from scorebook.llm.urls import RULE_SCHEMA, filter_urls
from scorebook.llm.warc import (
    extract_http_redirects,
    build_page_records,
    read_chunks,
    resolve_records,
    warc_field,
    write_archives,
)
from scorebook.llm.warc_format import RecordHeader, decode_records, encode_record
from tests.llm.support import read_sample_rows, table, with_clashing_columns
from tests.support import collect_sorted_rows

WARC_RECORD_TEMPLATE = b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_round_trip_with_digests_and_revisit_records(spark, sample_dir, tmp_path):
    pages = [tuple(page.values()) for page in read_sample_rows(sample_dir, "pages")]
    pages += [
        (-1, None, None),
        (-2, "a\r\nWARC-Type: x", ""),
        (9000, "u", pages[0][2]),
        (9001, "u", "é" * 100_001),
    ]
    pages += [
        (9002, "u", "\r\n\r\n" + WARC_RECORD_TEMPLATE.decode()),
        (9003, "u", "é" * 100_001),
    ]
    table(spark, "pages", pages).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    output_dir = tmp_path / "odd name+100%"
    assert (
        collect_sorted_rows(archived_pages(spark, str(tmp_path), str(output_dir)))
        == expected
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert archive_bytes.count(("é" * 100_001).encode()) == 1
    assert (
        archive_bytes.count(
            f"WARC-Payload-Digest: sha1:{digest(('é' * 100_001).encode())}\r\n".encode()
        )
        == 2
    )
    with pytest.raises(FileExistsError):
        archived_pages(spark, str(tmp_path), str(output_dir))


def test_chunks_have_running_digests_and_can_be_rearchived(spark, tmp_path):
    html = "<p>ünïcode</p>" * 5
    rows = [
        (1, "a", html),
        (1, "a", html),
        (None, "b", html),
        (2, "c", "tiny"),
        (3, "d", "tiny"),
    ]
    pages_df = with_clashing_columns(
        table(spark, "pages", rows), "record_id", "payload"
    )
    write_archives(
        *build_page_records(pages_df, min_revisit_bytes=5, chunk_bytes=7),
        str(tmp_path / "first"),
    )
    chunks_df = read_chunks(spark, str(tmp_path / "first"), chunk_bytes=16)
    payload_prefix = b""
    for chunk in chunks_df.orderBy("record_id", "chunk_no").collect():
        payload_prefix = (payload_prefix if chunk.chunk_no else b"") + chunk.data
        assert len(chunk.data) <= 16 and (
            chunk.payload_bytes,
            chunk.payload_digest,
        ) == (len(payload_prefix), digest(payload_prefix))
    write_archives(chunks_df.filter("last"), chunks_df, str(tmp_path / "second"))
    records_df = resolve_records(read_chunks(spark, str(tmp_path / "second")))
    assert collect_sorted_rows(
        records_df.select(
            warc_field("WARC-Target-URI"), "record_type", "payload_digest"
        )
    ) == [
        ("a", "response", digest(html.encode())),
        ("b", "revisit", digest(html.encode())),
        ("c", "response", digest(b"tiny")),
        ("d", "response", digest(b"tiny")),
    ]


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    (tmp_path / "whole.warc").write_bytes(
        WARC_RECORD_TEMPLATE % 1 + WARC_RECORD_TEMPLATE % 2
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(WARC_RECORD_TEMPLATE % 3)
        + gzip.compress(WARC_RECORD_TEMPLATE % 4)[:-20]
    )
    (tmp_path / "short.warc").write_bytes(
        WARC_RECORD_TEMPLATE % 5 + (WARC_RECORD_TEMPLATE % 6)[:-7]
    )
    (tmp_path / "junk.warc").write_bytes(b"<html>")
    chunks = read_chunks(spark, str(tmp_path)).collect()
    assert sorted(chunk.record_id for chunk in chunks if chunk.last) == [
        f"<urn:x:{n}>" for n in (1, 2, 3, 5)
    ]
    corrupt_files = sorted(
        chunk.file.rpartition("/")[2] for chunk in chunks if chunk.error
    )
    assert corrupt_files == ["cut.warc.gz", "junk.warc", "short.warc"]


def test_streams_large_payload_with_bounded_memory(tmp_path):
    chunk_data, num_chunks = bytes(1 << 16), 1024
    header = RecordHeader(
        "WARC-Record-ID: <urn:x:1>\r\n",
        b"",
        len(chunk_data) * num_chunks,
        digest(chunk_data * num_chunks),
    )
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as file:
        file.writelines(encode_record(header, repeat(chunk_data, num_chunks), 1))
    with gzip.open(tmp_path / "large.warc.gz") as file:
        (last_chunk,) = (chunk for chunk in decode_records(file, 1 << 16) if chunk.last)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (last_chunk.fields, last_chunk.payload_digest, last_chunk.chunk_no) == (
        header.fields,
        header.payload_digest,
        num_chunks - 1,
    )
    assert peak_bytes < header.payload_bytes / 20


def test_encode_record_raises_on_missing_chunk():
    with pytest.raises(ValueError, match="do not make up"):
        list(encode_record(RecordHeader("", b"", 4, digest(b"abcd")), [b"ab"], 1))


def test_failed_write_leaves_no_partial_file(spark, tmp_path):
    headers_df, chunks_df = build_page_records(
        table(spark, "pages", [(1, "a", "three chunks")]), chunk_bytes=4
    )
    with pytest.raises(PythonException, match="do not make up"):
        write_archives(headers_df, chunks_df.filter("chunk_no != 1"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_blocks_propagate_to_source_pages_through_archived_redirects(spark, tmp_path):
    def make_response_record(url, status, header):
        message = f"HTTP/1.1 {status}\r\n{header}\r\n\r\n"
        fields = f"WARC-Target-URI: {url}\r\nContent-Type: application/http\r\nContent-Length: {len(message)}"
        return f"WARC/1.0\r\n{fields}\r\n\r\n{message}\r\n\r\n".encode()

    responses = [
        ("<http://short.test/0>", "301 Moved", "location: /1"),
        ("http://short.test/1", "308", "Location: http://bad.test/"),
        ("http://short.test/2", "201 Created", "Location: http://bad.test/"),
        ("http://short.test/3", "302 Found", "Content-Location: http://bad.test/"),
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(make_response_record(*parts) for parts in responses)
    )
    redirects_df = extract_http_redirects(
        read_chunks(spark, str(tmp_path), keep_data=False)
    )
    assert collect_sorted_rows(redirects_df) == [
        ("http://short.test/0", "/1"),
        ("http://short.test/1", "http://bad.test/"),
    ]
    pages_df = table(spark, "pages", [(n, f"http://short.test/{n}") for n in range(4)])
    result_df = filter_urls(
        pages_df,
        spark.createDataFrame([("block", "bad.test", "/")], RULE_SCHEMA),
        redirects_df,
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "block"),
        (2, "allow"),
        (3, "allow"),
    ]
