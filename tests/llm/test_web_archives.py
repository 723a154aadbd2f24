"""ARC-to-WARC conversion preserves content. Inputs are synthetic, and some are deliberately corrupted."""

import gzip
import io
from pathlib import Path
from random import Random

import pytest

from bookchit.llm import gzip_members
from bookchit.llm.arc import read_arc
from bookchit.llm.warc import build_gzip_record, read_records
from bookchit.llm.web_archives import list_archive_files, convert_arc_to_warc, read_warc
from tests.support import assert_rows_equal, make_df

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
CONTENT_WITH_FAKE_HEADERS = b"\x00\xff\r\n\r\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\nWARC/1.1\r\n"
# Base32-encoded SHA-1 digest of empty input.
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def make_arc_record(version, url, content, date="19961104142103"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 crawl.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_filedesc_record(version):
    return make_arc_record(
        version,
        "filedesc://crawl.arc",
        b"%d 0 Test Crawler\nURL IP-address Archive-date\n" % version,
    )


def test_filedesc_version_determines_header_format():
    data = b"".join(
        make_filedesc_record(v)
        + make_arc_record(v, f"http://v{v}.example/a b", CONTENT_WITH_FAKE_HEADERS)
        for v in (1, 2)
    )
    records = list(read_arc(io.BytesIO(data)))
    assert [
        (record.url, record.date, record.content_type, record.content)
        for record in records[1::2]
    ] == [
        (
            f"http://v{version}.example/a%20b",
            "1996-11-04T14:21:03Z",
            "text/html",
            CONTENT_WITH_FAKE_HEADERS,
        )
        for version in (1, 2)
    ]
    mismatched_stream = io.BytesIO(
        make_filedesc_record(2) + make_arc_record(1, "dns:x", b"y")
    )
    assert [record.problem for record in read_arc(mismatched_stream)] == [
        None,
        "bad header",
    ]


def test_reader_reports_corruption_and_continues():
    valid_record = make_arc_record(1, "http://a.example/", b"fine", date="199611041421")
    data = (
        make_filedesc_record(1)
        + make_arc_record(1, "http://b.example/", b"lost", date="19961304142103")
        + valid_record
        + valid_record[:-3]
    )
    assert [(record.content, record.problem) for record in read_arc(io.BytesIO(data))][
        1:
    ] == [
        (b"", "bad header"),
        (b"fine", None),
        (b"fi", "truncated"),
    ]
    truncated_stream = io.BytesIO(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    assert [record.problem for record in read_arc(truncated_stream)] == [
        None,
        "bad compression",
    ]


def make_gzip_members():
    contents = [HTTP_HEADER + Random(i).randbytes(i) + b"text " * i for i in range(100)]
    return contents, [
        gzip.compress(make_arc_record(1, "http://a.example/", content))
        for content in contents
    ]


@pytest.mark.parametrize("victim", [0, 2, 99])
def test_corrupt_byte_in_gzip_member_affects_at_most_that_record(victim):
    contents, members = make_gzip_members()
    for offset in range(len(members[victim])):
        corrupted = bytearray(members[victim])
        corrupted[offset] ^= 0x55
        records = list(
            read_arc(
                io.BytesIO(
                    b"".join([*members[:victim], corrupted, *members[victim + 1 :]])
                )
            )
        )
        if (
            valid_contents := [
                record.content for record in records if not record.problem
            ]
        ) != contents:
            assert valid_contents == contents[:victim] + contents[victim + 1 :]
            assert ("bad compression", len(corrupted)) in [
                (record.problem, record.skipped_bytes) for record in records
            ]


def test_gzip_payload_in_corrupt_member_is_not_parsed_as_next_member():
    contents, members = make_gzip_members()
    outer_member = (
        gzip.compress(
            make_arc_record(1, "http://b.example/", gzip.compress(b"inner")),
            compresslevel=0,
        )[:-1]
        + b"\x01"
    )
    records = list(
        read_arc(
            io.BytesIO(
                outer_member + members[1] + b"\0\0junk" + members[2] + bytes(700)
            )
        )
    )
    assert [record.content or record.skipped_bytes for record in records] == [
        len(outer_member),
        contents[1],
        6,
        contents[2],
    ]


def test_gzip_members_can_split_records_or_exceed_buffer_size(monkeypatch):
    monkeypatch.setattr(gzip_members, "HELD_BYTES", 300)
    contents, members = make_gzip_members()
    uncompressed = gzip.decompress(b"".join(members))
    for size in (77, len(uncompressed)):
        compressed = b"".join(
            gzip.compress(uncompressed[start : start + size])
            for start in range(0, len(uncompressed), size)
        )
        assert [
            record.content for record in read_arc(io.BytesIO(compressed))
        ] == contents
    recovered = [
        record.content
        for record in read_arc(io.BytesIO(compressed[: len(compressed) // 2]))
        if not record.problem
    ]
    assert len(recovered) > 50 and recovered == contents[: len(recovered)]


def test_catalog_reports_skipped_bytes(spark, tmp_path):
    _, members = make_gzip_members()
    members[2] = members[2][:30] + b"?" + members[2][31:]
    (tmp_path / "crawl" / "a+b 100%").mkdir(parents=True)
    (tmp_path / "crawl" / "a+b 100%" / "_1.arc.gz").write_bytes(b"".join(members))
    catalog_df = convert_arc_to_warc(
        list_archive_files(spark, f"{tmp_path}/crawl"), f"{tmp_path}/warc"
    )
    errors_df = catalog_df.filter("problem IS NOT NULL").select(
        "ordinal", "problem", "skipped_bytes"
    )
    assert_rows_equal(errors_df, [(2, "bad compression", len(members[2]))])
    assert read_warc(catalog_df).count() == 99


def test_rejects_corrupt_warc_record():
    uncompressed = gzip.decompress(
        build_gzip_record({"WARC-Type": "resource"}, b"payload")
    )
    assert [block for _, block in read_records(io.BytesIO(uncompressed * 2))] == [
        b"payload"
    ] * 2
    for corrupted in (
        uncompressed.replace(b"payload", b"paylord"),
        uncompressed[:-6],
        b"junk\n" + uncompressed,
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupted)))


def test_conversion_deduplicates_payloads_and_is_deterministic(cluster_like, tmp_path):
    crawl_dir = tmp_path / "old crawl"
    large_payload = bytes(range(256)) * 20_000
    crawl_dir.mkdir()
    v1_records = [
        make_filedesc_record(1),
        make_arc_record(
            1,
            "http://later.example/",
            HTTP_HEADER + CONTENT_WITH_FAKE_HEADERS,
            date="20000101000000",
        ),
        make_arc_record(1, "http://empty.example/", HTTP_HEADER),
        make_arc_record(1, "dns:later.example", CONTENT_WITH_FAKE_HEADERS),
    ]
    v2_records = [
        make_filedesc_record(2),
        make_arc_record(
            2, "http://earlier.example/", HTTP_HEADER + CONTENT_WITH_FAKE_HEADERS
        ),
        make_arc_record(2, "http://empty.example/", HTTP_HEADER),
        make_arc_record(2, "http://large.example/", HTTP_HEADER + large_payload),
        b"no header\n",
    ]
    (crawl_dir / "one.arc").write_bytes(b"".join(v1_records))
    (crawl_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    files_df = list_archive_files(cluster_like, str(crawl_dir))
    archives_df = (
        files_df.union(files_df)
        .union(make_df(cluster_like, "path string", [(None,)]))
        .selectExpr("*", "1 AS source")
    )
    catalog_df = convert_arc_to_warc(
        archives_df, str(tmp_path / "warc"), min_revisit_bytes=1
    )
    records = read_warc(catalog_df).filter("record_type != 'warcinfo'").collect()
    url_by_id = {record.record_id: record.url for record in records}
    assert_rows_equal(
        [
            (
                record.url,
                record.record_type,
                url_by_id.get(record.refers_to),
                bytes(record.payload),
            )
            for record in records
        ],
        [
            ("http://earlier.example/", "response", None, CONTENT_WITH_FAKE_HEADERS),
            ("http://later.example/", "revisit", "http://earlier.example/", b""),
            ("http://empty.example/", "response", None, b""),
            ("http://empty.example/", "response", None, b""),
            ("http://large.example/", "response", None, large_payload),
            ("dns:later.example", "resource", None, CONTENT_WITH_FAKE_HEADERS),
        ],
    )
    assert {record.payload_digest for record in records if "empty" in record.url} == {
        EMPTY_DIGEST
    }
    assert {record.http_head for record in records} == {
        HTTP_HEADER.decode(),
        "",
    } and len(url_by_id) == 6
    errors_df = catalog_df.filter("problem IS NOT NULL").select(
        "ordinal", "problem", "skipped_bytes"
    )
    assert_rows_equal(errors_df, [(4, "bad header", len(v2_records[-1]))])
    convert_arc_to_warc(files_df, str(tmp_path / "again"), min_revisit_bytes=1)
    for file in (tmp_path / "warc").glob("*.warc.gz"):
        assert file.read_bytes() == Path(tmp_path, "again", file.name).read_bytes()


def test_empty_archive_list_produces_no_records(spark, tmp_path):
    assert read_warc(
        convert_arc_to_warc(make_df(spark, "path string", []), str(tmp_path))
    ).isEmpty()
