import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import pytest

from claimsift.llm.kernels.warc_format import gzip_members
from claimsift.llm.warc import (
    assemble_captures,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.llm.corpus import generate_prose, table
from tests.support import collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00 WARC/1."
PAGES = [
    *(
        (page_id, f"http://a.example/{page_id}", "<p>common é</p>")
        for page_id in range(30)
    ),
    (40, "http://a.example/WARC/1.1 x\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    (41, None, None),
    (42, "", ""),
    (43, "http://é.example/?q#top", generate_prose(400_000, "long")),
    (44, "http://a.example/twice", "twice"),
    (44, "http://a.example/twice", "twice"),
    (None, "http://a.example/no-id", "twice"),
]


def make_pages_df(spark, pages):
    return table(
        spark,
        [dict(zip(("page_id", "url", "html"), page)) for page in pages],
        PAGE_SCHEMA,
    )


def extract_page_id(capture: dict | None) -> int | None:
    raw_id = capture and dict(capture["metadata"][0]["fields"]).get("page-id")
    return raw_id and int(raw_id)


def make_warc_record(
    record_type: str, record_id: str, *concurrent_to: str, block: bytes = b""
) -> bytes:
    links = "".join(
        f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_through_standard_warc_files(spark, as_if_large, tmp_path):
    archive_dir = tmp_path / "archives"
    write_warc(make_pages_df(spark, PAGES), str(archive_dir))

    n_records = 0
    for remaining in (file.read_bytes() for file in archive_dir.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and block.endswith(b"\r\n\r\n")
            )
            assert (
                int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
                == len(block) - 4
            )
            remaining = decompressor.unused_data
            n_records = n_records + 1
    assert n_records == 3 * len(PAGES)

    captures = collect_rows(
        resolve_revisits(assemble_captures(read_warc(spark, str(archive_dir))))
    )
    actual = Counter()
    for capture in captures:
        response = (capture["original"] or capture)["response"]
        assert response["record_type"] == "response" and response[
            "payload_bytes"
        ] == len(response["payload"])
        assert (
            response["payload_digest"]
            == base64.b32encode(hashlib.sha1(response["payload"]).digest()).decode()
        )
        assert [request["target_uri"] for request in capture["requests"]] == [
            capture["response"]["target_uri"]
        ]
        actual[
            extract_page_id(capture),
            response["payload"].decode(),
            extract_page_id(capture["original"]),
        ] += 1
    original_ids = {**dict.fromkeys(range(29), 29), 41: 42, None: 44}
    assert actual == Counter(
        (page_id, html or "", original_ids.get(page_id)) for page_id, _, html in PAGES
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [
        (1, None, "short"),
        (2, None, "short"),
        (3, None, "longer"),
        (4, None, "longer"),
    ]
    write_warc(
        make_pages_df(spark, pages), str(tmp_path / "archives"), min_revisit_bytes=6
    )
    type_counts = Counter(
        row.record_type
        for row in read_warc(spark, str(tmp_path / "archives")).collect()
    )
    assert (type_counts["response"], type_counts["revisit"]) == (3, 1)


def test_concurrent_to_links_resolve_bidirectionally_and_across_files(spark, tmp_path):
    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("response", "r1", "q1"),
    ]
    first_records.append(make_warc_record("response", "r2"))
    second_records = [
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("metadata", "m2", "q1", "r1"),
        make_warc_record("request", "q2", "r2"),
        make_warc_record("request", "stray", "gone"),
        make_warc_record("revisit", "r3"),
    ]
    for name, records in (("first", first_records), ("second", second_records)):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    assert sorted(
        map(
            tuple,
            captures_df.select(
                "capture_id", "requests.record_id", "metadata.record_id"
            ).collect(),
        )
    ) == [
        ("<r1>", ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", ["<q2>"], []),
        ("<r3>", [], []),
    ]


def test_truncated_record_error_includes_file_name(spark, tmp_path):
    # Truncate a synthetic record to simulate corruption.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record("response", "r", block=b"0123456789")[:-9])
    )
    with pytest.raises(Exception, match="cut.warc.gz has a record that is cut off"):
        read_warc(spark, str(tmp_path)).collect()


def test_large_compressed_record_ends_with_zero_byte():
    compressed = gzip_members([large_record := b"x" * 40_000_000], level=1)
    assert compressed[-1] == 0 and gzip.decompress(compressed) == large_record


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path / "archives"))
    assert (
        resolve_revisits(
            assemble_captures(read_warc(spark, str(tmp_path / "archives")))
        ).collect()
        == []
    )


def test_duplicate_captures_do_not_cause_join_explosion(spark):
    # A many-to-many join of these duplicates would produce ten billion rows.
    records_df = spark.range(100_000).selectExpr("""stack(
            3, '<a>', 'response', array('<b>'), '<b>', 'request', array('<a>'), '<c>', 'metadata', array('<b>')
        ) AS (record_id, record_type, concurrent_to)""")
    ids_df = assemble_captures(records_df).selectExpr(
        "capture_id", "requests.record_id AS a", "metadata.record_id AS b"
    )
    assert list(map(tuple, ids_df.groupBy(ids_df.columns).count().collect())) == [
        ("<a>", ["<b>"], ["<c>"], 100_000)
    ]
