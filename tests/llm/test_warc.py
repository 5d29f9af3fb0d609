"""Tests for WARC round trips and for assembling captures from other crawlers' archives."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fleetlake.llm import queries, warc
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_rows_equal

# Synthetic pages, including bodies that mimic WARC record framing and URLs that attempt header injection.
BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    "<p>é</p>" * 500_000,
    *["<p>copy</p>"] * 30,
    "one",
]
URLS = [
    None,
    "",
    "https://example.org/a b?é",
    "http://example.org\r\nWARC-Type: x",
    "http://[broken",
]
PAGES = [(50 - i, URLS[i % len(URLS)], html) for i, html in enumerate(BODIES)]


def build_warc_record(
    record_type: str,
    record_id: str | None,
    *concurrent_ids: str,
    block: bytes = b"",
    more: str = "",
) -> bytes:
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>" if record_id else "",
        more,
    ]
    headers += [
        *(f"WARC-Concurrent-To: <{other_id}>" for other_id in concurrent_ids),
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.0", *filter(None, headers), "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_digests_and_links_revisits_to_originals(
    spark, tmp_path, join_strategy
):
    pq.write_table(
        pa.table(list(zip(*PAGES, strict=True)), ["page_id", "url", "html"]),
        tmp_path / "pages.parquet",
    )
    expected, original_ids = [], {}
    for page_id, _, html in sorted(PAGES):
        payload = (html or "").encode()
        original_id = original_ids.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows_equal(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_capture_contains_request_full_payload_and_metadata(spark, tmp_path):
    archive_dir = tmp_path / "my archive"
    pages_df = table(spark, PAGES, "page_id bigint, url string, html string")
    assert warc.write_warc(pages_df, str(archive_dir), min_revisit_bytes=4) == len(
        PAGES
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert (
        warc_bytes.count(b"<p>copy</p>") == 1
        and warc_bytes.count(b"WARC-Type: revisit") == 29
    )

    captures_df = warc.assemble_captures(
        warc.read_warc_records(spark, str(archive_dir))
    ).captures
    actual = {
        int(row.page): row
        for row in captures_df.withColumn(
            "page", warc.metadata_field("page-id")
        ).collect()
    }
    assert len(actual) == len(PAGES)
    for page_id, url, html in PAGES:
        response, (request,) = actual[page_id].response, actual[page_id].requests
        assert response.payload == (html or "").encode()
        assert response.declared_digest == f"sha1:{response.payload_digest}"
        if url == URLS[2]:
            assert (
                request.http_head == "GET /a%20b?%C3%A9 HTTP/1.1\r\nHost: example.org"
            )


def test_handles_forward_backward_cross_file_and_dangling_links(
    spark, tmp_path, monkeypatch, join_strategy
):
    monkeypatch.setattr(warc, "COMPANIONS_PER_ROW", 10)
    # Synthetic archives that follow the conventions of several crawlers.
    archive_a = (
        build_warc_record("warcinfo", "info")
        + build_warc_record("request", "q1")
        + build_warc_record("response", "r1", "q1", block=b"body")
    )
    archive_b_records = [
        build_warc_record("metadata", "m1", "q1"),
        build_warc_record("metadata", "m2", "gone", "r1"),
        build_warc_record("request", "q2", "lost"),
        build_warc_record("metadata", "m3", "lost"),
        build_warc_record("revisit", "v1", more="WARC-Refers-To: <r1>"),
        build_warc_record("revisit", "v2", more="WARC-Refers-To: <lost>"),
        build_warc_record("resource", "hub"),
        *(build_warc_record("metadata", None, "hub") for _ in range(100)),
    ]
    (tmp_path / "a.warc").write_bytes(archive_a)
    (tmp_path / "copy of a.warc").write_bytes(archive_a)
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, archive_b_records))
    )
    captures_df, overflow_df = warc.assemble_captures(
        warc.read_warc_records(spark, str(tmp_path))
    )

    non_hub_df = captures_df.filter("capture_id != '<hub>'")
    assert_rows_equal(
        non_hub_df.select(
            "capture_id",
            "response.record_type",
            "response.payload",
            "requests.record_id",
            "metadata.record_no",
        ),
        [
            ("<r1>", "response", b"body", ["<q1>"], [0, 1]),
            ("<lost>", None, None, ["<q2>"], [3]),
            ("<v1>", "revisit", b"body", [], []),
            ("<v2>", "revisit", None, [], []),
        ],
    )
    assert_rows_equal(
        captures_df.filter("capture_id = '<hub>'")["metadata.record_no", "n_overflow"],
        [([*range(7, 17)], 90)],
    )
    assert_rows_equal(
        overflow_df["capture_id", "record_no"],
        [("<hub>", record_no) for record_no in range(17, 107)],
    )


def test_transitively_linked_records_form_one_capture(spark, tmp_path):
    def build_chain(prefix, *concurrent_ids):
        metadata_records = [
            build_warc_record("metadata", f"{prefix}{i + 1}", f"{prefix}{i}")
            for i in range(3)
        ]
        return b"".join(
            [
                build_warc_record("request", f"{prefix}0", *concurrent_ids),
                *metadata_records,
            ]
        )

    # Synthetic archive.
    (tmp_path / "a.warc").write_bytes(
        build_warc_record("response", "r")
        + build_chain("a", "r")
        + build_chain("b", "lost")
        + build_chain("c")
    )
    captures_df = warc.assemble_captures(
        warc.read_warc_records(spark, str(tmp_path))
    ).captures
    assert_rows_equal(
        captures_df.select("capture_id", F.size("requests"), F.size("metadata")),
        [("<r>", 1, 3), ("<lost>", 1, 3), ("<c0>", 1, 3)],
    )


@pytest.mark.parametrize(
    "damage", [lambda record: record[:-8], lambda record: b"junk" + record]
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, damage):
    # Deliberately corrupted for this test.
    (tmp_path / "damaged.warc").write_bytes(
        damage(build_warc_record("resource", "r", block=b"0123456789"))
    )
    with pytest.raises(PythonException, match="damaged.warc"):
        warc.read_warc_records(spark, str(tmp_path)).collect()
