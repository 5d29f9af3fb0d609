"""Write pages to WARC (web archive) files, read their records, and assemble the records into captures."""

import functools
import io
import itertools
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlake.functions.columns import fill_null, make_struct, explode_records
from fleetlake.llm import ragged, warc_format
from fleetlake.llm.corpus import deduplicate_by_id
from fleetlake.llm.intermediates import intermediate_folder
from fleetlake.operators.joins import join_salted, join_lookup, spread
from fleetlake.operators.ranking import top_per_group
from fleetlake.sources import task_files
from fleetlake.sources.files import SharedPath
from fleetlake.sources.workspace import materialize, write_and_reread

MAIN_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
COMPANIONS_PER_ROW = 1000
PAGE_ID_FIELD = "page-id"

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "record_no": pa.int64(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def _build_page_records(
    page: dict, archive_id: uuid.UUID, date: str
) -> Iterator[bytes]:
    """Yield the serialized request, response (or revisit) and metadata records for a page."""

    def make_record_id(role: str, page_id: int = page["page_id"]) -> str:
        return f"<{uuid.uuid5(archive_id, f'{role} {page_id}').urn}>"

    uri = quote(page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation)

    def build_record(
        record_type: str,
        role: str,
        content_type: str,
        block: bytes,
        extra_fields: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(role),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return warc_format.format_record(
            {**fields, **extra_fields, "Content-Type": content_type}, block
        )

    host, _, path = uri.partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    concurrent_to = {"WARC-Concurrent-To": make_record_id("main")}
    yield build_record(
        "request",
        "request",
        "application/http; msgtype=request",
        request,
        concurrent_to,
    )

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\n" + warc_format.format_fields(http_headers) + b"\r\n"
    )
    extra_fields = {
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_digest(page['payload'])}"
    }
    record_type, block = "response", http_head + page["payload"]
    if page["original"] is not None:
        record_type, block = "revisit", http_head
        extra_fields["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD_PROFILE
        extra_fields["WARC-Refers-To"] = make_record_id("main", page["original"])
    yield build_record(
        record_type, "main", "application/http; msgtype=response", block, extra_fields
    )

    metadata = warc_format.format_fields({PAGE_ID_FIELD: page["page_id"]})
    yield build_record(
        "metadata", "metadata", "application/warc-fields", metadata, concurrent_to
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page's `page_id` to its `original`, the lowest page id with the same payload."""
    eligible = pages.where(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        eligible.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = join_lookup(
        digests, groups.where("pages > 1"), ["digest"], salt_by="page_id"
    )
    return duplicates.where("page_id > original").select("page_id", "original")


def write_warc(
    pages: DataFrame,
    out_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> int:
    """Write (`page_id`, `url`, `html`) rows to .warc.gz files in the new folder `out_dir` and return the page count.

    Each page produces a request, a response with the UTF-8 encoded HTML, and a metadata record with its id. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets the response and the
    others get a revisit record that refers to it. Null HTML is treated as empty, a missing URL becomes `urn:page:ID`,
    and whitespace and other characters that are invalid in a URL are percent-encoded.

    Writes one file per partition, then a `_SUCCESS` marker once the output is complete.
    """
    folder = SharedPath(pages.sparkSession, out_dir)
    folder_uri = task_files.create_folder(folder)
    archive_id = uuid.uuid4()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = ragged.split_batches(batches, "payload")
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        page_count = 0
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid5(archive_id, name).urn}>",
            "WARC-Date": date,
        }
        warcinfo |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        with task_files.published(f"{folder_uri}/{name}") as file:
            file.write(
                warc_format.format_record(
                    warcinfo, warc_format.format_fields({"software": "fleetlake"})
                )
            )
            for batch in itertools.chain([first_batch], batches):
                file.write(
                    b"".join(
                        record
                        for page in batch.to_pylist()
                        for record in _build_page_records(page, archive_id, date)
                    )
                )
                page_count += len(batch)
        yield pa.record_batch({"pages": [page_count]})

    payload = fill_null("html", "").cast("binary").alias("payload")
    pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("bigint"), payload, "url"), "page_id"
    )
    pages_with_originals = join_lookup(
        pages, _find_revisits(pages, min_revisit_bytes), ["page_id"], "left"
    )
    total = (
        pages_with_originals.mapInArrow(write_partition, "pages bigint")
        .agg(fill_null(F.sum("pages"), 0))
        .first()[0]
    )
    (folder / "_SUCCESS").publish_text("")
    return total


def _read_file_records(uri: str, keep_bodies: bool) -> Iterator[dict]:
    with io.BufferedReader(task_files.open_stream(uri), 1 << 20) as stream:
        for record_no, (fields, block) in enumerate(warc_format.read_records(stream)):
            headers = {name: values[0] for name, values in fields.items()}
            is_http = (
                headers.get("content-type", "").lower().startswith("application/http")
            )
            http_head, payload = (
                warc_format.split_http(block) if is_http else (None, block)
            )
            record_type = headers.get("warc-type", "").lower()
            yield {
                "record_id": headers.get("warc-record-id") or f"<{uri}#{record_no}>",
                "record_type": record_type,
                "file": uri,
                "record_no": record_no,
                "target_uri": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "concurrent_to": fields.get("warc-concurrent-to", []),
                "refers_to": headers.get("warc-refers-to"),
                "declared_digest": headers.get("warc-payload-digest"),
                "http_head": http_head,
                "payload": (
                    payload if keep_bodies or record_type not in MAIN_TYPES else None
                ),
                "payload_bytes": len(payload),
                "payload_digest": warc_format.sha1_digest(payload),
            }


def _read_files(
    uri_batches: Iterator[pa.RecordBatch], keep_bodies: bool
) -> Iterator[pa.RecordBatch]:
    for uri in itertools.chain.from_iterable(
        batch["uri"].to_pylist() for batch in uri_batches
    ):
        records, batch_bytes = [], 0
        try:
            for row in _read_file_records(uri, keep_bodies):
                records.append(row)
                if (
                    batch_bytes := batch_bytes + row["payload_bytes"] + ragged.ROW_BYTES
                ) >= ragged.BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
        except (OSError, warc_format.MalformedWarcError) as error:
            error.add_note(f"while reading {uri}")
            raise
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_warc_records(
    spark: SparkSession, path: str, keep_bodies: bool = True
) -> DataFrame:
    """Read the .warc and .warc.gz files under `path`, one row per record. Files are streamed, so they can be any size.

    `payload` is the body for HTTP messages and the whole block otherwise; `payload_bytes` and `payload_digest` are
    computed from it. A missing record id is generated from the file URI and record number. A corrupt file fails the
    job with an error that names the file.

    If `keep_bodies` is false, response and resource payloads are null, but their size and digest are still computed.
    This produces an index that is a small fraction of the archive's size.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    file_uris = spread(files.select(F.col("_metadata.file_path").alias("uri")), "uri")
    return file_uris.mapInArrow(
        lambda batches: _read_files(batches, keep_bodies),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _resolve_companion_capture_ids(records: DataFrame) -> DataFrame:
    """Map the `record_id` of each request and metadata record to its `capture_id`.

    Crawlers write WARC-Concurrent-To in either direction, and some link metadata only to the request. Each main
    record's id is therefore propagated transitively along the links in both directions. The nearest id is assigned,
    with ties broken by lowest id. Unresolved records are grouped the same way by the missing records they reference,
    or failing that by their group's first record.
    """
    is_companion = F.col("record_type").isin(*COMPANION_TYPES)
    companion_id = F.when(is_companion, F.col("record_id"))
    edge_pair = explode_records(
        make_struct(end=companion_id, other=F.col("named")),
        make_struct(end=F.col("named"), other=F.col("record_id")),
    )
    references = records.withColumn("named", F.explode("concurrent_to"))
    edges = references.select(edge_pair).toDF("record_id", "other").dropna()
    companions = records.where(is_companion)
    unresolved = companions.select(
        "record_id",
        F.coalesce(F.array_min("concurrent_to"), "record_id").alias("stand_in"),
    )
    root_sets = (
        records.where(F.col("record_type").isin(*MAIN_TYPES)),
        edges.select(F.col("other").alias("record_id"))
        .distinct()
        .join(records, "record_id", "left_anti"),
        companions.where("size(concurrent_to) = 0"),
    )
    resolved_dfs = []
    for roots in root_sets:
        frontier = roots.selectExpr("record_id", "record_id AS capture_id")
        self_labels = frontier if roots is root_sets[-1] else frontier.limit(0)
        while True:
            candidates = join_lookup(
                edges,
                frontier.withColumnRenamed("record_id", "other"),
                ["other"],
                salt_by="record_id",
            )
            labels = (
                candidates[self_labels.columns]
                .union(self_labels)
                .groupBy("record_id")
                .agg(F.min("capture_id").alias("capture_id"))
            )
            assignments = materialize(unresolved.join(labels, "record_id", "left"))
            frontier = assignments.where("capture_id IS NOT NULL").drop("stand_in")
            unresolved = assignments.where("capture_id IS NULL").drop("capture_id")
            resolved_dfs.append(frontier)
            n_attempted, n_resolved = assignments.agg(
                F.count("*"), F.count("capture_id")
            ).first()
            if n_resolved in (0, n_attempted):
                break
        if n_resolved == n_attempted:
            break
    return functools.reduce(DataFrame.union, [*resolved_dfs, unresolved])


def _with_revisited_payloads(main_records: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns from the record it refers to."""
    is_revisit = F.col("record_type") == "revisit"
    revisits = main_records.where(is_revisit).drop(*_PAYLOAD_COLUMNS)
    originals = main_records.where(~is_revisit)
    payloads = originals.select(
        F.col("record_id").alias("refers_to"), *_PAYLOAD_COLUMNS
    )
    return originals.unionByName(
        join_salted(revisits, payloads, ["refers_to"], "record_id", "left")
    )


class AssembledCaptures(NamedTuple):
    """One row per capture, plus the overflow records that exceed the per-row limit, each with its `capture_id`."""

    captures: DataFrame
    overflow: DataFrame


def assemble_captures(records: DataFrame) -> AssembledCaptures:
    """Join the output of `read_warc_records` into one nested row per capture, even when its records span files.

    - `capture_id`: the id of the response, revisit or resource record, which is stored in the `response` struct. A
      revisit takes its payload, size and digest from the record it refers to; these are null if that record is missing.
    - `requests` and `metadata`: arrays of the records linked to it, directly or transitively, by WARC-Concurrent-To,
      in file order. Records whose main record is missing form a capture with a null `response`.
    - `n_overflow`: the number of these records beyond the first `COMPANIONS_PER_ROW`, which go to the overflow table.

    Records are deduplicated by id, and other record types are ignored.
    """
    staged = write_and_reread(
        records[_RECORD_SCHEMA.names],
        intermediate_folder(records.sparkSession, "warc-records"),
    )
    records = deduplicate_by_id(staged, "record_id")
    common_cols = ["file", "record_no", "record_id", "target_uri", "date", "http_head"]

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(
                    F.col("record_type") == record_type,
                    F.struct(*common_cols, "payload"),
                )
            )
        )

    membership = _resolve_companion_capture_ids(records)
    companions = membership.join(records, "record_id")
    top_companions = top_per_group(
        companions, ["capture_id"], ["file", "record_no"], COMPANIONS_PER_ROW
    )
    nested = (
        top_companions.groupBy("capture_id")
        .agg(*map(collect_records, COMPANION_TYPES))
        .toDF("capture_id", "requests", "metadata")
    )
    overflow_counts = membership.groupBy("capture_id").agg(
        (F.count("*") - COMPANIONS_PER_ROW).alias("n_overflow")
    )
    response = F.struct(
        *common_cols, "record_type", "refers_to", "declared_digest", *_PAYLOAD_COLUMNS
    )
    captures = (
        _with_revisited_payloads(records.where(F.col("record_type").isin(*MAIN_TYPES)))
        .withColumn("capture_id", F.col("record_id"))
        .join(
            nested.join(overflow_counts.where("n_overflow > 0"), "capture_id", "left"),
            "capture_id",
            "full",
        )
        .select(
            "capture_id",
            F.when(F.col("record_id").isNotNull(), response).alias("response"),
            F.coalesce("requests", F.array()).alias("requests"),
            F.coalesce("metadata", F.array()).alias("metadata"),
            fill_null("n_overflow", 0).alias("n_overflow"),
        )
    )
    return AssembledCaptures(
        captures, companions.join(top_companions, "record_id", "left_anti")
    )


def metadata_field(name: str) -> Column:
    """Extract the first value of the field `name` from a capture's `metadata`, or null if it is absent."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*(.*)$"
    values = F.transform(
        "metadata.payload",
        lambda block: F.regexp_extract_all(block.cast("string"), F.lit(pattern)),
    )
    return F.get(F.flatten(values), 0)
