"""Read raw log files and assign line numbers where no log shipper has done so. The files may still be growing."""

import hashlib
import io
import itertools
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import fill_null
from fleetlake.operators.joins import join_lookup, spread
from fleetlake.sources import task_files
from fleetlake.sources.files import SharedPath
from fleetlake.sources.workspace import materialize

BLOCK_BYTES = 16 << 20
SAMPLE_BYTES = 1024
FILE_KEY = ["instance", "file_path"]
LINE_SCHEMA = "instance string, file_path string, line_no bigint, byte_offset bigint, line_text string"
READ_PROGRESS_COLUMNS = ("file_no", "next_offset", "fingerprint")

# Maps a path relative to the root folder to its instance and file path.
FileNaming = Callable[[Column], tuple[Column, Column]]

_ARCHIVE_PATTERN = r"\.(?:gz|bz2|xz|zst|zip)\z"
_BLOCK_LINE_SCHEMA = """
    block bigint, nth bigint, byte_offset bigint, next_offset bigint, fingerprint binary, line_text string"""


def by_instance_folder(path: Column) -> tuple[Column, Column]:
    """Extract the instance and file path for the `<root>/<instance>/<file path>` layout."""
    instance = F.substring_index(path, "/", 1)
    return instance, F.substr(path, F.length(instance) + 2)


def with_file_key(files: DataFrame, parse_path: FileNaming) -> DataFrame:
    """Replace each file's relative `path` with `instance` and `file_path` columns, excluding archives."""
    instance, file_path = parse_path(F.col("path"))
    uncompressed_files = files.filter(~F.col("path").rlike(_ARCHIVE_PATTERN))
    return uncompressed_files.withColumns(
        {"instance": instance, "file_path": file_path}
    ).drop("path")


def list_log_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative `path`, `uri` and current `length` of every file under `root` without opening any."""
    depth = SharedPath(
        spark, task_files.to_qualified_uri(SharedPath(spark, root))
    ).hadoop_path.depth()
    uri = F.col("_metadata.file_path")
    relative_uri = F.regexp_replace(
        uri, f"^[^/]*(?://[^/]*)?/(?:[^/]+/){{{depth}}}", ""
    )
    path = F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B")))
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    return files.select(path.alias("path"), uri.alias("uri"), "length")


def open_log(uri: str) -> BinaryIO:
    return io.BufferedReader(task_files.open_file(uri), 1 << 16)


def opening_of(file: BinaryIO) -> bytes | None:
    """Hash the first line's prefix, which is stable across appends. Return None while the prefix is incomplete."""
    file.seek(0)
    prefix = file.readline(SAMPLE_BYTES)
    return (
        hashlib.sha256(prefix).digest()
        if prefix.endswith(b"\n") or len(prefix) == SAMPLE_BYTES
        else None
    )


def fingerprint_of(file: BinaryIO, length: int) -> bytes:
    """Hash the head and tail of a file's first `length` bytes to identify the file across renames."""
    digest = hashlib.sha256()
    sample_size = min(length, SAMPLE_BYTES)
    for start in (0, length - sample_size):
        file.seek(start)
        digest.update(file.read(sample_size))
    return digest.digest()


def _iter_block_lines(file: BinaryIO, block: dict) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each complete line that starts in a block, even if it ends past the block."""
    offset = block["start"]
    file.seek(max(offset - 1, 0))
    if offset:
        offset += len(file.readline(block["end"] - offset + 1)) - 1
    while offset < block["end"] and (
        line := file.readline(block["length"] - offset)
    ).endswith(b"\n"):
        yield offset, line
        offset += len(line)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_log(block["uri"]) as file:
            actual_digests = {
                "opening": opening_of(file),
                "fingerprint": fingerprint_of(file, block["bytes_read"]),
            }
            if any(
                block[name] not in (None, digest)
                for name, digest in actual_digests.items()
            ):
                raise OSError(
                    f"{block['uri']} was rotated while it was being read; a rerun loses nothing"
                )
            if not (lines := list(_iter_block_lines(file, block))):
                continue
            end_offsets = [offset + len(line) for offset, line in lines]
            yield pa.record_batch(
                {
                    "block": [block["block"]] * len(lines),
                    "nth": range(1, len(lines) + 1),
                    "byte_offset": [offset for offset, _ in lines],
                    "next_offset": end_offsets,
                    "fingerprint": [None] * (len(lines) - 1)
                    + [fingerprint_of(file, end_offsets[-1])],
                    "line_text": [
                        line[:-1].decode(errors="replace") for _, line in lines
                    ],
                }
            )


def read_new_lines(files: DataFrame) -> DataFrame:
    """Read each listed file incrementally from offset `bytes_read`, continuing line numbers after `lines_read`.

    Rotated files that reused the same name share one line number sequence, ordered by `file_no`. The read fails if
    a file no longer matches its known `opening` or `fingerprint`. Rows have the `LINE_SCHEMA` columns, `file_no` and
    `next_offset`; at least the last row of each file also has the `fingerprint` at that offset.

    A trailing line without a line feed is deferred to a later read. Invalid UTF-8 bytes become U+FFFD. Large files
    are read in parallel blocks, and each block's line numbers are then offset by the number of preceding lines.
    """
    block_start = F.explode(
        F.sequence("bytes_read", F.col("length") - 1, F.lit(BLOCK_BYTES))
    )
    blocks = materialize(
        files.filter("length > bytes_read")
        .withColumn("start", block_start)
        .withColumns(
            {
                "end": F.least(F.col("start") + BLOCK_BYTES, "length"),
                "block": F.monotonically_increasing_id(),
            }
        )
    )
    lines = materialize(
        spread(blocks, "block").mapInArrow(_read_blocks, _BLOCK_LINE_SCHEMA)
    )
    preceding_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("file_no", "start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = (
        F.col("lines_read") + fill_null(F.sum("count").over(preceding_window), 0)
    ).alias("before")
    block_line_offsets = blocks.join(lines.groupBy("block").count(), "block").select(
        "block", *FILE_KEY, "file_no", line_offset
    )
    return join_lookup(lines, block_line_offsets, ["block"]).selectExpr(
        *FILE_KEY,
        "before + nth AS line_no",
        "byte_offset",
        "line_text",
        *READ_PROGRESS_COLUMNS,
    )


def read_log_files(
    spark: SparkSession, root: str, parse_path: FileNaming = by_instance_folder
) -> DataFrame:
    """Read all current lines of the files under `root`, numbered from 1 within each file; see `read_new_lines`."""
    initial_progress = dict.fromkeys(
        ["file_no", "lines_read", "bytes_read"], F.lit(0).cast("bigint")
    )
    null_digests = dict.fromkeys(["opening", "fingerprint"], F.lit(None).cast("binary"))
    files = with_file_key(list_log_files(spark, root), parse_path).withColumns(
        initial_progress | null_digests
    )
    return read_new_lines(files).drop(*READ_PROGRESS_COLUMNS)
