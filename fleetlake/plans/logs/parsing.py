"""Log readers and parsers. An *entry* is a server log line of the form `TIME UTC [PID] USER@DB LEVEL: MESSAGE`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import first_matching_label
from fleetlake.functions.times import DATE_TIME_PATTERN, try_parse_timestamp
from fleetlake.operators.sequences import ChunkedSequence
from fleetlake.sources.tables import read_table

FILE_KEYS = ["instance", "file_path"]
LINE_KEYS = [*FILE_KEYS, "line_no"]
LINES_PER_CHUNK = 10_000

# Server log levels and their display severities.
LEVELS = "LOG|WARNING|ERROR|FATAL|PANIC|DEBUG|INFO|NOTICE|DETAIL|HINT|CONTEXT|STATEMENT"
ERROR_LEVELS = ("ERROR", "FATAL", "PANIC")
SEVERITIES = {
    "critical": ERROR_LEVELS,
    "warning": ("WARNING",),
    "info": ("LOG", "INFO", "NOTICE", "DETAIL", "HINT"),
}

_HEADER_PATTERN = rf"^{DATE_TIME_PATTERN}(?:\.\d{{3}})? UTC \[\d{{1,9}}\] (?:[^ @]*+@[^ ]*+ )?(?:{LEVELS}): +"


def read_log_lines(spark: SparkSession, data_dir: str, *jobs: str) -> DataFrame:
    """Read the raw lines of the given log jobs, including duplicates."""
    return read_table(spark, data_dir, "log_lines").filter(F.col("job").isin(*jobs))


def file_line_sequence() -> ChunkedSequence:
    """Return the per-file line ordering, chunked so that a large file is split across tasks."""
    return ChunkedSequence(
        FILE_KEYS, ["line_no"], F.floor(F.col("line_no") / LINES_PER_CHUNK)
    )


def mark_successors(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add `follows`, true if line `line_no - 1` is present. Uses one shuffle and no join."""
    line_chunk, next_line_chunk = (
        F.floor((F.col("line_no") + offset) / LINES_PER_CHUNK) for offset in (0, 1)
    )
    prev_line_no = F.lag("line_no").over(
        Window.partitionBy(*FILE_KEYS, "_chunk").orderBy("line_no")
    )
    # Copy each chunk's last line into the next chunk, where it is used only as input to lag().
    return (
        lines.withColumn("_chunk", F.explode(F.sequence(line_chunk, next_line_chunk)))
        .withColumn("_step", F.col("line_no") - prev_line_no)
        .filter((F.col("_chunk") == line_chunk) & ~F.col("_step").eqNullSafe(0))
        .select(*lines.columns, F.col("_step").eqNullSafe(1).alias("follows"))
    )


def severity_of(level_col: str) -> Column:
    return first_matching_label(
        {
            severity: F.col(level_col).isin(*levels)
            for severity, levels in SEVERITIES.items()
        }
    )


def parse_server_lines(lines: DataFrame) -> DataFrame:
    """Add a `parsed` flag and the entry fields. Unparseable lines get null fields and their full text as `message`."""
    # Wrap the header in a generator so that downstream filters do not each re-evaluate the regex.
    header = F.explode(F.array(F.regexp_extract("line_text", _HEADER_PATTERN, 0)))
    return (
        lines.select("*", header.alias("header"))
        .withColumn(
            "logged_at", try_parse_timestamp(F.substring_index("header", " ", 2))
        )
        .withColumn(
            "words", F.expr("if(logged_at IS NULL, NULL, split(rtrim(header), ' '))")
        )
        .withColumn(
            "identity",
            F.expr("if(array_size(words) = 6, split(words[4], '@', 2), NULL)"),
        )
        .selectExpr(
            *lines.columns,
            "logged_at IS NOT NULL AS parsed",
            "logged_at",
            "int(btrim(words[3], '[]')) AS pid",
            "identity[0] AS user_name",
            "identity[1] AS db_name",
            "btrim(element_at(words, -1), ':') AS log_level",
            "if(logged_at IS NULL, line_text, substr(line_text, length(header) + 1)) AS message",
        )
    )


def read_server_entries(
    spark: SparkSession, data_dir: str, containing: str | None = None
) -> DataFrame:
    """Read parsed entries from all server logs, including duplicates. Callers should filter first, then deduplicate.

    `containing` is a cheap substring prefilter on the raw line that avoids parsing most lines.
    """
    lines = read_log_lines(spark, data_dir, "server")
    if containing:
        lines = lines.filter(F.col("line_text").contains(containing))
    return parse_server_lines(lines).filter("parsed")
