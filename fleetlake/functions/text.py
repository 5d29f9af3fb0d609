"""Column expressions for matching, tokenizing, masking and formatting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.columns import ColumnOrName, as_column, first_matching_label

SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check for a substring, ignoring case. '%', '_' and quotes in `substring` are matched literally."""
    return F.contains(F.lower(text), F.lower(F.lit(substring)))


def join_distinct_names(name: ColumnOrName) -> Column:
    """Aggregate the distinct non-null names into a sorted string separated by ', '."""
    return F.array_join(F.sort_array(F.collect_set(name)), ", ")


def tokenize_terms(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order and duplicates. Null yields an empty array."""
    tokens = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )
    return F.transform(tokens, lambda token: F.lower(token))


def terms(text: ColumnOrName) -> Column:
    """Return the distinct tokens from `tokenize_terms`."""
    return F.array_distinct(tokenize_terms(text))


def mask_card(card: ColumnOrName) -> Column:
    """Mask all but the last four characters."""
    return F.concat(F.lit("****"), F.right(card, F.lit(4)))


def format_decimal(number: ColumnOrName, scale: int) -> Column:
    """Format a number with exactly `scale` decimal places, rounding half away from zero."""
    return as_column(number).cast(f"decimal(18,{scale})").cast("string")


def size_text(size_bytes: ColumnOrName) -> Column:
    """Format a byte count in the largest unit that does not exceed it, e.g. '1.5 MB'."""
    size = as_column(size_bytes)
    max_power = len(SIZE_UNITS) - 1
    power = first_matching_label(
        {power: size < 1024 ** (power + 1) for power in range(max_power)}, max_power
    )
    unit = F.get(F.lit(list(SIZE_UNITS)), power)
    return F.concat(
        format_decimal(size / F.pow(F.lit(1024.0), power), 1), F.lit(" "), unit
    )


def subnet(address: ColumnOrName, prefix_bits: int) -> Column:
    """Return the CIDR subnet of an IPv4 address, e.g. '10.1.2.0/24'. Other addresses are returned unchanged."""
    if not 0 <= prefix_bits <= 32:
        raise ValueError(f"an IPv4 prefix has 0 to 32 bits, not {prefix_bits}")
    masks = (0xFFFFFFFF << (32 - prefix_bits) & 0xFFFFFFFF).to_bytes(4, "big")
    octets = F.split(address, r"\.")
    network = F.concat_ws(
        ".",
        *[
            octets[i].cast("int").bitwiseAND(mask).cast("string")
            for i, mask in enumerate(masks)
        ],
    )
    is_ipv4 = as_column(address).rlike(
        rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"
    )
    return F.when(is_ipv4, F.concat(network, F.lit(f"/{prefix_bits}"))).otherwise(
        as_column(address)
    )


def log_position(text: ColumnOrName) -> Column:
    """Parse a hexadecimal 'HIGH/LOW' write-ahead log position (LSN) into a byte offset, or null if malformed."""
    high, low = (
        F.conv(F.substring_index(text, "/", side), 16, 10).cast("bigint")
        for side in (1, -1)
    )
    return F.when(
        as_column(text).rlike(r"^\p{XDigit}{1,7}/\p{XDigit}{1,8}\z"),
        F.shiftleft(high, 32) + low,
    )


def statement_shape(sql: ColumnOrName) -> Column:
    """Normalize SQL by replacing literals with '?', so executions of the same statement can be grouped."""
    # Anchor each match to the end of the previous one to avoid matching inside an unterminated string literal.
    without_strings = F.regexp_replace(sql, r"\G([^']*+)(?:'[^']*+')++(?!')", "$1?")
    without_numbers = F.regexp_replace(without_strings, r"\d+(?:\.\d+)?", "?")
    return F.lower(F.trim(F.regexp_replace(without_numbers, r"[ \t]+", " ")))
