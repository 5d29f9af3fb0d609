"""Find the rows that differ between copies of a keyed table, without joining the copies.

Each copy is aggregated to a row count and checksum per key range, and only those aggregates are compared. Mismatched
ranges are split and aggregated again until they contain a few rows each. Only those rows are shuffled.
Identical copies take one scan, and each additional scan narrows the search by a factor of up to 4096.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fleetlake.functions.columns import fill_null, make_struct, explode_records
from fleetlake.operators.joins import broadcast_if_count_fits
from fleetlake.operators.reconcile import fingerprint
from fleetlake.sources.tables import literal_table
from fleetlake.sources.workspace import materialize

MAX_BITS_PER_LEVEL = 12
LEAF_ROWS = 32


class CopyComparison:
    """A null-safe comparison of named table copies on all columns of the first copy.

    A single integer key defines the ranges directly, so copies sorted by key can skip files without mismatches.
    Any other key is hashed. A difference is missed only if sums of 64-bit hashes collide.
    """

    def __init__(self, copies: Mapping[str, DataFrame], key: Sequence[str]) -> None:
        if len(copies) < 2:
            raise ValueError("a comparison takes at least two copies")
        schema = next(iter(copies.values())).schema
        self.names, self.key = list(copies), list(key)
        self.values = [name for name in schema.names if name not in key]
        self._is_numbered = len(key) == 1 and isinstance(
            schema[key[0]].dataType, IntegralType
        )
        position = (
            fill_null(key[0], 0).cast("bigint")
            if self._is_numbered
            else F.xxhash64(*key)
        )
        tagged = [
            df.select(F.lit(i), position, F.struct(*schema.names))
            for i, df in enumerate(copies.values())
        ]
        self._rows = reduce(DataFrame.union, tagged).toDF("copy_no", "position", "row")

    def _sums(self, df: DataFrame, *group_cols: Column) -> DataFrame:
        bounds = F.min("position").alias("low"), F.max("position").alias("high")
        return df.groupBy("copy_no", *group_cols).agg(*fingerprint(["row"]), *bounds)

    @cached_property
    def _totals(self) -> list[Row]:
        return self._sums(self._rows).collect()

    @property
    def agree(self) -> bool:
        fingerprints = {(total.row_count, total.checksum) for total in self._totals}
        return not fingerprints or (
            len(fingerprints) == 1 and len(self._totals) == len(self.names)
        )

    def summary(self) -> DataFrame:
        """Return the `row_count` and `checksum` of each `copy`, with an `all_agree` flag."""
        fingerprints = {
            total.copy_no: (total.row_count, total.checksum) for total in self._totals
        }
        rows = [
            (name, *fingerprints.get(i, (0, "0")), self.agree)
            for i, name in enumerate(self.names)
        ]
        schema = "copy string, row_count bigint, checksum string, all_agree boolean"
        return literal_table(self._rows.sparkSession, rows, schema)

    def _differing_ranges(self, df: DataFrame, range_no: Column) -> DataFrame:
        digest = F.struct("row_count", "checksum")
        differs = (F.count("*") < len(self.names)) | (F.min(digest) != F.max(digest))
        aggs = (
            F.max("row_count").alias("row_count"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        ranges = self._sums(df, range_no.alias("range_no")).groupBy("range_no")
        return materialize(
            ranges.agg(*aggs, differs.alias("differs")).filter("differs")
        )

    def _between(self, low: int, high: int) -> DataFrame:
        """Return a superset of the rows between two positions, using a filter that can be pushed down to the scans."""
        key_col = F.col("row")[self.key[0]]
        return (
            self._rows.filter(key_col.between(low, high) | key_col.isNull())
            if self._is_numbered
            else self._rows
        )

    def suspects(self) -> DataFrame:
        """Return the rows of all copies that fall in the smallest mismatched ranges."""
        if self.agree:
            return self._rows.limit(0)
        candidates = self._rows
        max_rows = max(total.row_count for total in self._totals)
        max_span = max(total.high for total in self._totals) - min(
            total.low for total in self._totals
        )
        while max_rows > LEAF_ROWS and max_span:
            # A range's span comes from its actual min and max keys, so sparse keys need no extra levels.
            bits = min((4 * max_rows // LEAF_ROWS).bit_length(), MAX_BITS_PER_LEVEL)
            range_no = F.shiftright("position", max(max_span.bit_length() - bits, 0))
            ranges = self._differing_ranges(candidates, range_no)
            aggs = (
                "count(*)",
                "max(row_count)",
                "max(high - low)",
                "min(low)",
                "max(high)",
            )
            range_count, max_rows, max_span, low, high = ranges.selectExpr(
                *aggs
            ).first()
            mismatched = broadcast_if_count_fits(ranges.select("range_no"), range_count)
            candidates = self._between(low, high).join(
                mismatched, range_no == F.col("range_no"), "left_semi"
            )
        return candidates

    def differences(self) -> DataFrame:
        """Return one row per mismatched key and `copy`, with an `is_present` flag and that copy's values.

        A key whose row count differs between copies is also a mismatch; each copy reports its maximum row for the key.
        """
        key = F.struct(*[F.col("row")[name].alias(name) for name in self.key]).alias(
            "key"
        )
        grouped = self.suspects().groupBy(key, "copy_no")
        versions = grouped.agg(
            F.struct(*fingerprint(["row"]), F.max("row").alias("row")).alias("version")
        )
        by_copy = [
            F.max(F.when(F.col("copy_no") == i, F.col("version")))
            for i in range(len(self.names))
        ]
        copy_structs = [
            make_struct(copy=name, row=F.col("versions")[i]["row"])
            for i, name in enumerate(self.names)
        ]
        return (
            versions.groupBy("key")
            .agg(F.array(*by_copy).alias("versions"))
            .filter("size(array_distinct(versions)) > 1")
            .select("key", explode_records(*copy_structs))
            .select(
                "key.*",
                "copy",
                F.isnotnull("row").alias("is_present"),
                *[F.col("row")[name].alias(name) for name in self.values],
            )
        )
