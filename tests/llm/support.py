"""Helpers for building small test corpora. All texts in this folder are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two   words  ",
    "line\n\n  indented\n\ttabbed\r\nend\n",
    "it's 3,141.59 km... we'll see, WON'T we?",
    "no break   wide　 space  and\u0085 more\x1c x",
    "Straße İstanbul ΟΔΟΣ. é ́ ﬁ",
    "中文没有空格 😀 \U0010fffd \x00 �",
    "a▁marker ▁▁ <s> </s> <unk> <|endoftext|> x<|startoftext|>,y",
    "x" * 5000,
    " " * 70 + "far" + " " * 41,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).repartition(partitions)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return table(spark, texts.items(), "doc_id bigint, text string")


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Key the texts by random, unordered ids, including negative and very large values."""
    rng = random.Random(seed)
    return {rng.randrange(-(2**62), 2**62): text for text in texts}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
