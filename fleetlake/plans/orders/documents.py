"""Build nested JSON documents from orders and search them by JSON containment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import all_matching_labels, let, make_struct
from fleetlake.functions.json import contains, parse_pattern
from fleetlake.session import rebind_to_session, clone_session
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.tables import read_table
from fleetlake.sources.workspace import materialize, output_folder

SAVED_PATTERNS = {
    "gateway": '{"payment": {"pasarela": "pagolin", "moneda": "EUR"}}',
    "basket": '{"skus": ["ART-001", "ART-000"]}',
    "same_line": '{"lines": [{"sku": "ART-000", "quantity": 2.0}]}',
    "any_lines": '{"lines": [{"sku": "ART-000"}, {"quantity": 2}]}',
    "quoted": '{"lines": [{"quantity": "2"}]}',
    "no_address": '{"address": null, "payment": {}}',
}
DOCUMENT_SETTINGS = {
    # Keep the last value of a duplicate key, at any depth.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The analyzer needs several iterations for each level of array nesting in a pattern.
    "spark.sql.analyzer.maxIterations": "2000",
}


def _single_json_value_or_null(column: str) -> Column:
    """Return the column's text if it is exactly one JSON value, otherwise the string 'null'.

    Spark's parser ignores anything after the first value. Wrapping the text in an object and in an array turns
    trailing content into a parse error in at least one of them.
    """
    as_field = F.concat(F.lit('{"value":'), column, F.lit("}"))
    as_element = F.concat(F.lit("["), column, F.lit("]"))
    is_single_value = (
        F.try_parse_json(as_field).isNotNull()
        & F.try_parse_json(as_element).isNotNull()
    )
    return F.when(is_single_value, F.col(column)).otherwise("null")


def order_documents(orders: DataFrame) -> DataFrame:
    """Serialize each order to a JSON `document` with `payment`, `address`, `lines` and `skus` fields."""
    non_null_lines = F.array_compact(F.coalesce("order_lines", F.array()))
    lines = F.transform(
        non_null_lines, lambda line: make_struct(sku=line.sku, quantity=line.quantity)
    )
    json_fields = (
        _single_json_value_or_null("payment"),
        _single_json_value_or_null("ship_address"),
        F.to_json(lines, {"ignoreNullFields": "false"}),
    )
    document = F.format_string(
        '{"payment":%s,"address":%s,"lines":%s,"skus":%s}',
        *json_fields,
        F.to_json(non_null_lines.sku),
    )
    return orders.select("order_id", "status", "total", document.alias("document"))


def parse_patterns(raw_patterns: Mapping[str, str]) -> dict[str, object]:
    return {
        name: parse_pattern(text, f"the pattern {name!r}")
        for name, text in raw_patterns.items()
    }


def search_documents(documents: DataFrame, patterns: Mapping[str, object]) -> DataFrame:
    """Return one row per JSON document and pattern it contains, replacing `document` with the pattern's `search_name`.

    Documents need no schema and are parsed once for all patterns. Malformed documents match nothing. The DataFrame's
    session should be configured with `DOCUMENT_SETTINGS`.
    """

    def match_patterns(document: Column) -> Column:
        return all_matching_labels(
            {name: contains(document, pattern) for name, pattern in patterns.items()}
        )

    search_name = F.explode(let(F.try_parse_json("document"), match_patterns)).alias(
        "search_name"
    )
    return documents.select(search_name, *documents.drop("document").columns)


@job
def json_containment_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patterns: Sequence[str] = (),
    reload: bool = False,
) -> DataFrame:
    """Find orders whose JSON document contains a pattern, matching nested objects and arrays at any depth.

    `patterns` are JSON strings that also serve as search names; the default is `SAVED_PATTERNS`. A malformed pattern
    raises ValueError. The `documents` table is written first if it does not exist or `reload` is set.
    """
    parsed_patterns = parse_patterns(
        {text: text for text in patterns} or SAVED_PATTERNS
    )
    session = clone_session(spark, DOCUMENT_SETTINGS)
    documents = StoredTable(
        output_folder(session, out_dir, "order-documents") / "documents"
    )
    if reload or not documents.exists():
        documents.replace(order_documents(read_table(session, data_dir, "shop_orders")))
    return rebind_to_session(
        materialize(search_documents(documents.read(), parsed_patterns)), spark
    )
