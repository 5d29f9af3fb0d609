"""Test cases for sales reports and the retail database migration."""

from decimal import Decimal

from tests.awkward import INF, NAN
from tests.examples import Example, at, rows

SHOP = {
    "nation": rows(
        "n_nationkey n_name", (1, "NATION_1"), (1, "NATION_1"), (2, "nation_1")
    ),
    "customer": rows(
        "c_custkey c_name c_nationkey c_mktsegment c_acctbal",
        (1, "Ana", 1, "A", 1.0),
        (2, "Ana", 2, "A", NAN),
        (3, None, None, None, 4.0),
    ),
    "part": rows(
        "p_partkey p_name p_type p_retailprice",
        (1, "bolt", "X", 50.0),
        (2, "bolt", "X", 50.01),
        (3, "nut", None, -1.0),
    ),
    "orders": rows(
        "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate",
        (10, 1, "P", 0.125, at()),
        (11, 1, "O", 2.0, at(days=-30)),
        (12, 2, "P", 0.13, at(days=-30, seconds=-1)),
        (13, 3, "P", INF, None),
        (14, 9, "P", 99.0, at()),
        (15, 3, "F", 0.0, at()),
        (16, 2, "p", NAN, at()),
    ),
    "lineitem": rows(
        "l_orderkey l_partkey l_linenumber l_quantity l_extendedprice",
        (10, 2, 1, 1.0, 5.0),
        (10, 2, 1, 1.0, 5.0),
        (10, 1, None, 2.0, 7.0),
        (11, 3, None, NAN, None),
        (12, 3, 1, None, 1.0),
        (14, 9, 1, 8.0, 3.0),
        (14, 1, 2, 0.0, 0.0),
    ),
}

EXAMPLES = [
    Example(
        "top_customers",
        SHOP,
        "place c_custkey order_count spend",
        [(1, 1, 1, Decimal("0.13")), (2, 2, 1, Decimal("0.13")), (3, 3, 1, None)],
    ),
    Example(
        "best_sellers",
        SHOP,
        "place p_partkey units revenue",
        [(1, 1, 2.0, 7.0), (2, 2, 2.0, 10.0), (3, 3, None, 1.0)],
    ),
    Example(
        "revenue_by_category",
        SHOP,
        "category line_count order_count revenue paid_lines_over_50",
        [("X", 3, 1, 17.0, 2), (None, 2, 2, 1.0, 0)],
    ),
    Example(
        "revenue_by_segment",
        SHOP,
        "segment order_count revenue avg_ticket min_ticket max_ticket",
        [("A", 4, 2.255, 2.255 / 3, 0.125, 2.0), (None, 2, 0.0, 0.0, 0.0, 0.0)],
    ),
    Example("orders_of_country", SHOP, "o_orderkey o_custkey", [(10, 1), (11, 1)]),
    Example(
        "recent_order_details",
        SHOP,
        "o_orderkey c_name line_count",
        [(10, "Ana", 3), (11, "Ana", 1)],
    ),
    Example(
        "migration_validation",
        SHOP,
        "check_name row_count violations result",
        [
            ("null_name", 3, 1, "FAIL"),
            ("repeated_name", 3, 2, "FAIL"),
            ("negative_price", 3, 1, "FAIL"),
            ("null_total", 7, 1, "FAIL"),
            ("bad_status", 7, 1, "FAIL"),
            ("orphan_customer", 7, 1, "FAIL"),
            ("orphan_order", 7, 0, "PASS"),
            ("orphan_part", 7, 1, "FAIL"),
            ("bad_quantity", 7, 3, "FAIL"),
            ("repeated_line", 7, 2, "FAIL"),
        ],
    ),
    Example(
        "retail_database_load",
        SHOP,
        "table_name outcome row_count max_id amount",
        [
            ("customer", "loaded", 2, 2, 1.0),
            ("customer", "bad_value", 1, 3, 4.0),
            ("part", "loaded", 2, 2, 100.01),
            ("part", "bad_value", 1, 3, -1.0),
            ("orders", "loaded", 3, 12, 2.255),
            ("orders", "bad_value", 2, 16, None),
            ("orders", "no_parent", 1, 14, 99.0),
            ("orders", "parent_rejected", 1, 15, 0.0),
            ("lineitem", "loaded", 3, 10, 17.0),
            ("lineitem", "bad_value", 3, 14, 1.0),
            ("lineitem", "no_parent", 1, 14, 3.0),
        ],
    ),
    Example(
        "table_inventory",
        {"part": SHOP["part"], "lineitem": SHOP["lineitem"]},
        "table_name row_count next_id amount_sum",
        [
            ("part", 3, 4, Decimal("99.01")),
            ("lineitem", 7, None, 21),
            *[
                (empty_table, 0, 1, None)
                for empty_table in ("customer", "orders", "shop_orders")
            ],
        ],
    ),
]
