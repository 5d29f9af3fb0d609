"""Tests for column functions against manually verified values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import geometry, text, times, vectors
from fleetlake.functions.geo_formats import parse_shape
from fleetlake.functions.json import json_number, parse_document
from fleetlake.sources.tables import literal_table


@pytest.fixture
def check(spark):
    """Return `check(func, {input: expected})`, which applies `func` to a string column and asserts the results."""

    def assert_outputs(func, expected):
        input_df = literal_table(spark, zip(expected), "given string")
        assert (
            dict(input_df.select("given", func(F.col("given"))).collect()) == expected
        )

    return assert_outputs


def test_json_number_accepts_only_numbers_and_quoted_decimals_in_valid_json(check):
    valid_cases = {'{"n": -12.5}': -12.5, '{ "m":1, "n" : "7" }': 7, '{"n": 1e2}': 100}
    valid_cases |= {
        '{"n": 5, "x": {"k": 1, "k": 2}}': 5,
        '{"n": 1, "n": 2}': 2,
        ' {"n": 3}\n': 3,
    }
    invalid_inputs = [
        '{"n": "1e2"}',
        '{"n": " 7"}',
        '{"n": true}',
        '{"m": {"n": 1}}',
        '{"N": 1}',
        '[{"n": 1}]',
        "{'n': 1}",
        None,
    ]
    check(
        lambda col: json_number(parse_document(col, "n", "x"), "n"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_malformed_json_yields_null_fields(check):
    # Deliberately malformed for this test.
    suffixes = [
        " x",
        "}",
        "]",
        ",",
        ',"junk":1',
        "}] trailing",
        "]} trailing",
        ',{"n": 2}',
        '{"n": 2}',
        ',"value":1',
    ]
    bad_values = ["tru", "NaN", "[1,]", '"\\q"', '"a\tb"', "01", "{]", "'a'"]
    documents = [
        "",
        '{"n": 1',
        *('{"n": 1}' + suffix for suffix in suffixes),
        *(f'{{"n": 1, "x": {v}}}' for v in bad_values),
    ]
    check(
        lambda col: json_number(parse_document(col, "n"), "n"), dict.fromkeys(documents)
    )


def test_statement_shape_does_not_mask_inside_unterminated_string(check):
    check(
        text.statement_shape,
        {
            "a = 'x''y' OR b = ''": "a = ? or b = ?",
            "'a''b": "'a''b",
            "'x', 'a''b": "?, 'a''b",
        },
    )


def test_strict_time_rejects_incomplete_or_invalid_timestamps(check):
    invalid_inputs = [
        "2025-02-29 00:00:00",
        "0000-00-00 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01",
        "2025-01-01 00:00:00\n",
    ]
    check(
        times.strict_time,
        {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
        | dict.fromkeys(invalid_inputs),
    )


def test_floor_and_ceil_time_handle_pre_epoch_and_dst_gap_timestamps(check):
    def format_bounds(col):
        ts = col.cast("timestamp_ntz")
        return F.concat_ws(
            " / ",
            times.floor_time(ts, 10 * times.MINUTE),
            times.ceil_time(ts, 10 * times.MINUTE),
        )

    expected = {
        "1969-12-31 23:55:00.5": "1969-12-31 23:50:00 / 1970-01-01 00:00:00",
        "2025-03-30 02:30:00": "2025-03-30 02:30:00 / 2025-03-30 02:30:00",
    }
    check(format_bounds, expected)


def test_size_text_changes_unit_at_1024(check):
    sizes = {
        "0": "0.0 B",
        "1023": "1023.0 B",
        "1280": "1.3 KB",
        "1048575": "1024.0 KB",
        str(1 << 60): "1024.0 PB",
    }
    check(lambda col: text.size_text(col.cast("bigint")), sizes)


def test_subnet_clears_host_bits_for_ipv4_only(check):
    networks = {
        "010.1.255.3": "10.1.240.0/20",
        "10.1.2.256": "10.1.2.256",
        "::1": "::1",
    }
    check(lambda col: text.subnet(col, 20), networks)


def test_log_position_parses_hexadecimal_lsn(check):
    check(
        text.log_position,
        {"1/fF": (1 << 32) + 255, "0/0": 0, "1/": None, "10000000/0": None},
    )


def test_statement_shape_masks_literals(check):
    check(
        text.statement_shape,
        {
            " SELECT\t'it''s 5',  3.14 FROM t2 ": "select ?, ? from t?",
            "x = 'open 1": "x = 'open ?",
        },
    )


def test_length_km_matches_known_great_circle_distances(check):
    lengths = {
        "LINESTRING(-3.7038 40.4168, 2.1734 41.3851)": pytest.approx(505, abs=1),
        "LINESTRING(0 0, 180 0)": pytest.approx(20015.087, abs=0.001),
    }
    check(lambda col: geometry.length_km(geometry.edges_of(parse_shape(col))), lengths)


def test_strictly_inside_excludes_notch_and_boundary_of_concave_polygon(check):
    ring = geometry.edges_of(
        parse_shape(F.lit("POLYGON((0 0, 4 0, 4 4, 2 2, 0 4, 0 0))"))
    )

    def is_inside(col):
        point = parse_shape(col)[0]
        return geometry.strictly_inside(ring, point.lon, point.lat)

    check(
        is_inside,
        {
            "1 2": True,
            "2 1": True,
            "2 3": False,
            "2 2": False,
            "3 3": False,
            "2 0": False,
            "-1 4": False,
        },
    )


def test_inner_product_and_cosine_similarity_against_fixed_vector(check):
    query_vector = F.array(F.lit(0.0), F.lit(2.0))

    def compute_similarities(col):
        funcs = (vectors.inner_product, vectors.cosine_similarity)
        return F.array(
            *[func(F.from_json(col, "array<float>"), query_vector) for func in funcs]
        )

    check(
        compute_similarities,
        {"[3,4]": pytest.approx([8, 0.8]), "[0, 0]": [0, None], "[3,": [None] * 2},
    )
