"""Test cases for geospatial jobs on points of interest, zones, roads and vehicles."""

import math

from tests.awkward import NAN
from tests.examples import Example, at, rows

KM_PER_DEGREE = math.radians(6371)


def feature(feature_id: int, layer: str, *vertices: tuple, **fields: object) -> dict:
    return dict(
        feature_id=feature_id, layer=layer, shape=rows("lon lat", *vertices), **fields
    )


def square_zone(feature_id: int, min_lon: float, **fields: object) -> dict:
    """Build a one-degree square zone centred on the equator, with its western edge at `min_lon`."""
    corners = [(min_lon, -0.5), (min_lon + 1, -0.5), (min_lon + 1, 0.5), (min_lon, 0.5)]
    return feature(feature_id, "zone", *corners, corners[0], **fields)


def layers(*features: dict) -> dict[str, list[dict]]:
    return {"geo_features": list(features)}


CONCAVE_ZONE = feature(1, "zone", (0, 0), (0, 4), (2, 2), (4, 4), (4, 0), (0, 0))
BACKTRACKING_ROUTE = feature(2, "route", (0, 0), (2, 0), (1, 0))

EXAMPLES = [
    Example(
        "pois_in_zones",
        layers(
            CONCAVE_ZONE,
            *[
                feature(i, "poi", point)
                for i, point in enumerate([(1, 2), (2, 3), (2, 2), (0, 1)], 10)
            ],
        ),
        "zone_id poi_id category",
        [(1, 10, None)],
    ),
    Example(
        "route_zone_crossings",
        layers(
            CONCAVE_ZONE,
            feature(10, "route", (1, 1), (3, 1)),
            feature(11, "route", (-1, 1), (5, 1)),
            feature(12, "route", (2, 5), (2, 2)),
            feature(13, "route", (2, 5), (2, 3)),
            feature(14, "route", (1, 1)),
        ),
        "route_id zone_id",
        [(10, 1), (11, 1), (12, 1)],
    ),
    Example(
        "pois_within_radius",
        layers(
            *[
                feature(i, "poi", (-3.7038, 40.4168 + dlat))
                for i, dlat in enumerate([0.0449, 0.0449, 0.045])
            ]
        ),
        "feature_id rating distance_km",
        [(0, None, 0.0449 * KM_PER_DEGREE), (1, None, 0.0449 * KM_PER_DEGREE)],
    ),
    Example(
        "poi_stats",
        {
            "geo_features": rows(
                "city rating",
                ("a", 0),
                ("b", 5),
                ("c", 5.1),
                ("d", NAN),
                ("e", None),
                (None, 1),
                layer="poi",
            )
        },
        "dimension member pois avg_rating",
        [
            ("all", "all", 6, 2.0),
            ("category", None, 6, 2.0),
            *[
                ("city", city, 1, rating)
                for city, rating in zip(
                    "abcde", [0.0, 5.0, None, None, None], strict=True
                )
            ],
        ],
    ),
    Example(
        "shape_measures",
        layers(BACKTRACKING_ROUTE, feature(3, "zone", (0, 0), (1, 0), (2, 0), (0, 0))),
        "feature_id length_km area_km2 centroid_lon",
        [(2, 3 * KM_PER_DEGREE, None, None), (3, 4 * KM_PER_DEGREE, 0.0, None)],
    ),
    Example(
        "shape_measures",
        layers(square_zone(1, 2)),
        "area_km2 centroid_lon centroid_lat",
        [(KM_PER_DEGREE**2, 2.5, 0.0)],
    ),
    Example(
        "route_travel_times",
        layers(BACKTRACKING_ROUTE),
        "direct_km drive_minutes",
        [(KM_PER_DEGREE, 3 * KM_PER_DEGREE * 60 / 110)],
    ),
    Example(
        "hospital_coverage_gaps",
        layers(
            *[
                square_zone(i, 2 * i, category="barrio", population=pop)
                for i, pop in enumerate([9, None, 5, 5, 9])
            ],
            feature(10, "hospital", (-0.05, 0), care_level=3),
            feature(11, "hospital", (4.5, 0), care_level=None),
            feature(12, "hospital", (5.994, 0), care_level=1),
            feature(13, "hospital", (8.5, 0), care_level=1),
        ),
        "place feature_id",
        [(1, 2), (2, 3), (3, 1)],
    ),
    Example(
        "hospital_coverage_overlap",
        layers(
            *[
                feature(level or 0, "hospital", (0, 0), care_level=level)
                for level in (None, 1, 3)
            ],
            feature(9, "hospital", (0.1, 0), care_level=3),
        ),
        "hospital_a hospital_b overlap_km2",
        [(1, 3, math.pi * (0.005 * KM_PER_DEGREE) ** 2)],
    ),
    Example(
        "road_topology",
        layers(
            feature(1, "road", (1, 0), (0.5, 0), (0, 0)),
            feature(2, "road", (1.00004, 0), (2, 2), (0.99996, 0)),
            feature(3, "road", (0.5, 0), (0, -1)),
        ),
        "feature_id source_node target_node source_degree target_degree",
        [(1, 4, 2, 3, 1), (2, 4, 4, 3, 3), (3, 3, 1, 1, 1)],
    ),
    Example(
        "vehicle_daily_summary",
        {
            "gps_traces": rows(
                "trace_id ts lon speed_kmh",
                *[
                    (2, at(), 2, 10),
                    (1, at(), 0, 30),
                    (0, at(1), 1, NAN),
                    (3, at(2), 181, 99),
                    (4, at(60), 9, None),
                ],
                vehicle_id=1,
                lat=0,
            )
        },
        "fixes first_ts avg_speed distance_km",
        [(3, at(), 20.0, 3 * KM_PER_DEGREE), (1, at(60), None, 0.0)],
    ),
]
