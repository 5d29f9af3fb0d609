"""Road network topology and routing. Roads connect only where their endpoints snap to the same grid point."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.catalog import job
from fleetlake.functions.columns import is_finite, make_struct, explode_records
from fleetlake.functions.geometry import is_valid_coordinate, nearest_grid_index
from fleetlake.operators.joins import join_dimension, join_lookup
from fleetlake.operators.nearest_points import grid_plane, nearest_points
from fleetlake.operators.pair_routes import cheapest_routes
from fleetlake.operators.ranking import number_rows
from fleetlake.operators.shortest_paths import route_to, shortest_paths
from fleetlake.plans.geo.layers import features, points
from fleetlake.sources.stored import StoredTable
from fleetlake.sources.workspace import materialize, output_folder

NODES_PER_DEGREE = 10_000
ORIGIN_X, ORIGIN_Y = -37_000, 404_200
TOP_CARE_LEVEL = 3
REQUEST_KEYS = ["origin_id", "destination_id"]

# A node id packs grid coordinates into one integer that sorts by (x, y): x in the high bits, and y, offset to be
# non-negative, in the low bits.
_Y_BITS = 21
_Y_OFFSET = 90 * NODES_PER_DEGREE


def _encode_node_id(vertex: Column) -> Column:
    return (
        F.shiftleft(nearest_grid_index(vertex.lon, NODES_PER_DEGREE), _Y_BITS)
        + nearest_grid_index(vertex.lat, NODES_PER_DEGREE)
        + _Y_OFFSET
    )


def _decode_node_id(node_col: str) -> tuple[Column, Column]:
    return (
        F.shiftright(node_col, _Y_BITS),
        F.col(node_col).bitwiseAND((1 << _Y_BITS) - 1) - _Y_OFFSET,
    )


def _with_coordinates(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns(
        dict(zip(("node_x", "node_y"), _decode_node_id("node"), strict=True))
    )


def _snapped_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    source, target = (
        _encode_node_id(F.try_element_at("shape", F.lit(index))) for index in (1, -1)
    )
    return features(spark, data_dir, "road").select(
        "feature_id",
        source.alias("source"),
        target.alias("target"),
        "cost_min",
        "reverse_cost_min",
    )


def _road_endpoints(roads: DataFrame) -> DataFrame:
    return roads.select(F.explode(F.array("source", "target")).alias("node"))


@job
def road_topology(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a routable network: numbered `nodes` at the road endpoints, and `edges` with their costs."""
    folder = output_folder(spark, out_dir, "road-network")
    roads = _snapped_roads(spark, data_dir)
    node_degrees = (
        _road_endpoints(roads).groupBy("node").agg(F.count("*").alias("degree"))
    )
    nodes_table = StoredTable(folder / "nodes")
    nodes_table.replace(
        _with_coordinates(number_rows(node_degrees, ["node"], "node_no"))
    )

    numbered_nodes = nodes_table.read().select("node", "node_no", "degree")
    for endpoint in ("source", "target"):
        roads = roads.join(
            numbered_nodes.toDF(endpoint, f"{endpoint}_node", f"{endpoint}_degree"),
            endpoint,
        )
    edges_table = StoredTable(folder / "edges")
    edges_table.replace(roads.drop("source", "target"))
    return edges_table.read().select(
        "feature_id", "source_node", "target_node", "source_degree", "target_degree"
    )


def _directed_edges(roads: DataFrame) -> DataFrame:
    source, target = F.col("source"), F.col("target")
    directions = explode_records(
        make_struct(source=source, target=target, weight=F.col("cost_min")),
        make_struct(source=target, target=source, weight=F.col("reverse_cost_min")),
    )
    is_traversable = is_finite("weight") & (F.col("weight") >= 0)
    return roads.select(F.col("feature_id").alias("edge_id"), directions).filter(
        is_traversable
    )


def _locality_keys() -> list[Column]:
    """Return coarse-to-fine grid cell sort keys, so that each tile of the sorted edges covers a compact region."""
    return [
        F.shiftright(axis, bits)
        for bits in (18, 16, 14, 12, 10, 8)
        for axis in _decode_node_id("source")
    ]


def _fastest_routes(roads: DataFrame, origin_x: int, origin_y: int) -> DataFrame:
    dx = F.col("node_x") - origin_x
    dy = F.col("node_y") - origin_y
    origin = (
        _with_coordinates(_road_endpoints(roads))
        .orderBy(dx * dx + dy * dy, "node")
        .limit(1)
    )
    return _with_coordinates(
        shortest_paths(_directed_edges(roads), origin, _locality_keys())
    )


@job
def road_shortest_paths(
    spark: SparkSession,
    data_dir: str,
    origin_x: int = ORIGIN_X,
    origin_y: int = ORIGIN_Y,
) -> DataFrame:
    """Compute the shortest travel time in minutes to every reachable node, and the last road on each path.

    Paths start at the node nearest the origin. Coordinates are in ten-thousandths of a degree. A null, negative or
    infinite cost closes that direction of a road.
    """
    routes = _fastest_routes(_snapped_roads(spark, data_dir), origin_x, origin_y)
    return routes.selectExpr("node_x", "node_y", "cost AS minutes", "via AS via_road")


@job
def road_route(
    spark: SparkSession,
    data_dir: str,
    to_x: int | None = None,
    to_y: int | None = None,
    origin_x: int = ORIGIN_X,
    origin_y: int = ORIGIN_Y,
) -> DataFrame:
    """Return the fastest route to a node, one row per road with cumulative minutes.

    The destination defaults to the node with the longest travel time.
    """
    if (to_x is None) != (to_y is None):
        raise ValueError("a destination consists of both to_x and to_y")
    routes = _fastest_routes(_snapped_roads(spark, data_dir), origin_x, origin_y)
    if to_x is None:
        is_destination = (
            F.col("node")
            == routes.agg(F.max_by("node", F.struct("cost", "node"))).scalar()
        )
    else:
        is_destination = (F.col("node_x") == to_x) & (F.col("node_y") == to_y)
    steps = route_to(routes, is_destination).filter("step > 0")
    return steps.selectExpr(
        "step", "via AS road", "node_x", "node_y", "cost AS minutes"
    ).orderBy("step")


def _snap_to_nearest_nodes(requests: DataFrame, roads: DataFrame) -> DataFrame:
    """Snap each request's origin and destination to the nearest nodes on the grid, as `source` and `target`."""

    def encode_endpoint(endpoint: str) -> Column:
        lon = F.col(f"{endpoint}_lon")
        lat = F.col(f"{endpoint}_lat")
        return F.when(
            is_valid_coordinate(lon, lat),
            _encode_node_id(make_struct(lon=lon, lat=lat)),
        )

    def to_grid_points(pairs: DataFrame, id_col: str) -> DataFrame:
        return (
            _road_endpoints(pairs)
            .dropna()
            .distinct()
            .select("node", *_decode_node_id("node"))
            .toDF(id_col, "lon", "lat")
        )

    snapped = materialize(
        requests.select(
            *REQUEST_KEYS,
            encode_endpoint("origin").alias("source"),
            encode_endpoint("destination").alias("target"),
        )
    )
    plane = grid_plane(180 * NODES_PER_DEGREE)
    nearest = nearest_points(
        to_grid_points(snapped, "origin_id"),
        to_grid_points(roads, "target_id"),
        1,
        plane,
    )
    nearest = materialize(nearest.select("origin_id", "target_id"))
    for endpoint, salt_col in (("source", "destination_id"), ("target", "origin_id")):
        joined = join_lookup(
            snapped,
            nearest.toDF(endpoint, "node"),
            [endpoint],
            "left",
            salt_by=salt_col,
        )
        snapped = joined.drop(endpoint).withColumnRenamed("node", endpoint)
    return snapped


def route_requests(
    spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Route all requests in one batch, returning each fastest route's `minutes` and its `road_ids` in driving order.

    A request has `origin_id`, `origin_lon` and `origin_lat`, and the same columns for its `destination`. Each endpoint
    snaps to the nearest node, with no distance limit. If both snap to the same node, the result is 0 minutes and no
    roads. Both outputs are null if no route exists or a coordinate is invalid.
    Writes one row per road of each route to the `route_steps` table, with name, category, minutes and cumulative
    minutes.
    """
    roads = materialize(_snapped_roads(spark, data_dir))
    snapped = materialize(
        _snap_to_nearest_nodes(requests, roads).withColumn(
            "request", F.xxhash64(*REQUEST_KEYS)
        )
    )
    routes = cheapest_routes(_directed_edges(roads), snapped, _locality_keys())
    routed = join_lookup(
        snapped, routes, ["source", "target"], "left", salt_by="request"
    )

    steps = routed.select(
        *REQUEST_KEYS, "request", F.posexplode(F.arrays_zip("edge_ids", "weights"))
    ).selectExpr(
        *REQUEST_KEYS,
        "request",
        "pos + 1 AS step",
        "col.edge_ids AS road_id",
        "col.weights AS minutes",
    )
    road_dim = features(spark, data_dir, "road").selectExpr(
        "feature_id AS road_id", "feature_name AS name", "category"
    )
    running_total = (
        F.sum("minutes")
        .over(Window.partitionBy(*REQUEST_KEYS).orderBy("step"))
        .alias("minutes_so_far")
    )
    StoredTable(output_folder(spark, out_dir, "routes") / "route_steps").replace(
        join_dimension(steps, road_dim, ["road_id"], "request").select(
            *REQUEST_KEYS,
            "step",
            "road_id",
            "name",
            "category",
            "minutes",
            running_total,
        )
    )
    return routed.selectExpr(*REQUEST_KEYS, "cost AS minutes", "edge_ids AS road_ids")


@job
def transfer_routes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
    choices: int = 2,
) -> DataFrame:
    """Find the fastest routes from each lower-level hospital to the `choices` nearest hospitals of the top care level.

    `requests_path` is an optional Parquet table of origins and destinations to route instead; see `route_requests`.
    """
    if requests_path:
        return route_requests(
            spark, data_dir, spark.read.parquet(requests_path), out_dir
        )
    hospitals = points(spark, data_dir, "hospital")
    origins = hospitals.filter(F.col("care_level") < TOP_CARE_LEVEL).select(
        "feature_id", "lon", "lat"
    )
    targets = hospitals.filter(F.col("care_level") == TOP_CARE_LEVEL).select(
        "feature_id", "lon", "lat"
    )
    nearest = nearest_points(
        origins.toDF("origin_id", "lon", "lat"),
        targets.toDF("target_id", "lon", "lat"),
        choices,
    )
    requests = nearest.selectExpr("origin_id", "target_id AS destination_id")
    for endpoint, locations in (("origin", origins), ("destination", targets)):
        requests = requests.join(
            locations.toDF(f"{endpoint}_id", f"{endpoint}_lon", f"{endpoint}_lat"),
            f"{endpoint}_id",
        )
    return route_requests(spark, data_dir, requests, out_dir)
