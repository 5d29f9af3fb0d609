"""Test cases for trends and alerts computed from scraped metric samples."""

from fleetlake.plans.metrics import samples
from tests.awkward import NAN
from tests.examples import Example, at, rows


def series(
    metric: str, values_by_minute: dict[float, float | None], labels: str = ""
) -> list[dict]:
    """Build the sample rows for one time series, repeating each to simulate duplicate scrapes."""
    data_points = [(at(minute), value) for minute, value in values_by_minute.items()]
    return 2 * rows(
        "ts sample_value", *data_points, instance="db", metric=metric, labels=labels
    )


HALF_AN_HOUR = range(0, 31, 5)
ROOT_MOUNT_LABELS = 'device="a",mountpoint="/"'

EXAMPLES = [
    Example(
        "cache_hit_rate_ratio",
        {
            "metric_samples": series(
                samples.BLOCKS_HIT, {0: 0, 1: 1000, 2: 1600, 3: NAN, 5: 120}
            )
            + series(samples.BLOCKS_READ, {4: 0, 5: 60, 6: 60, 7: 60})
        },
        "eval_at hit_rate read_rate hit_pct",
        [(at(5), 3.0, 1.0, 300 / 4.0001)],
    ),
    Example(
        "database_growth_24h",
        {
            "metric_samples": series(
                samples.DATABASE_SIZE,
                {-1: 1, 0: 10, 1: None, 1440: 7, 1444: 20, 1445: 30},
            )
        },
        "ts earlier_ts growth_bytes",
        [(at(1440), at(), -3.0), (at(1444), at(), 10.0)],
    ),
    Example(
        "top_bloated_series",
        {
            "metric_samples": [
                *series(samples.DEAD_ROWS, {0: 1, 1: 9}, "b"),
                *series(samples.LIVE_ROWS, {0: 3, 1: None}, "b"),
                *series(samples.DEAD_ROWS, {0: 2, 0.5: 0}, "a"),
                *series(samples.LIVE_ROWS, {0: 6, 0.5: 0}, "a"),
            ]
        },
        "eval_at place labels dead_pct",
        [
            (at(), 1, "a", 25.0),
            (at(), 2, "b", 25.0),
            *[
                (at(minute), *entry)
                for minute in range(1, 5)
                for entry in [(1, "b", 25.0), (2, "a", 0.0)]
            ],
            (at(5), 1, "a", 0.0),
        ],
    ),
    Example(
        "instance_ratio_alerts",
        {
            "metric_samples": series(
                samples.CONNECTIONS, {0: 80, 1: 81, 2: 1, 6: 95, 7: 96, 12.5: 96}
            )
            + series(
                samples.MAX_CONNECTIONS,
                {0: 100, 1: 100, 2: 0, 6: 100, 7: 100, 12.5: 100},
            )
        },
        "alert_name active_at fired_at last_at fired_value",
        [("TooManyConnections", at(1), at(6), at(7), 95.0)],
    ),
    Example(
        "table_and_deadlock_alerts",
        {
            "metric_samples": [
                *series(samples.DEAD_ROWS, dict.fromkeys(HALF_AN_HOUR, 21), "over"),
                *series(
                    samples.DEAD_ROWS, dict.fromkeys(HALF_AN_HOUR, 20), "at the limit"
                ),
                *series(samples.LIVE_ROWS, dict.fromkeys(HALF_AN_HOUR, 79), "over"),
                *series(
                    samples.LIVE_ROWS, dict.fromkeys(HALF_AN_HOUR, 79), "at the limit"
                ),
                *series(
                    samples.DEADLOCKS,
                    {0: 5, 1: 2, 2: 2, 3: None, 4: 2, 5: 2, 6: 0, 7: 0},
                ),
            ]
        },
        "alert_name labels active_at fired_at last_at",
        [
            ("TableBloatHigh", "over", at(), at(30), at(30)),
            ("Deadlocks", "", at(1), at(2), at(4)),
        ],
    ),
    Example(
        "host_alerts",
        {
            "host_samples": [
                *series(
                    samples.CPU_SECONDS,
                    {0: 900, 4: 60, 8: 120, 9: 135},
                    'cpu="0",mode="idle"',
                ),
                *series(
                    samples.CPU_SECONDS, {0: 5, 4: 5, 8: 5, 9: 5}, 'cpu="1",mode="idle"'
                ),
                *series(samples.CPU_SECONDS, {0: 0, 4: 9000}, 'cpu="0",mode="user"'),
                *series(
                    samples.DISK_FREE,
                    {0: 14.9999999, 1: 14, 2: 99, 6: 10, 7: 15},
                    ROOT_MOUNT_LABELS,
                ),
                *series(
                    samples.DISK_SIZE,
                    {0: 100, 1: 100, 2: 0, 6: 100, 7: 100},
                    ROOT_MOUNT_LABELS,
                ),
            ]
        },
        "alert_name labels active_at fired_at last_at fired_value",
        [
            ("HostHighCPU", "", at(4), at(9), at(9), 87.5),
            ("HostLowDiskSpace", ROOT_MOUNT_LABELS, at(1), at(6), at(6), 10.0),
        ],
    ),
]
