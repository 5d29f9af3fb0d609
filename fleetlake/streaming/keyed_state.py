"""Per-key state machines driven by input rows and event-time timers, backed by Spark's state store.

Spark tracks watermarks and timers in milliseconds, while the tables use microseconds. To give timers microsecond
precision, `with_watermark` passes epoch microseconds to Spark as if they were milliseconds. All times in a state
machine are therefore plain epoch microseconds.
"""

from abc import abstractmethod
from collections.abc import Iterable, Iterator
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from fleetlake.functions.times import MICROSECOND, epoch_micros
from fleetlake.session import clone_session

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# The largest event time that the scaled watermark can represent, which falls in the year 2262.
_MAX_TIMER_MILLIS = (2**63 - 1) // 1000


def stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session with the state store settings that timers require.

    Each shuffle partition has a state store that every batch opens and commits, and adaptive query execution cannot
    coalesce them. The default is therefore one partition per core, unless the session sets the count explicitly. A
    stream keeps the partition count from its first run.
    """
    num_partitions = spark.conf.getAll.get(
        _SHUFFLE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    return clone_session(
        spark, {**_STATE_STORE_SETTINGS, _SHUFFLE_PARTITIONS_SETTING: num_partitions}
    )


def with_watermark(stream: DataFrame, time_col: str, max_delay: timedelta) -> DataFrame:
    """Set the watermark for downstream state machines to `max_delay` behind the stream's latest event time.

    The watermark column is omitted from the result, so Spark passes late rows to the state machines instead of
    dropping them.
    """
    scaled_time = F.timestamp_millis(
        F.greatest(F.lit(0), F.least(epoch_micros(time_col), F.lit(_MAX_TIMER_MILLIS)))
    )
    watermarked = stream.withColumn(
        "_clock", F.when(F.isnotnull(time_col), scaled_time)
    )
    watermarked = watermarked.withWatermark(
        "_clock", f"{max_delay // MICROSECOND} milliseconds"
    )
    # Make every column depend on `_clock` to block predicate pushdown, so rows filtered later still advance the watermark.
    return watermarked.select(
        *[
            F.when(F.isnotnull("_clock"), F.col(name)).alias(name)
            for name in stream.columns
        ]
    )


class StepResult(NamedTuple):
    """The result of one step: the output `rows`, the `state` to persist, if any, and the next timer's expiry, `wake`."""

    rows: list[tuple]
    state: tuple | None = None
    wake: int | None = None


class KeyedStateMachine(StatefulProcessor):
    """One state machine per value of `keys`. A key without state uses no storage, and each has at most one timer."""

    keys: list[str]
    state_schema: str
    output_schema: str

    @abstractmethod
    def advance(
        self,
        key: tuple,
        state: tuple | None,
        input_batches: Iterable[pd.DataFrame],
        watermark: int,
    ) -> StepResult:
        """Process new rows, which are unordered, and apply all transitions that are due as of `watermark`."""

    def run(self, stream: DataFrame) -> DataFrame:
        """Apply the state machine to each key, and return the output rows with their key columns."""
        schema = StructType(
            [stream.schema[key] for key in self.keys]
            + StructType.fromDDL(self.output_schema).fields
        )
        self._columns, self._saved_schema = schema.names, StructType.fromDDL(
            f"wake bigint, {self.state_schema}"
        )
        return stream.groupBy(*self.keys).transformWithStateInPandas(
            self, schema, "Append", "EventTime"
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._saved = handle.getValueState("machine", self._saved_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        return self._step(key, rows, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        return self._step(key, (), timerValues.getCurrentWatermarkInMs())

    def _step(
        self, key: tuple, input_batches: Iterable[pd.DataFrame], watermark: int
    ) -> Iterator[pd.DataFrame]:
        saved = self._saved.get()
        timer_expiry, state = (saved[0], saved[1:]) if saved else (None, None)
        result = self.advance(key, state, input_batches, watermark)
        if timer_expiry is not None and timer_expiry != result.wake:
            self._timers.deleteTimer(timer_expiry)
        if result.wake is not None and timer_expiry != result.wake:
            self._timers.registerTimer(result.wake)
        if result.state:
            self._saved.update((result.wake, *result.state))
        elif saved:
            self._saved.clear()
        if result.rows:
            yield pd.DataFrame(
                [(*key, *row) for row in result.rows],
                columns=self._columns,
                dtype=object,
            )
