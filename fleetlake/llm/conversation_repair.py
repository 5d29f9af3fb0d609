"""Detect faults in conversations and repair their role order at minimum edit cost.

Spark groups, validates and rewrites the turns. Only a conversation's shape (one character per row) is passed to the
search in `edit_lattice`, and each task caches the results for common shapes.

A conversation longer than `PART_ROWS` rows is never collected into one row. It is split into parts, each part is
searched for every pair of start and end states, and those few costs per part determine the boundary states. The result
is identical to repairing the unsplit conversation.
"""

import functools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetlake.functions.columns import (
    first_matching_label,
    let,
    fill_null,
    make_struct,
)
from fleetlake.llm.corpus import NON_SPACE
from fleetlake.llm.edit_lattice import (
    DOOMED,
    END,
    START,
    STATES,
    cheapest_edits,
    replay_audit,
)
from fleetlake.operators.joins import join_lookup, spread
from fleetlake.operators.ranking import number_rows
from fleetlake.sources.workspace import materialize

PART_ROWS = 1000
SHAPE_CACHE_SIZE = 4096
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_PART_KEYS = ["conv_id", "part"]
_TURN_COLUMNS = ["turn", "role", "text"]
_STEP_TYPE = pa.struct({"row": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)
_REPAIR_OPTIONS_TYPE = pa.list_(
    pa.struct({"first_state": pa.int32(), "last_state": pa.int32(), "cost": pa.int64()})
)


def _role_initial(row: Column) -> Column:
    return F.substring(row.role, 1, 1)


def _detect_faults(parts: DataFrame) -> DataFrame:
    """Tag each element of `rows` with its first matching `fault`, and add the part's `shape` column."""

    def with_fault(row: Column) -> Column:
        trimmed = F.rtrim(row.text, F.lit(" \t\n\v\f\r"))
        has_end_punctuation = (
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
        )
        fault_conditions = zip(
            FAULTS,
            (~row.text.rlike(NON_SPACE), row.is_repeat, ~has_end_punctuation),
            strict=True,
        )
        return row.withField("fault", first_matching_label(dict(fault_conditions)))

    def to_symbol(row: Column) -> Column:
        role_code = F.when(
            _role_initial(row).isin("s", "u", "a"), _role_initial(row)
        ).otherwise("o")
        return (
            F.when(row.fault.isNull(), role_code)
            .when(row.fault == "truncated", F.upper(role_code))
            .otherwise(DOOMED)
        )

    shape = F.concat_ws(
        "", F.transform("rows", to_symbol), F.when(F.col("is_last"), END)
    )
    return parts.withColumn("rows", F.transform("rows", with_fault)).withColumn(
        "shape", shape
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group the turns of each short conversation into a single part."""

    def flag_duplicates(messages: Column) -> Column:
        return F.transform(
            "rows",
            lambda row, i: row.withField(
                "is_repeat", F.array_position(messages, messages[i]) <= i
            ),
        )

    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS)))
    grouped = (
        spread(turns, "conv_id").groupBy("conv_id").agg(sorted_turns.alias("rows"))
    )
    single_part_values = {
        "part": 0,
        "is_whole": True,
        "is_last": True,
        "first_state": START,
        "last_state": START,
    }
    parts = grouped.select(
        "conv_id",
        let(F.arrays_zip("rows.role", "rows.text"), flag_duplicates).alias("rows"),
        F.lit(None).cast("struct<turn bigint, role string>").alias("previous"),
        *[F.lit(value).alias(name) for name, value in single_part_values.items()],
    )
    return _detect_faults(parts)


def _find_repair_options(shapes: pa.Array) -> pa.Array:
    """Return the feasible (start state, end state, cost) options for each shape, sorted by audit string."""

    def find_options(shape: str) -> list[tuple]:
        candidates = [
            (*cheapest_edits(shape, first, last), first, last)
            for first in STATES
            for last in STATES
        ]
        sorted_candidates = sorted(candidates, key=lambda candidate: candidate[1])
        return [
            (first, last, cost)
            for cost, _, first, last in sorted_candidates
            if cost < math.inf
        ]

    return pa.array(map(find_options, shapes.to_pylist()), _REPAIR_OPTIONS_TYPE)


def _choose_boundary_states(parts: pa.Table) -> pa.Table:
    """Choose the boundary states that minimize a conversation's repair cost. Ties go to each part's earliest option."""
    parts = parts.sort_by("part")
    suffix_costs, transitions_by_part = {START: 0}, []
    for part_index in reversed(range(len(parts))):
        best_costs, transitions = {}, {}
        for first, last, cost in map(dict.values, parts["ways"][part_index].as_py()):
            if cost + suffix_costs.get(last, math.inf) < best_costs.get(
                first, math.inf
            ):
                best_costs[first], transitions[first] = cost + suffix_costs[last], last
        suffix_costs = best_costs
        transitions_by_part.append(transitions)
    states = [START]
    for transitions in reversed(transitions_by_part):
        states.append(transitions[states[-1]])
    boundaries = pa.array(states, pa.int32())
    return (
        parts.select(_PART_KEYS)
        .append_column("first_state", boundaries[:-1])
        .append_column("last_state", boundaries[1:])
    )


def _split_long_conversations(turns: DataFrame) -> DataFrame:
    """Split long conversations into parts, each with the context needed to repair it independently."""
    numbered = number_rows(turns, ["conv_id", *_TURN_COLUMNS], "row_no").withColumns(
        {"part": F.expr(f"row_no DIV {PART_ROWS}"), "said": F.sha2("text", 256)}
    )
    dedup_keys = ["conv_id", "role", "said"]
    occurrences = numbered.groupBy(*dedup_keys).agg(
        F.min("row_no").alias("first_no"), F.count("*").alias("uses")
    )
    joined = join_lookup(
        numbered, occurrences.where("uses > 1"), dedup_keys, "left", salt_by="row_no"
    )
    row = F.struct(
        *_TURN_COLUMNS,
        fill_null(F.col("row_no") > F.col("first_no"), False).alias("is_repeat"),
    )
    grouped = joined.groupBy(*_PART_KEYS).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )

    part_window = Window.partitionBy("conv_id").orderBy("part")
    last_turns = numbered.groupBy(*_PART_KEYS).agg(
        F.max(F.struct("turn", "role")).alias("ending")
    )
    part_context = last_turns.select(
        *_PART_KEYS,
        F.lag("ending").over(part_window).alias("previous"),
        F.lead("part").over(part_window).isNull().alias("is_last"),
    )
    parts = materialize(_detect_faults(grouped.join(part_context, _PART_KEYS)))
    options_col = F.arrow_udf(
        _find_repair_options, from_arrow_type(_REPAIR_OPTIONS_TYPE)
    )("shape").alias("ways")
    options = (
        spread(parts.select(*_PART_KEYS, "shape"), *_PART_KEYS)
        .select(*_PART_KEYS, options_col)
        .groupBy("conv_id")
    )
    states = options.applyInArrow(
        _choose_boundary_states,
        "conv_id bigint, part bigint, first_state int, last_state int",
    )
    return parts.join(states, _PART_KEYS).withColumn("is_whole", F.lit(False))


def _search_repairs(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    cached_search = functools.lru_cache(SHAPE_CACHE_SIZE)(cheapest_edits)

    def find_repair(shape: str, first_state: int, last_state: int) -> tuple:
        cost, audit = cached_search(shape, first_state, last_state)
        return cost, audit, list(replay_audit(shape, audit, first_state))

    for columns in batches:
        yield pa.array(
            map(find_repair, *(column.to_pylist() for column in columns)), _REPAIR_TYPE
        )


def _repair_parts(parts: DataFrame) -> DataFrame:
    rows = F.col("rows")

    def get_previous(i: Column) -> Column:
        return F.when(
            i > 0, make_struct(turn=rows[i - 1].turn, role=rows[i - 1].role)
        ).otherwise(F.col("previous"))

    def is_illegal_transition(row: Column, i: Column) -> Column:
        return get_previous(i).isNotNull() & ~F.concat(
            _role_initial(get_previous(i)), _role_initial(row)
        ).isin(*VALID_ROLE_TRANSITIONS)

    def build_turn(step: Column) -> Column:
        row = F.get(rows, step.row)
        return make_struct(
            turn=row.turn,
            role=F.coalesce(step.role, row.role),
            text=fill_null(row.text, ""),
        )

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter(rows.fault, lambda row_fault: row_fault == fault))
            .cast("bigint")
            .alias(fault)
        )

    gap_sizes = F.transform(
        rows,
        lambda row, i: F.greatest(
            F.try_subtract(row.turn, get_previous(i).turn) - 1, F.lit(0)
        ),
    )
    search_udf = F.arrow_udf(_search_repairs, from_arrow_type(_REPAIR_TYPE))
    return parts.withColumn(
        "repair", search_udf("shape", "first_state", "last_state")
    ).select(
        "conv_id",
        F.col("part").cast("bigint"),
        "is_whole",
        F.aggregate(gap_sizes, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "gaps"
        ),
        *map(count_faults, FAULTS),
        F.size(F.filter(rows, is_illegal_transition)).cast("bigint").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.steps", build_turn).alias("turns"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text` into an optional system turn followed by user/assistant pairs.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as a single space, repeated
    rows count as duplicates, and rows with a null `conv_id` are dropped. Roles are identified by their first character.

    A short conversation produces one row with `is_whole` set. A long one produces one row per `part`; to combine them,
    sum the counts and concatenate the audits and turns in ascending `part` order. Output columns include:

    - `gaps`: the count of missing turn numbers between the first and last turn.
    - `blank`, `duplicate` and `truncated`: row counts by first matching fault. Respectively, the row is all whitespace,
      repeats an earlier role and text, or does not end in `.`, `!` or `?`.
    - `illegal`: the count of invalid role transitions between adjacent rows.
    - `cost` and `audit`: the minimum repair cost and its edit script, with ties going to the lexicographically smallest
      script. Keeping a row costs 0, changing its role 2, deleting it 3 and inserting an empty turn 2. Blank and
      duplicate rows are always deleted, and retaining a truncated row costs 1 extra.
    - `turns`: each turn's repaired `role` and `text`, and its original `turn` number (null for inserted turns).
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        *[F.col(name).cast("bigint") for name in ("conv_id", "turn")],
        *[fill_null(name, " ").alias(name) for name in ("role", "text")],
    )
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > PART_ROWS)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return _repair_parts(_group_short_conversations(turns))
    salted = turns.withColumn("lot", F.xxhash64(*_TURN_COLUMNS))
    short_turns, long_turns = (
        join_lookup(salted, long_conv_ids, ["conv_id"], how, salt_by="lot").drop("lot")
        for how in ("left_anti", "left_semi")
    )
    return _repair_parts(_group_short_conversations(short_turns)).unionByName(
        _repair_parts(_split_long_conversations(long_turns))
    )
