"""Running aggregates (prefix scans) over groups that may be too large for one task.

A plain window sends a whole group to one task. Here large groups are first range-partitioned into
slices of roughly equal size. The window then runs within each slice, and a one-row summary of
each slice is carried forward to later slices. Rows are shuffled once, as for a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    inline,
    last,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.functions.clock import add_interval
from tillflow.operators.frames import (
    with_column_computed_once,
    filter_not_null,
    union_all,
)
from tillflow.session import shuffle_partitions
from tillflow.workspace import materialize

SLICE_COLUMN = "_slice"

_SLICES_PER_TASK = 4
_MAX_SLICES = 2**14
_SAMPLES_PER_SLICE = 16
# JSON defaults to millisecond precision, which would put close slice boundaries out of order.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SlicedScan:
    """A scan over each group of ``keys`` in ascending ``order``; empty keys mean a single group."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def cut(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add a slice index to the rows of large groups; it is null in all other groups.

        Boundaries are sampled from ``df``, or from ``like``, a similar DataFrame that is cheaper
        to read. The sample affects only how balanced the slices are, never the scan's result.
        """
        group_hash = xxhash64(lit(0), *self.keys)
        sort_key = struct(group_hash.alias("group"), *self.order)
        sort_keys = (df if like is None else like).select(sort_key.alias("position"))
        large_groups, boundaries = _compute_slice_boundaries(sort_keys)
        sort_key_type = sort_keys.schema["position"].dataType.simpleString()

        # Binary search over the boundaries. Each step determines one more bit of the slice index.
        slice_index = col("_found")
        df = df.withColumns(
            {
                "_position": sort_key.cast(sort_key_type),
                "_found": when(group_hash.isin(large_groups), 0),
            }
        )
        for step in (
            2**power for power in reversed(range(len(boundaries).bit_length()))
        ):
            pivots = lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]")
            in_upper_half = get(
                from_json(pivots, f"array<{sort_key_type}>"), slice_index
            ) <= col("_position")
            df = df.withColumn(
                "_found", slice_index * 2 + when(in_upper_half, 1).otherwise(0)
            )
        return with_column_computed_once(df, SLICE_COLUMN, slice_index).drop(
            "_position", "_found"
        )

    @property
    def in_slice(self) -> WindowSpec:
        """Ordered window partitioned by group and slice."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative window within a group's slice, up to and including the current row."""
        return self.in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier_slices(self) -> WindowSpec:
        """Window over the summaries of a group's preceding slices, excluding the current one."""
        window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def summarize(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Return one row of aggregates for each slice of a large group."""
        aliased = (expr.alias(name) for name, expr in aggregates.items())
        return (
            filter_not_null(df, SLICE_COLUMN)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*aliased)
        )

    def carry_in(
        self, df: DataFrame, summaries: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add to each row the ``aggregates`` over its group's earlier slices, or nulls if none.

        The broadcast holds at most two rows per slice boundary, regardless of table size.
        """
        join_key = struct(*self.keys, SLICE_COLUMN).alias("_group")
        prefix_aggregates = summaries.select(
            join_key,
            *(
                expr.over(self.earlier_slices).alias(name)
                for name, expr in aggregates.items()
            ),
        )
        return (
            df.select("*", join_key)
            .join(broadcast(prefix_aggregates), "_group", "left")
            .drop("_group")
        )

    def running_sums(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add an inclusive running sum of each value to a DataFrame already sliced by ``cut``."""
        carry_cols = {name: f"_before_{name}" for name in values}
        slice_totals = self.summarize(
            df, {carry_cols[name]: F.sum(values[name]) for name in values}
        )
        local_sums = df.withColumns(
            {name: F.sum(value).over(self.so_far) for name, value in values.items()}
        )
        with_carry = self.carry_in(
            local_sums,
            slice_totals,
            {name: F.sum(name) for name in carry_cols.values()},
        )
        sums = {
            name: zeroifnull(name) + zeroifnull(carry_cols[name]) for name in values
        }
        return with_carry.withColumns(sums).drop(*carry_cols.values())


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    into: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest ``history`` row with the same key at or before its time.

    Both sides need an ``event_time`` and a unique ``event_id``; ties go to the greater id.
    The match is returned in the struct column ``into``, null if there is none or the key is null.
    If given, ``like`` is sampled instead of both inputs to choose the slice boundaries.
    """
    order_cols = ("event_time", "event_id")
    value_cols = history.drop(key, *order_cols).columns
    versions = filter_not_null(history, key).select(
        key, *order_cols, struct(*order_cols, *value_cols).alias(into)
    )
    timeline = union_all([versions, events]).withColumn("_asks", col(into).isNull())
    scan = SlicedScan([key], ["event_time", "_asks", "event_id"])
    timeline = scan.cut(
        timeline, None if like is None else like.withColumn("_asks", lit(True))
    )

    latest_per_slice = scan.summarize(timeline, {"_closing": F.max(into)})
    forward_filled = timeline.withColumn(
        into, last(into, ignorenulls=True).over(scan.so_far)
    )
    matched = scan.carry_in(
        forward_filled.filter("_asks"),
        latest_per_slice,
        {"_opening": F.max("_closing")},
    )
    return matched.select(*events.columns, coalesce(into, "_opening").alias(into))


def sum_following_window(
    starts: DataFrame, amounts: DataFrame, key: str, duration: timedelta
) -> DataFrame:
    """For each distinct start, sum the ``amounts`` with its key over the following ``duration``.

    Both sides need an ``event_time``; the other columns of ``amounts`` are summed. The start is
    inclusive and the end exclusive. Each sum is the difference of two running totals, which
    avoids a range join between starts and amounts, however much the windows overlap.
    """
    value_cols = amounts.drop(key, "event_time").columns
    window_bounds = array(
        struct(col("event_time").alias("_at"), lit(-1).alias("_sign")),
        struct(
            add_interval("event_time", duration).alias("_at"), lit(1).alias("_sign")
        ),
    )
    endpoints = starts.select("*", inline(window_bounds))
    tiebreak_cols = starts.drop(key, "event_time").columns
    timeline = union_all([endpoints, amounts.withColumnRenamed("event_time", "_at")])
    scan = SlicedScan([key], ["_at", col("_sign").isNull(), *tiebreak_cols])
    timeline = scan.cut(materialize(timeline, "timeline"))

    running_totals = scan.running_sums(
        timeline, {name: col(name) for name in value_cols}
    )
    return (
        filter_not_null(running_totals, "_sign")
        .groupBy(*starts.columns)
        .agg(*(F.sum(col("_sign") * col(name)).alias(name) for name in value_cols))
    )


def _compute_slice_boundaries(sort_keys: DataFrame) -> tuple[list[int], list[str]]:
    """Return the group hashes to slice and a capped, sorted list of quantile boundaries as JSON."""
    slice_count = min(
        shuffle_partitions(sort_keys.sparkSession) * _SLICES_PER_TASK, _MAX_SLICES
    )
    fraction = min(slice_count * _SAMPLES_PER_SLICE / max(sort_keys.count(), 1), 1.0)
    sorted_sample = sort_array(collect_list("position"))
    quantiles = F.filter(
        sorted_sample, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries = F.slice(quantiles, 1, slice_count)
    boundaries_json = transform(
        boundaries, lambda boundary: to_json(boundary, _JSON_TIMESTAMP_OPTIONS)
    )
    sample = sort_keys.sample(fraction=fraction, seed=0)
    return sample.agg(array_distinct(boundaries["group"]), boundaries_json).head()
