"""Exact, skew-resistant window operations on time series too large for one task.

A plain ``Window.partitionBy(sensor)`` sends all rows of the busiest sensor through one task. Here
a series is split into blocks that are processed in parallel, and only the boundary rows (a few
per block) are merged per series. A block covers a fixed time span or, where a burst makes a span
dense, a few thousand of its rows. Results match those of the plain window regardless of the
split points or block sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.calendar import elapsed_micros
from airshed.functions.numeric import holds
from airshed.operators.frames import create_local_df
from airshed.operators.ranking import first_per_key, top_per_key

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

MICROSECOND = timedelta(microseconds=1)
NO_LAG = timedelta(0)

# IDs are unique, so at most about four million differ only in their low 22 bits. Boundary rows of
# these blocks are merged in wider blocks, which hold no more rows however sparse the IDs are.
_ARRIVAL_BLOCK_BITS = (22, 40)

# One in BLOCK_ROWS readings is sampled as a candidate split point. A span is dense if it has at
# least _DENSE_SPAN_THRESHOLD candidates.
BLOCK_ROWS = 1024
_DENSE_SPAN_THRESHOLD = 16

# Cap the broadcast split points at 8 MB. These limits do not affect results: an unsplit span holds
# at most about 1/4096 of all rows, and the largest bursts just get larger blocks.
_MAX_DENSE_SPANS = 4096
_MAX_SPLITS_PER_SPAN = 256

# A span has hot keys if this many of its sampled rows duplicate another sampled row's timestamp.
_HOT_KEY_THRESHOLD = 3


@dataclass(frozen=True)
class SeriesSpec:
    """A series keyed by ``keys``, ordered by ``time`` and split into blocks of at most ``span``."""

    keys: tuple[str, ...]
    time: str
    span: timedelta = timedelta(days=1)
    bursts: Sequence[Mapping[str, object]] | None = None
    few_copies: bool = False

    @property
    def instant(self) -> list[str]:
        """The reading key: the time column followed by the series keys."""
        return [self.time, *self.keys]

    def measured_on(
        self,
        df: DataFrame,
        lags: Sequence[timedelta] = (NO_LAG,),
        row_id: str | None = None,
    ) -> SeriesSpec:
        """Return a spec with ``bursts`` set to the dense spans of ``df`` and their split points.

        Reading keys are hash-sampled before any shuffle, so this scans the key and time columns
        once and shuffles very little. Each row counts toward density at its timestamp plus each
        of ``lags``. A spec that has already been profiled is returned unchanged.

        If ``row_id`` is given, rows are sampled by ID, so only the sampled timestamps need parsing.
        Duplicates are then counted too, and ``few_copies`` is set if there are no hot keys.
        """
        if self.bursts is not None:
            return self
        id_cols = [row_id] if row_id else []
        sample_hash = F.xxhash64(*(id_cols or self.instant))
        sampled_df = (
            df.select(*self.instant, *id_cols)
            .filter(sample_hash % BLOCK_ROWS == 0)
            .distinct()
            .withColumn("_moment", F.explode(F.array(*map(self._moment, lags))))
            .withColumn("_block", self._span_start())
        )
        span_keys = ["_block", *self.keys]
        dense_spans_df = (
            top_per_key(sampled_df, span_keys, [sample_hash], _MAX_SPLITS_PER_SPAN)
            .groupBy(span_keys)
            .agg(
                F.collect_list("_moment").alias("_cuts"),
                F.max(sample_hash).alias("last"),
            )
            .filter(F.size("_cuts") >= _DENSE_SPAN_THRESHOLD)
            .select(F.xxhash64(*span_keys).alias("_span"), "_cuts", "last")
        )
        # Among spans at the split limit, a lower maximum sample hash indicates a denser span.
        densest_spans = dense_spans_df.orderBy(F.size("_cuts").desc(), "last").take(
            _MAX_DENSE_SPANS
        )
        bursts = [span.asDict() for span in densest_spans]
        max_duplicates = max(
            (len(span["_cuts"]) - len(set(span["_cuts"])) for span in bursts), default=0
        )
        return replace(
            self,
            bursts=bursts,
            few_copies=bool(id_cols) and max_duplicates < _HOT_KEY_THRESHOLD,
        )

    def with_blocks(self, df: DataFrame, lag: timedelta = NO_LAG) -> DataFrame:
        """Add ``_block``, the start of the block containing each row's timestamp plus ``lag``."""
        bursts = self.measured_on(df).bursts
        shifted_df = df.withColumn("_moment", self._moment(lag))
        block_start = self._span_start()
        if bursts:
            splits_df = create_local_df(
                df.sparkSession, "_span bigint, _cuts array<bigint>", bursts
            )
            keyed_df = shifted_df.withColumn(
                "_span", F.xxhash64(block_start, *self.keys)
            )
            shifted_df = keyed_df.join(F.broadcast(splits_df), "_span", "left")
            preceding_splits = F.filter(
                "_cuts", lambda split: split <= F.col("_moment")
            )
            block_start = F.greatest(F.array_max(preceding_splits), block_start)
        return shifted_df.select(*df.columns, block_start.alias("_block"))

    def _moment(self, lag: timedelta) -> Column:
        micros = elapsed_micros(self.time)
        return micros + lag // MICROSECOND if lag else micros

    def _span_start(self) -> Column:
        span_micros = F.lit(self.span // MICROSECOND)
        return F.call_function("div", F.col("_moment"), span_micros) * span_micros


class LaggedAggregate(NamedTuple):
    """The sum, minimum or maximum of ``value`` over all rows at least ``lag`` before a row."""

    total: Callable[[str], Column]
    value: Column
    lag: timedelta = NO_LAG


def deduplicate_into_blocks(
    df: DataFrame, series: SeriesSpec, row_id: str, lookup_df: DataFrame | None = None
) -> DataFrame:
    """Keep the lowest-ID row per reading key and add ``_block`` for ``with_lookback_columns``.

    Duplicates always share a block, so deduplicating within blocks avoids a full shuffle. A
    separate pass runs first only if there may be hot keys. The non-key columns of ``lookup_df``,
    which must have at most one row per reading key, are joined in the same shuffle.
    """
    series = series.measured_on(df, row_id=row_id)
    if not series.few_copies:
        df = first_per_key(df, series.instant, row_id)
    block_window = Window.partitionBy("_block", *series.keys)
    if lookup_df is None:
        blocked_df = series.with_blocks(df)
    else:
        combined_df = df.withColumn("_is_own", F.lit(True)).unionByName(
            lookup_df, allowMissingColumns=True
        )
        same_time_window = block_window.orderBy(series.time).rangeBetween(0, 0)
        lookup_exprs = {
            c: F.max(c).over(same_time_window)
            for c in lookup_df.columns
            if c not in series.instant
        }
        blocked_df = (
            series.with_blocks(combined_df)
            .withColumns(lookup_exprs)
            .filter("_is_own")
            .drop("_is_own")
        )
    prev_time = F.lag(series.time).over(block_window.orderBy(series.time, row_id))
    flagged_df = blocked_df.withColumn(
        "_repeats", holds(prev_time == F.col(series.time))
    )
    return flagged_df.filter(~F.col("_repeats")).drop("_repeats")


def with_lookback_columns(
    df: DataFrame,
    series: SeriesSpec,
    lookback_rows: int,
    build_columns: WindowColumns,
    arrival_col: str | None = None,
    few_copies: bool = False,
) -> DataFrame:
    """Add window columns that read the current row and at most ``lookback_rows`` preceding rows.

    Within a block, every row after the first ``lookback_rows`` has its full lookback, so its result
    is final. The rest are recomputed together with the last ``lookback_rows`` rows of every block,
    which supply all their predecessors.

    Timestamps must be unique within a series unless ``arrival_col`` names a unique ID to break
    ties. Rows that share a timestamp are also split into blocks by ID unless ``few_copies`` is set.
    Rows from ``deduplicate_into_blocks`` keep their existing blocks.
    """
    has_blocks = "_block" in df.columns
    input_cols = df.drop("_block").columns
    series = series if has_blocks else series.measured_on(df)
    order_cols = [series.time, arrival_col] if arrival_col else [series.time]
    levels = [*_ARRIVAL_BLOCK_BITS, None] if arrival_col and not few_copies else [None]

    is_pending = F.col("_open")
    is_head = F.col("_head")
    is_tail = F.col("_tail")
    boundary_df = df.withColumn("_open", F.lit(True))
    result_dfs = []
    for id_bits in levels:
        if id_bits:
            boundary_df = boundary_df.withColumn(
                "_block", F.shiftright(arrival_col, id_bits)
            )
        elif not has_blocks:
            boundary_df = series.with_blocks(boundary_df)
        partition_cols = series.instant if id_bits else series.keys
        block_window = Window.partitionBy("_block", *partition_cols).orderBy(
            *order_cols
        )
        windowed_df = boundary_df.withColumns(
            {
                **build_columns(block_window),
                "_head": F.row_number().over(block_window) <= lookback_rows,
                "_tail": F.lead(series.time, lookback_rows).over(block_window).isNull(),
            }
        )
        result_dfs.append(
            windowed_df.filter(is_pending & ~is_head).drop("_block", "_head", "_tail")
        )
        boundary_df = windowed_df.filter(is_head | is_tail).select(
            *input_cols, (is_pending & is_head).alias("_open")
        )

    series_window = Window.partitionBy(*series.keys).orderBy(*order_cols)
    result_dfs.append(
        boundary_df.withColumns(dict(build_columns(series_window))).filter(is_pending)
    )
    return reduce(DataFrame.unionByName, result_dfs).drop("_open")


def with_lagged_aggregates(
    df: DataFrame, series: SeriesSpec, aggregates: Mapping[str, LaggedAggregate]
) -> DataFrame:
    """Add running aggregates per series, each evaluated as of a fixed lag before the row.

    A row is replicated to each block containing one of its lagged timestamps, and all earlier
    blocks are carried into a block as one pre-aggregated row. Blocks are split at a burst and again
    at each lag after it, so no block receives a whole burst of original or replicated rows.
    """
    lags = sorted({NO_LAG, *(agg.lag for agg in aggregates.values())})
    series = series.measured_on(df, lags)
    lag_block_cols = {lag: f"_due{i}" for i, lag in enumerate(lags)}
    blocked_df = df
    for lag in lags:
        blocked_df = series.with_blocks(blocked_df, lag).withColumnRenamed(
            "_block", lag_block_cols[lag]
        )

    def is_target_block(lag: timedelta) -> Column:
        return F.col("_block") == F.col(lag_block_cols[lag])

    replicated_df = blocked_df.withColumn(
        "_block", F.explode(F.array_distinct(F.array(*lag_block_cols.values())))
    ).select(
        *df.columns,
        "_block",
        elapsed_micros(series.time).alias("_micros"),
        is_target_block(NO_LAG).alias("_is_own"),
        *[
            F.when(is_target_block(lag), value).alias(name)
            for name, (_, value, lag) in aggregates.items()
        ],
    )
    block_keys = ["_block", *series.keys]
    frame_start = Window.unboundedPreceding
    earlier_blocks_window = (
        Window.partitionBy(*series.keys).orderBy("_block").rowsBetween(frame_start, -1)
    )
    carryover_df = (
        replicated_df.groupBy(block_keys)
        .agg(*[agg.total(name).alias(name) for name, agg in aggregates.items()])
        .withColumns(
            {
                name: aggregates[name].total(name).over(earlier_blocks_window)
                for name in aggregates
            }
        )
        .withColumn("_micros", F.col("_block") - lags[-1] // MICROSECOND)
    )
    block_window = Window.partitionBy(block_keys).orderBy("_micros")
    running_aggs = {
        name: agg_func(name).over(
            block_window.rangeBetween(frame_start, -lag // MICROSECOND)
        )
        for name, (agg_func, _, lag) in aggregates.items()
    }
    windowed_df = replicated_df.unionByName(
        carryover_df, allowMissingColumns=True
    ).withColumns(running_aggs)
    return windowed_df.filter("_is_own").select(*df.columns, *aggregates)


def find_constant_runs(
    df: DataFrame, series: SeriesSpec, value_col: str, min_rows: int
) -> DataFrame:
    """Find maximal runs of at least ``min_rows`` consecutive rows with the same non-null value.

    Returns the series keys, ``started_at``, ``ended_at``, ``n_rows`` and ``value``. Runs are found
    per block; the first and last of each block are then merged with matching adjacent runs.
    """
    block_window = Window.partitionBy("_block", *series.keys).orderBy(series.time)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    flagged_df = series.with_blocks(df).withColumns(
        {
            "_row": F.row_number().over(block_window),
            "_opens": ~holds(F.lag(value_col).over(block_window) == F.col(value_col)),
            "_closes": ~holds(F.lead(value_col).over(block_window) == F.col(value_col)),
            "_at_end": F.lead(series.time).over(block_window).isNull(),
        }
    )
    run_start_row = F.max(F.when(F.col("_opens"), F.col("_row"))).over(running_window)
    block_runs_df = flagged_df.select(
        *series.keys,
        F.max(F.when(F.col("_opens"), F.col(series.time)))
        .over(running_window)
        .alias("started_at"),
        F.col(series.time).alias("ended_at"),
        (F.col("_row") - run_start_row + 1).cast("bigint").alias("n_rows"),
        F.col(value_col).alias("value"),
        (run_start_row == 1).alias("_at_start"),
        "_at_end",
        "_closes",
    ).filter("_closes")

    is_boundary_run = F.col("_at_start") | F.col("_at_end")
    meets_min_rows = F.col("n_rows") >= min_rows
    # Boundary runs share one window partition per series; each interior run gets its own.
    merge_window = Window.partitionBy(*series.keys, "_lane").orderBy("started_at")
    is_continuation = F.col("_at_start") & holds(
        F.lag("value").over(merge_window) == F.col("value")
    )
    return (
        block_runs_df.filter(is_boundary_run | meets_min_rows)
        .withColumn("_lane", F.when(~is_boundary_run, F.col("started_at")))
        .withColumn("_is_new", ~is_continuation)
        .withColumn("_run", F.count_if("_is_new").over(merge_window))
        .groupBy(*series.keys, "_lane", "_run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_rows").alias("n_rows"),
            F.max("value").alias("value"),
        )
        .filter(meets_min_rows & F.col("value").isNotNull())
        .drop("_lane", "_run")
    )


def filter_in_order_rows(
    df: DataFrame, series: SeriesSpec, arrival_col: str
) -> DataFrame:
    """Keep rows whose timestamp is later than that of every earlier arrival in their series.

    Equivalently, keep the first arrival per timestamp if it arrived before all rows with later
    timestamps. This is checked against its own block and the first arrival of each later block.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    block_keys = ["_block", *series.keys]
    blocked_df = series.with_blocks(df)
    later_blocks_window = (
        Window.partitionBy(*series.keys)
        .orderBy(F.desc("_block"))
        .rowsBetween(*preceding_frame)
    )
    later_block_arrivals_df = (
        blocked_df.groupBy(block_keys)
        .agg(F.min(arrival_col).alias("_first"))
        .select(
            *block_keys,
            F.min("_first").over(later_blocks_window).alias("_first_beyond"),
        )
    )
    later_rows_window = (
        Window.partitionBy(block_keys)
        .orderBy(F.desc(series.time))
        .rowsBetween(*preceding_frame)
    )
    return (
        first_per_key(blocked_df, series.instant, arrival_col)
        .withColumn("_first_within", F.min(arrival_col).over(later_rows_window))
        .join(later_block_arrivals_df, block_keys)
        .filter(~holds(F.least("_first_within", "_first_beyond") < F.col(arrival_col)))
        .select(df.columns)
    )


def interpolate(
    df: DataFrame, series: SeriesSpec, value_cols: Sequence[str], filled_col: str
) -> DataFrame:
    """Linearly interpolate nulls in time between the nearest non-null values, for gaps of any size.

    Timestamps must be unique within a series. ``filled_col`` lists the columns filled in each row.
    A row's neighbours come from its own block, falling back to the first and last non-null values
    of other blocks. Only those boundary values are merged per series.
    """
    blocked_df = series.with_blocks(df).withColumn(
        "_micros", elapsed_micros(series.time)
    )
    block_keys = ["_block", *series.keys]
    frame_start = Window.unboundedPreceding
    sides = {"_before": (F.max_by, F.max, F.asc), "_after": (F.min_by, F.min, F.desc)}

    boundary_aggs = []
    cross_block_exprs = {}
    neighbour_structs = []
    nearest_exprs = {}
    for side, (value_agg, time_agg, sort_order) in sides.items():
        series_window = Window.partitionBy(*series.keys).orderBy(sort_order("_block"))
        block_window = (
            Window.partitionBy(block_keys)
            .orderBy(sort_order("_micros"))
            .rowsBetween(frame_start, 0)
        )
        for name in value_cols:
            value_alias, time_alias = f"{side}_{name}", f"{side}_{name}_at"
            observed_at = F.when(F.col(name).isNotNull(), F.col("_micros"))
            boundary_aggs += [
                value_agg(name, observed_at).alias(value_alias),
                time_agg(observed_at).alias(time_alias),
            ]
            for alias, source in ((value_alias, name), (time_alias, observed_at)):
                cross_block_exprs[alias] = F.last(alias, ignorenulls=True).over(
                    series_window.rowsBetween(frame_start, -1)
                )
                nearest_exprs[alias] = F.last(source, ignorenulls=True).over(
                    block_window
                )
            fields = [
                F.when(F.lit(other == name), F.col(value_alias)).alias(other)
                for other in value_cols
            ]
            neighbour_structs.append(
                F.struct(F.col(time_alias).alias("_micros"), *fields)
            )

    def interpolate_column(name: str) -> Column:
        prev_value, next_value = (F.col(f"{side}_{name}") for side in sides)
        prev_time, next_time = (F.col(f"{side}_{name}_at") for side in sides)
        return prev_value + (next_value - prev_value) * (
            (F.col("_micros") - prev_time) / (next_time - prev_time)
        )

    # Union cross-block neighbours as a few extra rows, since a join would widen every row.
    neighbours_df = (
        blocked_df.groupBy(block_keys)
        .agg(*boundary_aggs)
        .withColumns(cross_block_exprs)
        .select(*block_keys, F.inline(F.array(*neighbour_structs)))
        .filter(F.col("_micros").isNotNull())
    )
    filled_names = [
        F.when(F.col(name).isNull() & interpolate_column(name).isNotNull(), name)
        for name in value_cols
    ]
    return (
        blocked_df.withColumn("_is_own", F.lit(True))
        .unionByName(neighbours_df, allowMissingColumns=True)
        .withColumns(nearest_exprs)
        .filter("_is_own")
        .withColumn(filled_col, F.array_compact(F.array(*filled_names)))
        .withColumns(
            {name: F.coalesce(name, interpolate_column(name)) for name in value_cols}
        )
        .select(*df.columns, filled_col)
    )
