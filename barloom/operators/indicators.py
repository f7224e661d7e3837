"""Technical indicators (EMA, RSI, ATR, MACD) over full price histories.

Spark sorts the rows and tasks stream through them one Arrow batch at a time, so memory does not depend on the
length of a series. With ``split_series`` a series is also distributed across tasks, with the same results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    expr,
    greatest,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.columns import KEYS, ColumnNames, double_fields_ddl
from barloom.functions.windows import ordered_window, expanding_window, unbounded_window
from barloom.operators import running_averages as slots
from barloom.operators.grouped import (
    Results,
    Series,
    apply_to_series,
    extend_schema,
    series_bounds,
)
from barloom.operators.running_averages import (
    INITIAL_STATE,
    STANDARD_WINDOWS,
    STATE_SIZE,
    IndicatorWindows,
)
from barloom.session import truncate_lineage

STATE_COLUMN = "indicator_state"

_BAR_PRICES = ("close_price", "high_price", "low_price")


@dataclass(frozen=True)
class _SeriesSlice:
    """The rows of one series within one Arrow batch."""

    first_row: int
    opens_series: bool
    prices: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class _PartitionScan:
    """A stateful scan over partitions sorted by series and time."""

    keys: ColumnNames
    prices: ColumnNames
    windows: IndicatorWindows

    def runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[_SeriesSlice]]]:
        """Yield each non-empty batch with its series slices and their per-row states.

        A series is initialized from ``STATE_COLUMN`` on its first row, if present.
        """
        key, state = None, INITIAL_STATE
        for batch in filter(len, batches):
            prices = np.column_stack(
                [batch[col].to_numpy(zero_copy_only=False) for col in self.prices]
            ).astype(float)
            slices = []
            for start, end in pairwise(series_bounds(batch, self.keys)):
                previous_key = key
                key = [batch[col][start].as_py() for col in self.keys]
                if key != previous_key:
                    saved_state = (
                        batch[STATE_COLUMN][start].as_py()
                        if STATE_COLUMN in batch.column_names
                        else None
                    )
                    state = np.array(saved_state) if saved_state else INITIAL_STATE
                is_valid = np.isfinite(prices[start:end]).all(axis=1)
                valid_prices = prices[start:end][is_valid]
                states = np.vstack([state, self.windows.advance(state, valid_prices)])[
                    np.cumsum(is_valid)
                ]
                slices.append(
                    _SeriesSlice(start, key != previous_key, valid_prices, states)
                )
                state = states[-1]
            yield batch, slices

    def append_indicators(self, sorted_df: DataFrame, keep_state: bool) -> DataFrame:
        """Append the indicator columns and, if ``keep_state`` is set, the state after each row."""
        passthrough_cols = [
            col
            for col in sorted_df.columns
            if col not in (STATE_COLUMN, *self.windows.names)
        ]
        new_fields_ddl = double_fields_ddl(self.windows.names) + (
            f", {STATE_COLUMN} array<double>" if keep_state else ""
        )
        schema = extend_schema(sorted_df, passthrough_cols, new_fields_ddl)

        def append_columns(batches):
            for batch, slices in self.runs(batches):
                states = np.concatenate(
                    [series_slice.states for series_slice in slices]
                )
                columns = [
                    pa.array(values, from_pandas=True)
                    for values in self.windows.indicators(states)
                ]
                if keep_state:
                    offsets = np.arange(0, states.size + 1, STATE_SIZE, dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, states.ravel()))
                yield pa.record_batch(
                    batch.select(passthrough_cols).columns + columns, names=schema.names
                )

        if STATE_COLUMN in sorted_df.columns:
            # Spark converts long runs of null arrays to Arrow many times more slowly than empty ones.
            sorted_df = sorted_df.withColumn(
                STATE_COLUMN, coalesce(STATE_COLUMN, array())
            )
        return sorted_df.mapInArrow(append_columns, schema)

    def edge_blocks(self, sorted_df: DataFrame) -> DataFrame:
        """Summarize the first and last series of each partition, the only ones that can cross a partition boundary."""
        schema = extend_schema(
            sorted_df,
            [*self.keys, "_row"],
            "head array<double>, end_state array<double>",
        )
        arrow_schema = to_arrow_schema(schema)
        head_size = self.windows.seeding_rows * len(self.prices)

        def summarize_partition(batches):
            boundary_blocks = []
            for batch, slices in self.runs(batches):
                for series_slice in slices:
                    if series_slice.opens_series:
                        block_key = {
                            col: batch[col][series_slice.first_row].as_py()
                            for col in (*self.keys, "_row")
                        }
                        boundary_blocks = [
                            *boundary_blocks[:1],
                            {**block_key, "head": []},
                        ]
                    block = boundary_blocks[-1]
                    block["head"] += series_slice.prices.ravel()[
                        : head_size - len(block["head"])
                    ].tolist()
                    block["end_state"] = series_slice.states[-1].tolist()
            yield pa.RecordBatch.from_pylist(boundary_blocks, schema=arrow_schema)

        return sorted_df.select(
            *self.keys, "_row", *dict.fromkeys(self.prices)
        ).mapInArrow(summarize_partition, schema)

    def entry_states(self, blocks: DataFrame) -> DataFrame:
        """Compute each block's initial state by propagating state through the preceding blocks of its series."""

        def propagate_state(series: Series) -> Results:
            state = INITIAL_STATE
            for row_id, head, end_state in zip(
                series["_row"], series["head"], series["end_state"]
            ):
                yield {"_row": row_id, STATE_COLUMN: state.tolist()}
                if len(head):
                    state = self.windows.leap(
                        state, head.reshape(-1, len(self.prices)), end_state
                    )

        return apply_to_series(
            blocks,
            propagate_state,
            f"_row long, {STATE_COLUMN} array<double>",
            self.keys,
            "_row",
        ).drop(*self.keys)


def add_indicators(
    df: DataFrame,
    windows: IndicatorWindows = STANDARD_WINDOWS,
    prices: ColumnNames | str = _BAR_PRICES,
    keys: ColumnNames = KEYS,
    order: ColumnNames = ("ts",),
    keep_state: bool = False,
    split_series: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Add the six indicators, by default ``ema20, rsi14, atr14, macd, macd_signal, macd_hist``.

    ``prices`` names the close, high and low columns, or a single column to use for all three. Indicators are
    forward-filled on rows with a missing price. ``keep_state`` adds ``STATE_COLUMN``, from which
    ``resume_indicators`` continues.

    Use ``split_series`` for series of unbounded length, such as trades. It range-partitions the table evenly,
    regardless of series boundaries, and makes two passes: the first finds each partition's initial state, and the
    second computes all partitions in parallel.

    Use ``clustered`` to avoid a shuffle when the input is already clustered by series, such as a published table.
    """
    scan = _PartitionScan(
        keys, [prices] * 3 if isinstance(prices, str) else prices, windows
    )
    input_df = df.drop(STATE_COLUMN)
    if clustered:
        # A window shuffles only when required, and prevents Spark from splitting a bucket file across tasks.
        numbered = input_df.withColumn(
            "_row", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return scan.append_indicators(
            numbered.sortWithinPartitions(*keys, *order), keep_state
        ).drop("_row")
    if not split_series:
        return scan.append_indicators(
            input_df.repartition(*keys).sortWithinPartitions(*keys, *order), keep_state
        )
    sorted_df = input_df.orderBy(*keys, *order).withColumn(
        "_row", monotonically_increasing_id()
    )
    # Range boundaries are sampled, so both passes must read the same materialized partitions.
    sorted_df = truncate_lineage(sorted_df)
    # Safe to broadcast: at most two states per partition, regardless of the number of rows or series.
    initial_states = broadcast(scan.entry_states(scan.edge_blocks(sorted_df)))
    return scan.append_indicators(
        sorted_df.join(initial_states, "_row", "left").drop("_row"), keep_state
    )


def resume_indicators(
    sorted_df: DataFrame,
    windows: IndicatorWindows = STANDARD_WINDOWS,
    keys: ColumnNames = KEYS,
) -> DataFrame:
    """Resume each series from ``STATE_COLUMN`` on its first row, or from ``INITIAL_STATE`` if that is null.

    The bars must already be partitioned by series and sorted by time within partitions.
    """
    return _PartitionScan(keys, _BAR_PRICES, windows).append_indicators(
        sorted_df, keep_state=True
    )


def with_final_state(
    enriched: DataFrame,
    windows: IndicatorWindows = STANDARD_WINDOWS,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add ``STATE_COLUMN`` as of the series' last close to every row, so forecasts can resume the indicators.

    After warm-up, most of the state can be recovered from that bar's indicators. The rest comes from exponentially
    weighted sums of close price changes, so unlike the per-row indicators this needs no recurrence.
    """
    series_window = unbounded_window(keys, ts)
    close = F.col("close_price")
    temp_cols = {
        "_change": coalesce(
            close - lag(close).over(ordered_window(keys, ts)), lit(0.0)
        ),
        "_age": count(close).over(series_window)
        - count(close).over(expanding_window(keys, ts)),
    }

    def last_non_null(col: str) -> Column:
        return last(col, ignorenulls=True).over(series_window)

    def exp_weighted_sum(value_sql: str, slot: int) -> Column:
        return F.sum(
            expr(value_sql) * F.pow(1 - windows.weights[slot], F.col("_age"))
        ).over(series_window)

    ema_name, _, atr_name, macd_name, signal_name, _ = windows.names
    slow_ema = last_non_null("close_price") - (
        1 - windows.weights[slots.SLOW]
    ) * exp_weighted_sum("_change", slots.SLOW)
    state = {
        slots.COUNT: count(close).over(series_window),
        slots.CLOSE: last_non_null("close_price"),
        slots.EMA: last_non_null(ema_name),
        slots.FAST: slow_ema + last_non_null(macd_name),
        slots.SLOW: slow_ema,
        slots.SIGNAL: last_non_null(signal_name),
        slots.GAIN: windows.weights[slots.GAIN]
        * exp_weighted_sum("greatest(_change, 0)", slots.GAIN),
        slots.LOSS: windows.weights[slots.LOSS]
        * exp_weighted_sum("greatest(-_change, 0)", slots.LOSS),
        slots.TRUE_RANGE: last_non_null(atr_name),
    }
    return (
        enriched.withColumns(temp_cols)
        .withColumn(STATE_COLUMN, array(*map(state.get, range(STATE_SIZE))))
        .drop(*temp_cols)
    )


def advance_indicators(
    bars: DataFrame, windows: IndicatorWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Advance each bar's prior state in ``STATE_COLUMN`` by one step and add the six indicators.

    A single recurrence step is plain column arithmetic, so no Python UDF is needed. States must be past warm-up.
    """
    state, (close, high, low) = F.col(STATE_COLUMN), map(F.col, _BAR_PRICES)
    previous_close = state[slots.CLOSE]
    true_range = greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )

    def update_average(slot: int, value: Column) -> Column:
        return state[slot] + windows.weights[slot] * (value - state[slot])

    next_state = {
        slot: update_average(slot, close)
        for slot in (slots.EMA, slots.FAST, slots.SLOW)
    }
    next_state |= {
        slots.COUNT: state[slots.COUNT] + 1,
        slots.CLOSE: close,
        slots.SIGNAL: update_average(
            slots.SIGNAL, next_state[slots.FAST] - next_state[slots.SLOW]
        ),
        slots.GAIN: update_average(
            slots.GAIN, greatest(close - previous_close, lit(0.0))
        ),
        slots.LOSS: update_average(
            slots.LOSS, greatest(previous_close - close, lit(0.0))
        ),
        slots.TRUE_RANGE: update_average(slots.TRUE_RANGE, true_range),
    }
    updated = bars.withColumn(
        STATE_COLUMN, array(*map(next_state.get, range(STATE_SIZE)))
    )
    return updated.withColumns(dict(zip(windows.names, _indicators_from_state(state))))


def _indicators_from_state(state: Column) -> tuple[Column, ...]:
    gain = state[slots.GAIN]
    loss = state[slots.LOSS]
    macd_line = state[slots.FAST] - state[slots.SLOW]
    rsi_value = when(loss > 0, 100 * gain / (gain + loss)).otherwise(100.0)
    return (
        state[slots.EMA],
        rsi_value,
        state[slots.TRUE_RANGE],
        macd_line,
        state[slots.SIGNAL],
        macd_line - state[slots.SIGNAL],
    )


def _add_indicators_by_prefix(
    df: DataFrame,
    prefix: str,
    windows: IndicatorWindows,
    prices: ColumnNames | str,
    **options,
) -> DataFrame:
    """Add the indicators whose names start with ``prefix``, preserving any other indicator columns in ``df``."""
    other_names = [name for name in windows.names if not name.startswith(prefix)]
    renamed = df.withColumnsRenamed({name: f"_{name}" for name in other_names})
    enriched = add_indicators(renamed, windows, prices, **options).drop(*other_names)
    return enriched.withColumnsRenamed({f"_{name}": name for name in other_names})


def ema(
    df: DataFrame, col: str = "close_price", window: int = 20, **options
) -> DataFrame:
    """Add ``ema<window>``, the exponential moving average seeded with the first value."""
    return _add_indicators_by_prefix(
        df, "ema", IndicatorWindows(ema=window), col, **options
    )


def rsi(
    df: DataFrame, col: str = "close_price", window: int = 14, **options
) -> DataFrame:
    """Add ``rsi<window>``, Wilder's relative strength index, which is 100 while the average loss is zero."""
    return _add_indicators_by_prefix(
        df, "rsi", IndicatorWindows(rsi=window), col, **options
    )


def atr(bars: DataFrame, window: int = 14, **options) -> DataFrame:
    """Add ``atr<window>``, Wilder's average true range, seeded with the mean of its first window."""
    return _add_indicators_by_prefix(
        bars, "atr", IndicatorWindows(atr=window), _BAR_PRICES, **options
    )


def macd(
    df: DataFrame,
    col: str = "close_price",
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    **options,
) -> DataFrame:
    """Add ``macd`` (fast EMA minus slow EMA), its signal line ``macd_signal`` and their difference ``macd_hist``."""
    return _add_indicators_by_prefix(
        df,
        "macd",
        IndicatorWindows(fast=fast, slow=slow, signal=signal),
        col,
        **options,
    )
