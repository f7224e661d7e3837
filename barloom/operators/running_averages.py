"""Exponential moving averages used by the technical indicators.

Each average is recursive, which SQL window functions cannot express, so tasks compute them over NumPy arrays.
A nine-element state vector summarises all preceding rows. Carrying it forward lets a series be computed incrementally
across Arrow batches, tasks, daily refreshes and forecast steps.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

# State vector indices: row count, last close, then the seven averages.
COUNT, CLOSE, EMA, FAST, SLOW, SIGNAL, GAIN, LOSS, TRUE_RANGE = range(9)
STATE_SIZE = 9
INITIAL_STATE = np.zeros(STATE_SIZE)


def _smooth(values: np.ndarray, weight: float, start: float) -> np.ndarray:
    """Exponentially smooth ``values`` with smoothing factor ``weight``, continuing from the average ``start``."""
    if len(values) <= 1:
        return np.where(values == start, start, (1 - weight) * start + weight * values)
    return (
        pd.Series(np.append(start, values))
        .ewm(alpha=weight, adjust=False)
        .mean()
        .to_numpy()[1:]
    )


@dataclass(frozen=True)
class IndicatorWindows:
    """Window lengths, in rows, for EMA, RSI, ATR and the three MACD averages."""

    ema: int = 20
    rsi: int = 14
    atr: int = 14
    fast: int = 12
    slow: int = 26
    signal: int = 9

    def __post_init__(self) -> None:
        if (
            min(self.ema, self.rsi, self.atr, self.fast, self.signal) < 1
            or self.fast > self.slow
        ):
            raise ValueError(
                f"Windows must be positive, and fast no longer than slow: {self}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """The indicator column names, in the order returned by ``indicators``."""
        return (
            f"ema{self.ema}",
            f"rsi{self.rsi}",
            f"atr{self.atr}",
            "macd",
            "macd_signal",
            "macd_hist",
        )

    @property
    def seeding_rows(self) -> int:
        """The number of warm-up rows after which every average is seeded and follows its standard recurrence."""
        return max(self.slow, self.atr)

    @property
    def weights(self) -> dict[int, float]:
        """Smoothing factors by state index: span-based for EMA and MACD, Wilder's for RSI and ATR."""
        spans = {EMA: self.ema, FAST: self.fast, SLOW: self.slow, SIGNAL: self.signal}
        wilder_periods = {GAIN: self.rsi, LOSS: self.rsi, TRUE_RANGE: self.atr}
        return {idx: 2 / (span + 1) for idx, span in spans.items()} | {
            idx: 1 / n for idx, n in wilder_periods.items()
        }

    def advance(self, state: np.ndarray, prices: np.ndarray) -> np.ndarray:
        """Return the state after each row of ``prices`` (close, high, low), starting from ``state``."""
        states = np.empty((len(prices), STATE_SIZE), order="F")
        if not len(prices):
            return states
        if (
            len(prices) == 1
            and state[COUNT] >= self.seeding_rows
            and np.isfinite([state[CLOSE], *prices[0]]).all()
        ):
            return np.array([self._step(state.tolist(), *prices[0].tolist())])
        close, high, low = prices.T
        n_seen, weights = int(state[COUNT]), self.weights
        if not n_seen:
            state = INITIAL_STATE.copy()
            state[[CLOSE, EMA, FAST, SLOW]] = close[0]
        prev_close = np.append(state[CLOSE], close[:-1])
        states[:, COUNT], states[:, CLOSE] = (
            n_seen + np.arange(1, len(close) + 1),
            close,
        )

        gain = np.maximum(close - prev_close, 0)
        loss = np.maximum(prev_close - close, 0)
        for idx, values in {
            EMA: close,
            FAST: close,
            SLOW: close,
            GAIN: gain,
            LOSS: loss,
        }.items():
            states[:, idx] = _smooth(values, weights[idx], state[idx])

        def seed_then_smooth(idx: int, values: np.ndarray, seeds: np.ndarray) -> None:
            start = seeds[-1] if len(seeds) else state[idx]
            states[:, idx] = np.append(
                seeds, _smooth(values[len(seeds) :], weights[idx], start)
            )

        macd = states[:, FAST] - states[:, SLOW]
        seed_then_smooth(SIGNAL, macd, macd[: max(self.slow - n_seen, 0)])

        true_range = np.maximum(
            high - low, np.maximum(abs(high - prev_close), abs(low - prev_close))
        )
        if not n_seen:
            true_range[0] = high[0] - low[0]
        warmup_sums = n_seen * state[TRUE_RANGE] + np.cumsum(
            true_range[: max(self.atr - n_seen, 0)]
        )
        seed_then_smooth(
            TRUE_RANGE, true_range, warmup_sums / states[: len(warmup_sums), COUNT]
        )
        return states

    def _step(
        self, state: list[float], close: float, high: float, low: float
    ) -> list[float]:
        """Advance the state by one row after warm-up, using Python floats, which are much faster than arrays here."""
        prev_close, weights = state[CLOSE], self.weights

        def update_average(idx: int, value: float) -> None:
            if value != state[idx]:
                state[idx] = (1 - weights[idx]) * state[idx] + weights[idx] * value

        for idx in (EMA, FAST, SLOW):
            update_average(idx, close)
        update_average(SIGNAL, state[FAST] - state[SLOW])
        update_average(GAIN, max(close - prev_close, 0.0))
        update_average(LOSS, max(prev_close - close, 0.0))
        update_average(
            TRUE_RANGE, max(high - low, abs(high - prev_close), abs(low - prev_close))
        )
        state[COUNT], state[CLOSE] = state[COUNT] + 1, close
        return state

    def leap(
        self, state: np.ndarray, head: np.ndarray, local_end_state: np.ndarray
    ) -> np.ndarray:
        """Fast-forward ``state`` to the end of a block without replaying all of its rows.

        ``head`` holds the block's first ``seeding_rows`` rows, and ``local_end_state`` is its final state when computed
        without prior history. After the head, the averages are linear in their initial values, so the effect of the
        history decays at known rates over the remaining rows.
        """
        state_after_head = self.advance(state, head)[-1]
        n_remaining = int(local_end_state[COUNT]) - len(head)
        if not n_remaining:
            return state_after_head
        weights = self.weights
        decay = np.zeros((STATE_SIZE, STATE_SIZE))
        decay[COUNT, COUNT] = 1
        for idx, weight in weights.items():
            decay[idx, idx] = 1 - weight
        decay[SIGNAL] += weights[SIGNAL] * (decay[FAST] - decay[SLOW])
        history_effect = state_after_head - self.advance(INITIAL_STATE, head)[-1]
        return (
            local_end_state
            + np.linalg.matrix_power(decay, n_remaining) @ history_effect
        )

    def indicators(self, states: np.ndarray) -> list[np.ndarray]:
        """Compute the six indicators for each state. During warm-up, ATR is 0 and the others are NaN."""
        count = states[:, COUNT]
        gain = states[:, GAIN]
        loss = states[:, LOSS]
        rsi = 100 * np.divide(
            gain, gain + loss, out=np.ones(len(states)), where=loss > 0
        )
        macd = np.where(count >= self.slow, states[:, FAST] - states[:, SLOW], np.nan)
        signal = np.where(
            count >= self.slow + self.signal - 1, states[:, SIGNAL], np.nan
        )
        return [
            np.where(count >= self.ema, states[:, EMA], np.nan),
            np.where(count >= self.rsi, rsi, np.nan),
            np.where(count >= self.atr, states[:, TRUE_RANGE], 0.0),
            macd,
            signal,
            macd - signal,
        ]


STANDARD_WINDOWS = IndicatorWindows()
