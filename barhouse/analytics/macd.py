"""Exponential moving averages (EMAs) and MACD over full minute histories.

Each value depends on all earlier ones, but no task needs a full history. The three EMAs form a
state vector that each close updates linearly, so a block of closes maps any state `s` to
`decay @ s + effect`. Block effects are computed in parallel, a short sequential scan over these
summaries derives each block's start state, and then the EMAs of all blocks are computed in parallel.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barhouse.analytics.intraday import BLOCK_KEYS, get_minute_closes
from barhouse.operators import series

# Smoothing factors for the fast, slow and signal EMAs: 2 / (span + 1).
FAST, SLOW, SIGNAL = 2 / 13, 2 / 27, 2 / 10

# One-step transition matrix for the state (fast, slow, signal) when the close is zero.
DECAY_MATRIX = np.array(
    [
        [1 - FAST, 0, 0],
        [0, 1 - SLOW, 0],
        [SIGNAL * (1 - FAST), -SIGNAL * (1 - SLOW), 1 - SIGNAL],
    ]
)

BLOCK_SUMMARY_SCHEMA = "instrument_key bigint, block bigint, n_closes bigint, first double, effect array<double>"
START_STATE_SCHEMA = "instrument_key bigint, block bigint, start array<double>"
EMA_SCHEMA = (
    "instrument_key bigint, datetime timestamp_ntz, close double, "
    "ema_12 double, ema_26 double, signal double"
)


def macd(facts: DataFrame, block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    """Compute the 12- and 26-period EMAs, MACD line and signal line at each minute close."""
    closes = get_minute_closes(facts, block_rows)
    summaries = (
        series.filter_split_series(closes)
        .groupBy(*BLOCK_KEYS)
        .applyInArrow(_summarize_block, BLOCK_SUMMARY_SCHEMA)
    )
    start_states = summaries.groupBy("instrument_key").applyInArrow(
        _compute_block_start_states, START_STATE_SCHEMA
    )
    blocks = closes.groupBy(*BLOCK_KEYS).cogroup(start_states.groupBy(*BLOCK_KEYS))
    macd_line = (col("ema_12") - col("ema_26")).alias("macd")
    return blocks.applyInArrow(_compute_block_emas, EMA_SCHEMA).select(
        "instrument_key", "datetime", "close", "ema_12", "ema_26", macd_line, "signal"
    )


def _summarize_block(block: pa.Table) -> pa.Table:
    closes = block.sort_by("datetime")["close"].to_numpy()
    summary = {
        "n_closes": len(closes),
        "first": closes[0],
        "effect": _compute_ema_states(closes, np.zeros(3))[:, -1].tolist(),
    }
    return pa.Table.from_pylist(
        [{name: block[name][0].as_py() for name in BLOCK_KEYS} | summary]
    )


def _compute_block_start_states(summaries: pa.Table) -> pa.Table:
    summaries = summaries.sort_by("block")
    start_states = [_build_initial_state(summaries["first"][0].as_py())]
    for block in summaries.to_pylist()[:-1]:
        decay = np.linalg.matrix_power(DECAY_MATRIX, block["n_closes"])
        start_states.append(decay @ start_states[-1] + block["effect"])
    return summaries.select(BLOCK_KEYS).append_column("start", pa.array(start_states))


def _compute_block_emas(block: pa.Table, start: pa.Table) -> pa.Table:
    block = block.select(["instrument_key", "datetime", "close"]).sort_by("datetime")
    closes = block["close"].to_numpy()
    state = start["start"][0].as_py() if len(start) else _build_initial_state(closes[0])
    for name, values in zip(
        ("ema_12", "ema_26", "signal"), _compute_ema_states(closes, state)
    ):
        block = block.append_column(name, pa.array(values))
    return block


def _build_initial_state(first_close: float) -> np.ndarray:
    return np.array([first_close, first_close, 0.0])


def _compute_ema_states(closes: np.ndarray, start: np.ndarray) -> np.ndarray:
    fast = _compute_ema(closes, start[0], FAST)
    slow = _compute_ema(closes, start[1], SLOW)
    return np.array([fast, slow, _compute_ema(fast - slow, start[2], SIGNAL)])


def _compute_ema(values: np.ndarray, start: float, alpha: float) -> np.ndarray:
    seeded = pd.Series(np.concatenate([[start], values]))
    return seeded.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
