"""Rolling statistics on small batches of closes (symbols by days, with NaN for missing values)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def filled_log_returns(
    closes: np.ndarray, max_fill_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log returns after forward-filling closes for up to ``max_fill_days`` days.

    Also returns a mask of the days that exceed the fill limit.
    """
    days = np.arange(closes.shape[1])
    last_observed_day = np.maximum.accumulate(
        np.where(np.isnan(closes), 0, days), axis=1
    )
    filled = np.take_along_axis(closes, last_observed_day, axis=1)
    gap_mask = ~np.isnan(filled) & (days - last_observed_day > max_fill_days)
    filled[gap_mask] = np.nan
    returns = np.full_like(closes, np.nan)
    returns[:, 1:] = np.log(filled[:, 1:] / filled[:, :-1])
    returns[np.isinf(returns)] = np.nan
    return returns, gap_mask


def window_statistics(
    closes: np.ndarray,
    returns: np.ndarray,
    gap_mask: np.ndarray,
    window_starts: range,
    window_size: int,
) -> dict[str, np.ndarray]:
    """Compute counts, flags and variance, each with a row per symbol and a column per window."""

    def to_windows(daily_values: np.ndarray) -> np.ndarray:
        window_slice = slice(
            window_starts.start, window_starts.stop, window_starts.step
        )
        return sliding_window_view(daily_values, window_size, axis=1)[:, window_slice]

    has_close = ~np.isnan(closes)
    has_return = to_windows(~np.isnan(returns))
    values = to_windows(np.nan_to_num(returns))
    n_returns = has_return.sum(axis=2, dtype=np.int32)
    deviations = (
        values - (values.sum(axis=2) / n_returns.clip(min=1))[:, :, None]
    ) * has_return
    min_close, max_close = (
        ufunc.reduce(to_windows(closes), axis=2) for ufunc in (np.fmin, np.fmax)
    )
    return {
        "n_closes_so_far": to_windows(has_close.cumsum(axis=1, dtype=np.int32))[
            :, :, -1
        ],
        "n_observed": to_windows(has_close).sum(axis=2, dtype=np.int32),
        "long_gap": to_windows(gap_mask).any(axis=2),
        "flat": ~(min_close < max_close),
        "n_returns": n_returns,
        "variance": np.vecdot(deviations, deviations) / window_size,
    }
