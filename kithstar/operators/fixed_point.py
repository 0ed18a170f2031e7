"""Fixed-point solver for ``value = update(value)``, where the update is a linear contraction with one unknown per row.

Each iteration runs one distributed update. Anderson acceleration computes the next values as a weighted combination
of recent results that minimizes the residual (Anderson, "Iterative Procedures for Nonlinear Integral Equations", 1965).
This takes about a third as many steps as plain fixed-point iteration and collects only a few aggregates to the driver.
"""

import contextlib
import itertools
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from kithstar.operators.skew import MIN_KEPT_ROWS, cache_sorted, choose_num_partitions
from kithstar.sources.scratch import Snapshot, snapshot

ANDERSON_HISTORY_SIZE = 6

# After this many iterations, fall back to plain fixed-point iteration, which is slower but guaranteed to converge.
MAX_ANDERSON_ITERATIONS = 60


def solve_fixed_point(
    initial_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    update: str,
    error_scale: str,
    tolerance: float,
) -> DataFrame:
    """Return the rows of ``initial_df`` with ``value`` converged to the fixed point of ``update``.

    ``initial_df`` has a unique, non-null key as its first column, an initial ``value`` and any constant columns.
    ``aggregate_fn`` turns such rows into sums per key. ``update`` is a SQL expression over the constants and those
    sums, which are null for unmatched keys. Iteration stops when no value changes by more than ``tolerance`` divided
    by the SQL expression ``error_scale``.
    """
    key = initial_df.columns[0]
    constant_columns = [name for name in initial_df.columns if name != "value"]
    current_df = initial_df
    inner_products: dict[tuple[int, int], float] = {}
    with contextlib.closing(_IterationHistory(key)) as history:
        for step in itertools.count():
            recent_steps = range(
                (
                    max(0, step - ANDERSON_HISTORY_SIZE + 1)
                    if step < MAX_ANDERSON_ITERATIONS
                    else step
                ),
                step + 1,
            )
            history_columns = [
                name
                for past_step in recent_steps[:-1]
                for name in _get_step_columns(past_step)
            ]
            state = snapshot(
                history.join(
                    current_df, aggregate_fn(current_df.select(initial_df.columns))
                ).selectExpr(
                    *constant_columns,
                    *history_columns,
                    f"{update} AS result_{step}",
                    f"(({update}) - value) * ({error_scale}) AS residual_{step}",
                ),
                *history.cached_columns,
                error=f"coalesce(max(abs(residual_{step})), 0)",
                **{
                    f"product_{past_step}": f"sum(residual_{step} * residual_{past_step})"
                    for past_step in recent_steps
                },
            )
            if state.metrics["error"] <= tolerance:
                return state.frame.selectExpr(
                    *constant_columns, f"result_{step} AS value"
                )
            for past_step in recent_steps:
                inner_products[step, past_step] = inner_products[past_step, step] = (
                    state.metrics[f"product_{past_step}"]
                )
            weights = _solve_mixing_weights(
                np.array(
                    [[inner_products[i, j] for j in recent_steps] for i in recent_steps]
                )
            )
            weighted_sum_expr = " + ".join(
                f"{weight!r}D * result_{i}"
                for i, weight in zip(recent_steps, weights, strict=True)
            )
            current_df = history.add(state, recent_steps).selectExpr(
                "*", f"{weighted_sum_expr} AS value"
            )


class _IterationHistory:
    """Materialized results and residuals of recent iterations.

    For small tables, each snapshot includes all history columns. For large tables, each iteration writes only its own
    result and residual, which are cached and co-partitioned with the others so they are never reshuffled or rewritten.
    """

    def __init__(self, key: str) -> None:
        self._key, self._tasks = key, 0
        self._saved: dict[int, Snapshot] = {}
        self._cached: dict[int, DataFrame] = {}

    @property
    def cached_columns(self) -> list[str]:
        """Columns that are already cached and can be omitted from the next snapshot."""
        return [name for step in self._cached for name in _get_step_columns(step)]

    def join(self, df: DataFrame, aggregates: DataFrame) -> DataFrame:
        """Left join ``aggregates`` onto the DataFrame returned by :meth:`add`."""
        return df.join(
            (
                aggregates.repartition(self._tasks, self._key)
                if self._cached
                else aggregates
            ),
            self._key,
            "left",
        )

    def add(self, state: Snapshot, recent_steps: range) -> DataFrame:
        """Take ownership of the latest snapshot and return its rows with the columns of all ``recent_steps``."""
        is_large = state.rows >= MIN_KEPT_ROWS
        latest_step = recent_steps[-1]
        self._release(
            [step for step in self._saved if not is_large or step not in recent_steps]
        )
        self._saved[latest_step] = state
        if not is_large:
            return state.frame
        self._tasks = choose_num_partitions(state.frame.sparkSession, state.rows)
        df = self._cached[latest_step] = cache_sorted(
            state.frame, [self._key], self._tasks
        )
        for step in recent_steps[:-1]:
            df = df.join(
                self._cached[step]
                .select(self._key, *_get_step_columns(step))
                .hint("merge"),
                self._key,
            )
        return df

    def close(self) -> None:
        """Release all snapshots and cached DataFrames."""
        self._release(list(self._saved))

    def _release(self, steps: list[int]) -> None:
        for step in steps:
            if step in self._cached:
                self._cached.pop(step).unpersist()
            self._saved.pop(step).release()


def _get_step_columns(step: int) -> list[str]:
    return [f"result_{step}", f"residual_{step}"]


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights summing to 1 that minimize the norm of the combined residuals, given their Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-10 * np.eye(len(norms)), 1 / norms) / norms
    return (weights / weights.sum()).tolist()
