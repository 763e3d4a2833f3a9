"""Ridge regression from normal equations that each partition sums for itself."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def fit_ridge(
    rows: DataFrame, matrices: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]], penalty: float, width: int, targets: int
) -> np.ndarray:
    """Weights (width x targets) that minimise squared error plus `penalty` times the mean squared weight.

    `matrices` turns a batch of rows into inputs (n x width) and targets
    (n x targets). Partitions send only sums of products; the solution is zero
    when there are no rows. Only width x (width + targets) numbers reach the driver.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + targets))
        for batch in batches:
            x, y = matrices(batch)
            total += x.T @ np.hstack([x, y])
        yield pd.DataFrame({"line": np.arange(width), "sums": list(total)})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": group["line"].iloc[:1], "sums": [np.sum(np.stack(group["sums"].to_list()), axis=0)]})

    schema = "line int, sums array<double>"
    lines = rows.mapInPandas(partial, schema).groupBy("line").applyInPandas(merge, schema).toPandas().sort_values("line")
    if lines.empty:
        return np.zeros((width, targets))
    sums = np.stack(lines["sums"].to_list())
    square = sums[:, :width]
    return np.linalg.solve(square + (penalty * max(np.trace(square) / width, 1e-12)) * np.eye(width), sums[:, width:])
