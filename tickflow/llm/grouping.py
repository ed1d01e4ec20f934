"""Calls a function for each group of rows inside a task, with many small groups per Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def each_group(batches: Iterable[pa.RecordBatch], keys: list[str], handle: Callable) -> Iterator[list]:
    """``handle(table)`` for every run of rows with equal integer ``keys``; yields its lists of results joined per batch.

    The rows must be partitioned and sorted by the keys.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        names = np.stack([table.column(c).to_numpy() for c in keys], axis=1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1)]
        yield [row for a, b in zip(cuts, cuts[1:]) for row in handle(table.slice(a, b - a))]
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield handle(rest)
