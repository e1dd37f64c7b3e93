"""Assign cabs by chaining consecutive rides within one time window (sweep). Runs inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chain_sweep(
    rides: pa.Table,
    sweep_id: int,
    match_rules: Sequence[tuple],
    tie_breakers: Sequence[str],
) -> pa.Table:
    """Chain the sweep's rides, adding ``cab`` and ``since`` (pickup time) from each chain's first ride in this sweep.

    Rows flagged ``guest`` belong to another sweep. They are returned only if they start a chain, which then
    ``continues`` an earlier one. Each match rule is ``(pickup area column, dropoff area column, min wait, max wait)``,
    with waits in microseconds. Cab ids are even numbers.
    """
    rides = rides.sort_by([(name, "ascending") for name in tie_breakers])
    pickup, dropoff = (
        rides[name].cast(pa.int64()).to_numpy()
        for name in ("pickup_datetime", "dropoff_datetime")
    )
    is_overlap = rides["guest"].to_numpy()
    row_indices = np.arange(len(rides))
    predecessors = row_indices.copy()
    has_successor = np.zeros(len(rides), bool)
    for pickup_area_col, dropoff_area_col, min_wait, max_wait in match_rules:
        areas = pa.concat_arrays(
            [*rides[dropoff_area_col].chunks, *rides[pickup_area_col].chunks]
        )
        area_ids = areas.dictionary_encode().indices.fill_null(-1).to_numpy()
        events = np.flatnonzero(
            (area_ids >= 0)
            & np.concatenate([~has_successor, predecessors == row_indices])
        )
        prev_rides, next_rides = _match_handovers(
            events,
            area_ids,
            np.concatenate([dropoff + min_wait, pickup]),
            max_wait - min_wait,
        )
        predecessors[next_rides], has_successor[prev_rides] = prev_rides, True
    roots = np.where(is_overlap, row_indices, predecessors)
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    new_columns = {
        "cab": 2 * ((sweep_id << 32) + roots),
        "since": rides["pickup_datetime"].take(roots),
        "continues": is_overlap[roots],
    }
    output_mask = ~is_overlap
    output_mask[roots[~is_overlap]] = True
    # Sort by pickup time so that the output compresses better.
    order = np.argsort(pickup)
    return pa.table(
        {name: rides[name] for name in rides.column_names} | new_columns
    ).take(order[output_mask[order]])


def _match_handovers(
    events: np.ndarray, area_ids: np.ndarray, event_times: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return matched predecessor and successor ride indices. Of 2n events, the first n are dropoffs, the rest pickups."""
    num_rides = len(event_times) // 2
    events = events[np.lexsort((event_times[events], area_ids[events]))]
    stack_depth = np.cumsum(np.where(events < num_rides, 1, -1)) + (events >= num_rides)
    order = np.argsort(stack_depth, kind="stable")
    first = events[order[:-1]]
    second = events[order[1:]]
    is_match = (
        (first < num_rides) & (second >= num_rides) & (np.diff(stack_depth[order]) == 0)
    )
    is_match &= (area_ids[first] == area_ids[second]) & (
        event_times[second] - event_times[first] <= max_gap
    )
    return first[is_match], second[is_match] - num_rides
