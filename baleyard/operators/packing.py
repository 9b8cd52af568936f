"""Greedy packing of ordered files into bundles limited by size and age.

A file opens a new bundle if it arrives ``age_max_s`` or more after the open bundle's first
file, or if that bundle's bytes plus the file's ``size`` exceed ``size_max``. It then adds its
``line_bytes``. An invalid file has null ``line_bytes``: it is assigned the same way but adds no bytes.

Each bundle boundary depends on the previous one, but a large group can still be processed in
parallel. It is split into slices and packed in three steps:

1. Each slice computes its state transition table (a ``Crossing``), which maps each leading file
   that could open a bundle to the bundle that would be open at the end of the slice. For this,
   Python holds three numbers per file, one slice at a time.
2. Sequential lookups in the transition tables give each slice's entry state: the bundle open at its start.
3. Each slice is packed from its entry state. Python reads three numbers per file, one batch at a time,
   and emits only the bundle boundaries. Window functions then compute each file's position in its bundle.

The result is identical to sequential packing. Single-slice groups need only the last step.

With many slices, two optimizations keep the second step cheap. When bundles are shorter than
slices, the transitions in a block of slices are composed, and state is propagated across blocks first.
When they are longer, a pass with approximate transitions prunes nearly all candidates: a bundle that opens
later never closes earlier, so each exact boundary lies between that pass's early and late bounds.

In this module, a *trial* is a row representing one slice under one pair of limits.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from baleyard.functions.arrow import extend_schema
from baleyard.functions.times import epoch, micros_between
from baleyard.operators.joins import lookup_join
from baleyard.operators.packing_rules import (
    Crossing,
    FilePrefixSums,
    Limits,
    OpenBundle,
)
from baleyard.operators.sequences import (
    POSITION,
    SLICE,
    TASK,
    Sequences,
    Slices,
    SliceStarts,
)
from baleyard.workspace import materialize

LIMITS = ["size_max", "age_max_s"]

_MANY_SLICES_THRESHOLD = 64
_BOUNDARIES_PER_BATCH = 1000
_PACKING_COLUMNS = ["arrived_at", "size", "line_bytes"]
_BOUNDARY_SCHEMA = (
    f"{TASK} int, {POSITION} bigint, lines_before bigint, bytes_before bigint, bundle_no bigint,"
    " opened_at timestamp_ntz, stamp timestamp_ntz, next_opened_at timestamp_ntz, opens_bundle boolean"
)
_TRIAL_STATS_SCHEMA = (
    "n_files bigint, n_bundles bigint, n_size_closed bigint, max_bytes bigint"
)
_TRANSITION_SCHEMA = "crossing binary, slice_lines bigint, slice_bytes bigint"


class _BundleBoundary(NamedTuple):
    """The start position of a bundle's files within a task.

    At any file, the bundle's running totals are the task's running totals minus the two ``*_before`` offsets.
    """

    task: int
    position: int
    lines_before: int
    bytes_before: int
    bundle_no: int
    opened_at: int
    stamp: int
    next_opened_at: int | None
    opens_bundle: bool


def _iter_trials(
    rows: pa.Table | pa.RecordBatch, slices: Slices, skip_oversize: bool
) -> Iterator[tuple[dict, FilePrefixSums]]:
    columns = rows["arrived_at"], rows["size"], rows["line_bytes"].fill_null(-1)
    values = np.stack([column.cast(pa.int64()).to_numpy() for column in columns])
    for span, trials in slices:
        slice_values = values[:, span]
        files = FilePrefixSums(*slice_values)
        for trial in trials:
            yield trial, (
                FilePrefixSums(*slice_values[:, files.sizes <= trial["size_max"]])
                if skip_oversize
                else files
            )


def _apply_in_slice_order(
    trials: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each group's trials through ``func`` in slice order, without buffering the group in memory."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter(*keys)):
            for row in func(group):
                yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return (
        trials.repartition(*keys)
        .sortWithinPartitions(*keys, SLICE)
        .mapInArrow(process_partition, schema)
    )


def _propagate_open_bundle(trials: Iterator[dict]) -> Iterator[dict]:
    """Propagate the open bundle state from the first trial, recording when each trial first opens a bundle."""
    entry_state = None
    for trial in trials:
        entry_state = entry_state or OpenBundle.of(trial)
        exit_states, opening_times = Crossing.of(trial).exits(np.array([entry_state]).T)
        yield trial | entry_state._asdict() | {
            "next_opening": min(opening_times, default=None)
        }
        entry_state = OpenBundle(*exit_states[:, 0])


def _merge_transitions(trials: Iterator[dict]) -> Iterator[dict]:
    """Compose the first transition that closes every incoming bundle with all subsequent transitions."""
    for trial in trials:
        transition = Crossing.of(trial)
        if transition.ends_every_bundle():
            transition = reduce(
                Crossing.followed_by, map(Crossing.of, trials), transition
            )
        yield trial | transition.as_row()


def _with_tiebreakers(files: Sequences) -> Sequences:
    """Add tiebreakers so repeated sorts agree. Files that still tie are interchangeable for packing."""
    return replace(files, order=list(dict.fromkeys([*files.order, *_PACKING_COLUMNS])))


def _iter_slices(
    batches: Iterator[tuple[pa.RecordBatch, SliceStarts]],
) -> Iterator[tuple[dict, pa.Table]]:
    """Yield each slice's input row and all of its files, one slice at a time."""
    slice_input, chunks = None, []
    for batch, starts in batches:
        position = 0
        for start, next_input in starts:
            if slice_input:
                yield slice_input, pa.Table.from_batches(
                    [*chunks, batch[position:start]]
                )
            slice_input = next_input
            chunks = []
            position = start
        chunks.append(batch[position:])
    if slice_input:
        yield slice_input, pa.Table.from_batches(chunks)


def _compute_transitions(
    files: Sequences,
    trials: DataFrame,
    skip_oversize: bool,
    prune: Callable[[Crossing, dict], Crossing] = lambda transition, trial: transition,
) -> DataFrame:
    schema = extend_schema(trials.schema.toNullable(), _TRANSITION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def emit_transitions(
        batches: Iterator[tuple[pa.RecordBatch, SliceStarts]],
    ) -> Iterator[pa.RecordBatch]:
        for slice_input, rows in _iter_slices(batches):
            for trial, trial_files in _iter_trials(
                rows, [(slice(None), slice_input["trials"])], skip_oversize
            ):
                transition = prune(trial_files.crossing(Limits.of(trial)), trial)
                yield pa.RecordBatch.from_pylist(
                    [trial | transition.as_row()], arrow_schema
                )

    trials_by_slice = trials.groupBy(*files.keys, SLICE).agg(
        F.collect_list(F.struct("*")).alias("trials")
    )
    return _with_tiebreakers(files).stream_slices(
        trials_by_slice, _PACKING_COLUMNS, emit_transitions, schema
    )


def _propagate_across_slices(
    transitions: DataFrame, group_keys: list[str]
) -> DataFrame:
    trials = transitions.drop(*StructType.fromDDL(_TRANSITION_SCHEMA).names)
    return _apply_in_slice_order(
        transitions, group_keys, _propagate_open_bundle, trials.schema
    )


def _propagate_across_blocks(
    transitions: DataFrame, group_keys: list[str], block_size: int
) -> DataFrame:
    block_keys = [*group_keys, "block"]
    transitions = materialize(
        transitions.withColumn("block", F.expr(f"{SLICE} div {block_size}"))
    )
    block_entry_states = (
        _propagate_across_slices(
            _apply_in_slice_order(
                transitions, block_keys, _merge_transitions, transitions.schema
            ),
            group_keys,
        )
        .groupBy(*block_keys)
        .agg(*(F.min_by(name, SLICE).alias(name) for name in OpenBundle._fields))
    )
    initialized = transitions.drop(*OpenBundle._fields).join(
        block_entry_states, block_keys, "left"
    )
    return _propagate_across_slices(initialized, block_keys).drop("block")


def _propagate_across_many_slices(
    files: Sequences, trials: DataFrame, group_keys: list[str], skip_oversize: bool
) -> DataFrame:
    def approximate(transition: Crossing, trial: dict) -> Crossing:
        return transition.rough(trial["is_late"])

    def prune_to_bounds(transition: Crossing, trial: dict) -> Crossing:
        return transition.between(
            OpenBundle.of(trial["early"]), OpenBundle.of(trial["late"])
        )

    block_size = math.isqrt(files.n_tasks)
    entry_state = F.struct(*OpenBundle._fields)
    bounding_trials = trials.withColumn("is_late", F.explode(F.lit([False, True])))
    bounds = (
        _propagate_across_blocks(
            _compute_transitions(files, bounding_trials, skip_oversize, approximate),
            [*group_keys, "is_late"],
            block_size,
        )
        .groupBy(*group_keys, SLICE)
        .agg(
            F.min_by(entry_state, "is_late").alias("early"),
            F.max_by(entry_state, "is_late").alias("late"),
        )
    )
    exact_transitions = _compute_transitions(
        files, trials.join(bounds, [*group_keys, SLICE]), skip_oversize, prune_to_bounds
    )
    return _propagate_across_blocks(
        exact_transitions.drop("early", "late"), group_keys, block_size
    )


def _with_entry_states(
    files: Sequences, trials: DataFrame, skip_oversize: bool
) -> DataFrame:
    """Add each trial's entry state and the time the first bundle after its slice opens."""
    defaults = OpenBundle()._asdict() | {"next_opening": None}
    trials = trials.withColumns(
        {
            name: F.lit(value).cast("long")
            for name, value in defaults.items()
            if name not in trials.columns
        }
    )
    if not files.is_cut:
        return trials

    group_keys = [*files.keys, *LIMITS]
    group_window = Window.partitionBy(*group_keys)
    trials = materialize(
        trials.withColumn("alone", F.count("*").over(group_window) == 1)
    )
    unsplit_trials, split_trials = (
        trials.where(condition).drop("alone") for condition in ("alone", "NOT alone")
    )
    # Only a task's first and last slice can belong to a split group, so this is small enough to broadcast.
    split_slices = F.broadcast(split_trials.select(*files.keys, SLICE).distinct())
    split_files = replace(
        files,
        rows=lookup_join(files.rows, split_slices, split_slices.columns, "left_semi"),
    )
    if files.n_tasks > _MANY_SLICES_THRESHOLD:
        propagated = _propagate_across_many_slices(
            split_files, split_trials, group_keys, skip_oversize
        )
    else:
        propagated = _propagate_across_slices(
            _compute_transitions(split_files, split_trials, skip_oversize), group_keys
        )
    later_slices = group_window.orderBy(F.desc(SLICE)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    propagated = propagated.withColumn(
        "next_opening", F.min("next_opening").over(later_slices)
    )
    return unsplit_trials.unionByName(materialize(propagated))


def _iter_chunks(
    batches: Iterator[tuple[pa.RecordBatch, SliceStarts]],
) -> Iterator[tuple[dict, FilePrefixSums]]:
    """Yield each slice's files in chunks of at most one batch. Only its first chunk has a non-empty trial."""
    for batch, starts in batches:
        if not starts or starts[0][0]:
            starts = [(0, {}), *starts]
        spans = pairwise([*starts, (len(batch), {})])
        slices = [(slice(start, end), [trial]) for (start, trial), (end, _) in spans]
        yield from _iter_trials(batch, slices, skip_oversize=False)


def _find_bundle_boundaries(
    chunks: Iterator[tuple[dict, FilePrefixSums]],
) -> Iterator[_BundleBoundary]:
    """Yield each slice's bundle boundaries. Only the latest is buffered, until the next opening time is known."""
    boundary = None
    n_files = 0
    n_lines = 0
    n_bytes = 0
    for trial, files in chunks:
        if trial:
            if boundary:
                yield boundary
            task = trial[TASK]
            limits = Limits.of(trial)
            next_opening = trial["next_opening"]
            bundle_no, opened_at, stamp, open_lines, open_bytes = OpenBundle.of(trial)
            offsets = n_files, n_lines - open_lines, n_bytes - open_bytes
            boundary = _BundleBoundary(
                task,
                *offsets,
                bundle_no,
                opened_at,
                stamp,
                next_opening,
                opens_bundle=False,
            )
        entry_state = OpenBundle(
            bundle_no,
            opened_at,
            stamp,
            n_lines - boundary.lines_before,
            n_bytes - boundary.bytes_before,
        )
        start_indices = files.openers(entry_state, limits)
        totals = (
            n_lines + files.lines_before[start_indices],
            n_bytes + files.bytes_before[start_indices],
        )
        bundle_starts = np.column_stack(
            [n_files + start_indices, *totals, files.times[start_indices]]
        )
        for position, *offsets, opened_at in bundle_starts.tolist():
            if boundary.position < position:
                yield boundary._replace(next_opened_at=opened_at)
            bundle_no = bundle_no + 1
            stamp = max(opened_at, stamp + 1)
            boundary = _BundleBoundary(
                task,
                position,
                *offsets,
                bundle_no,
                opened_at,
                stamp,
                next_opening,
                opens_bundle=True,
            )
        n_files += files.count
        n_lines += int(files.lines_before[-1])
        n_bytes += int(files.bytes_before[-1])
    if boundary:
        yield boundary


def _assign_files_to_bundles(files: Sequences, entry_states: DataFrame) -> DataFrame:
    """Pack each slice from its entry state. Files are not buffered in Python, regardless of bundle size."""
    schema = StructType.fromDDL(_BOUNDARY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def emit_boundaries(
        batches: Iterator[tuple[pa.RecordBatch, SliceStarts]],
    ) -> Iterator[pa.RecordBatch]:
        boundaries = _find_bundle_boundaries(_iter_chunks(batches))
        while boundary_batch := list(islice(boundaries, _BOUNDARIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*boundary_batch)), arrow_schema)

    files = _with_tiebreakers(files)
    is_valid = F.col("line_bytes") >= 0
    boundary = F.col("mark")
    totals = {
        "_lines": F.count_if(is_valid),
        "_bytes": F.sum(F.greatest("line_bytes", F.lit(0))),
    }
    return files.with_marks(
        files.stream_slices(entry_states, _PACKING_COLUMNS, emit_boundaries, schema),
        totals,
    ).select(
        *files.rows.drop(SLICE).columns,
        "mark.bundle_no",
        F.when(is_valid, F.col("_lines") - boundary["lines_before"] - 1).alias(
            "ordinal"
        ),
        (F.col("_bytes") - boundary["bytes_before"]).alias("running_bytes"),
        (boundary["opens_bundle"] & (boundary[POSITION] == F.col(POSITION))).alias(
            "opens_bundle"
        ),
        "mark.opened_at",
        "mark.stamp",
        "mark.next_opened_at",
    )


def pack_files(files: Sequences, last_bundles: DataFrame | None = None) -> DataFrame:
    """Assign every file to a bundle.

    The rows need ``arrived_at`` (their first sort column), ``size``, ``line_bytes`` and
    their group's ``size_max`` and ``age_max_s``. The output keeps the input columns and adds:

    * ``bundle_no``, ``ordinal`` (null for an invalid file), ``running_bytes`` and ``opens_bundle``;
    * ``opened_at`` and ``next_opened_at``: the opening times of this bundle and the group's next one;
    * ``stamp``: ``opened_at``, advanced to one microsecond after the previous bundle's stamp if
      needed to make it unique within the group.

    ``last_bundles`` provides the ``bundle_no`` and ``stamp`` after which each group resumes.
    """
    trials = files.rows.select(*files.keys, SLICE, *LIMITS).distinct()
    if last_bundles is not None:
        last_stamp = micros_between(epoch(), F.col("stamp"))
        trials = trials.join(last_bundles, list(files.keys), "left").select(
            *trials.columns,
            F.coalesce("bundle_no", F.lit(OpenBundle().open_no)).alias("open_no"),
            F.coalesce(last_stamp, F.lit(OpenBundle().open_stamp)).alias("open_stamp"),
        )
    return _assign_files_to_bundles(
        files, _with_entry_states(files, trials, skip_oversize=False)
    )


def evaluate_limits(
    files: Sequences, trials: DataFrame, skip_oversize: bool = False
) -> DataFrame:
    """Compute packing statistics for several candidate limits, without replicating the files for each.

    ``trials`` has one row per slice (the keys and ``slice_no``) and pair of limits to evaluate; all
    slices of a group need the same pairs. Each row is returned with its slice's contribution to
    ``n_files``, ``n_bundles``, ``n_size_closed`` and ``max_bytes``. With ``skip_oversize``,
    files larger than the trial's ``size_max`` are excluded, as they would be during admission.
    """
    schema = extend_schema(trials.schema, _TRIAL_STATS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compute_stats(rows: pa.Table, slices: Slices) -> pa.Table:
        trial_inputs = _iter_trials(rows, slices, skip_oversize)
        stats = [
            trial | trial_files.tally(OpenBundle.of(trial), Limits.of(trial))
            for trial, trial_files in trial_inputs
        ]
        return pa.Table.from_pylist(stats, arrow_schema)

    return files.map_slices(
        _with_entry_states(files, trials, skip_oversize), compute_stats, schema
    )
