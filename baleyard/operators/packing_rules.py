"""NumPy implementation of the packing rule for one slice of files. ``packing`` distributes it.

Timestamps are microseconds since the Unix epoch.
"""

import math
from typing import NamedTuple

import numpy as np

UNLIMITED = 2**60

_MIN_TIMESTAMP = -(2**62)


class OpenBundle(NamedTuple):
    """State of the open bundle between two files. The default is expired and accepts no files."""

    open_no: int = -1
    open_since: int = _MIN_TIMESTAMP
    open_stamp: int = _MIN_TIMESTAMP
    open_lines: int = 0
    open_bytes: int = 0

    @classmethod
    def of(cls, row: dict) -> "OpenBundle":
        return cls(*(row[name] for name in cls._fields))


class Limits(NamedTuple):
    size: int
    age: int

    @classmethod
    def of(cls, row: dict) -> "Limits":
        return cls(
            min(row["size_max"], UNLIMITED), min(row["age_max_s"] * 10**6, UNLIMITED)
        )

    def first_refused(
        self, bundle: OpenBundle, times: np.ndarray, required_bytes: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first file past the age or size limit, vectorized over bundles."""
        age_cutoff = times.searchsorted(bundle.open_since + self.age)
        size_cutoff = required_bytes.searchsorted(
            self.size - bundle.open_bytes, "right"
        )
        return np.minimum(age_cutoff, size_cutoff)


class Crossing(NamedTuple):
    """State transition over a range of files, from the incoming open bundle to the outgoing one.

    ``table`` has one column per candidate, a file that could be the first to open a new bundle.
    Each holds the file's timestamp, its required capacity (``FilePrefixSums.reach``) and the
    resulting outgoing bundle, numbered from 1.
    """

    table: np.ndarray
    n_lines: int
    n_bytes: int
    limits: Limits

    @classmethod
    def of(cls, row: dict) -> "Crossing":
        table = np.frombuffer(row["crossing"], np.int64).reshape(
            2 + len(OpenBundle._fields), -1
        )
        return cls(table, row["slice_lines"], row["slice_bytes"], Limits.of(row))

    def as_row(self) -> dict:
        return {
            "crossing": self.table.tobytes(),
            "slice_lines": self.n_lines,
            "slice_bytes": self.n_bytes,
        }

    def ends_every_bundle(self) -> bool:
        """Return whether even an empty bundle opened at the first file closes within this range."""
        times, required_bytes = self.table[:2]
        return (
            self.limits.first_refused(OpenBundle(0, times[:1]), times, required_bytes)
            < len(times)
        ).any()

    def exits(self, entry_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exit state per incoming bundle (one per column), and close times of those that close."""
        positions = self.limits.first_refused(
            OpenBundle(*entry_states), *self.table[:2]
        )
        is_closed = positions < self.table.shape[1]
        closed_at, _, *exit_fields = self.table[:, positions[is_closed]]
        incoming = OpenBundle(*entry_states[:, is_closed])
        outgoing = OpenBundle(*exit_fields)
        exit_states = (
            entry_states + np.array([OpenBundle(0, 0, 0, self.n_lines, self.n_bytes)]).T
        )
        exit_states[:, is_closed] = outgoing._replace(
            open_no=incoming.open_no + outgoing.open_no,
            open_stamp=np.maximum(
                outgoing.open_stamp, incoming.open_stamp + outgoing.open_no
            ),
        )
        return exit_states, closed_at

    def followed_by(self, other: "Crossing") -> "Crossing":
        """Compose this transition with the next one. Requires ``self.ends_every_bundle()``."""
        return self._replace(
            table=np.vstack([self.table[:2], other.exits(self.table[2:])[0]])
        )

    def rough(self, late: bool) -> "Crossing":
        """Downsample the table, rounding bundle boundaries later if ``late`` and earlier otherwise."""
        n_candidates = self.table.shape[1]
        step = math.isqrt(n_candidates) + 1
        first_indices = np.arange(0, n_candidates, step)
        last_indices = np.minimum(first_indices + step, n_candidates) - 1
        exit_states = self.table[2:, last_indices if late else first_indices]
        return self._replace(
            table=np.vstack([self.table[:2, last_indices], exit_states])
        )

    def between(self, early: OpenBundle, late: OpenBundle) -> "Crossing":
        """Prune the candidates, given that the incoming bundle opened between ``early`` and ``late``."""
        if early.open_no != late.open_no:
            return self
        first, last = (
            self.limits.first_refused(bound, *self.table[:2]) for bound in (early, late)
        )
        return self._replace(table=self.table[:, first : last + 1])


class FilePrefixSums:
    """Prefix sums over a slice's files, reusable across different limits."""

    def __init__(self, times: np.ndarray, sizes: np.ndarray, line_bytes: np.ndarray):
        """Negative ``line_bytes`` marks an invalid file."""
        self.times = times
        self.sizes = sizes
        self.count = len(times)
        self.lines_before = np.append(0, (line_bytes >= 0).cumsum())
        self.bytes_before = np.append(0, np.maximum(line_bytes, 0).cumsum())
        # Free capacity a bundle needs at the start of the slice to accept all files through each index.
        self.reach = np.maximum.accumulate(self.bytes_before[:-1] + sizes)

    def _successors(self, limits: Limits) -> np.ndarray:
        """For a bundle opened at each file, return the start index of the next bundle."""
        offsets = self.bytes_before[:-1]
        is_oversize = self.sizes > limits.size
        required_bytes = np.maximum.accumulate(
            offsets + np.where(is_oversize, 0, self.sizes)
        )
        size_cutoff = required_bytes.searchsorted(offsets + limits.size, "right")
        age_cutoff = self.times.searchsorted(self.times + limits.age)
        next_oversize = np.append(np.flatnonzero(is_oversize), self.count)[
            is_oversize.cumsum()
        ]
        return np.minimum(np.minimum(size_cutoff, age_cutoff), next_oversize)

    def openers(self, incoming: OpenBundle, limits: Limits) -> np.ndarray:
        """Return the start index of each new bundle, given the ``incoming`` open bundle."""
        successor = self._successors(limits).item
        bundle_starts = []
        position = limits.first_refused(incoming, self.times, self.reach)
        while position < self.count:
            bundle_starts.append(position)
            position = successor(position)
        return np.array(bundle_starts, dtype=np.int64)

    def crossing(self, limits: Limits) -> Crossing:
        """Build the slice's state transition, following all successor chains by pointer doubling.

        No incoming bundle closes later than an empty one opened at the first file, so the
        candidates span at most one bundle.
        """
        successors = self._successors(limits)
        hops = (successors < self.count).astype(np.int64)
        last_start = np.where(hops, successors, np.arange(self.count))
        timestamps = np.maximum(self.times + hops, self.times[last_start])
        while (extra_hops := hops[last_start]).any():
            timestamps = np.maximum(timestamps + extra_hops, timestamps[last_start])
            hops = hops + extra_hops
            last_start = last_start[last_start]
        last_candidate = limits.first_refused(
            OpenBundle(0, self.times[:1]), self.times, self.reach
        )
        head = slice(last_candidate.max(initial=0) + 1)
        n_lines = self.lines_before[-1]
        n_bytes = self.bytes_before[-1]
        last_start = last_start[head]
        open_totals = (
            n_lines - self.lines_before[last_start],
            n_bytes - self.bytes_before[last_start],
        )
        outgoing = OpenBundle(
            hops[head] + 1, self.times[last_start], timestamps[head], *open_totals
        )
        return Crossing(
            np.stack([self.times[head], self.reach[head], *outgoing]),
            n_lines,
            n_bytes,
            limits,
        )

    def tally(self, incoming: OpenBundle, limits: Limits) -> dict[str, int]:
        """Return the slice's file and bundle counts, and the maximum bundle size in bytes."""
        bundle_starts = self.openers(incoming, limits)
        lifetimes = np.diff(np.append(incoming.open_since, self.times[bundle_starts]))
        end_offsets = self.bytes_before[np.append(bundle_starts, self.count)]
        return {
            "n_files": self.count,
            "n_bundles": len(bundle_starts),
            "n_size_closed": (lifetimes < limits.age).sum(),
            "max_bytes": np.diff(np.append(-incoming.open_bytes, end_offsets)).max(),
        }
