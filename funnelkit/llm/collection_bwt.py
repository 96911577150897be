"""Build a string collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

Round ``t`` inserts the suffix of length ``t`` of every string (Bauer, Cox, Rosone and Sciortino,
2012). The partial transform is stored in a file that each round reads and writes sequentially.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs

from funnelkit.llm.arrays import counts_to_offsets
from funnelkit.llm.runtime import resolve_filesystem

# The sentinel that precedes the start of a string. Regular symbols start at 1.
END_MARKER = 0


class PingPongFiles:
    """A file-backed double buffer: each round reads one file and writes the other."""

    def __init__(self, filesystem: fs.FileSystem, folder: str) -> None:
        self._files = filesystem
        self._paths = [f"{folder}/even", f"{folder}/odd"]
        self._layout: list[tuple[np.dtype, int]] = []

    def write(self, *arrays: np.ndarray) -> None:
        """Swap the files and write the arrays sequentially."""
        self._paths.reverse()
        self._layout = [(array.dtype, array.nbytes) for array in arrays]
        with self._files.open_output_stream(self._paths[0]) as stream:
            for array in arrays:
                stream.write(array)

    def read(self) -> list[np.ndarray]:
        """Read the most recently written arrays and delete their file."""
        with self._files.open_input_stream(self._paths[0]) as stream:
            arrays = [
                np.frombuffer(stream.read_buffer(size), dtype)
                for dtype, size in self._layout
            ]
        self._files.delete_file(self._paths[0])
        return arrays


@contextmanager
def round_files(parent_uri: str) -> Iterator[PingPongFiles]:
    """Yield scratch files in a unique temporary folder, isolating retries from earlier attempts."""
    filesystem, parent = resolve_filesystem(parent_uri)
    folder = f"{parent}/transform-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        yield PingPongFiles(filesystem, folder)
    finally:
        filesystem.delete_dir(folder)


def build_bwt(
    columns: list[np.ndarray], files: PingPongFiles
) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT and LCP array column by column. Each LCP value is with the previous suffix.

    ``columns[t]`` holds the symbol ``t`` positions from the end of each string that is long enough,
    so the strings must be non-empty and sorted by descending length. The first rows are the
    strings' empty suffixes, and ties between equal suffixes are broken by string order.
    """
    n_strings = len(columns[0])
    alphabet_size = max(int(column.max()) for column in columns) + 1
    frequencies = np.zeros(alphabet_size, np.int64)
    rows = np.arange(n_strings)
    files.write(columns[0], np.zeros(n_strings, np.min_scalar_type(len(columns))))
    for symbols, next_symbols in zip(columns, [*columns[1:], columns[0][:0]]):
        bwt, lcp = files.read()
        np.add.at(frequencies, symbols, 1)
        # Sorting by (symbol, row) also puts the strings in the order of their new rows.
        rows = rows[: len(symbols)]
        order = np.argsort(_keys(bwt, rows))
        ranks, lcp_prev, lcp_next = _compute_ranks_and_lcp(
            bwt, lcp, rows[order], alphabet_size
        )
        rows[order] = inserted_rows = (
            n_strings + counts_to_offsets(frequencies)[symbols[order]] + ranks
        )

        size = len(bwt) + len(rows)
        is_existing = np.ones(size, bool)
        is_existing[inserted_rows] = False
        new_bwt = np.full(size, END_MARKER, bwt.dtype)
        new_lcp = np.zeros(size + 1, lcp.dtype)
        new_bwt[is_existing], new_lcp[:size][is_existing] = bwt, lcp
        new_bwt[rows[: len(next_symbols)]] = next_symbols
        new_lcp[inserted_rows + 1], new_lcp[inserted_rows] = lcp_next, lcp_prev
        files.write(new_bwt, new_lcp[:size])
    bwt, lcp = files.read()
    return bwt, lcp


def iter_suffix_rows(bwt: np.ndarray, column_sizes: list[int]) -> Iterator[np.ndarray]:
    """Invert the BWT, yielding for each column the row of the suffix starting at each symbol."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.sort(_keys(bwt, np.arange(len(bwt)))) & 0xFFFFFFFF] = np.arange(
        len(bwt)
    )
    rows = np.arange(column_sizes[0])
    for size in column_sizes:
        rows = lf_mapping[rows[:size]]
        yield rows


def _keys(bwt: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pack sort keys with the symbol in the upper 32 bits and the row in the lower 32."""
    return bwt[rows].astype(np.int64) << 32 | rows


def _compute_ranks_and_lcp(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's symbol rank and its extended suffix's LCP with the previous and next suffix.

    The rank is the number of earlier occurrences of the symbol. The suffix extended by that symbol
    sorts between those extended from the symbol's previous and next occurrences. Its LCP with each
    is one more than the current LCP of the two rows.
    """
    symbols = bwt[rows].astype(np.int64)
    is_queried = np.zeros(alphabet_size, bool)
    is_queried[symbols] = True
    keys = np.sort(_keys(bwt, np.flatnonzero(is_queried.take(bwt))))
    positions = np.searchsorted(keys, symbols << 32 | rows)
    ranks = positions - np.searchsorted(keys, symbols << 32)

    neighbours = np.append(keys, END_MARKER)[np.stack([positions - 1, positions + 1])]
    sides, query_ids = np.nonzero(neighbours >> 32 == symbols)
    query_rows = rows[query_ids]
    neighbour_rows = neighbours[sides, query_ids] & 0xFFFFFFFF
    neighbour_lcp = np.zeros(neighbours.shape, lcp.dtype)
    neighbour_lcp[sides, query_ids] = 1 + _range_minima(
        lcp,
        np.minimum(query_rows, neighbour_rows) + 1,
        np.abs(query_rows - neighbour_rows),
    )
    return ranks, *neighbour_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table built one level at a time."""
    minima = np.empty(len(starts), values.dtype)
    levels = np.frexp(lengths)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        span = 1 << level
        query_ids = np.flatnonzero(levels == level)
        query_starts = starts[query_ids]
        minima[query_ids] = np.minimum(
            values[query_starts], values[query_starts + lengths[query_ids] - span]
        )
        values = np.minimum(values[:-span], values[span:])
    return minima
