"""Byte strings stored as a flat numpy array with offsets, with zero-copy conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """String i is `data[offsets[i]:offsets[i + 1]]`. Offsets start at 0 and end at `len(data)`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | Iterable[bytes]) -> RaggedArray:
        """Build a ragged array from `strings`, which must not contain nulls."""
        array = pa.array(strings, pa.large_binary())
        offsets = np.frombuffer(
            array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(array.buffers()[2] or b"", np.uint8)[
                offsets[0] : offsets[-1]
            ],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64, copy=False)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def map_pieces(
        self, split_offsets: np.ndarray, func: Callable[[RaggedArray], RaggedArray]
    ) -> RaggedArray:
        """Split the strings at `split_offsets` (positions in `data`) and replace each piece with its `func` result.

        Pieces are deduplicated first, so `func` processes each distinct piece once.
        """
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[self.offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = RaggedArray(self.data, piece_offsets).to_arrow().dictionary_encode()
        if not len(pieces):
            return self
        results = RaggedArray.of(
            func(RaggedArray.of(pieces.dictionary)).to_arrow().take(pieces.indices)
        )
        return RaggedArray(
            results.data, results.offsets[np.searchsorted(piece_offsets, self.offsets)]
        )

    def map_either(
        self,
        mask: np.ndarray,
        true_func: Callable[[RaggedArray], RaggedArray],
        false_func: Callable[[RaggedArray], RaggedArray],
    ) -> RaggedArray:
        """Apply `true_func` to the strings selected by `mask` and `false_func` to the rest, preserving order."""
        if mask.all() or not mask.any():
            return (true_func if mask.any() else false_func)(self)
        branches = (false_func, ~mask), (true_func, mask)
        results = pa.concat_arrays(
            [
                func(RaggedArray.of(self.to_arrow().filter(selected))).to_arrow()
                for func, selected in branches
            ]
        )
        return RaggedArray.of(
            results.take(np.argsort(np.argsort(mask, kind="stable"), kind="stable"))
        )
