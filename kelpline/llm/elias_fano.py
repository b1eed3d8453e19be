"""Elias-Fano encoding of non-decreasing integers, with random access and successor search on the encoded bits.

Given n values below u, the lowest log2(u / n) bits of each are stored in ``low``. The remaining bits identify the
value's bucket: ``high`` has a 0 bit to start each bucket and a 1 bit for each value in it, about two bits per value.
"""

from functools import cached_property

import numpy as np


class EliasFano:
    """An Elias-Fano encoded sequence. ``low`` and ``high`` are byte arrays and may be memory-mapped."""

    def __init__(self, low: np.ndarray, high: np.ndarray, width: int):
        self.low, self.high, self.width = low, high, width
        self._eight_bytes = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode non-decreasing, non-negative 64-bit integers."""
        max_value = int(values.max(initial=0))
        width = min(56, (max_value // (2 * len(values) + 1)).bit_length())
        low = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8),
            1,
            width,
            bitorder="little",
        )
        high = np.zeros(len(values) + (max_value >> width) + 3, bool)
        high[(values >> width) + np.arange(1, len(values) + 1)] = True
        return cls(
            np.pad(np.packbits(low, bitorder="little"), (0, 8)),
            np.packbits(high, bitorder="little"),
            width,
        )

    @cached_property
    def _select_one(self) -> np.ndarray:
        """The position of each value's 1 bit in ``high``. This index is built once per reader and not persisted."""
        return np.flatnonzero(
            np.unpackbits(self.high, bitorder="little").view(bool)
        ).astype(np.uint32)

    @cached_property
    def _select_zero(self) -> np.ndarray:
        """The position of the 0 bit that starts each bucket in ``high``."""
        return np.flatnonzero(
            np.unpackbits(~self.high, bitorder="little").view(bool)
        ).astype(np.uint32)

    def __len__(self) -> int:
        return len(self._select_one)

    def _low_bits(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self.width
        return self._eight_bytes[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._select_one[places] - places - 1) << self.width | self._low_bits(
            places
        )

    def successor(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value in [start, end), and whether it is an exact match.

        The index is the range's end if there is no such element. The high bits locate the value's bucket directly,
        and the low bits are binary-searched within it.
        """
        bucket = np.minimum(values >> self.width, len(self._select_zero) - 2)
        left = np.clip(self._select_zero[bucket] - bucket, starts, ends)
        bucket_end = np.clip(self._select_zero[bucket + 1] - bucket - 1, starts, ends)
        right = bucket_end.copy()
        target_low_bits = values - (bucket << self.width)
        active = np.flatnonzero(left < right)
        while len(active):
            lo, hi = left[active], right[active]
            mid = (lo + hi) >> 1
            is_less = self._low_bits(mid) < target_low_bits[active]
            left[active] = lo = np.where(is_less, mid + 1, lo)
            right[active] = hi = np.where(is_less, hi, mid)
            active = active[lo < hi]
        return left, (left < bucket_end) & (self._low_bits(left) == target_low_bits)
