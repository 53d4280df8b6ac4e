"""Vectorised word splitting and 64-bit hashing that avoids creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 constants: the increment and the two multipliers.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.view(np.uint64) + np.uint64(_STEP)
    bits ^= bits >> 30
    bits *= np.uint64(_FIRST)
    bits ^= bits >> 27
    bits *= np.uint64(_SECOND)
    bits ^= bits >> 31
    return bits.view(np.int64)


class TokenizedTexts:
    """A batch of texts split into words on ASCII separators; ``lower`` lowercases ASCII only.

    Text ``i`` has ``counts[i]`` words, starting at word index ``offsets[i]``. ``owners`` maps each
    word to the index of its text.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ):
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        padded = b" ".join([b"", *encoded, b" " * 8])
        self._data = padded.translate(
            translation_table.lower() if lower else translation_table
        )
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(self._data, np.uint8) != ord(" "))) + 1
        )
        self._starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(encoded)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Per-word hashes, vectorised over 8-byte chunks; long words are hashed individually."""
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def update_hash(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return mix64(
                state
                ^ (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]).view(
                    np.int64
                )
            )

        hashes = update_hash(mix64(self.lengths), self._starts, self.lengths)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = update_hash(
                hashes[pending], self._starts[pending] + offset, remaining
            )
            pending = pending[remaining > 8]
        hashes.view(np.uint64)[pending] = [
            xxhash.xxh3_64_intdigest(self._data[start : start + length])
            for start, length in zip(self._starts[pending], self.lengths[pending])
        ]
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word n-gram within a single text."""
        n_windows = max(len(self.owners) - width + 1, 0)
        hashes = self.hashes[:n_windows]
        for offset in range(1, width):
            hashes = mix64(hashes) + self.hashes[offset : offset + n_windows]
        starts = np.flatnonzero(self.owners[:n_windows] == self.owners[width - 1 :])
        return starts, hashes[starts]

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or an index array."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))
