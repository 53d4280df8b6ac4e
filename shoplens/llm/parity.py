"""Shingle sets and their parity sketches.

Each shingle flips one bit of a sketch. Shingles shared by two sets cancel out, so the Hamming
distance between their sketches is at most the size of their symmetric difference. If that is at
most ``k``, the sketches differ in at most ``k`` of their 64-bit words, so by the pigeonhole
principle at least one of any ``k + 1`` words matches.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shoplens.functions.checks import require, require_positive
from shoplens.llm.blocks import to_list_array
from shoplens.llm.words import TokenizedTexts, mix64

# Number of low-order bits of a key that store its band.
BAND_BITS = 6

# Set sizes are bucketed into bands whose boundaries grow by a factor of 1.5.
_BAND_STARTS = np.unique([math.ceil(1.5**power) for power in range(56)])
# Sketches have more words than the pigeonhole bound requires, so a set can skip its most frequent.
_SKETCH_SIZE_FACTOR = 1.35


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the minimum Jaccard index for two texts to be similar.

    Texts are split on ASCII whitespace and A to Z are lowercased. A text with fewer than ``width``
    words is a single shingle. A text with no words has no shingles and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        require_positive(width=self.width, threshold=self.threshold)
        require(
            self.threshold <= 1, f"threshold must be at most 1, got {self.threshold}"
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def allows(self, difference_size, total_size):
        """Check whether two sets meet the threshold, given their symmetric difference size.

        ``total_size`` is the sum of both set sizes. Accepts arrays or columns.
        """
        numerator, denominator = self._ratio
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference from a similar set, for each set size."""
        numerator, denominator = self._ratio
        return sizes * (denominator - numerator) // numerator

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, concatenated, and their counts."""
        words = TokenizedTexts(texts)
        starts, hashes = words.windows(self.width)
        short_text_words = np.flatnonzero(words.counts[words.owners] < self.width)
        positions = short_text_words - words.offsets[words.owners[short_text_words]]
        short_text_hashes = np.add.reduceat(
            mix64(words.hashes[short_text_words] + positions),
            np.flatnonzero(positions == 0),
        )
        insert_at = np.searchsorted(starts, short_text_words[positions == 0])
        starts = np.insert(starts, insert_at, short_text_words[positions == 0])
        hashes = mix64(np.insert(hashes, insert_at, short_text_hashes))
        for start, stop in pairwise(np.searchsorted(starts, words.offsets).tolist()):
            hashes[start:stop].sort()
        is_first = np.diff(words.owners[starts], prepend=-1) != 0
        is_first[1:] |= hashes[1:] != hashes[:-1]
        return hashes[is_first], words.per_text(starts[is_first])

    def keys(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Sketch each set in its own ``band`` and in every higher band that may contain a match.

        ``keys`` has one hash per sketch word, computed from the word's position, its bits, and a
        checksum of its shingles. The checksum prevents chance collisions between sparse words.
        Under any common ordering, similar sets share a key among their first ``needed`` keys;
        ``spare`` counts the rest. Empty words rank last and are included only if there are too
        few non-empty ones.
        """
        own_band = np.searchsorted(_BAND_STARTS, sizes, "right") - 1
        max_band = np.searchsorted(_BAND_STARTS, sizes + self.slack(sizes), "right") - 1
        bands_per_set = np.where(sizes > 0, max_band - own_band + 1, 0)
        set_ids = np.repeat(np.arange(len(sizes)), bands_per_set)
        bands = own_band[set_ids] + _places(bands_per_set)
        widths = np.ceil(
            _SKETCH_SIZE_FACTOR * (self.slack(_BAND_STARTS[bands + 1] - 1) + 1)
        ).astype(int)

        sketch_shingles = (
            to_list_array(shingles, sizes).take(set_ids).flatten().to_numpy()
        )
        bits, checksums = build_parity_sketches(sketch_shingles, sizes[set_ids], widths)
        sketch_ids = np.repeat(np.arange(len(set_ids)), widths)
        positions = _places(widths)
        keys = (mix64(mix64(bits + positions) + checksums) << BAND_BITS) + bands[
            sketch_ids
        ]

        n_needed = self.slack(sizes[set_ids]) + 1
        empty_words = np.flatnonzero(checksums == 0)
        n_empty = np.bincount(sketch_ids[empty_words], minlength=len(set_ids))
        n_missing = n_needed - (widths - n_empty)
        surplus_words = empty_words[
            _places(n_empty) >= n_missing[sketch_ids[empty_words]]
        ]
        n_keys = np.maximum(widths - n_empty, n_needed)
        columns = [
            bands,
            n_needed,
            n_keys - n_needed,
            to_list_array(np.delete(keys, surplus_words), n_keys),
        ]
        sketches = pa.StructArray.from_arrays(
            columns, ["band", "needed", "spare", "keys"]
        )
        return to_list_array(sketches, bands_per_set)


def build_parity_sketches(
    shingles: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sketch words of all sets and the XOR of each word's shingles."""
    unsigned = shingles.view(np.uint64)
    positions = ((unsigned >> 32) * np.repeat(widths.astype(np.uint64), sizes)) >> 32
    word_indices = positions.view(np.int64) + np.repeat(
        np.cumsum(widths) - widths, sizes
    )
    bits, checksums = np.zeros((2, widths.sum()), np.int64)
    np.bitwise_xor.at(bits, word_indices, 1 << (shingles & 63))
    np.bitwise_xor.at(checksums, word_indices, shingles)
    return bits, checksums


def _places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
