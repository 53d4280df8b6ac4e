"""2D partitioning of word pairs, so that no task needs the full vocabulary or a full matrix row.

The vocabulary is hash-partitioned into stripes. A pair is assigned to the tile indexed by its
context's stripe and its word's stripe, which spreads a frequent word's pairs across a row or
column of tiles.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import integer_divide


@dataclass(frozen=True)
class TileGrid:
    """A grid of ``stripes`` by ``stripes`` tiles, numbered in row-major order."""

    stripes: int

    def stripe_of(self, words: np.ndarray) -> np.ndarray:
        return words % self.stripes

    def tile_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self.stripe_of(contexts) * self.stripes + self.stripe_of(words)

    def as_contexts(self, stripes_df: DataFrame, *columns: str) -> DataFrame:
        """Replicate each stripe's row to every ``tile`` that uses it as its context stripe."""
        return self._spread(stripes_df, F.col("stripe") * self.stripes, 1, columns)

    def as_words(self, stripes_df: DataFrame, *columns: str) -> DataFrame:
        """Replicate each stripe's row to every ``tile`` that uses it as its word stripe."""
        return self._spread(stripes_df, F.col("stripe"), self.stripes, columns)

    def context_stripe(self) -> Column:
        return integer_divide("tile", self.stripes).cast("int").alias("stripe")

    def word_stripe(self) -> Column:
        return (F.col("tile") % self.stripes).alias("stripe")

    def _spread(
        self, stripes_df: DataFrame, first_tile: Column, step: int, columns: tuple
    ) -> DataFrame:
        tiles = F.sequence(
            first_tile, first_tile + (self.stripes - 1) * step, F.lit(step)
        )
        return stripes_df.select(F.explode(tiles).alias("tile"), *columns)
