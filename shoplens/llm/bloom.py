"""A Bloom filter in built-in expressions, to keep texts that cannot match out of a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import materialize

# 16 MB. Beyond some tens of millions of keys more and more rows pass, which costs only time.
MAX_WORDS = 2_000_000

_KEYS_PER_WORD = _BITS_PER_KEY = 4


def might_contain(key: Column | str, keys: DataFrame) -> Column:
    """True if the key is in the one column of ``keys``, rarely if it is not, and never null.

    The keys are read twice, so pass a stored table.
    """
    size = min(keys.count() // _KEYS_PER_WORD + 1, MAX_WORDS)

    def locate(value: Column | str) -> tuple[Column, Column]:
        draw = F.xxhash64(value)
        # A shift of a long uses only the last six bits of its distance.
        places = [
            F.shiftrightunsigned(draw, 58 - 6 * n).cast("int")
            for n in range(_BITS_PER_KEY)
        ]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("long"), place)
            for place in places
        ]
        return F.pmod(draw, size), reduce(lambda a, b: a.bitwiseOR(b), bits)

    blank = keys.sparkSession.range(0, size, 1, 1).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = materialize(
        blank.union(keys.select(*locate(keys.columns[0])))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "words"
            )
        )
    )
    word, bits = locate(key)
    return F.get(words.scalar(), word.cast("int")).bitwiseAND(bits).eqNullSafe(bits)
