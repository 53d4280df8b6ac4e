"""Small synthetic corpora for tests."""

import random
import re
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use internally for intermediate columns.
CONFLICTING_NAMES = (
    "row counts origin limits kept document hits words overlaps spans digest identity node "
    "length score part tile kinds original statistics rank_no"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sé tü".split()
_VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text by sampling uniformly from a vocabulary of about 1,900 words."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words))


def replace_words(text: str, *positions: int, prefix: str = "x") -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Synthetic edge cases: null, empty, very long and special-character texts; null and duplicate IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "Ä ä A a b \x00 \x1c 🎁 x K K"),
    (9005, generate_text(9005, 30_000)),
    (9006, f"{'w' * 70_000} {'w' * 33} {'w' * 32} {'w' * 33}"),
    (9007, generate_text(9007, 60)),
    (9007, generate_text(9007, 60)),
    (9007, generate_text(9008, 70)),
    (None, generate_text(9009, 80)),
    (None, None),
]


def write_table(folder: Path, name: str, **columns: list) -> str:
    """Write one corpus table as Parquet and return the folder path."""
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
