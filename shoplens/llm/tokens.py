"""Tokenise documents and split long ones into pieces that fit a training sequence."""

import json
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from struct import pack

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoplens.functions.checks import require_positive
from shoplens.llm.blocks import Columns, map_blocks
from shoplens.llm.corpus import select_texts

ID_BYTES = 4

# Pre-tokenisation regex that byte-level BPE tokenizers apply before merging.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_RUN_LENGTH = 2_000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents and return one row per piece of at most ``capacity`` tokens.

    The columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (packed little-endian uint32).

    Text is encoded without adding special tokens, then ``end_id`` is appended, so null or empty
    text yields only ``end_id``. When a document is split, only its first piece may be shorter than
    ``capacity``. Every input row is treated as a document, even if its id is null or duplicated.
    The tokenizer file is broadcast, so it only needs to exist on the driver.
    """
    require_positive(capacity=capacity)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_block(block: pa.RecordBatch) -> Columns:
        encode = _build_encoder(definition.value)
        pieces = []
        for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist()):
            ids = encode(text or "") + pack("<I", end_id)
            n_tokens = len(ids) // ID_BYTES
            boundaries = [
                0,
                *range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity),
            ]
            pieces += [
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    ids[start * ID_BYTES : stop * ID_BYTES],
                )
                for piece, (start, stop) in enumerate(pairwise(boundaries))
            ]
        return dict(zip(("doc_id", "piece", "start", "length", "ids"), zip(*pieces)))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(select_texts(docs), tokenize_block, schema)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[str], bytes]:
    """Return a function that encodes text as packed token ids.

    For plain byte-level BPE, tiktoken produces the same ids several times faster. It is not
    designed for very long words or whitespace runs, so texts containing those, or any added token,
    fall back to the Hugging Face tokenizer.
    """
    config = json.loads(definition)

    def encode(text: str) -> bytes:
        ids = _load_tokenizer(definition).encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    ranks = _extract_merge_ranks(config)
    if ranks is None:
        return encode
    encoding = tiktoken.Encoding(
        "corpus", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def encode_fast(text: str) -> bytes:
        chunks = (
            text[end - _LONG_RUN_LENGTH : end]
            for end in range(_LONG_RUN_LENGTH, len(text), _LONG_RUN_LENGTH)
        )
        has_long_run = any(" " not in chunk or chunk.isspace() for chunk in chunks)
        if has_long_run or any(token in text for token in added_tokens):
            return encode(text)
        return encoding.encode_to_numpy(text).astype("<u4").tobytes() if text else b""

    return encode_fast


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is plain byte-level BPE in id order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
    if not is_plain_bpe:
        return None
    non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(non_printable_bytes)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in [*char_to_byte, *merged_tokens]]
    if None in ids or any(a >= b for a, b in pairwise(ids[256:])):
        return None
    return {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in zip([*char_to_byte, *merged_tokens], ids)
    }
