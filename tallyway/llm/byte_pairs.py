"""Fast token ID encoding for standard byte-level BPE tokenizers.

The tokenizers library tracks offsets and allocates several objects per call, which for a single word
costs far more than the merges themselves. tiktoken applies the same merges in a fifth of the time,
provided that token IDs increase in merge order and every token encodes to itself. Both are validated.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

# Maps texts to lists of uint32 token IDs.
Encoder = Callable[[list[str]], pa.ListArray]

# The regex that the byte-level pre-tokenizer uses to split text.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that vocabulary files remap to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
# Unicode keeps adding letters above U+07FF, so the two libraries may classify these characters differently.
_FALLBACK_CHARS_PATTERN = "[^\x00-\u07ff]"
# Special token that delimits the texts encoded in a single call. It never occurs in fast-path texts.
_SEPARATOR = "\uffff"


def parse_merge_ranks(tokenizer_json: bytes) -> dict[bytes, int]:
    """Map token bytes to IDs from a tokenizer's JSON, or return an empty dict if tiktoken might produce different IDs."""
    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard_byte_level = (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )
    if (
        not is_standard_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
        or model.get("type") != "BPE"
    ):
        return {}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*pre_tokenizer.alphabet(), *merged_tokens]
    if any(
        [subtoken.value for subtoken in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return {}
    if merged_tokens != sorted(set(merged_tokens), key=model["vocab"].get):
        return {}
    code_point_to_byte = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))
    return {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def build_fast_encoder(
    ranks: dict[bytes, int], added_tokens: Iterable[str], fallback_encoder: Encoder
) -> Encoder:
    """Build a tiktoken-based encoder that produces the same IDs as `fallback_encoder`.

    Texts containing added tokens or characters above U+07FF are delegated to `fallback_encoder`.
    """
    separator_id = max(ranks.values()) + 1
    special_tokens = {_SEPARATOR: separator_id}
    encoding = tiktoken.Encoding(
        "bpe",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    needs_fallback = re.compile(
        "|".join([_FALLBACK_CHARS_PATTERN, *map(re.escape, added_tokens)])
    ).search

    def encode(texts: list[str]) -> pa.ListArray:
        is_fallback = np.fromiter(
            map(bool, map(needs_fallback, texts)), bool, len(texts)
        )
        joined_text = _SEPARATOR.join(
            ["", *compress(texts, (~is_fallback).tolist()), ""]
        )
        token_ids = encoding.encode_to_numpy(joined_text, allowed_special="all")
        separator_idx = np.flatnonzero(token_ids == separator_id)
        fast_ids = pa.ListArray.from_arrays(
            separator_idx - np.arange(len(separator_idx)),
            np.delete(token_ids, separator_idx),
        )
        all_ids = pa.concat_arrays(
            [fast_ids, fallback_encoder(list(compress(texts, is_fallback.tolist())))]
        )
        return all_ids.take(
            np.where(
                is_fallback,
                len(fast_ids) + np.cumsum(is_fallback),
                np.cumsum(~is_fallback),
            )
            - 1
        )

    return encode
