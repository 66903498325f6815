"""Shared utilities for byte-level BPE tokenizers: config parsing and pre-tokenization.

These tokenizers first split text with a fixed regex and never merge across the resulting
boundaries, so splitting at any subset of those boundaries does not change the tokens.
"""

import json
import re

import numpy as np
import pyarrow as pa

from parcelpace.llm.segments import (
    ASCII_LETTER,
    ASCII_SPACE,
    Segments,
    byte_lookup_table,
    cut,
    raw_bytes,
)

_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")
_PUNCTUATION = byte_lookup_table(b".,;:!?")
# Leading bytes of all UTF-8 whitespace characters and of special tokens.
_WHITESPACE_CONTINUATION_BYTES = ASCII_SPACE | byte_lookup_table(b"\xc2\xe1\xe2\xe3<")
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")


def parse_tokenizer(content: bytes) -> dict:
    """Parse and validate a tokenizer JSON file.

    Raises:
        ValueError: If the tokenizer is not plain byte-level BPE, the only type for which
            ``pretokenize`` is safe.
    """
    spec = json.loads(content)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    is_supported = (
        spec["model"].get("type") == "BPE"
        and not any(map(spec["model"].get, _MODEL_OPTIONS))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            and not any(map(token.get, _TOKEN_OPTIONS))
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("The tokenizer isn't plain byte-level BPE")
    return spec


def pretokenize(texts: pa.Array) -> Segments:
    """Split texts into word-like segments that tokenize the same in isolation as in context."""
    data, offsets = raw_bytes(texts)
    can_start_word = np.append(~_WHITESPACE_CONTINUATION_BYTES[data], False)
    can_start_word[offsets] = False
    ends_whitespace = ASCII_SPACE[data] & can_start_word[1:]
    # The last character of a whitespace run attaches to the next word if it is a space.
    # Otherwise it becomes its own segment.
    is_standalone = ends_whitespace & (data != ord(" "))
    precedes_punctuation = ASCII_LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    return cut(
        data, offsets, ends_whitespace[1:] | is_standalone[:-1] | precedes_punctuation
    )
