"""BPE token counting using a heap and a linked list, without generating token IDs."""

import re
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from parcelpace.llm.byte_bpe import pretokenize, parse_tokenizer
from parcelpace.llm.corpus import sanitize_text
from parcelpace.llm.segments import SegmentCache
from parcelpace.llm.workers import broadcast_tokenizer, map_texts

# A byte-level tokenizer maps each byte to a character below this code point.
_LETTERS = 0x200


class MergeTable:
    """Ranked BPE merge rules, with merged symbols numbered after the byte-level alphabet."""

    def __init__(self, merges: Iterable[str | list[str]]) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        symbols = {chr(code_point): code_point for code_point in range(_LETTERS)}
        self._products = [
            symbols.setdefault(left + right, len(symbols)) for left, right in pairs
        ]
        self._nothing = len(symbols)
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(symbols) + 1)]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[symbols[left]][symbols[right]] = rank

    def count(self, word: str) -> int:
        """Count the tokens in ``word``, applying merges by lowest rank, then leftmost position."""
        ranks, size, n_merges = self._ranks, len(word), 0
        # The trailing sentinel terminates both ends of the list, since index -1 also points to it.
        symbols = [*map(ord, word), self._nothing]
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 2))
        heap = [
            (rank, left)
            for left in range(size - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue  # Stale entry: an earlier merge consumed one of the symbols.
            n_merges += 1
            merged = symbols[left] = self._products[rank]
            symbols[right] = self._nothing
            successor = next_index[left] = next_index[right]
            prev_index[successor] = left
            if (rank := ranks[merged].get(symbols[successor])) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[symbols[prev_index[left]]].get(merged)) is not None:
                heappush(heap, (rank, prev_index[left]))
        return size - n_merges


class TokenCounter:
    """Counts tokens in batches of texts, given the contents of a tokenizer file."""

    def __init__(self, tokenizer: bytes) -> None:
        spec = parse_tokenizer(tokenizer)
        special_patterns = [
            re.escape(token["content"]) for token in spec["added_tokens"]
        ]
        self._between_specials = re.compile("|".join(special_patterns) or "(?!)").split
        # Use the library's pre-tokenizer because letter classification varies by Unicode version.
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._merges = MergeTable(spec["model"]["merges"])
        self._memo = SegmentCache(
            lambda segments: pa.array(map(self._count, segments), pa.int32())
        )

    def _count(self, segment: str) -> int:
        parts = self._between_specials(segment)
        n_tokens = len(parts) - 1
        for part in parts:
            for word, _ in self._words(part):
                n_tokens += self._merges.count(word)
        return n_tokens

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments = pretokenize(texts)
        return pa.array(segments.totals(self._memo(segments.distinct).to_numpy()))


@lru_cache(maxsize=1)
def _get_cached_counter(tokenizer: bytes) -> TokenCounter:
    """Return a per-worker counter so that cached counts are reused across tasks."""
    return TokenCounter(tokenizer)


def token_count(text: str | Column, tokenizer_path: str) -> Column:
    """Count the tokens in the full text, without adding BOS or EOS tokens.

    Each special token in the text counts as one token. Null and empty texts have a count of 0.
    """
    tokenizer = broadcast_tokenizer(tokenizer_path)
    parse_tokenizer(tokenizer.value)
    return map_texts(
        text, lambda texts: _get_cached_counter(tokenizer.value)(texts), "bigint"
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag.

    No shuffle is required. The output has one row per input row, including null and duplicate IDs,
    so empty input gives empty output. Null and empty texts count as 0, long texts are not
    truncated, and other columns are ignored regardless of name.
    """
    counts = docs.select(
        id_column,
        F.octet_length(sanitize_text(text_column)).cast("bigint").alias("n_bytes"),
        token_count(text_column, tokenizer_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
