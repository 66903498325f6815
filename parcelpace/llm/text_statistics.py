"""Vectorized computation of the text statistics used by quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from parcelpace.llm.segments import Segments, split_on_whitespace
from parcelpace.llm.workers import map_texts

REPEAT_WINDOW = 5

_COUNTED_CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
}
_HAS_WORD = r"[^\x20\x09-\x0D]"
_ENDS_SENTENCE = r"""[.!?:;"')”’»。！？][\x20\x09-\x0D]*$"""

STATISTICS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_repeat_words",
    "n_echoes",
    "n_lines",
    "n_dup_lines",
    "n_open_lines",
)


def _count_repeated_ngram_words(words: Segments) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text.

    N-grams are extended one word at a time and pruned once unique, so few candidates remain after
    the second word. Matching is exact, with no risk of hash collisions.
    """
    text_indices = words.owners()
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.bounds[text_indices + 1]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_keys = pa.array(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(text_indices), bool)
    covered[starts + np.arange(REPEAT_WINDOW)[:, None]] = True
    return np.bincount(text_indices[covered], minlength=len(words.sizes()))


def _count_consecutive_repeats(words: Segments) -> np.ndarray:
    text_indices = words.owners()
    is_repeated = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return np.bincount(text_indices[1:][is_repeated], minlength=len(words.sizes()))


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines_per_text.flatten(), _HAS_WORD)
    lines = lines_per_text.flatten().filter(has_word)
    text_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    line_keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(line_keys, return_index=True)
    ends_sentence = pc.match_substring_regex(lines, _ENDS_SENTENCE).to_numpy(
        zero_copy_only=False
    )
    indices_by_stat = {
        "n_lines": text_indices,
        "n_dup_lines": np.delete(text_indices, first_indices),
        "n_open_lines": text_indices[~ends_sentence],
    }
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in indices_by_stat.items()
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_on_whitespace(texts)
    counts = {
        "n_words": words.sizes(),
        "word_chars": words.totals(pc.utf8_length(words.distinct).to_numpy()),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_echoes": _count_consecutive_repeats(words),
        **_count_lines(texts),
    }
    for name, pattern in _COUNTED_CHARACTERS.items():
        counts[name] = words.totals(
            pc.count_substring_regex(words.distinct, pattern).to_numpy()
        )
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def text_statistics(text: str | Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null text.

    * ``n_words``, ``word_chars``: whitespace-delimited words and their total code points.
    * ``n_symbols``, ``n_capitals``, ``n_digits``: ``#*$%&|<>`` symbols, uppercase letters, digits.
    * ``n_repeat_words``: words covered by repeated 5-grams, including the first occurrence.
    * ``n_echoes``: words identical to the preceding word.
    * ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line and
      ``n_open_lines`` lack terminal punctuation.
    """
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return map_texts(text, _compute_statistics, f"struct<{fields}>")
