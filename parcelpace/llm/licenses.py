"""Detect licenses with ordered signatures, using only native Spark expressions and no shuffle.

Every signature starts with a keyword. A single pass over the words locates the keywords, and each
keyword's regexes are evaluated only at those positions. Overlapping matches are then resolved:

1. Drop matches contained in another, so "GNU Lesser General Public License" is not detected as GPL.
   For identical spans, prefer the higher priority, then the earlier signature.
2. Drop remaining matches that partially overlap a higher-priority match.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.corpus import sanitize_text

# Maximum number of words a signature may match.
MAX_SIGNATURE_WORDS = 40
# Phrases reported at every occurrence, independently of signature matches.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NO_LABEL = "-"
MAX_PRIORITY = 100

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEYWORD_PATTERN = re.compile(r"[\w©]+(?= |\( |$)")


class Signature(NamedTuple):
    """A regex over lowercase, space-separated words, with its license label and priority."""

    label: str
    priority: int
    pattern: str

    @property
    def keyword(self) -> str:
        if not (match := _KEYWORD_PATTERN.match(self.pattern)):
            raise ValueError(
                f"A signature must begin with a plain word: {self.pattern}"
            )
        return match[0]


def load_default_signatures() -> list[Signature]:
    """Load the bundled license signatures in file order."""
    lines = (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
        .splitlines()
    )
    fields = (
        line.split(maxsplit=2) for line in lines if line and not line.startswith("#")
    )
    return [
        Signature(label, int(priority), pattern) for label, priority, pattern in fields
    ]


def _index_by_keyword(signatures: Sequence[Signature]) -> Column:
    """Build a constant map column from each keyword to its signatures."""
    lookup = defaultdict(list)
    for order, signature in enumerate(signatures):
        anchored = signature._replace(pattern=f"^(?:{signature.pattern})(?![^ ])")
        lookup[signature.keyword].append({**anchored._asdict(), "precedence": -order})
    entry_schema = (
        "struct<label: string, priority: int, pattern: string, precedence: int>"
    )
    return F.from_json(F.lit(json.dumps(lookup)), f"map<string, array<{entry_schema}>>")


def _find_keyword_positions(words: Column, signatures: Sequence[Signature]) -> Column:
    keywords = sorted({signature.keyword for signature in signatures})
    positions = F.transform(
        words, lambda word, index: F.when(word.isin(keywords), index)
    )
    return F.array_compact(positions)


def _match_signatures(
    words: Column, positions: Column, signatures: Sequence[Signature]
) -> Column:
    """Return the longest match, if any, starting at each of ``positions`` (sorted ascending)."""
    lookup = _index_by_keyword(signatures)

    def match_longest(start: Column) -> Column:
        context = F.array_join(F.slice(words, start + 1, MAX_SIGNATURE_WORDS), " ")

        def match(signature: Column) -> Column:
            matched = F.call_function(
                "regexp_extract", context, signature["pattern"], F.lit(0)
            )
            return F.struct(
                start.alias("start"),
                (start + F.regexp_count(matched, F.lit("[^ ]+"))).alias("stop"),
                *(
                    signature[field].alias(field)
                    for field in ("priority", "precedence", "label")
                ),
            )

        return F.array_max(
            F.transform(F.try_element_at(lookup, F.get(words, start)), match)
        )

    return F.filter(
        F.transform(positions, match_longest), lambda hit: hit["stop"] > hit["start"]
    )


def _drop_dominated_hits(
    hits: Column, dominates: Callable[[Column, Column], Column]
) -> Column:
    """Drop hits that are dominated by another hit.

    Start positions are sorted and distinct, so only nearby array elements can overlap.
    """

    def should_keep(hit: Column, index: Column) -> Column:
        slice_start = F.greatest(index - MAX_SIGNATURE_WORDS, F.lit(0)) + 1
        neighbors = F.slice(hits, slice_start, 2 * MAX_SIGNATURE_WORDS)
        return ~F.exists(neighbors, lambda other: dominates(other, hit))

    return F.filter(hits, should_keep)


def _contains(outer: Column, inner: Column) -> Column:
    return (outer["start"] < inner["start"]) & (outer["stop"] >= inner["stop"])


def _outranks(strong: Column, weak: Column) -> Column:
    overlaps = (strong["start"] < weak["stop"]) & (weak["start"] < strong["stop"])
    return overlaps & (strong["priority"] > weak["priority"])


def _concat_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ID and the licenses mentioned anywhere in its text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Word positions
    are 0-based. In addition to ``n_words``, the output contains:

    * ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the count, first and last start
      positions, and labels of ``BASE_PHRASES`` matches.
    * ``detections``: the ``label``, ``start``, ``stop`` and ``priority`` of each signature match
      remaining after overlap resolution.
    * ``labels``: the labels from both sources, deduplicated, sorted and comma-separated.
    * ``score``: the highest detection priority, normalized to [0, 1].

    Texts with no match, including null or empty texts, have no labels, null positions and a score
    of 0. Each input row produces one output row, even with a null or duplicate ID, so empty input
    returns no rows. Extra columns are ignored regardless of name.
    """
    signatures = load_default_signatures() if signatures is None else signatures
    base_signatures = [
        Signature(label, 0, phrase) for phrase, label in BASE_PHRASES.items()
    ]
    lowercased = F.translate(
        sanitize_text(text_column), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    words, positions, hits, base_hits = map(F.col, ("words", "places", "hits", "base"))
    scanned = (
        docs.select(
            F.col(id_column).alias("id"),
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumn(
            "places", _find_keyword_positions(words, [*base_signatures, *signatures])
        )
        .withColumn("base", _match_signatures(words, positions, base_signatures))
        .withColumn("hits", _match_signatures(words, positions, signatures))
        .withColumn("hits", _drop_dominated_hits(hits, _contains))
        .withColumn("hits", _drop_dominated_hits(hits, _outranks))
        .withColumn("hits", F.filter(hits, lambda hit: hit["label"] != NO_LABEL))
    )
    return scanned.select(
        F.col("id").alias(id_column),
        F.size(words).cast("bigint").alias("n_words"),
        F.size(base_hits).cast("bigint").alias("n_base"),
        F.array_min(base_hits["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_hits["start"]).cast("bigint").alias("last_word"),
        _concat_labels(base_hits["label"]).alias("base_labels"),
        _concat_labels(F.concat(base_hits["label"], hits["label"])).alias("labels"),
        (F.zeroifnull(F.array_max(hits["priority"])) / MAX_PRIORITY).alias("score"),
        F.transform(hits, lambda hit: hit.dropFields("precedence")).alias("detections"),
    )
