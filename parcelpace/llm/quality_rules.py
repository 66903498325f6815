"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate.

Two base rules always apply. The others use a predefined grid of cutoffs, so every labelled document
is holdout data. ``risk_control`` selects the strictness level for each stratum, such as a language.
The guarantee covers the good documents that pass the base rules.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.corpus import get_consistent_labels, unique_column_name
from parcelpace.llm.risk_control import Calibration, RiskBound, calibrate
from parcelpace.llm.text_statistics import text_statistics
from parcelpace.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LEVEL = 48

_MAX_BROADCAST_IDS = 1_000_000


class Rule(NamedTuple):
    """Rejects a text in which ``count / per`` exceeds a cutoff.

    The cutoff decreases geometrically from ``lenient`` at level 1 to ``strict`` at ``MAX_LEVEL``.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoffs(self) -> list[float]:
        """Return the cutoff for each level, starting at level 1."""
        ratio = self.strict / self.lenient
        return [
            self.lenient * ratio ** (step / (MAX_LEVEL - 1))
            for step in range(MAX_LEVEL)
        ]

    def first_rejecting_level(self, counts: Column) -> Column:
        ratio = F.zeroifnull(F.try_divide(counts[self.count], counts[self.per]))
        return 1 + F.size(
            F.filter(F.lit(self.cutoffs()), lambda cutoff: ratio <= cutoff)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.01),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.08),
    Rule("digits", "n_digits", "word_chars", lenient=0.9, strict=0.25),
    Rule("long_words", "word_chars", "n_words", lenient=30.0, strict=8.0),
    Rule("echoes", "n_echoes", "n_words", lenient=0.8, strict=0.08),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    Rule("open_lines", "n_open_lines", "n_lines", lenient=1.5, strict=0.3),
)


def _fails_base_checks(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _failed_rules(counts: Column, level: Column) -> Column:
    names = [
        F.when(rule.first_rejecting_level(counts) <= level, rule.name) for rule in RULES
    ]
    return F.array_compact(F.array(*names))


def _compute_doc_statistics(
    docs: DataFrame, id_column: str, text_column: str, stratum_column: str
) -> DataFrame:
    return materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(stratum_column).cast("string").alias("stratum"),
            F.xxhash64(text_column).alias("text_hash"),
            text_statistics(text_column).alias("counts"),
        )
    )


def _calibrate_from_statistics(
    stats_df: DataFrame, labels: DataFrame, bound: RiskBound
) -> Calibration:
    counts = F.col("counts")
    level = F.least(*(rule.first_rejecting_level(counts) for rule in RULES)).alias(
        "level"
    )
    holdout_df = stats_df.filter(~_fails_base_checks(counts)).join(labels, "id")
    # Deduplicate because identical texts aren't independent samples.
    deduplicated_df = holdout_df.select(
        "stratum", "text_hash", "label", level
    ).distinct()
    return calibrate(deduplicated_df, MAX_LEVEL, bound)


def _with_level(
    df: DataFrame, stratum_column: str, calibration: Calibration
) -> tuple[DataFrame, Column]:
    join_key = unique_column_name(df, "stratum")
    level_column = unique_column_name(df, "level")
    levels_df = calibration.strata.select("stratum", "level").toDF(
        join_key, level_column
    )
    joined_df = df.join(
        levels_df, F.col(stratum_column).cast("string") == F.col(join_key), "left"
    )
    return joined_df, F.coalesce(level_column, F.lit(calibration.pooled_level))


def calibrate_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: RiskBound = RiskBound(),
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    label_column: str = "quality",
) -> Calibration:
    """Calibrate each stratum's level on all labelled documents; see ``Rule.cutoffs`` for cutoffs.

    A label of 1 means good. Null and conflicting labels are ignored, and duplicate texts count once.
    Null strata and those with too few labels are pooled. If the pool is also too small for the
    guarantee, its level is 0 and only the base rules apply.
    """
    valid_labels = get_consistent_labels(labels, id_column, label_column)
    # With few labels, filter using a broadcast semi join. With many, computing statistics for all
    # documents is cheaper than a shuffle.
    if labels.count() <= _MAX_BROADCAST_IDS:
        docs = docs.join(F.broadcast(labels.select(id_column)), id_column, "left_semi")
    return _calibrate_from_statistics(
        _compute_doc_statistics(docs, id_column, text_column, stratum_column),
        valid_labels,
        bound,
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: RiskBound = RiskBound(),
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    label_column: str = "quality",
) -> DataFrame:
    """Calibrate as in ``calibrate_quality`` and evaluate every document, reading each text once.

    Returns the id, the ``text_statistics`` counts, ``base_failed``, ``kept``, the stratum's
    ``level``, and comma-separated ``broken_rules``. A ratio equal to its cutoff passes. Each input
    row produces one output row, even with a null or duplicate id, so empty input produces empty
    output. Null and empty texts fail the base rules, long texts aren't truncated, and other columns
    are ignored.
    """
    stats_df = _compute_doc_statistics(docs, id_column, text_column, stratum_column)
    calibration = _calibrate_from_statistics(
        stats_df, get_consistent_labels(labels, id_column, label_column), bound
    )
    joined_df, level = _with_level(stats_df, "stratum", calibration)
    base_failed = _fails_base_checks(F.col("counts"))
    failed_rules = _failed_rules(F.col("counts"), level)
    return joined_df.select(
        F.col("id").alias(id_column),
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed_rules) == 0)).alias("kept"),
        level.alias("level"),
        F.array_join(failed_rules, ",").alias("broken_rules"),
    )


def drop_low_quality(
    docs: DataFrame,
    calibration: Calibration,
    text_column: str = "text",
    stratum_column: str = "lang",
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` would keep at the calibrated levels.

    Rows are unchanged and duplicates are preserved. Text statistics are recomputed, which is
    cheaper than shuffling the texts to join them with stored results.
    """
    counts_column = unique_column_name(docs, "counts")
    stats_df = docs.withColumn(counts_column, text_statistics(text_column))
    joined_df, level = _with_level(stats_df, stratum_column, calibration)
    # Use a single predicate: Spark would push half of a conjunction below the join and compute the
    # statistics twice for every text.
    n_failures = F.size(
        _failed_rules(F.col(counts_column), level)
    ) + _fails_base_checks(F.col(counts_column)).cast("int")
    return joined_df.filter(n_failures == 0).drop(
        *joined_df.columns[len(docs.columns) :]
    )
