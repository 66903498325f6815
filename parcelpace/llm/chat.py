"""Format conversations as training text with a loss mask, using only native Spark expressions.

``build_chat_examples`` builds one training example per conversation and shuffles the text once.

``format_chat_segments`` handles conversations too large for a single value by chunking them on turn
number. The template's state machine runs on each chunk independently, and a one-row summary per
chunk propagates state to the next, so a conversation of any length can be spread across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.llm.chat_template import CHATML, ChatTemplate
from parcelpace.llm.corpus import sanitize_text

_CHUNK_KEY = ["conversation", "stretch"]
_TURN_ORDER = ["turn", "role", "text"]
_NULL_TURN_SENTINEL = 2**63 - 1


def _fill_nulls(df: DataFrame) -> DataFrame:
    return df.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )


def _number_turns(df: DataFrame, stretch_bits: int) -> DataFrame:
    """Add each turn's 1-based ``number`` and previous role (``before``) within its chunk."""
    turns = _fill_nulls(df).withColumns(
        {
            "conversation": F.struct("conv_id"),
            "stretch": F.shiftright("turn", stretch_bits),
        }
    )
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy(*_TURN_ORDER)
    return turns.withColumns(
        {
            "number": F.row_number().over(chunk_window),
            "before": F.lag("role").over(chunk_window),
        }
    )


def _compute_chunk_state(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each chunk's turn offset and the conversation's first error through that chunk."""
    is_invalid = F.isnotnull("before") & ~template.allows(
        F.col("before"), F.col("role")
    )
    chunks = turns.groupBy(*_CHUNK_KEY).agg(
        F.count("*").alias("size"),
        F.min_by("role", "number").alias("first_role"),
        F.max_by("role", "number").alias("last_role"),
        F.min(F.when(is_invalid, F.col("number"))).alias("inner_error"),
    )
    conv_window = Window.partitionBy("conversation").orderBy("stretch")
    turn_offset = F.sum("size").over(conv_window) - F.col("size")
    has_valid_start = template.allows(
        F.lag("last_role").over(conv_window), F.col("first_role")
    )
    error_turn = turn_offset + F.when(has_valid_start, F.col("inner_error")).otherwise(
        1
    )
    states = chunks.select(
        *_CHUNK_KEY, turn_offset.alias("earlier"), error_turn.alias("error")
    )
    return states.withColumn("error", F.min("error").over(conv_window))


def format_chat_segments(
    df: DataFrame, template: ChatTemplate = CHATML, stretch_bits: int = 12
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as one row per text segment.

    To reconstruct a conversation, order its segments by ``position`` (the 0-based turn index) and
    ``part``. Each row has the turn's ``role``, the segment's ``text`` and ``loss`` flag, and
    ``valid``, which is true if all role transitions up to and including this turn are allowed.
    Invalid turns are still formatted.

    Null texts and roles become empty strings, and an empty role is invalid. Null turn numbers sort
    last, and null IDs form one conversation. Ties on turn number are broken by role, then text, and
    duplicate rows count as separate turns. Long texts are not truncated, empty input returns no
    rows, and extra columns are ignored regardless of name.

    Args:
        stretch_bits: Each chunk spans ``2**stretch_bits`` turn numbers. Does not affect results.
    """
    # Text only breaks ties between identical roles, so chunk summaries can skip reading it.
    roles_only = df.select("conv_id", "turn", "role", F.lit("").alias("text"))
    chunk_states = _compute_chunk_state(
        _number_turns(roles_only, stretch_bits), template
    )
    turn_number = F.col("earlier") + F.col("number")
    segments = template.segments(F.col("role"), F.col("text"))
    return (
        _number_turns(df, stretch_bits)
        .join(chunk_states, _CHUNK_KEY)
        .select(
            "conversation.conv_id",
            (turn_number - 1).alias("position"),
            "role",
            (F.isnull("error") | (turn_number < F.col("error"))).alias("valid"),
            F.posexplode(segments).alias("part", "segment"),
        )
        .select("conv_id", "position", "part", "role", "segment.*", "valid")
    )


def build_chat_examples(df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Build one training example per conversation. Each conversation must fit in a single value.

    Each example has the ``formatted`` text, its ``segments`` with ``loss`` flags, ``valid`` (all
    role transitions are allowed) and ``complete`` (valid and ending in a final state). See
    ``format_chat_segments`` for the input schema and the handling of nulls, ties, duplicates, long
    texts, empty input and extra columns.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    conversations = _fill_nulls(df).groupBy("conv_id").agg(sorted_turns.alias("turns"))
    turn_segments = F.transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    examples = conversations.select(
        "conv_id",
        F.flatten(turn_segments).alias("segments"),
        template.walk(F.col("turns.role")).alias("end"),
    )
    return examples.select(
        "conv_id",
        F.array_join("segments.text", "").alias("formatted"),
        "segments",
        "end.valid",
        (F.col("end.valid") & F.col("end.state").isin(*template.final_roles)).alias(
            "complete"
        ),
    )


def audit_examples(examples: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse formatted examples and compute checksums for reconciliation with the source rows.

    ``turns_sha256`` hashes the newline-terminated role and text of each turn parsed from the
    formatted text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text with ``loss`` set.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def extract_loss_text(segment: Column) -> Column:
        return F.when(segment["loss"], template.unescape(segment["text"]))

    parsed = examples.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss_text": F.array_join(F.transform("segments", extract_loss_text), ""),
        }
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
        "complete",
    )
