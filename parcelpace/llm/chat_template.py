"""Declarative chat templates defining turn markers, allowed role transitions and loss masking."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTITY_PREFIX = "&#"


def _escape_first_char(token: str) -> str:
    """Replace the first character with its HTML numeric entity."""
    return f"{_ENTITY_PREFIX}{ord(token[0])};{token[1:]}"


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting, validation and loss-masking rules for a chat format.

    A turn is rendered as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    Attributes:
        controls: Control tokens reserved for the template. In roles and texts, these tokens and any
            existing ``&#`` are escaped by replacing the first character with a numeric entity.
        transitions: State machine transition table mapping the previous role (None at the start)
            to the allowed next roles. Any other transition is invalid.
        final_roles: States in which a conversation is complete.
        loss_roles: Roles whose text contributes to the training loss.
        loss_on_turn_end: Whether ``turn_end`` also contributes to the loss for those roles.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    controls: tuple[str, ...]
    transitions: Mapping[str | None, tuple[str, ...]]
    final_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.turn_end)
        if not self.role_end or not all(
            marker.startswith(self.controls) for marker in markers
        ):
            raise ValueError(
                "Both turn markers must begin with a control, and a role needs an end"
            )
        reserved_chars = (
            "".join(control[1:] for control in self.controls) + "&#;0123456789"
        )
        if any(control[0] in reserved_chars for control in self.controls):
            raise ValueError(
                "A control's first character may not recur in a control or entity"
            )

    def escape(self, text: Column) -> Column:
        for token in (_ENTITY_PREFIX, *self.controls):
            text = F.replace(text, F.lit(token), F.lit(_escape_first_char(token)))
        return text

    def unescape(self, text: Column) -> Column:
        for token in (*self.controls, _ENTITY_PREFIX):
            text = F.replace(text, F.lit(_escape_first_char(token)), F.lit(token))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``state`` can transition to ``role``. The initial state is null."""
        conditions = [
            state.eqNullSafe(source) & role.isin(*targets)
            for source, targets in self.transitions.items()
        ]
        return F.array_contains(F.array(*conditions), True)

    def walk(self, roles: Column) -> Column:
        """Run the state machine on ``roles``, returning the last ``state`` and a ``valid`` flag."""

        def build_state(state: Column, valid: Column) -> Column:
            return F.struct(state.alias("state"), valid.alias("valid"))

        def advance(acc: Column, role: Column) -> Column:
            return build_state(role, acc["valid"] & self.allows(acc["state"], role))

        return F.aggregate(
            roles, build_state(F.lit(None).cast("string"), F.lit(True)), advance
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (``text``, ``loss``) structs."""
        is_loss_role = role.isin(*self.loss_roles)
        delimiter = self.role_end[0]
        name = F.replace(
            self.escape(role), F.lit(delimiter), F.lit(_escape_first_char(delimiter))
        )
        parts = [
            (
                F.concat(F.lit(self.turn_start), name, F.lit(self.role_end)),
                F.lit(False),
            ),
            (self.escape(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & self.loss_on_turn_end),
            (F.lit(self.separator), F.lit(False)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
        start, role_end, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){role_end}(.*?){end}")
        delimiter = self.role_end[0]

        def unescape_turn(name: Column, text: Column) -> Column:
            role = self.unescape(
                F.replace(name, F.lit(_escape_first_char(delimiter)), F.lit(delimiter))
            )
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        names, texts = (
            F.regexp_extract_all(formatted, turn_pattern, group) for group in (1, 2)
        )
        return F.zip_with(names, texts, unescape_turn)


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        None: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
)
