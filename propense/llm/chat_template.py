"""A declarative chat template: turn delimiters, loss masking and a state machine of valid role sequences."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPE_CHAR = "\\"
# The state reached after an invalid transition. It has no outgoing transitions.
FAILED_STATE = ""


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, and whether that text and the closing marker count towards the loss."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formats, parses and validates conversations.

    ``transitions`` maps each state and role to the next state. Its first key is the initial state, and any transition
    not listed is invalid.

    A role missing from ``roles`` is preserved using the three ``other_role`` markers and excluded from the loss. To
    prevent turn injection, a backslash in the text is escaped as ``\\0;`` and the n-th marker as ``\\n;``.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        edges = [
            edge for by_role in self.transitions.values() for edge in by_role.items()
        ]
        if {role for role, _ in edges} - set(self.roles):
            raise ValueError("Every role in the transitions needs its markers")
        if {*(state for _, state in edges), *self.final_states} - set(self.transitions):
            raise ValueError("Every state needs an entry in the transitions")
        openings = [self.other_role[0], *(role.opening for role in self.roles.values())]
        closings = {
            *self.other_role[1:],
            *(role.closing for role in self.roles.values()),
        }
        if len(set(openings) - closings) < len(openings):
            raise ValueError("Every role needs an opening marker of its own")
        if any(
            ESCAPE_CHAR in marker or not re.match(r"[^\d;]", marker)
            for marker in self.markers
        ):
            raise ValueError(
                "A marker must not be empty, hold a backslash, or start with a digit or a semicolon"
            )
        for left, right in product(self.markers, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} can overlap, which would make turns ambiguous"
                )

    @property
    def markers(self) -> list[str]:
        role_markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return list(dict.fromkeys([*role_markers, *self.other_role]))

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._codes():
            text = F.replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._codes()):
            text = F.replace(text, escaped, raw)
        return text

    def next_state(self, state: Column, role: Column) -> Column:
        """Return the state after a turn by ``role``, or ``FAILED_STATE`` if the transition is invalid."""
        cases = [
            F.when((state == from_state) & (role == name), to_state)
            for from_state, by_role in self.transitions.items()
            for name, to_state in by_role.items()
        ]
        return F.coalesce(*cases, F.lit(FAILED_STATE))

    def segments(self, role: Column, text: Column) -> Column:
        """Format a turn as three (text, loss) segments: opening marker, escaped text and closing marker."""
        fallback_opening = F.concat(
            F.lit(self.other_role[0]), self.escape(role), F.lit(self.other_role[1])
        )
        parts = [
            (self._of_role(role, "opening", fallback_opening), F.lit(False)),
            (self.escape(text), self._of_role(role, "loss", False)),
            (
                self._of_role(role, "closing", self.other_role[2]),
                self._of_role(role, "loss_on_closing", False),
            ),
        ]
        return F.array(
            *[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into its exact original (role, text) turns."""
        opening, separator, closing = self.other_role
        marker_pairs = [
            (opening, closing),
            *((role.opening, role.closing) for role in self.roles.values()),
        ]
        turn_pattern = "(?s)" + "|".join(
            rf"\Q{start}\E.*?\Q{end}\E" for start, end in marker_pairs
        )

        def extract(turn: Column, start: str, end: str) -> Column:
            return F.substring_index(F.substring_index(turn, start, -1), end, 1)

        def parse_turn(turn: Column) -> Column:
            cases = [
                F.when(
                    turn.startswith(role.opening),
                    F.array(F.lit(name), extract(turn, role.opening, role.closing)),
                )
                for name, role in self.roles.items()
            ]
            return F.coalesce(
                *cases,
                F.array(
                    extract(turn, opening, separator), extract(turn, separator, closing)
                ),
            )

        escaped = F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
        )
        return F.transform(
            escaped,
            lambda turn: F.struct(
                self.unescape(turn[0]).alias("role"),
                self.unescape(turn[1]).alias("text"),
            ),
        )

    def _codes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(raw), F.lit(f"{ESCAPE_CHAR}{index};"))
            for index, raw in enumerate([ESCAPE_CHAR, *self.markers])
        ]

    def _of_role(
        self, role: Column, field: str, default: Column | str | bool
    ) -> Column:
        cases = [
            F.when(role == name, getattr(role_format, field))
            for name, role_format in self.roles.items()
        ]
        return F.coalesce(*cases, F.lit(default))


# An optional system turn, then alternating user and assistant turns, ending with the assistant.
# Only assistant text counts towards the loss.
INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("<s>", "</s>", loss=True),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=["answered"],
)
