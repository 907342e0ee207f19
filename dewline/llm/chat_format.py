"""Format conversations from a declarative chat template using only built-in Spark functions.

A finite-state machine over the roles validates turn order. Its state is the previous turn's role, so each transition
depends only on two consecutive turns, and a conversation of any length can be distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    length,
    lit,
    max_by,
    md5,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from dewline.functions.columns import first_match, record
from dewline.llm.corpus import sanitized_text
from dewline.operators.sequences import (
    SkewAwareWindow,
    previous_value,
    count_before,
    sum_before,
)

# The state before the first turn.
START_ROLE = None

_ESCAPE = "\\"
_TURN_SORT_KEYS = ["unnumbered", "turn", "role", "text_hash"]


def _default_role_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        START_ROLE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    r"""Turn delimiters, allowed role transitions, valid final roles and loss masking for a chat format.

    A turn consists of ``turn_start``, the role, ``role_end``, the text and ``turn_end``. In roles and text, a backslash
    is escaped as ``\0`` and the n-th entry of ``controls`` as ``\n``, so input cannot inject a turn. ``role_end`` is
    escaped only in roles.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>\n"
    controls: tuple[str, ...] = ("<turn>", "</turn>")
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    final_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        reserved_tokens = (*self.controls, self.role_end)
        if len(reserved_tokens) > 9 or any(
            not token or _ESCAPE in token or token[0].isdigit()
            for token in reserved_tokens
        ):
            raise ValueError(
                "at most 8 controls; they and role_end must not be empty, hold a \\ or start with a digit"
            )
        if not all(
            any(control in delimiter for control in self.controls)
            for delimiter in (self.turn_start, self.turn_end)
        ):
            raise ValueError(
                "turn_start and turn_end must each hold one of the controls"
            )
        if any(
            delimiter.startswith(delimiter[i:])
            for delimiter in (self.role_end, self.turn_end)
            for i in range(1, len(delimiter))
        ):
            raise ValueError(
                "role_end and turn_end must not end as they begin, or a text could run into them"
            )

    def escape(self, text: Column, *extra_controls: str) -> Column:
        for index, control in enumerate((_ESCAPE, *self.controls, *extra_controls)):
            text = replace(text, lit(control), lit(f"{_ESCAPE}{index}"))
        return text

    def unescape(self, text: Column) -> Column:
        for index, control in reversed(
            [*enumerate((_ESCAPE, *self.controls, self.role_end))]
        ):
            text = replace(text, lit(f"{_ESCAPE}{index}"), lit(control))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is allowed."""
        cases = [
            (state.eqNullSafe(prev_role), role.isin(*next_roles))
            for prev_role, next_roles in self.transitions.items()
        ]
        return first_match([*cases, (lit(True), lit(False))])

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with each turn's original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                substr(turn, lit(len(self.turn_start) + 1)),
                _escape_regex(self.role_end),
                2,
            )
            return record(role=self.unescape(parts[0]), text=self.unescape(parts[1]))

        return transform(
            F.filter(
                split(formatted, _escape_regex(self.turn_end)), lambda turn: turn != ""
            ),
            parse_turn,
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_segments(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Explode each row of ``conv_id``, ``turn``, ``role`` and ``text`` into header, body and footer segments.

    Each segment has its ``position`` in the conversation, its ``text``, a ``start`` offset in code points and a ``loss``
    flag. ``turn_index`` and ``role`` describe its turn, and ``in_order`` indicates whether the role transition is valid.

    All rows are formatted, including invalid turns and duplicates. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. Rows are sorted by ``turn`` (nulls last), role and the text's MD5.
    Text is never truncated, other columns are ignored, and empty input produces no segments.
    """
    role = col("role")
    turns = conversations.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        coalesce("turn", lit(0)).alias("turn"),
        coalesce(role.cast("string"), lit("")).alias("role"),
        md5(sanitized_text()).alias("text_hash"),
        template.escape(sanitized_text()).alias("body"),
    )
    header = concat(
        lit(template.turn_start),
        template.escape(role, template.role_end),
        lit(template.role_end),
    )
    body = col("body")
    footer = lit(template.turn_end)
    start = col("turn_start")
    indexed_turns = SkewAwareWindow(turns, ["conv_id"], _TURN_SORT_KEYS).scan(
        turns,
        state=previous_value(role),
        turn_index=count_before(),
        turn_start=sum_before(length(header) + length(body) + length(footer)),
    )
    header_position = 3 * col("turn_index")
    is_loss_role = role.isin(*template.loss_roles)
    segments = array(
        record(position=header_position, start=start, text=header, loss=lit(False)),
        record(
            position=header_position + 1,
            start=start + length(header),
            text=body,
            loss=is_loss_role,
        ),
        record(
            position=header_position + 2,
            start=start + length(header) + length(body),
            text=footer,
            loss=is_loss_role & template.loss_on_turn_end,
        ),
    )
    in_order = template.allows(col("state"), role).alias("in_order")
    return indexed_turns.select(
        "conv_id", "turn_index", role, in_order, inline(segments)
    )


def check_turn_order(
    segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Validate each conversation's turn order, returning its ``first_violation`` (if any) and an ``accepted`` flag."""
    return segments.groupBy("conv_id").agg(*_turn_validation_columns(template))


def render_conversations(
    segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return each conversation's ``segments``, concatenated ``text``, ``loss_spans`` and ``check_turn_order`` columns.

    Each conversation must fit in a single row. For larger conversations, use the segments directly.
    """
    sorted_segments = sort_array(collect_list(struct("position", "text", "loss")))
    loss_span = when(
        col("loss"), record(start=col("start"), end=col("start") + length("text"))
    )
    return segments.groupBy("conv_id").agg(
        sorted_segments.alias("segments"),
        array_join(sorted_segments["text"], "").alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
        *_turn_validation_columns(template),
    )


def _turn_validation_columns(template: ChatTemplate) -> list[Column]:
    first_violation = F.min(when(~col("in_order"), col("turn_index")))
    has_valid_final_role = max_by(col("role").isin(*template.final_roles), "position")
    return [
        first_violation.alias("first_violation"),
        (first_violation.isNull() & has_valid_final_role).alias("accepted"),
    ]


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
