"""Format conversations for training, with a loss mask, using only native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named

_PREFIX_SUM_CHUNK_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a message as `<turn>role<text>first<text>second</turn>` plus a newline.

    A message merges consecutive turns with the same role. Each keeps its own `<text>` marker, so
    the merge is lossless. Markers within a role or text are escaped by inserting a backslash after
    the `<`, even if backslashes are already there. All other text is unchanged.

    Attributes:
        turn_tag: Tag name of the markers that enclose a message.
        text_tag: Tag name of the marker that precedes each turn's text.
    """

    turn_tag: str = "turn"
    text_tag: str = "text"

    def __post_init__(self):
        tags = {self.turn_tag, self.text_tag}
        if len(tags) < 2 or not all(re.fullmatch(r"[\w|-]+", tag) for tag in tags):
            raise ValueError(
                "The tags must differ and consist of letters, digits, _, - and |."
            )

    def escape(self, text: str) -> str:
        """Build SQL that escapes template markers in `text`."""
        return rf"regexp_replace({text}, r'<{self._before_marker_name()}', r'<\\')"

    def unescape(self, text: str) -> str:
        """Build SQL that reverses `escape`."""
        return rf"regexp_replace({text}, r'<\\{self._before_marker_name()}', '<')"

    def _before_marker_name(self) -> str:
        return rf"(?=\\*+(?:/?\Q{self.turn_tag}\E|\Q{self.text_tag}\E)>)"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Return the `formatted` text and its `loss_spans` for each `conv_id` and `segment`.

    Each span has a zero-based `start` and a `length`, in code points. Spans cover the text of
    `trained_role` turns, excluding markers.

    Args:
        turns: DataFrame with `conv_id`, `turn`, `role` and `text`. A null role or text is treated
            as empty. Turns are ordered by number (nulls last), then by role and text. Duplicate
            rows are kept. Rows with a null `conv_id` form one conversation.
        template: The chat template that defines the markers.
        trained_role: The role whose text contributes to the loss.
        turns_per_segment: Splits conversations by turn number into segments that are distributed
            across tasks. Turns with a null number then form the null segment. By default, each
            conversation is one row (segment 0) and must fit in a single task.
    """
    segment_expr = (
        "0L" if turns_per_segment is None else f"turn DIV {turns_per_segment:d}"
    )
    turn_expr = (
        "struct(turn IS NULL, turn, nvl(role, '') AS role, nvl(text, '') AS text)"
    )
    conversations = (
        turns.selectExpr(
            "conv_id", f"{segment_expr} AS segment", f"{turn_expr} AS item"
        )
        .groupBy("conv_id", "segment")
        .agg(*named(turns="sort_array(collect_list(item))"))
    )
    fragments_expr = f"""
        flatten(transform(messages, message -> concat(
            array({_fragment_struct(f"'<{template.turn_tag}>' || {template.escape('message.role')}")}),
            flatten(transform(message.texts, text -> array(
                {_fragment_struct(f"'<{template.text_tag}>'")},
                {_fragment_struct(template.escape("text"), trained="message.role = trained_role")}))),
            array({_fragment_struct(f"'</{template.turn_tag}>' || chr(10)")}))))"""
    spans_expr = """
        transform(
            filter(sequence(0, size(pieces) - 1), i -> pieces[i].trained),
            i -> struct(borders[i] AS start, borders[i + 1] - borders[i] AS length))"""
    return (
        _with_messages(conversations)
        .withColumn("trained_role", F.lit(trained_role))
        .selectExpr("conv_id", "segment", f"{fragments_expr} AS pieces")
        .selectExpr(
            "*", "transform(pieces, piece -> bigint(length(piece.text))) AS lengths"
        )
        .selectExpr("*", f"{_prefix_sums('lengths')} AS borders")
        .selectExpr(
            "conv_id",
            "segment",
            "concat_ws('', pieces.text) AS formatted",
            f"{spans_expr} AS loss_spans",
        )
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the original `turns` (role and text) and the `loss_text` covered by the loss spans."""
    open_tag_length = len(f"<{template.turn_tag}>")
    messages_expr = f"""
        transform(
            filter(split(formatted, r'\\Q</{template.turn_tag}>\\E\\n'), message -> message != ''),
            message -> split(substring(message, {open_tag_length + 1}), r'\\Q<{template.text_tag}>\\E'))"""
    turns_expr = f"""
        flatten(transform({messages_expr}, fields -> transform(
            slice(fields, 2, size(fields) - 1),
            text -> struct(
                {template.unescape("fields[0]")} AS role, {template.unescape("text")} AS text))))"""
    # UTF-32 is fixed-width, so spans can be located without scanning. Each slice includes the
    # preceding character because decoding would drop a byte-order mark at the start of the span.
    span_bytes_expr = (
        "substring(wide, int(4 * span.start - 3), int(4 * span.length + 4))"
    )
    span_text_expr = template.unescape(
        f"substring(decode({span_bytes_expr}, 'UTF-32'), 2)"
    )
    loss_text_expr = f"""
        transform(
            array(encode(formatted, 'UTF-32')),
            wide -> concat_ws('', transform(loss_spans, span -> {span_text_expr})))[0]"""
    return formatted.withColumns(
        {"turns": F.expr(turns_expr), "loss_text": F.expr(loss_text_expr)}
    )


def _with_messages(conversations: DataFrame) -> DataFrame:
    """Add `messages` (role and texts) by grouping consecutive `turns` with the same role."""
    role_changes_expr = """
        filter(sequence(0, size(turns)), i -> NOT get(turns, i - 1).role <=> get(turns, i).role)"""
    messages_expr = """
        transform(sequence(0, size(changes) - 2), run -> struct(
            turns[changes[run]].role AS role,
            transform(sequence(changes[run], changes[run + 1] - 1), i -> turns[i].text) AS texts
        ))"""
    return conversations.selectExpr("*", f"{role_changes_expr} AS changes").selectExpr(
        "*", f"{messages_expr} AS messages"
    )


def _fragment_struct(text: str, trained: str = "false") -> str:
    return f"struct({text} AS text, {trained} AS trained)"


def _prefix_sums(array_expr: str) -> str:
    """Build SQL for the prefix sums of an array, starting with 0.

    Each append copies the array, so sums are computed in small chunks and then concatenated.
    """
    chunk_sums_expr = f"""
        aggregate(
            slice({array_expr}, first, {_PREFIX_SUM_CHUNK_SIZE}), array(element_at(done, -1)),
            (sums, n) -> array_append(sums, element_at(sums, -1) + n),
            sums -> slice(sums, 2, {_PREFIX_SUM_CHUNK_SIZE}))"""
    return f"""
        aggregate(
            sequence(1, size({array_expr}), {_PREFIX_SUM_CHUNK_SIZE}), array(0L),
            (done, first) -> concat(done, {chunk_sums_expr}))"""
