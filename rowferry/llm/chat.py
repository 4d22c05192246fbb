"""Chat formatting with round-trip validation against the template grammar.

    conversation = turn*
    turn         = START role "\\n" text END "\\n"

Roles cannot contain line breaks, and neither roles nor texts can contain control tokens. Each turn
is rendered verbatim, parsed back and compared with its source. On a mismatch its control tokens
are escaped, followed by the escape character itself if needed. This leaves ordinary text unchanged
and prevents turn injection. Implemented entirely in Spark SQL.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import any_of, quoted_col
from rowferry.llm.expressions import with_column_no_inline, let, record, clean_text_col
from rowferry.llm.joins import join_wide
from rowferry.workspace import materialize

_CONTROL_TOKEN_PREFIX = "<|"
_AMPERSAND, _CONTROL, _LINE_BREAK = (
    ("&", "&amp;"),
    (_CONTROL_TOKEN_PREFIX, "&lt;|"),
    ("\n", "&#10;"),
)

# (role escapes, text escapes) to try, in order. The last level always round-trips.
_ESCAPE_LEVELS = (
    ((), ()),
    ((_CONTROL, _LINE_BREAK), (_CONTROL,)),
    ((_AMPERSAND, _CONTROL, _LINE_BREAK), (_AMPERSAND, _CONTROL)),
)


@dataclass(frozen=True)
class ChatTemplate:
    """A model's control tokens, each of the form <|name|>, and the roles included in the loss."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        control_tokens = (self.start, self.end, *self.reserved)
        if len(set(control_tokens)) < len(control_tokens):
            raise ValueError("control strings must differ")
        if not all(re.fullmatch(r"<\|\w+\|>", token) for token in control_tokens):
            raise ValueError("control strings must have the form <|name|>")


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as training texts with a loss mask.

    Returns conv_id, part, n_parts, formatted, loss_spans and escaped_turns. Each loss span is the
    [start, end) range, in code points, of a text the model is trained on. Conversations are split
    into parts of `turns_per_part` turn numbers to spread large ones across tasks; concatenating the
    parts in order gives the full text. Every part is parsed back, and a mismatch fails the job.

    Turns are ordered by number (nulls first), then role, then text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Text length is unlimited. Other columns are ignored. Empty input returns no rows.
    """
    source_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.floor(quoted_col("turn") / turns_per_part).alias("part"),
        "turn",
        record(role=clean_text_col("role"), text=clean_text_col("text")).alias(
            "source"
        ),
    )
    rendered = with_column_no_inline(
        source_df, "rendered", _render_lossless(F.col("source"), template)
    )
    window = Window.partitionBy("conversation", "part").orderBy("turn", "source")
    end_offset = F.sum(F.length("rendered.turn")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn("end", end_offset)
    parts = with_offsets.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list(F.struct("end", "source", "rendered"))).alias(
            "turns"
        ),
        F.count_if("rendered.escaped").alias("escaped_turns"),
    )
    part_keys = source_df.select("conversation", "part").distinct()
    multipart_counts = materialize(
        part_keys.groupBy("conversation").count().filter("count > 1")
    )
    parts = join_wide(parts, multipart_counts, ["conversation"], "left", like=part_keys)

    def validate_round_trip(text: Column) -> Column:
        matches_source = parse_turns(text, template) == F.col("turns.source")
        return F.when(matches_source, text).otherwise(
            F.raise_error("a conversation did not round-trip")
        )

    def get_loss_span(turn: Column) -> Column:
        text_end = turn["end"] - len(template.end) - 1
        return record(start=text_end - turn["rendered"]["text_chars"], end=text_end)

    loss_turns = F.filter(
        "turns", lambda turn: turn["source"]["role"].isin(*template.loss_roles)
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        F.coalesce("count", F.lit(1)).alias("n_parts"),
        let(F.array_join("turns.rendered.turn", ""), validate_round_trip).alias(
            "formatted"
        ),
        F.transform(loss_turns, get_loss_span).alias("loss_spans"),
        "escaped_turns",
    )


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text into (role, text) turns. Anything malformed is parsed as null."""
    terminator = template.end + "\n"

    def parse_turn(segment: Column) -> Column:
        def parse_fields(body: Column) -> Column:
            token_checks = [
                body.contains(token) for token in (template.end, *template.reserved)
            ]
            well_formed = (
                segment.endswith(terminator)
                & body.contains("\n")
                & ~any_of(token_checks)
            )
            role = F.substring_index(body, "\n", 1)
            text = F.substr(body, F.instr(body, "\n") + 1)
            return F.when(well_formed, record(role=unescape(role), text=unescape(text)))

        return let(F.left(segment, F.length(segment) - len(terminator)), parse_fields)

    def parse_segments(segments: Column) -> Column:
        return F.when(
            segments[0] == "",
            F.transform(F.slice(segments, 2, F.size(segments)), parse_turn),
        )

    return let(F.split(formatted, re.escape(template.start)), parse_segments)


def unescape(content: Column) -> Column:
    """Reverse the escaping applied to a role or text during formatting."""
    return _replace(
        content, [pair[::-1] for pair in (_CONTROL, _LINE_BREAK, _AMPERSAND)]
    )


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(formatted.substr(start + 1, end - start))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _render_lossless(source: Column, template: ChatTemplate) -> Column:
    """Render a turn at the lowest escape level that round-trips exactly."""

    def try_render(role_escapes: tuple, text_escapes: tuple) -> Column:
        role = _replace(source["role"], role_escapes)
        text = _replace(source["text"], text_escapes)
        turn = F.concat(
            F.lit(template.start), role, F.lit("\n"), text, F.lit(template.end + "\n")
        )
        rendered = record(
            turn=turn, text_chars=F.length(text), escaped=F.lit(bool(text_escapes))
        )
        return F.when(parse_turns(turn, template) == F.array(source), rendered)

    return F.coalesce(*(try_render(*escapes) for escapes in _ESCAPE_LEVELS))


def _replace(content: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)), replacements, content
    )
