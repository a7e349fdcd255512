"""Render conversations of typed content parts as training text with a loss mask, using only Spark SQL.

Each turn is rendered as ``<|turn|>ROLE<|says|>CONTENT<|end|>``. The content lists the turn's parts in order,
one per line: text is inlined, and an image, audio clip or document becomes a placeholder such as
``<|image|>``. Anything in a role or text that resembles a control token, from this template or the common
``<s>[INST]`` one, is escaped with a backslash after its first character. ``unescape`` reverses this.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from fairfunnel.llm.execution import sanitize_text
from fairfunnel.plans.ranking import with_position
from fairfunnel.plans.skew import route_by_skew

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"

# Schema of a content part. ``type`` determines which of the other fields apply.
PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

# Matches the text after the opening bracket of a control token.
_CONTROL_TOKEN_PATTERN = r"(?:\||/?s>|/?INST\]|</?SYS>>)"

_SEGMENT_KEYS = ("conv_id", "segment")
_ROW_KEYS = (*_SEGMENT_KEYS, "continuation")


def escape(text: Column) -> Column:
    """Escape every control token with a backslash. Already escaped tokens get an additional backslash."""
    return regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_TOKEN_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_TOKEN_PATTERN})", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Converts each type of content part to a common struct. Subclass to change placeholders or token counts.

    An attachment whose size is missing or not positive counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's ``rendered`` text and its attachment's ``kind``, ``uri`` and ``n_tokens``."""
        return (
            when(coalesce(part.type, lit("text")) == "text", self.visit_text(part))
            .when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .when(part.type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _piece_struct(
            escape(sanitize_text(part.text)), lit(None), lit(None), lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        n_patch_cols, n_patch_rows = (
            ceil(_positive_or_one(dimension) / self.patch_pixels)
            for dimension in (part.width, part.height)
        )
        return _attachment_piece("image", part, n_patch_cols * n_patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return _attachment_piece(
            "audio", part, ceil(_positive_or_one(part.seconds) * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return _attachment_piece(
            "document", part, _positive_or_one(part.pages) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        return _attachment_piece("attachment", part, lit(1))


def _positive_or_one(size: Column) -> Column:
    return when((size > 0) & (size < float("inf")), size.cast("double")).otherwise(1.0)


def _piece_struct(
    rendered: Column, kind: Column, uri: Column, n_tokens: Column
) -> Column:
    schema = "struct<rendered: string, kind: string, uri: string, n_tokens: long>"
    return struct(rendered, kind, uri, n_tokens).cast(schema)


def _attachment_piece(kind: str, part: Column, n_tokens: Column) -> Column:
    return _piece_struct(lit(f"<|{kind}|>"), lit(kind), part.uri, n_tokens)


def text_parts(text: str = "text") -> Column:
    """Wrap a plain text column in a single-element array of content parts."""
    return array(struct(lit("text"), col(text), *[lit(None)] * 5).cast(PART_TYPE))


def format_chats(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = 512,
    keep_together: bool = False,
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``), taking content from ``parts`` if given, otherwise ``text``.

    Conversations are split by ``segment``, the turn number divided by ``turns_per_segment``, so a very long one
    is spread across rows and tasks. No row exceeds that many turns: if duplicate or null turn numbers make a
    segment too large, it overflows into additional rows, numbered from 0 by ``continuation``. Each row has:

    - ``text`` and ``n_turns``;
    - ``loss_spans``: the 0-based ``start`` and ``length``, in code points, of each text part of ``trained_role``;
    - ``attachments``: the ``start`` of each placeholder, with its ``kind``, ``uri`` and expanded ``n_tokens``;
    - ``n_attachment_tokens``: the sum of ``n_tokens`` over the attachments.

    A null role, text or parts array is treated as empty. Turns with a null number come last, in a null segment.
    Ties on turn number are broken by role and content, and duplicate rows are all rendered. Rows with a null
    ``conv_id`` form one conversation. ``keep_together`` puts all rows of a conversation in one partition, which
    avoids a shuffle when the caller groups by conversation afterwards.
    """
    if turns_per_segment < 1:
        raise ValueError("a segment must hold at least one turn")
    role = sanitize_text("role")
    prepared_df = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_segment).alias("segment"),
        "turn",
        (role == trained_role).alias("trained"),
        concat(lit(TURN), escape(role), lit(SAYS)).alias("opening"),
        transform(
            coalesce(text_parts() if parts is None else parts, array()), visitor.visit
        ).alias("pieces"),
    )
    sort_cols = ["turn", "opening", "pieces"]

    def render_with_window(df: DataFrame) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*_SEGMENT_KEYS).orderBy(*sort_cols)
        )
        return _render_turns(df.withColumn("position", position), turns_per_segment)

    def render_with_range_sort(df: DataFrame, _: int) -> DataFrame:
        # Identical turns are interchangeable, so the source partition id is a safe tiebreaker.
        keyed_df = df.withColumns(
            {"key": struct(*_SEGMENT_KEYS), "origin": spark_partition_id()}
        )
        return _render_turns(
            with_position(keyed_df, [*sort_cols, "origin"], within=["key"]),
            turns_per_segment,
        )

    if keep_together:
        return render_with_window(prepared_df.repartition("conv_id"))
    return route_by_skew(
        prepared_df,
        _SEGMENT_KEYS,
        ordinary=render_with_window,
        hot=render_with_range_sort,
    )


def _render_turns(numbered_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Concatenate each segment's turns in ``position`` order into rows of at most ``turns_per_row`` turns."""
    turn_index = col("position").cast("long") - 1
    pieces = numbered_df.select(
        *_SEGMENT_KEYS,
        floor(turn_index / turns_per_row).alias("continuation"),
        (turn_index % turns_per_row + 1).alias("place"),
        "trained",
        "opening",
        F.size("pieces").alias("n_pieces"),
        posexplode_outer("pieces").alias("piece_no", "piece"),
    )
    return _assemble_rows(_with_piece_offsets(pieces))


def _with_piece_offsets(pieces: DataFrame) -> DataFrame:
    """Add delimiters to each piece and compute the start offset of its content in the output row."""
    piece_index = zeroifnull("piece_no")
    rendered = coalesce("piece.rendered", lit(""))
    prefix = when(piece_index == 0, col("opening")).otherwise("\n")
    suffix = when(piece_index + 1 >= col("n_pieces"), END).otherwise("")
    row_window = Window.partitionBy(*_ROW_KEYS).orderBy("place", "piece_no")
    delimited_df = pieces.withColumns(
        {
            "framed": concat(prefix, rendered, suffix),
            "length": length(rendered).cast("long"),
        }
    )
    end_offset = F.sum(length("framed")).over(
        row_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return delimited_df.withColumn("start", end_offset - length(suffix) - col("length"))


def _assemble_rows(pieces: DataFrame) -> DataFrame:
    def collect_sorted(*fields: str, where: Column) -> Column:
        return sort_array(collect_list(when(where, struct("start", *fields))))

    is_text = isnotnull("piece") & isnull("piece.kind")
    return pieces.groupBy(*_ROW_KEYS).agg(
        array_join(collect_sorted("framed", where=lit(True)).framed, "").alias("text"),
        F.max("place").cast("long").alias("n_turns"),
        collect_sorted("length", where=col("trained") & is_text).alias("loss_spans"),
        collect_sorted(
            "piece.kind", "piece.uri", "piece.n_tokens", where=isnotnull("piece.kind")
        ).alias("attachments"),
        zeroifnull(F.sum("piece.n_tokens")).alias("n_attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns with ``role`` and ``content`` fields."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, SAYS, 1)
        content = substring_index(substring_index(turn, SAYS, -1), END, 1)
        return struct(unescape(role).alias("role"), unescape(content).alias("content"))

    return transform(
        F.filter(split(text, rf"\Q{TURN}\E"), lambda _, index: index > 0), parse_turn
    )


def trained_text(text: Column, loss_spans: Column) -> Column:
    """Extract the text in ``loss_spans``, unescape it and concatenate it without a separator.

    Locating a span in UTF-8 requires a scan from the start, so the text is first encoded as fixed-width UTF-32.
    """

    def concat_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text.
            content = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32_bytes, 4 * span.start + 1, 4 * span.length),
            )
            return unescape(decode(content, "UTF-32"))

        return array_join(transform(loss_spans, extract_span), "")

    return transform(array(encode(text, "UTF-32")), concat_spans)[0]


def round_trip_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back and compute digests of the result per ``conv_id``.

    Matching digests of the input prove that the template is lossless and no content was parsed as a control token.
    A digest covers a whole conversation, so non-skewed conversations stay in one partition to avoid a shuffle.
    Skewed ones are formatted and parsed across many tasks, and only grouped for concatenation and hashing.
    """
    return route_by_skew(
        turns,
        ["conv_id"],
        ordinary=lambda df: _digest_conversations(format_chats(df, keep_together=True)),
        hot=lambda df, _: _digest_conversations(format_chats(df)),
    )


def _digest_conversations(chats: DataFrame) -> DataFrame:
    parsed_turns = parse_turns(col("text"))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.content, lit("\n"))
    )
    segment = struct(
        isnull("segment").alias("unnumbered"),
        "segment",
        "continuation",
        array_join(lines, "").alias("turns"),
        trained_text(col("text"), col("loss_spans")).alias("trained"),
    )
    parsed_df = chats.withColumn("turns", parsed_turns)
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        sort_array(collect_list(segment)).alias("segments"),
        F.sum(length("text")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("n_attachment_tokens").alias("n_attachment_tokens"),
    )
    loss_text = array_join("segments.trained", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "n_attachment_tokens",
    )
