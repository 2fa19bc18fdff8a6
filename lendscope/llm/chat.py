"""Format conversations of typed content parts as training text with a loss mask, using only Spark SQL expressions.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. The content concatenates its parts in order: text
inline, and attachments as placeholders such as ``<|image|>``, which the trainer expands to the recorded token count.

Every special token starts with ``<|``. Text and roles are escaped by inserting a backslash after each ``<`` that
precedes a pipe, a backslash or the end of the string. This prevents special token injection, even across adjacent
parts. Removing the backslash after each ``<`` restores the original.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.operators.joins import materialize_unless_small

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Replaces newlines within a role, where a literal newline would terminate the role.
LINE_BREAK = "<|line_break|>"
# The schema of a part. Every field is optional in the input; a part without a type is treated as text.
PART_FIELDS = "type string, text string, uri string, width int, height int, seconds double, pages int"
TURNS_PER_ROW = 256

_ROW_KEYS = ("conv_id", "segment")


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


@dataclass(frozen=True)
class PartVisitor:
    """Builds the expression that renders a part, with one method per type. Subclass it for another model's encoders.

    A missing, negative or non-finite size falls back to the minimum: one patch, one frame or one page.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    page_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's rendered text (``shows``), ``type``, ``uri`` and expanded ``tokens`` count."""
        rendered = F.when(part["type"].isNull(), self.visit_text(part))
        for part_type, method in self.methods().items():
            rendered = rendered.when(part["type"] == part_type, method(part))
        return rendered.otherwise(self.visit_unknown(part))

    def methods(self) -> dict[str, Callable[[Column], Column]]:
        return {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }

    def visit_text(self, part: Column) -> Column:
        return _build_part_struct(escape(part["text"]), "text", F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_or_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, _ceil_or_one(part["seconds"] * self.audio_tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, _ceil_or_one(part["pages"]) * self.page_tokens
        )

    def visit_unknown(self, part: Column) -> Column:
        return self.placeholder("attachment", part, F.lit(1))

    def placeholder(self, part_type: str, part: Column, tokens: Column) -> Column:
        return _build_part_struct(
            F.lit(f"<|{part_type}|>"), part_type, part["uri"], tokens
        )


def wrap_text_as_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` column to a single-element ``parts`` array."""
    part = F.struct(
        F.lit("text").alias("type"), F.col("text").cast("string").alias("text")
    )
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``) with a single shuffle.

    Each conversation is split into one row per ``turns_per_row`` turn numbers, so very long ones are distributed across
    tasks; concatenate the rows by ``segment`` to get the full text. Null turn numbers sort last. Ties are broken by
    role, then content, and duplicate rows are kept. A null role, text, part or parts array is treated as empty, and a
    null ``conv_id`` is a regular grouping key. Other columns are ignored, and empty input produces no rows.

    Returns ``conv_id``, ``segment``, ``n_turns``, ``text``, the ``loss_spans`` covering exactly the text parts of
    ``trained_roles``, the ordered ``attachments`` with ``type``, ``uri`` and ``tokens``, and their total
    ``attachment_tokens``. Spans and attachments have a ``start`` and ``length`` in code points of the row's text.
    """
    role = F.replace(
        escape(F.col("role").cast("string")), F.lit("\n"), F.lit(LINE_BREAK)
    )
    rendered_df = turns.select(
        "conv_id",
        F.expr(
            f"coalesce(floor(bigint(turn) / {turns_per_row}), {2**63 - 1}L) AS segment"
        ),
        F.col("turn").cast("long").alias("turn"),
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("opening"),
        F.col("role").cast("string").isin(*trained_roles).alias("trained"),
        F.transform(_normalize_parts(turns), visitor.visit).alias("parts"),
    )
    text = F.concat("opening", F.array_join("parts.shows", ""), F.lit(TURN_END))
    turn_window = Window.partitionBy(*_ROW_KEYS).orderBy(
        F.asc_nulls_last("turn"), "opening", "parts"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets_df = (
        rendered_df.repartition(*_ROW_KEYS)
        .withColumn(
            "start", F.sum(F.length(text)).over(cumulative_window) - F.length(text)
        )
        .select(
            *_ROW_KEYS,
            F.struct(
                "start", text.alias("shown"), _parts_with_offsets().alias("parts")
            ).alias("turn"),
        )
    )
    segments_df = with_offsets_df.groupBy(*_ROW_KEYS).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    attachments = F.filter(
        F.flatten("turns.parts"), lambda part: part["type"] != "text"
    )
    loss_parts = F.filter(F.flatten("turns.parts"), lambda part: part["in_loss"])
    return segments_df.select(
        *_ROW_KEYS,
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.shown", "").alias("text"),
        F.transform(
            loss_parts, lambda part: part.dropFields("type", "uri", "tokens", "in_loss")
        ).alias("loss_spans"),
        F.transform(attachments, lambda part: part.dropFields("in_loss")).alias(
            "attachments"
        ),
        F.aggregate(
            attachments, F.expr("0L"), lambda acc, part: acc + part["tokens"]
        ).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into each turn's unescaped ``role`` and ``content``. Placeholders are left unchanged."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        content = F.substring(
            turn,
            F.length(role) + 2,
            F.length(turn) - F.length(role) - 1 - len(TURN_END),
        )
        role = F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))
        return F.struct(
            unescape(role).alias("role"), unescape(content).alias("content")
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by the loss mask, concatenated in order without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substring(text, span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse and checksum formatted rows to verify that formatting was lossless and masked the right text.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and content, each followed by a
    newline), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. Partial SHA-256 hashes cannot be combined, so
    unlike in formatting, each conversation must fit in a single string.
    """
    turns = parse_turns(F.col("text"))
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["content"], newline)
    )
    parsed = formatted_df.withColumn("turns", turns).select(
        *_ROW_KEYS,
        F.size("turns").alias("n_turns"),
        F.length("text").alias("formatted_chars"),
        F.array_join(lines, "").alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    # Hash single-row conversations before the shuffle, so only multi-row conversations have their text shuffled again.
    flags = formatted_df.groupBy(F.col("conv_id").alias("split_id")).agg(
        F.expr("count(*) > 1 AS is_split")
    )
    flagged = parsed.join(
        materialize_unless_small(flags.filter("is_split")),
        F.expr("conv_id <=> split_id"),
        "left",
    )
    pre_agg = ", ".join(
        f"if(is_split, {name}, sha2({name}, 256)) AS {name}"
        for name in ("turns", "loss")
    )
    hash_sql = "if(is_split, sha2(array_join(rows.{0}, ''), 256), rows[0].{0}) AS {0}_sha256".format
    grouped = flagged.groupBy("conv_id", "is_split").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.expr(f"sort_array(collect_list(struct(segment, {pre_agg}))) AS rows"),
    )
    return grouped.selectExpr(
        "conv_id",
        "n_turns",
        hash_sql("turns"),
        "loss_chars",
        hash_sql("loss"),
        "formatted_chars",
    )


def _normalize_parts(turns: DataFrame) -> Column:
    """Conform the ``parts`` column to the ``PART_FIELDS`` schema."""
    input_names = turns.schema["parts"].dataType.elementType.names
    fields = StructType.fromDDL(PART_FIELDS)

    def cast_part(part: Column) -> Column:
        values = (
            part[field.name] if field.name in input_names else F.lit(None)
            for field in fields
        )
        return F.struct(
            *(
                value.try_cast(field.dataType).alias(field.name)
                for value, field in zip(values, fields)
            )
        )

    return F.transform(F.coalesce("parts", F.array()), cast_part)


def _parts_with_offsets() -> Column:
    """Return a turn's parts with their offsets in the row's text, computed from the turn's ``start``."""
    initial = F.array(F.col("start") + F.length("opening"))
    starts = F.aggregate(
        "parts",
        initial,
        lambda acc, part: F.concat(
            acc, F.array(F.element_at(acc, -1) + F.length(part["shows"]))
        ),
    )

    def build_span(part: Column, start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            F.length(part["shows"]).cast("long").alias("length"),
            *(part[name].alias(name) for name in ("type", "uri", "tokens")),
            (F.col("trained") & (part["type"] == "text") & (part["shows"] != "")).alias(
                "in_loss"
            ),
        )

    return F.zip_with("parts", F.slice(starts, 1, F.size("parts")), build_span)


def _build_part_struct(
    text: Column, part_type: str, uri: Column, tokens: Column
) -> Column:
    fields = {
        "shows": text,
        "type": F.lit(part_type),
        "uri": uri.cast("string"),
        "tokens": tokens.cast("long"),
    }
    return F.struct(*(value.alias(field) for field, value in fields.items()))


def _ceil_or_one(value: Column) -> Column:
    return F.when((value > 0) & (value < 2**31), F.ceil(value)).otherwise(1)
