r"""Format conversations of typed content parts as training text, with a loss mask and a list of attachments.

A turn becomes `<|im_start|>role\nbody<|im_end|>\n`. A visitor flattens the parts of the body: text is escaped,
and an image, audio or document part becomes a placeholder such as `<|image_1|>`, numbered through the
conversation, whose reference and expanded token count are recorded beside the text.

Escaping puts a backslash after every `<` that stands before `|`, a backslash or the end of a part. So no `<|`
of a text survives, not even across two parts, and removing those backslashes restores the text exactly.

Everything is built-in functions. Parts are visited where they are read, and one shuffle puts the turns in order.
No conversation is bound to one task or one row: a long one is ordered in slices and comes out in segments.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.llm.columns import extract_substrings, let, running_totals, total
from wattwake.operators.series import Series

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_SCHEMA = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
# The first line of a turn is its role, so a line break inside a role is written like this.
_ROLE_SEPARATOR = "<|newline|>"
# What a turn or a part adds to its segment besides its text, so that empty ones fill a segment too.
_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class PartVisitor:
    """Turns each kind of part into a piece of the output. Subclass it for a model that expands parts otherwise.

    An image takes a token per square patch, audio a number per second, and a document a number per page. A
    size that is missing or not positive takes the default.
    """

    patch_pixels: int = 28
    default_side_pixels: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """The piece for a part of any kind. A part that is null, or of null kind, is text."""
        kind = F.coalesce(part["kind"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """The escaped text; null is empty."""
        return _make_piece(
            "text", text=escape(F.coalesce(F.make_valid_utf8(part["text"]), F.lit("")))
        )

    def visit_image(self, part: Column) -> Column:
        """An attachment of one token per patch."""
        across, down = (
            F.ceil(_size(part[side], self.default_side_pixels) / self.patch_pixels)
            for side in ("width", "height")
        )
        return _make_piece("image", uri=part["uri"], tokens=across * down)

    def visit_audio(self, part: Column) -> Column:
        """An attachment whose tokens follow its duration."""
        tokens = F.ceil(
            _size(part["seconds"], self.default_seconds) * self.tokens_per_second
        )
        return _make_piece("audio", uri=part["uri"], tokens=tokens)

    def visit_document(self, part: Column) -> Column:
        """An attachment whose tokens follow its pages."""
        return _make_piece(
            "document",
            uri=part["uri"],
            tokens=_size(part["pages"], 1).cast("long") * self.tokens_per_page,
        )

    def visit_unknown(self, part: Column) -> Column:
        """An attachment of one token, so that a new kind of part is never lost silently."""
        return _make_piece("attachment", uri=part["uri"], tokens=F.lit(1))


def text_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    blank = F.from_json(F.lit('{"kind": "text"}'), PART_SCHEMA)
    return F.array(blank.withField("text", text))


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    trained_role: str = "assistant",
    segment_bytes: int = 4 << 20,
) -> DataFrame:
    """One row per `conv_id` and `segment` from rows of `conv_id`, `turn`, `role` and `parts` (of `PART_SCHEMA`).

    - `formatted`: the text;
    - `loss_spans`: (`start`, `end`) in code points, for the text parts of `trained_role`;
    - `attachments`: each placeholder's `number`, `kind`, `uri`, `tokens`, `start` and `end`;
    - `attachment_tokens`: what the placeholders expand to in all.

    Rows are ordered by turn, null last; ties by role and then by parts. Repeated rows are all kept. A null role
    or text is empty, null parts are none, and rows without a `conv_id` form one conversation. Texts of any length
    stay whole. Other columns are ignored, and an empty table stays empty.

    A conversation of up to about `segment_bytes` is the single segment 0. A longer one is cut between turns, and
    its segments, in the order of their numbers, join to the whole text. Attachments are numbered through all
    segments; offsets count from the start of their own.
    """
    if segment_bytes < 1:
        raise ValueError("a segment takes at least one byte")
    visited = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        F.transform(
            F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
        ).alias("body"),
    )
    pieces = F.flatten(
        F.transform("turns", lambda turn: _turn_pieces(turn, trained_role))
    )
    numbered = let(
        pieces, lambda own: _number_attachments(own, F.col("attached_before"))
    )
    return _build_segments(visited, segment_bytes).select(
        "conv_id", "segment", F.inline(F.array(let(numbered, _assemble_pieces)))
    )


def parse_turns(formatted: Column) -> Column:
    """The (`role`, `text`) of each turn of a formatted conversation, unescaped. Placeholders stay as they are."""

    def parsed(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = F.replace(
            F.substr(head, F.lit(len(TURN_START) + 1)),
            F.lit(_ROLE_SEPARATOR),
            F.lit("\n"),
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substr(turn, F.length(head) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parsed
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its parts."""
    return unescape(F.concat_ws("", extract_substrings(formatted, loss_spans)))


def _size(value: Column, default: float) -> Column:
    """The value if it is positive and plausible, which rules out NaN and infinity."""
    return F.when((value > 0) & (value < 2**31), value).otherwise(default)


def _make_piece(
    kind: str,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """A stretch of the output. Attachments are the pieces with `tokens`."""
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(text).cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("long").alias("tokens"),
    )


def _build_segments(visited: DataFrame, segment_bytes: int) -> DataFrame:
    """The ordered `turns` of each segment, and how many attachments its conversation has before it."""

    def weight(*texts: Column) -> Column:
        return F.octet_length(F.concat_ws("", *texts)) + _OVERHEAD_BYTES

    own_bytes = weight(F.col("role")) + total(
        F.transform("body", lambda piece: weight(piece["text"], piece["uri"]))
    )
    own_attached = F.size(F.filter("body", lambda piece: piece["tokens"].isNotNull()))
    return (
        Series.of(visited, ["conv_id"], ["unnumbered", "turn"])
        .then_by("role", "body")
        .with_columns(own_bytes=own_bytes, own_attached=own_attached)
        .running_total(
            bytes_so_far=F.col("own_bytes"), attached_so_far=F.col("own_attached")
        )
        .rows()
        .groupBy(
            "conv_id",
            F.floor((F.col("bytes_so_far") - F.col("own_bytes")) / segment_bytes).alias(
                "segment"
            ),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("bytes_so_far", "role", "body"))
            ).alias("turns"),
            F.min(F.col("attached_so_far") - F.col("own_attached")).alias(
                "attached_before"
            ),
        )
    )


def _turn_pieces(turn: Column, trained_role: str) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ROLE_SEPARATOR))
    opening = F.array(
        _make_piece("markup", text=F.concat(F.lit(TURN_START), role, F.lit("\n")))
    )
    pieces = F.concat(
        opening, turn["body"], F.array(_make_piece("markup", text=F.lit(TURN_END)))
    )
    trained = turn["role"] == trained_role
    return F.transform(
        pieces,
        lambda piece: piece.withField("loss", trained & (piece["kind"] == "text")),
    )


def _number_attachments(pieces: Column, attached_before: Column) -> Column:
    """Number the attachments on from those before, and give each its placeholder as text."""

    def placed(piece: Column, number: Column) -> Column:
        placeholder = F.concat(
            F.lit("<|"), piece["kind"], F.lit("_"), number.cast("string"), F.lit("|>")
        )
        return piece.withField("number", number).withField(
            "text", F.coalesce(piece["text"], placeholder)
        )

    numbers = running_totals(
        F.transform(pieces, lambda piece: piece["tokens"].isNotNull().cast("int"))
    )
    return F.zip_with(
        pieces, numbers, lambda piece, number: placed(piece, attached_before + number)
    )


def _assemble_pieces(pieces: Column) -> Column:
    def located(piece: Column, end: Column) -> Column:
        return piece.withField("start", end - F.length(piece["text"])).withField(
            "end", end
        )

    def fields(chosen: Column, *names: str) -> Column:
        return F.transform(
            chosen, lambda piece: F.struct(*[piece[name].alias(name) for name in names])
        )

    def results(placed: Column) -> Column:
        trained = F.filter(placed, lambda piece: piece["loss"] & (piece["text"] != ""))
        attached = F.filter(placed, lambda piece: piece["tokens"].isNotNull())
        return F.struct(
            F.concat_ws("", placed["text"]).alias("formatted"),
            fields(trained, "start", "end").alias("loss_spans"),
            fields(attached, "number", "kind", "uri", "tokens", "start", "end").alias(
                "attachments"
            ),
            total(attached["tokens"]).alias("attachment_tokens"),
        )

    ends = running_totals(F.transform(pieces, lambda piece: F.length(piece["text"])))
    return let(F.zip_with(pieces, ends, located), results)
