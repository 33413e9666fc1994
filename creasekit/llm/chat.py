"""Chat records of many layouts as one kind of training text.

The nested field names of a JSON record form its shape, and the hash of the
shape selects a declarative mapping to (role, text) turns. Turns are then
written with markers around them. A backslash follows every ``<`` inside a
text, so no text can hold a marker and every text can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """A record shape and the SQL that turns the parsed record ``v`` into turns."""

    shape: str
    turns: str


def _list(field: str, role: str, text: str) -> Layout:
    items = f"variant_get(v, '$.{field}', 'array<struct<{role}: string, {text}: string>>')"
    name = f"CASE t.{role} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE coalesce(t.{role}, '') END"
    names = ", ".join(sorted((role, text)))
    return Layout(f"OBJECT<{field}: ARRAY<OBJECT<{names}>>>",
                  f"transform({items}, t -> struct({name} AS role, coalesce(t.{text}, '') AS text))")


def _fields(*roles: tuple[str, str]) -> Layout:
    turns = ", ".join(f"struct('{role}' AS role, coalesce(variant_get(v, '$.{field}', 'string'), '') AS text)"
                      for field, role in roles)
    return Layout(f"OBJECT<{', '.join(sorted(field for field, _ in roles))}>", f"array({turns})")


LAYOUTS = (
    _list("messages", "role", "content"),
    _list("conversations", "from", "value"),
    _fields(("prompt", "user"), ("completion", "assistant")),
    _fields(("prompt", "user"), ("response", "assistant")),
    _fields(("instruction", "user"), ("output", "assistant")),
    _fields(("system", "system"), ("instruction", "user"), ("output", "assistant")),
)


def shape(record: Column) -> Column:
    """Nested field names of a parsed record, without the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\([0-9, ]+\))?(?=[,>])", "")


# Fields of the known layouts, for records whose other fields or length keep them from a layout above.
_ITEM = "struct<role: string, from: string, content: string, value: string>"
_LISTS, _ASKED, _ANSWERED = ("messages", "conversations"), ("prompt", "instruction"), ("completion", "response", "output")
_FIELDS = ", ".join([*(f"{name} array<{_ITEM}>" for name in _LISTS),
                     *(f"{name} string" for name in ("system", "input", *_ASKED, *_ANSWERED))])
_LONGEST_TEXT = str((1 << 31) - 1)


def _turns_by_field(record: Column) -> Column:
    """Turns from whichever known fields a JSON record has, NULL if it has none.

    An ``input`` follows the instruction after an empty line.
    """
    known = F.from_json(record, _FIELDS, {"maxStringLen": _LONGEST_TEXT})

    def turn(item: Column) -> Column:
        role = F.coalesce(item["role"], item["from"], F.lit(""))
        role = F.when(role == "human", "user").when(role == "gpt", LEARNED_ROLE).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(item["content"], item["value"], F.lit("")).alias("text"))

    def said(role: str, text: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    listed = F.coalesce(*(known[name] for name in _LISTS))
    asked, answered = (F.coalesce(*(known[name] for name in names)) for names in (_ASKED, _ANSWERED))
    user = said("user", F.concat_ws("\n\n", asked, F.nullif(known["input"], F.lit(""))))
    pair = F.array(user, said(LEARNED_ROLE, answered))
    with_system = F.when(known["system"].isNull(), pair).otherwise(F.concat(F.array(said("system", known["system"])), pair))
    return F.when(listed.isNotNull(), F.transform(listed, turn)).when(F.coalesce(asked, answered).isNotNull(), with_system)


def turns_of(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Replace the JSON column by ``turns``, an array of (role, text).

    A record with more fields than a layout, or too long for the shape to be read, is
    mapped by its known fields. ``turns`` is NULL for text that isn't JSON and for records
    without any; ``unread_shapes`` counts these. Missing texts and roles are empty.
    """
    others = [F.col(f"`{c}`") for c in records.columns if c not in (record_col, "turns")]
    parsed = records.select(
        F.struct(*others).alias("others"), F.col(record_col).alias("record"), F.try_parse_json(record_col).alias("v"))
    hashed = parsed.withColumn("fingerprint", F.xxhash64(shape(F.col("v"))))
    turns = F.lit(None)
    for layout in layouts:
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout.shape)), F.expr(layout.turns)).otherwise(turns)
    return hashed.select("others.*", F.coalesce(turns, _turns_by_field(F.col("record"))).alias("turns"))


def unread_shapes(records: DataFrame, record_col: str = "record") -> DataFrame:
    """How many records of each shape have no turns; the shape is NULL where the text isn't JSON."""
    read = turns_of(records.select(record_col, F.col(record_col).alias("source")), record_col)
    return read.where("turns IS NULL").groupBy(shape(F.try_parse_json("source")).alias("shape")).count()


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def segments(turns: Column) -> Column:
    """Turns as pieces of training text, each with whether the model learns from it.

    Only the texts of the assistant count for the loss, not the markers. A
    line break in a role is written as ``<n``.
    """
    def pieces(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("<n"))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == LEARNED_ROLE).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return F.flatten(F.transform(turns, pieces))


def format_text(pieces: Column) -> Column:
    """The training text that the pieces make up."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2)
        name = F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit("<n"), F.lit("\n"))
        return F.struct(unescape(name).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"\Q" + END + r"\E")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_learned(pieces: Column) -> Column:
    """All text that counts for the loss, as it was before, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def digests(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format ``records`` (id, record) and describe the output, read back from it."""
    turns = turns_of(records.select(id_col, "record")).select(id_col, segments(F.col("turns")).alias("pieces"))
    written = turns.select(id_col, "pieces", format_text(F.col("pieces")).alias("formatted"))
    read = written.select(id_col, "formatted", read_turns(F.col("formatted")).alias("turns"),
                          read_learned(F.col("pieces")).alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
