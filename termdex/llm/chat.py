"""Chat records of many layouts as canonical turns, and turns as one training text.

A layout is recognised by the fingerprint of a record's nested field paths,
which selects a declared mapping to turns.  Everything is a built-in Spark
expression over VARIANT values, so layouts can differ from row to row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """How one layout becomes turns: either a list of turns, or a field for each turn.

    ``turns`` is (list, role field, text field), ``fields`` pairs of role and field.
    ``beside`` names fields of other layouts that only repeat what the turns say.
    """

    name: str
    turns: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, str], ...] = ()
    beside: tuple[str, ...] = ()

    @property
    def paths(self) -> list[str]:
        if self.turns:
            return [*(f"{self.turns[0]}[].{f}" for f in self.turns[1:]), *self.beside]
        return [*(f for _, f in self.fields), *self.beside]


# Layouts in which public chat data sets come.
LAYOUTS = (
    Layout("messages", turns=("messages", "role", "content")),
    Layout("messages with prompt", turns=("messages", "role", "content"), beside=("prompt",)),
    Layout("conversations", turns=("conversations", "from", "value")),
    Layout("prompt and completion", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt and response", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("question and answer", fields=(("user", "question"), ("assistant", "answer"))),
    Layout("instruction", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with response", fields=(("user", "instruction"), ("assistant", "output")),
           beside=("response",)),
    Layout("instruction with input",
           fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("system, prompt and response",
           fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)
# Names that layouts use for the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: list[Column]) -> Column:
    """Hash of those field paths that aren't null, in their order."""
    return F.xxhash64(F.concat_ws("\n", *paths))


def canonical_turns(records: DataFrame, record: str = "record",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns``, an array of (role, text), to records held as VARIANT.

    Only fields that some layout names take part in the fingerprint, so further
    fields don't matter.  A list is judged by its first entry.  Null texts are
    empty.  A record that fits no layout, an empty list included, gets nulls.
    """
    known = sorted({p for one in layouts for p in one.paths})
    present = [F.when(F.expr(f"variant_get({record}, '$.{p.replace('[]', '[0]')}') is not null"),
                      F.lit(p)) for p in known]
    rows = records.withColumn("_print", fingerprint(present))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for one in layouts:
        fits = F.col("_print") == fingerprint([F.lit(p) for p in known if p in one.paths])
        name = F.when(fits, F.lit(one.name)).otherwise(name)
        turns = F.when(fits, _turns(record, one)).otherwise(turns)
    return rows.withColumn("layout", name).withColumn("turns", turns).drop("_print")


def _turns(record: str, layout: Layout) -> Column:
    if layout.turns:
        where, role, text = layout.turns
        found = F.expr(f"try_variant_get({record}, '$.{where}', "
                       f"'array<struct<`{role}` string, `{text}` string>>')")
        return F.transform(found, lambda t: F.struct(
            _role(t[role]).alias("role"), F.coalesce(t[text], F.lit("")).alias("text")))
    return F.array(*(F.struct(F.lit(role).alias("role"), F.coalesce(
        F.expr(f"try_variant_get({record}, '$.{field}', 'string')"), F.lit("")).alias("text"))
        for role, field in layout.fields))


def _role(role: Column) -> Column:
    known = F.coalesce(role, F.lit(""))
    for name, canonical in ROLES.items():
        known = F.when(role == name, F.lit(canonical)).otherwise(known)
    return known


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record (conv_id, record) per conversation from rows (conv_id, turn, role, text).

    Turns come in the order of ``turn``, nulls first; rows that repeat stay, in
    the order of role and text.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("content")))
    return rows.groupBy("conv_id").agg(messages.alias("messages")).select(
        "conv_id", F.to_variant_object(F.struct("messages")).alias("record"))


def escape(text: Column) -> Column:
    """Break up every control string in a text: "<|" becomes "<%|", "<%|" becomes "<%%|"."""
    return F.regexp_replace(text, r"<(%*)\|", r"<%$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<%(%*)\|", r"<$1|")


def format_turns(rows: DataFrame) -> DataFrame:
    """Add ``formatted``, the training text, and ``loss``, the (start, length) of assistant texts.

    Positions count code points from 0.  A line feed or % in a role is written as %0A or %25.
    """
    role = lambda t: escape(F.replace(F.replace(t.role, F.lit("%"), F.lit("%25")),
                                      F.lit("\n"), F.lit("%0A")))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), role(t), F.lit("\n")).alias("head"), escape(t.text).alias("text"),
        (t.role == "assistant").alias("learnt")))
    tail = END + "\n"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>")
                     .alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start, size = state.at + F.length(t["head"]), F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(tail)).alias("at"), F.when(
            t["learnt"], F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return rows.withColumn("_parts", parts).withColumn(
        "formatted", F.array_join(F.transform("_parts", lambda t: F.concat(
            t["head"], t["text"], F.lit(tail))), "")).withColumn(
        "loss", F.aggregate("_parts", begin, add, lambda s: s.spans)).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as they were before formatting."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    turns = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(head) + 2,
                           F.length(piece) - F.length(head) - 1 - len(END) - 1)
        role = F.replace(F.replace(unescape(head), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def learnt_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order and unescaped."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s.start + 1, s.length)))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and check sums of what can be read back."""
    done = format_turns(canonical_turns(conversation_records(rows)))
    turns, learnt = read_turns(F.col("formatted")), learnt_texts(F.col("formatted"), F.col("loss"))
    read = done.select("conv_id", "layout", "formatted", turns.alias("turns"),
                       F.array_join(learnt, "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout")
