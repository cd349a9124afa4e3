"""Chat formatting with a grammar round trip.

A conversation is rendered as ``<s>role\\ntext</s>`` per turn.  The rendered
text is parsed again by a deterministic grammar in which control strings are
terminals; where the recovered turns differ from the source, the control
strings inside texts are escaped and the conversation is rendered once more,
until the parse is identical.  All steps are Spark SQL expressions.

An escaped control string has one more backslash after its first character
than it had in the text (``</s>`` becomes ``<\\/s>``), which is undone
exactly by dropping one.  Escaped conversations start with ``<s>\\`` so a
reader knows whether backslashes are to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<s>"
TURN_END = "</s>"
ESCAPED_START = "<s>\\"

# Control strings of common chat templates, without their first character.
# No control string contains the first character of another one, so matches
# never overlap.
CONTROL_TAILS = r"/?s>|/?INST\]|</?SYS>>|\|(?:im_start|im_end|endoftext|eot_id|begin_of_text)\|>"
CONTROL = rf"[<\[](?:{CONTROL_TAILS})"
ESCAPABLE = rf"([<\[])(\\*)({CONTROL_TAILS})"
ESCAPED = rf"([<\[])\\(\\*)({CONTROL_TAILS})"

TURN_TYPE = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def encode_role(role: Column) -> Column:
    """Keep a role on one line; line breaks are written as in URLs."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def decode_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(turns: Column, escaped: bool) -> Column:
    """The formatted text of an array of (role, text) turns."""
    shown = escape if escaped else (lambda c: c)
    start = ESCAPED_START if escaped else TURN_START
    return F.array_join(
        F.transform(
            turns,
            lambda t: F.concat(F.lit(start), shown(encode_role(t["role"])), F.lit("\n"), shown(t["text"]), F.lit(TURN_END)),
        ),
        "",
    )


def parse(formatted: Column) -> Column:
    """Turns of a formatted text as (role, text, start, length).

    ``start`` and ``length`` locate the text as written, in code points from
    0.  A control string inside a turn is a terminal of the grammar, so such
    a turn is not recovered and its text is null.
    """
    pieces = F.split(formatted, TURN_END, -1)
    bodies = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        escaped = F.startswith(piece, F.lit(ESCAPED_START))
        head = F.when(escaped, F.lit(len(ESCAPED_START))).otherwise(F.lit(len(TURN_START)))
        line_end = F.instr(piece, "\n")
        role = F.substring(piece, head + 1, line_end - head - 1)
        text = F.substring(piece, line_end + 1, F.length(piece))
        valid = F.startswith(piece, F.lit(TURN_START)) & ~F.substring(piece, head + 1, F.length(piece)).rlike(CONTROL)
        return F.struct(
            decode_role(F.when(escaped, unescape(role)).otherwise(role)).alias("role"),
            F.when(valid, F.when(escaped, unescape(text)).otherwise(text)).alias("text"),
            line_end.alias("skip"),
            F.length(piece).alias("size"),
        )

    parsed = F.transform(bodies, turn)
    located = F.aggregate(
        parsed,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<role:string,text:string,start:int,length:int>>").alias("turns")),
        lambda done, t: F.struct(
            (done["at"] + t["size"] + len(TURN_END)).alias("at"),
            F.concat(
                done["turns"],
                F.array(
                    F.struct(
                        t["role"].alias("role"),
                        t["text"].alias("text"),
                        (done["at"] + t["skip"]).alias("start"),
                        (t["size"] - t["skip"]).alias("length"),
                    )
                ),
            ).alias("turns"),
        ),
    )
    return located["turns"]


def recovered(formatted: Column) -> Column:
    return F.transform(parse(formatted), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with the spans to train on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Returns ``conv_id``, ``formatted`` and ``loss_mask``, an
    array of (start, length) in code points, one per text of
    ``trained_role``.  Turns are in order of ``turn``, nulls first; ties and
    repeated rows follow by role and text, each kept.  Null texts and roles
    count as empty, and a null ``conv_id`` is a conversation of its own.

    A conversation is one value of the output, so its turns meet in one row;
    only conversations are grouped, nothing larger.
    """
    source = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ).alias("t"),
    )
    grouped = source.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    ordered = grouped.select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )
    plain = ordered.withColumn("formatted", render(F.col("turns"), escaped=False))
    checked = plain.withColumn("same", recovered(F.col("formatted")).eqNullSafe(F.col("turns")))
    mended = checked.select(
        "conv_id",
        "turns",
        F.when(F.col("same"), F.col("formatted")).otherwise(render(F.col("turns"), escaped=True)).alias("formatted"),
    )
    parsed = mended.withColumn("parsed", parse(F.col("formatted")))
    same = F.transform("parsed", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).eqNullSafe(F.col("turns"))
    return parsed.select(
        "conv_id",
        F.when(same, F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a formatted conversation does not parse back to its turns")).cast("string"))
        .alias("formatted"),
        F.transform(
            F.filter("parsed", lambda t: t["role"] == trained_role),
            lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")),
        ).alias("loss_mask"),
    )


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader recovers from formatted conversations.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break,
    text, line break per turn), ``loss_chars``, ``loss_sha256`` (the text
    under the loss mask) and ``formatted_chars``.
    """
    read = formatted.select("conv_id", "formatted", "loss_mask", parse(F.col("formatted")).alias("turns"))
    escaped = F.startswith(F.col("formatted"), F.lit(ESCAPED_START))
    masked = F.transform(
        "loss_mask",
        lambda m: F.substring(F.col("formatted"), m["start"] + 1, m["length"]),
    )
    loss = F.array_join(F.when(escaped, F.transform(masked, unescape)).otherwise(masked), "")
    dialog = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return read.withColumn("loss", loss).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(dialog, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
