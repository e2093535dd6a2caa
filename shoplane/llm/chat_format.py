"""Rebuilds conversations from event logs and renders them with a chat template.

A log holds one row per event: ``conv_id``, ``seq`` (the order of events),
``turn`` (the message that the event is about), ``kind``, ``role`` and ``text``.
Kinds:

* ``message`` sets a message's whole text;
* ``delta`` adds a streamed piece of text to the message;
* ``edit`` and ``regenerate`` replace the text so far; deltas may follow;
* ``delete`` takes the message out, until a later event sets it again.

``fold_events`` gives one row per message, ``render`` one text per conversation
with the spans that count for training, and ``read_back`` the turns of such a
text. Everything is built from column expressions.

In the template a turn is ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Control strings of common templates inside a role
or text get a backslash after their first character, one more than they had, so
``unescape`` restores every text exactly.

Null texts and roles count as empty. An unknown or null kind counts as
``message``. Events of equal ``seq`` are taken in the order of kind, role and text;
repeated rows count as often as they occur. A null ``conv_id`` is a conversation of
its own, and a null ``turn`` or ``seq`` comes first. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
#: Stands for a line feed inside a role.
LINE_FEED = "<|lf|>"
#: What follows the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=\|[A-Za-z0-9_]*\|>|/?s>|/?INST\]|/?SYS>)"
#: Rows whose texts are joined at once; a longer conversation is joined from such parts.
PART = 256


def escape(text: Column) -> Column:
    """The text with one more backslash in each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undoes escape()."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _REST, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """One row per final message: conv_id, turn, role, text.

    The role is the latest that any event of the message gives.
    """
    kind = F.coalesce("kind", F.lit("message"))
    text = F.coalesce("text", F.lit(""))
    entry = F.struct("seq", kind.alias("kind"), F.col("role").alias("role"), text.alias("text"))
    log = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(entry)).alias("log"))
    state = F.aggregate(
        "log",
        F.struct(F.lit(None).cast("string").alias("role"), F.array().cast("array<string>").alias("parts"), F.lit(False).alias("live")),
        lambda now, event: F.struct(
            F.coalesce(event["role"], now["role"]).alias("role"),
            F.when(event["kind"] == "delta", F.concat(now["parts"], F.array(event["text"])))
            .when(event["kind"] == "delete", F.array().cast("array<string>"))
            .otherwise(F.array(event["text"]))
            .alias("parts"),
            (event["kind"] != "delete").alias("live"),
        ),
    )
    return (
        log.select("conv_id", "turn", state.alias("state"))
        .where("state.live")
        .select("conv_id", "turn", F.coalesce("state.role", F.lit("")).alias("role"), F.concat_ws("", "state.parts").alias("text"))
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One text per conversation: conv_id, formatted, loss_spans.

    messages: conv_id, turn, role, text. loss_spans lists the spans of the
    trained role's texts in ``formatted``, as start (from 0) and length in
    characters. Template marks are never under the mask.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE_FEED))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    turns = messages.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        head.alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len(TURN_END)
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = turns.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
        F.when(
            F.col("role") == trained_role,
            F.struct((F.coalesce(before, F.lit(0)) + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")),
        ).alias("span"),
    )
    parts = placed.groupBy("conv_id", F.floor(F.col("place") / PART).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"), F.collect_list("span").alias("spans")
    )
    return (
        parts.select("conv_id", "part", F.concat_ws("", "pieces.piece").alias("piece"), "spans")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("part", "piece", "spans"))).alias("parts"))
        .select(
            "conv_id",
            F.concat_ws("", "parts.piece").alias("formatted"),
            F.array_sort(F.flatten("parts.spans")).alias("loss_spans"),
        )
    )


def read_back(formatted: Column) -> Column:
    """The turns of a rendered text: an array of role and text."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        inner = F.substring(block, F.lit(len(TURN_START) + 1), F.length(block))
        return F.struct(
            unescape(F.replace(F.substring_index(inner, "\n", 1), F.lit(LINE_FEED), F.lit("\n"))).alias("role"),
            unescape(F.substring(inner, F.length(F.substring_index(inner, "\n", 1)) + 2, F.length(inner))).alias("text"),
        )

    return F.transform(turns, turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between."""
    return F.concat_ws(
        "", F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats a table of turns (conv_id, turn, role, text) and sums up what can be read back.

    Gives conv_id, the number of turns and a digest of their roles and texts, the
    length and digest of the text under the loss mask, and the formatted length.
    Each row is an event that sets a message of its own, rows of one turn included.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select("conv_id", F.row_number().over(order).alias("turn"), "role", "text")
    done = render(fold_events(events.withColumns({"seq": F.col("turn"), "kind": F.lit("message")})))
    turns = read_back(F.col("formatted"))
    return (
        done.select("conv_id", turns.alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").alias("chars"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.col("chars").cast("long").alias("formatted_chars"),
        )
    )
