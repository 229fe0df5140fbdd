"""Chat transcripts for training: conversations rebuilt from their event logs and rendered with a loss mask.

A rendered turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Texts and roles
may hold such control strings themselves: every ``<`` that is followed by tildes (or none) and ``|`` gets one more
tilde, so no control string is left in them and taking one tilde away restores them. A line break in a role is
written ``<|br|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", "<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", "<$1|")


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages of conversation logs: ``conv_id``, ``turn``, ``role`` and ``text``.

    ``log`` has ``conv_id``, ``seq`` (order of the events), ``turn`` (place of the message), ``kind``, ``role``
    and ``text``. Kinds: ``delta`` adds text to its message; ``regenerate`` starts its message again and drops
    every later turn recorded so far; any other kind, such as ``message`` or ``edit``, replaces the text. Null
    texts are empty, a null kind is a message, and the role is the last one given for the turn, or empty. Events
    with equal ``seq`` are taken in the order of kind, role and text, nulls first.
    """
    turn = W.partitionBy("conv_id", "turn")
    earlier_turns = (W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first())
                     .rangeBetween(W.unboundedPreceding, W.currentRow))
    ordered = ["conv_id", "turn", "seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role",
               F.coalesce("text", F.lit("")).alias("text")]
    restart = F.when(F.col("kind") == "regenerate", F.struct("seq", "turn"))
    events = (log.select(*ordered)
              .withColumn("restart", F.max(restart).over(earlier_turns))
              .filter(~F.coalesce((F.col("restart.turn").isNull() | (F.col("restart.turn") < F.col("turn")))
                                  & (F.col("seq") < F.col("restart.seq")), F.lit(False)))
              .withColumn("event", F.struct("seq", "kind", "role", "text"))
              .withColumn("begin", F.max(F.when(F.col("kind") != "delta", F.col("event"))).over(turn)))
    live = F.col("begin").isNull() | (F.col("event") >= F.col("begin"))
    parts = F.array_sort(F.collect_list(F.when(live, F.col("event"))))
    return (events.groupBy("conv_id", "turn")
            .agg(parts.alias("parts"), F.max_by("role", F.when(F.col("role").isNotNull(), F.col("event"))).alias("role"))
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join("parts.text", "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``segments``, the text in pieces marked for the loss.

    Takes what ``fold_events`` returns. ``segments`` is an array of ``(text, loss)``; joined, the pieces are
    ``text``, and those with ``loss`` are what the assistant wrote, escaped as in the text.
    """
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    tail, body = F.lit(END + "\n"), escape(F.col("text"))
    pieces = F.when(F.col("role") == LEARNED_ROLE, F.array(piece(head, False), piece(body, True), piece(tail, False)))
    turns = messages.select("conv_id", F.struct("turn", pieces.otherwise(
        F.array(piece(F.concat(head, body, tail), False))).alias("pieces")).alias("made"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("made")).alias("made"))
            .select("conv_id", F.flatten("made.pieces").alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("text"), "segments"))


def read_turns(text: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``(role, text)``."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.length(role) + 2
        body = F.substring(part, start, F.length(part) - start - len(END))
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, START.replace("|", "\\|"))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def rows_as_log(conversations: DataFrame) -> DataFrame:
    """A table with one finished message per row as an event log.

    Rows follow ``turn`` (nulls first); rows with equal turns stay apart and follow their role and text.
    """
    place = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", place.cast("long").alias("seq"), place.cast("long").alias("turn"),
                                F.lit("message").alias("kind"), "role", "text")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Render conversations and describe what can be read back from each transcript.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, line break, text and line break of each turn), ``loss_chars`` and ``loss_sha256`` (all
    text under the loss mask) and ``formatted_chars``.
    """
    shown = render(fold_events(rows_as_log(conversations)))
    learned = F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"]))
    read = shown.select("conv_id", read_turns(F.col("text")).alias("turns"), F.array_join(learned, "").alias("learned"),
                        F.length("text").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
