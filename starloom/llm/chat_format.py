"""Conversations as training text in windows of a token budget.

Prefix sums of the turns' tokens assign whole turns to windows.  Every window
repeats the leading system turn and a limited history of the turns before it.
Only the assistant's own turns are learned from: the loss mask leaves out what
a window repeats, so each assistant text is a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<s>", "\n</s>\n"
#: Strings with a meaning to chat models; a backslash before one marks it as plain text.
CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_CONTROL = "(" + "|".join(r"\Q" + s + r"\E" for s in CONTROL_STRINGS) + ")"
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 256


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def estimated_tokens(text: Column) -> Column:
    """Four UTF-8 bytes a token, and four tokens for the turn's marks."""
    return (F.ceil(F.octet_length(text) / 4) + 4).cast("long")


def training_windows(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS,
                     history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window of each conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (from 1), ``text``, ``repeated_turns`` (how
    many turns at its start come from earlier windows) and ``loss_ranges``
    (``start`` from 0 and ``length`` in code points).  A turn is never cut: one
    that exceeds the budget by itself has a window of its own.  A system turn as
    long as the budget leaves no room beside it, so every later turn has a
    window of its own with a full copy of it.  Turns are
    ordered by ``turn``, ties by role and text, null turns first; repeated rows
    are repeated turns.  Null roles and texts count as empty, and rows with a
    null ``conv_id`` form one conversation.
    """
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("tokens", estimated_tokens(F.col("text"))) \
        .withColumn("position", F.row_number().over(order)) \
        .withColumn("end", F.sum("tokens").over(so_far)) \
        .withColumn("leads", (F.col("position") == 1) & (F.col("role") == "system"))

    # Turns that start in the same step of `stride` tokens share a window.  With the longest
    # ordinary turn kept free, they fit; a turn above half the room stands alone.
    room = F.greatest(F.lit(window_tokens - history_tokens)
                      - F.coalesce(F.max(F.when(F.col("leads"), F.col("tokens"))).over(whole),
                                   F.lit(0)), F.lit(2))
    turns = turns.withColumn("room", room) \
        .withColumn("long", F.col("tokens") * 2 > F.col("room")) \
        .withColumn("stride", F.col("room") - F.coalesce(
            F.max(F.when(~F.col("long"), F.col("tokens"))).over(whole), F.lit(0))) \
        .withColumn("section", 2 * F.sum(F.col("long").cast("int")).over(so_far)
                    - F.col("long").cast("int")) \
        .withColumn("step", F.floor((F.col("end") - F.col("tokens")) / F.col("stride"))) \
        .withColumn("window", F.dense_rank().over(whole.orderBy("section", "step"))) \
        .withColumn("windows", F.max("window").over(whole)) \
        .withColumn("window_end", F.max("end").over(Window.partitionBy("conv_id", "window")))
    recent = (F.col("window") < F.col("windows")) & (
        F.col("window_end") - F.col("end") + F.col("tokens") <= history_tokens)
    shown_in = F.when(F.col("leads"), F.sequence("window", "windows")) \
        .when(recent, F.array(F.col("window"), F.col("window") + 1)) \
        .otherwise(F.array("window"))

    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = escaped(F.col("text"))
    in_window = Window.partitionBy("conv_id", "window").orderBy("position")
    shown = turns.select("conv_id", "position", "role", head.alias("head"), body.alias("body"),
                         F.col("window").alias("own"), F.explode(shown_in).alias("window")) \
        .withColumn("rendered", F.concat("head", "body", F.lit(TURN_END))) \
        .withColumn("start", F.sum(F.length("rendered")).over(in_window)
                    - F.length("rendered") + F.length("head")) \
        .withColumn("repeated", F.col("own") < F.col("window"))
    target = (F.col("role") == "assistant") & ~F.col("repeated")
    return shown.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("position", "rendered"))).alias("turns"),
        F.count_if("repeated").alias("repeated_turns"),
        F.array_sort(F.collect_list(F.when(target, F.struct(
            "start", F.length("body").alias("length"))))).alias("loss_ranges")) \
        .select("conv_id", "window", F.array_join("turns.rendered", "").alias("text"),
                "repeated_turns", "loss_ranges")


def own_turns() -> Column:
    """The turns that a window does not repeat, read from its text: ``role`` and ``text``."""
    pieces = F.split(F.col("text"), r"(?<!\\)\Q" + TURN_START + r"\E")
    own = F.slice(pieces, F.col("repeated_turns").cast("int") + 2, F.size(pieces))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        length = F.length(piece) - F.length(role) - 1 - len(TURN_END)
        return F.struct(F.url_decode(role).alias("role"),
                        unescaped(piece.substr(F.length(role) + 2, length)).alias("text"))

    return F.transform(own, turn)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What :func:`training_windows` wrote, read back and summed up for each conversation.

    ``turns_sha256`` covers role, line break, text and line break of each turn,
    ``loss_sha256`` the text under the loss mask; both are read from the
    formatted text and unescaped.
    """
    targets = F.transform("loss_ranges", lambda r: unescaped(
        F.col("text").substr((r["start"] + 1).cast("int"), r["length"].cast("int"))))
    read = windows.withColumn("turns", own_turns()).select(
        "conv_id", "window", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join(targets, "").alias("learned"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("parts")) \
        .withColumn("said", F.array_join("parts.said", "")) \
        .withColumn("learned", F.array_join("parts.learned", ""))
    return whole.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
