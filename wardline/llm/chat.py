"""Chat formatting in windows of a token budget.

Prefix sums of the turns' tokens cut a conversation between turns.  Every
window after the first repeats the system turn and the last turns of the
window before it, so no window starts without context; only the assistant
turns that a window adds are trained on, each of them once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Starts of the control strings that common chat templates use.
CONTROL = r"(<|\[)(?=\||/?s>|/?INST\]|/?SYS)"


def escape(text: Column) -> Column:
    """Break up control strings inside a text; :func:`unescape` restores it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


@dataclass(frozen=True)
class Budget:
    """Tokens of a window, and how much of them repeated history may take."""

    tokens: int = 1024
    history_tokens: int = 192
    history_turns: int = 2
    bytes_per_token: int = 3


def chat_windows(turns: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into windows.

    Returns ``conv_id``, ``window`` (from 1), ``formatted``, ``repeated``
    (turns at its start that an earlier window has already had) and ``loss``
    (array of ``start``, ``end``: code points of ``formatted`` to train on).

    A null role or text counts as empty, null turns come first, rows that share
    a turn follow by role and text, and repeated rows stay.  Tokens are
    estimated from bytes.  A window exceeds the budget only for a single turn,
    or a system turn, that is too long by itself.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    cost = F.ceil((F.octet_length("text") + F.octet_length("role")) / budget.bytes_per_token) + 3
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole, before = Window.partitionBy("conv_id"), talk.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("cost", cost).withColumn("place", F.row_number().over(talk))
    rows = rows.withColumn("system", (F.col("place") == 1) & (F.lower("role") == "system"))
    kept = F.coalesce(F.max(F.when(F.col("system"), F.col("cost"))).over(whole), F.lit(0))
    rows = rows.withColumn("room", F.greatest(F.lit(budget.tokens - budget.history_tokens) - kept, F.lit(budget.tokens // 4)))
    short = ~F.col("system") & (F.col("cost") * 2 <= F.col("room"))
    rows = rows.withColumn("short", short).withColumn("longest", F.coalesce(
        F.max(F.when(F.col("short"), F.col("cost"))).over(whole), F.lit(0)))
    # Turns whose prefix sums fall into one step of (room - longest) cost less than room together.
    step = F.floor(F.coalesce(F.sum(F.when(F.col("short"), F.col("cost"))).over(before), F.lit(0)) / (F.col("room") - F.col("longest")))
    rows = rows.withColumn("step", F.when(F.col("short"), step))
    opens = ~F.col("system") & (~F.col("step").eqNullSafe(F.lag("step").over(talk)) | ~F.col("short"))
    opens = opens & (F.col("place") > F.when(F.first("system").over(talk), 2).otherwise(1))
    rows = rows.withColumn("window", 1 + F.sum(opens.cast("int")).over(talk))
    rest = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(0, Window.unboundedFollowing)
    again = (F.sum("cost").over(rest) <= budget.history_tokens) & (F.count("*").over(rest) <= budget.history_turns)
    rows = rows.withColumn("last", F.max("window").over(whole)).withColumn("again", again & ~F.col("system"))
    copies = (F.when(F.col("system"), F.sequence(F.lit(1).cast("long"), F.col("last")))
              .when(F.col("again") & (F.col("window") < F.col("last")), F.array("window", F.col("window") + 1))
              .otherwise(F.array("window")))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    shown = rows.select("conv_id", "place", F.col("window").alias("own"), F.explode(copies).alias("window"),
                        head.alias("head"), body.alias("body"), (F.lower("role") == "assistant").alias("answers"))
    so_far = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("body") + len(END)
    end = F.sum(size).over(so_far) - len(END)
    piece = F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece"), (F.col("own") < F.col("window")).alias("repeated"),
                     F.when(F.col("answers") & (F.col("own") == F.col("window")),
                            F.struct((end - F.length("body")).alias("start"), end.alias("end"))).alias("loss"))
    joined = shown.select("conv_id", "window", piece.alias("p")).groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("p")).alias("p"))
    return joined.select("conv_id", "window", F.array_join("p.piece", "").alias("formatted"),
                         F.size(F.filter("p", lambda x: x["repeated"])).alias("repeated"),
                         F.filter("p.loss", lambda x: x.isNotNull()).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from formatted windows.

    Returns ``conv_id``, ``turns`` (array of ``role``, ``text``, in order) and
    ``trained`` (the texts under the loss mask, in order).
    """
    pieces = F.split("formatted", r"<\|end\|>", -1)
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    turn = lambda p: F.struct(unescape(F.substring_index(F.substring_index(p, TEXT, 1), TURN, -1)).alias("role"),
                              unescape(F.substring_index(p, TEXT, -1)).alias("text"))
    masked = F.transform("loss", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    read = windows.select("conv_id", F.struct("window", F.transform(new, turn).alias("turns"), masked.alias("trained"),
                                              F.length("formatted").alias("size")).alias("w"))
    return (read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
            .select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.trained").alias("trained"),
                    F.aggregate("w.size", F.lit(0).cast("long"), lambda a, n: a + n).alias("formatted_chars")))


def conversation_digests(turns: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Format conversations, read them back, and digest what was read."""
    read = read_windows(chat_windows(turns, budget))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select("conv_id", F.size("turns").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       "formatted_chars")
