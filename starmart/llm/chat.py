"""Format conversations as training texts with a token budget.

A conversation is cut into windows at turns.  The running sum of turn tokens
decides where: turns that start and end within the same stretch of ``budget``
tokens share a window, and a turn that crosses into the next stretch has one of
its own.  So no window exceeds the budget unless a single turn does, no turn is
cut, and no turn waits for the windows before it to be packed.

Each window repeats the system turn and the turns that lie whole within the last
``history`` tokens before it, as context.  Only an assistant turn's first appearance is a
training target: repeated turns are masked.

Control strings inside texts get a backslash after their first character, one
more than they already have there, so they no longer read as marks and can be
restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before and after a turn, by role; other roles get ``OTHER``.
MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("<s>[INST]", "[/INST]"),
    "assistant": ("[OUT]", "</s>"),
}
OTHER = ("[TURN]", "[/TURN]")
_CONTROL = r"(/?INST\]|/?OUT\]|/?TURN\]|/?s>|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _mark(role: Column, side: int) -> Column:
    out = F.lit(OTHER[side])
    for name, marks in MARKS.items():
        out = F.when(role == name, marks[side]).otherwise(out)
    return out


def training_windows(turns: DataFrame, budget: int = 512, history: int = 128) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), ``text`` and
    ``spans``, one entry per turn in it with ``seq`` (place of the turn in its
    conversation, from 1), ``role``, ``start`` and ``length`` of its escaped
    text in code points of ``text``, ``repeated`` and ``loss``.

    Turns are ordered by ``turn``, then role and text; repeated rows are turns
    of their own.  A NULL text is empty, a NULL role is written as another
    role, and rows with a NULL ``conv_id`` form one conversation.  A turn's
    tokens are counted as its words plus two marks."""
    rows = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("seq", F.row_number().over(order)) \
        .withColumn("tokens", F.regexp_count("text", F.lit(r"\S+")) + 2) \
        .withColumn("end", F.sum("tokens").over(upto))
    first, last = F.floor((F.col("end") - F.col("tokens")) / budget), F.floor((F.col("end") - 1) / budget)
    turn = F.struct("seq", "role", "end", "tokens", escape(F.col("text")).alias("body"))
    system = F.first(F.when(F.col("role") == "system", turn), ignorenulls=True).over(upto)
    # Turns have two tokens at least, so those before a turn begin earlier.
    recent = Window.partitionBy("conv_id").orderBy(F.col("end") - F.col("tokens")).rangeBetween(-history, -1)
    placed = rows.select("conv_id", "seq", F.collect_list(turn).over(recent).alias("past"), (2 * first + (first != last).cast("int")).alias("stretch"),
                         turn.alias("turn"), system.alias("system"))

    windows = placed.groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list("turn")).alias("fresh"), F.min("system").alias("system"), F.min_by("past", "seq").alias("past"))
    by_window = Window.partitionBy("conv_id").orderBy("stretch")
    windows = windows.select("*", (F.row_number().over(by_window) - 1).alias("window"))
    recent = F.filter("past", lambda t: ~t["seq"].eqNullSafe(F.col("system")["seq"]))
    kept = F.when(F.col("system")["seq"] < F.col("fresh")[0]["seq"], F.array("system")).otherwise(F.slice("fresh", 1, 0))

    def entry(repeated: bool):
        def make(t: Column) -> Column:
            before = _mark(t["role"], 0)
            return F.struct(t["seq"].alias("seq"), t["role"].alias("role"), F.length(before).alias("lead"),
                            F.length(t["body"]).alias("length"), F.concat(before, t["body"], _mark(t["role"], 1)).alias("piece"),
                            F.lit(repeated).alias("repeated"))
        return make

    pieces = windows.select("conv_id", "window", F.concat(
        F.transform(F.concat(kept, recent), entry(True)), F.transform("fresh", entry(False))).alias("pieces"))
    starts = F.aggregate("pieces", F.array(F.lit(0)), lambda sums, p: F.concat(sums, F.array(F.element_at(sums, -1) + F.length(p["piece"]))))
    spans = F.transform("pieces", lambda p, i: F.struct(
        p["seq"].alias("seq"), p["role"].alias("role"), (F.get("starts", i) + p["lead"]).alias("start"), p["length"].alias("length"),
        p["repeated"].alias("repeated"), (~p["repeated"] & p["role"].eqNullSafe(F.lit("assistant"))).alias("loss")))
    return pieces.withColumn("starts", starts).select(
        "conv_id", "window", F.array_join(F.col("pieces.piece"), "").alias("text"), spans.alias("spans"))


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns of formatted windows, each once: ``conv_id``, ``seq``,
    ``role``, ``text`` as it was before formatting, and ``loss``."""
    fresh = windows.select("conv_id", F.col("text").alias("whole"), F.explode(F.filter("spans", lambda s: ~s["repeated"])).alias("s"))
    text = F.col("whole").substr(F.col("s.start") + 1, F.col("s.length"))
    return fresh.select("conv_id", "s.seq", "s.role", unescape(text).alias("text"), "s.loss")


def digest(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: ``n_turns``,
    ``turns_sha256`` (of role, line break, text, line break per turn),
    ``loss_chars`` and ``loss_sha256`` (of the texts under the loss mask), and
    ``formatted_chars``."""
    turns = read_turns(windows).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("seq", "role", "text", "loss"))).alias("t"))
    whole = F.array_join(F.transform("t", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("t", lambda t: t["loss"]), lambda t: t["text"]), "")
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"))
    return turns.withColumn("targets", loss).join(sizes.withColumnRenamed("conv_id", "c"), F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("targets").cast("long").alias("loss_chars"), F.sha2("targets", 256).alias("loss_sha256"), "formatted_chars")
