"""Dialogues rendered once for every participant.

In each rendering one speaker is the assistant, whose turns are trained on, and the others
are users with their names. Long dialogues come in parts of consecutive turns, so that no
row holds an unbounded conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS = 64
SYSTEM, UNNAMED = "system", "unknown"
START, STOP = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, part, assistant, first_turn, n_turns, text, trained): one row per part and speaker in it.

    Turn ``t`` belongs to part ``t // 64``. Turns without a number have no order: they are spread
    by a hash over parts -1, -2 and so on, of about 64 turns each, and repeats of them stay.
    Turns with the same number are ordered by speaker and text, and exact repeats of a numbered
    row count once. Turns with a null conversation id are one conversation. A null or empty speaker is called unknown, a null text is empty. System turns keep
    their role and are no participant: a conversation of system turns alone has no rendering.
    ``trained`` lists the (start, stop) character ranges of the assistant's words, each with its
    end mark. End and start marks within a text are written without their bars.
    """
    speaker = F.when(F.trim(speaker_col) == "", None).otherwise(F.trim(speaker_col))
    said = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.floor(F.col(turn_col) / TURNS).cast("long").alias("part"),
        F.struct(
            F.col(turn_col).cast("long").alias("turn"),
            F.coalesce(speaker, F.lit(UNNAMED)).alias("speaker"),
            F.regexp_replace(F.coalesce(text_col, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>").alias("text"),
        ).alias("said"),
    )
    numbered = said.where("part is not null").distinct()
    # Copies are numbered, so that they are spread too.
    copies = said.where("part is null").groupBy("conv_id", "said").agg(F.count(F.lit(1)).alias("n"))
    sizes = copies.groupBy(F.col("conv_id").alias("of")).agg(F.ceil(F.sum("n") / TURNS).alias("parts"))
    spread = copies.join(sizes, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    spread = spread.select("conv_id", (-1 - F.pmod(F.xxhash64("said", "copy"), F.col("parts"))).cast("long").alias("part"), "said")
    parts = numbered.union(spread).groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    speakers = F.array_distinct(F.transform("turns", lambda turn: turn["speaker"]))
    each = parts.withColumn("assistant", F.explode(F.array_remove(speakers, SYSTEM)))

    def shown(turn):
        name = turn["speaker"]
        role = F.when(name == F.col("assistant"), "assistant").when(name == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name))
        head = F.concat(F.lit(START), role, F.lit("\n"))
        return F.struct(head.alias("head"), F.concat(turn["text"], F.lit(STOP)).alias("body"), (name == F.col("assistant")).alias("own"))

    def place(state, turn):
        start = state["at"] + F.length(turn["head"])
        stop = start + F.length(turn["body"])
        own = F.when(turn["own"], F.array(F.struct(start.alias("start"), stop.alias("stop")))).otherwise(F.array().cast("array<struct<start:int,stop:int>>"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], own).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))
    return each.withColumn("shown", F.transform("turns", shown)).select(
        F.col("conv_id").alias(conv_col),
        "part",
        "assistant",
        F.col("turns")[0]["turn"].alias("first_turn"),
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("shown", nothing, place, lambda state: state["spans"]).alias("trained"),
    )
