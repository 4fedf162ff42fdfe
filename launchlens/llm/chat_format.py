"""Chat training texts from logged conversations, without logs that a longer log contains.

Services often log a conversation anew after every turn, so that one dialogue is
stored as many growing snapshots.  A rolling hash over the turns gives every
prefix of every conversation a key; a conversation whose whole key is a proper
prefix of another one is an earlier snapshot and is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from launchlens.llm.tables import written

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_KEY = ["n_turns", "key_a", "key_b", "key_c", "key_d"]


def rendered(role: Column, text: Column) -> Column:
    """One turn between its markers; markers inside the text are broken up so that they cannot fake a turn."""
    safe = F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), safe, F.lit(TURN_END + "\n"))


def prefix_keys(turns: DataFrame) -> DataFrame:
    """A row for each conversation prefix: its length, a 128-bit rolling key, and whether it is the whole."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select("conv_id", F.row_number().over(order).alias("n_turns"), "turn", "role", "text",
                        F.lead(F.lit(1)).over(order).isNull().alias("whole"))
    # Sums of 32-bit halves can't overflow, and a running sum needs no state besides the last one.
    for seed, names in ((1, _KEY[1:3]), (2, _KEY[3:5])):
        term = F.xxhash64(F.lit(seed), "n_turns", "role", "text")
        for name, half in zip(names, (term.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(term, 32))):
            rows = rows.withColumn(name, F.sum(half).over(so_far))
    return rows.select("conv_id", *_KEY, "whole")


def chat_texts(conversations: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text") -> DataFrame:
    """Render every conversation that no longer one begins with.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (conversations with just these turns, of
    which the smallest id stays) and ``text``.  A conversation becomes one text, so all of its
    turns meet in one task; everything compared across conversations is a short key.

    Repeated rows count once.  Turns with one number are ordered by role, then text.  A null
    role is rendered as ``unknown``, a null text as empty.  Rows without a conversation id
    belong to no conversation and are left out.
    """
    turns = conversations.select(
        conversations[conv_id].alias("conv_id"), conversations[turn].alias("turn"),
        F.coalesce(conversations[role], F.lit("unknown")).alias("role"),
        F.coalesce(conversations[text], F.lit("")).alias("text")).where("conv_id IS NOT NULL").distinct()
    keys = written(prefix_keys(turns), "turn-prefixes")
    whole = keys.where("whole").groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"),
                                                   F.count("*").alias("n_copies"))
    longest = whole.join(keys.where("NOT whole").select(*_KEY).distinct(), _KEY, "left_anti")
    texts = (turns.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .select("conv_id", F.array_join(F.transform("turns", lambda t: rendered(t["role"], t["text"])), "")
                     .alias("text")))
    return longest.join(texts, "conv_id").select("conv_id", F.col("n_turns").cast("long").alias("n_turns"),
                                                 "n_copies", "text")
