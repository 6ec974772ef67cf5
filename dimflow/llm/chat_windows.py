"""Format conversations as training texts of limited length.

Turns are measured in tokens (here: words plus ``TURN_TOKENS`` for the markup).
The running totals before the turns choose windows that begin and end at turns:
each takes new turns while they fit into the budget together with

* the conversation's first system turn, if it was said before;
* the turn before the first new one, and more turns up to an eighth of the budget.

So a conversation that fits into the budget is one window, and no later window is
without history. If the turn before does not fit beside a single new turn, its last
words that do are repeated. Only a new turn that leaves no room for any history
exceeds the budget; it is kept whole, with an eighth of the budget as history.

Only new assistant turns are targets of training: their places in the formatted
text are marked ``learn``. Repeated turns are context and never learned again.

Strings that the template uses as marks are escaped inside texts by a backslash
after their first character; one more if the text has backslashes there already,
so ``restore`` returns every text exactly.

Null texts and roles count as empty; turns with equal numbers are ordered by role
and text; a null conversation id is a conversation of its own. Running totals are
summed over ranges of turns first, and windows are chosen within blocks of
``BLOCK_BUDGETS`` budgets, so one endless conversation is many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dimflow.llm.source_mix import running_total
from dimflow.llm.textblocks import stored

BUDGET = 1024
TURN_TOKENS = 4
RANGE_TURNS = 512
BLOCK_BUDGETS = 16

# What stands before and after a text, by role.
MARKS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s>", "</s>"),
}
# All marks without their first character, which is < or [.
_REST = r"(?=s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\")


def restore(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def count_tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _marked(role: Column, side: int) -> Column:
    other = [F.concat(F.lit("<s>"), escape(role), F.lit("\n")), F.lit("</s>")][side]
    for name, marks in MARKS.items():
        other = F.when(role == name, F.lit(marks[side])).otherwise(other)
    return other


def last_words(text: Column, count: Column) -> Column:
    """The end of ``text`` with at most ``count`` words."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    return F.right(text, F.length(F.call_function("substring_index", spaced, F.lit(" "), -count.cast("int"))))


def _window_starts(budget: int, system_cost, is_system) -> Column:
    """Where windows begin in ``held``: at each turn that no longer fits into the one before."""
    state = "struct<starts:array<bigint>,room:bigint,before:bigint>"

    def step(so_far: Column, t: Column) -> Column:
        starts, end = so_far["starts"], t["at"] + t["tokens"]
        fits = ~t["new"] | ((F.size(starts) > 0) & (end - F.element_at(starts, -1) <= so_far["room"]))
        history = F.greatest(so_far["before"], F.lit(budget // 8))
        room = F.when(t["at"] == 0, F.lit(budget)).otherwise(F.greatest(t["tokens"], budget - system_cost(t["at"]) - history))
        return F.struct(F.when(fits, starts).otherwise(F.concat(starts, F.array(t["at"]))).alias("starts"),
                        F.when(fits, so_far["room"]).otherwise(room).alias("room"),
                        F.when(is_system(t), 0).otherwise(t["tokens"]).alias("before")).cast(state)

    none = F.struct(F.array().alias("starts"), F.lit(0).alias("room"), F.lit(0).alias("before")).cast(state)
    return F.aggregate("held", none, step, lambda end: end["starts"])


def chat_windows(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """``conv_id, window, formatted, turns`` of all conversations in ``turns(conv_id, turn, role, text)``.

    ``window`` is the ``at`` of the window's first new turn. ``turns`` lists what it
    holds: ``at`` (tokens before the turn in its conversation, unique there), role, start
    and length of the escaped text in ``formatted``, ``new`` and ``learn``.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    said = said.withColumn("tokens", (count_tokens(F.col("text")) + TURN_TOKENS).cast("long")).withColumn(
        "_range", F.floor(F.col("turn") / RANGE_TURNS))
    said = running_total(said, ["conv_id"], "_range", ["turn", "role", "text"], F.col("tokens"), "_upto")
    said = stored(said.select("conv_id", (F.col("_upto") - F.col("tokens")).cast("long").alias("at"), "tokens", "role", "text"),
                  "chat-turns")

    system = (said.where("role = 'system'").groupBy("conv_id")
              .agg(F.min_by(F.struct("at", "tokens", "text"), "at").alias("system")).withColumnRenamed("conv_id", "_conv"))
    # A block also gets the turn that ends where its first one begins.
    block = lambda at: F.floor(at / (BLOCK_BUDGETS * budget))
    own, following = block(F.col("at")), block(F.col("at") + F.col("tokens"))
    place = lambda number, new: F.struct(number.alias("block"), F.lit(new).alias("new"))
    blocks = (said.withColumn("place", F.explode(F.when(own == following, F.array(place(own, True)))
                                                 .otherwise(F.array(place(own, True), place(following, False)))))
              .groupBy("conv_id", "place.block")
              .agg(F.array_sort(F.collect_list(F.struct("at", "tokens", "role", "text", "place.new"))).alias("held"))
              .join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left"))

    system_cost = lambda at: F.when(F.col("system.at") < at, F.col("system.tokens")).otherwise(0)
    is_system = lambda t: t["at"].eqNullSafe(F.col("system.at"))
    turn = lambda t, text, new: F.struct(t["at"].alias("at"), t["role"].alias("role"), text.alias("text"), F.lit(new).alias("new"))
    starts = blocks.withColumn("starts", _window_starts(budget, system_cost, is_system))

    def window(start: Column, i: Column) -> Column:
        after = F.get("starts", i + 1)
        new = F.filter("held", lambda t: t["new"] & (t["at"] >= start) & (after.isNull() | (t["at"] < after)))
        left = budget - system_cost(start) - F.aggregate(new, F.lit(0).cast("long"), lambda n, t: n + t["tokens"])
        left = F.when(left > TURN_TOKENS, left).otherwise(budget // 8)
        before = F.filter("held", lambda t: (t["at"] < start) & ~is_system(t) & (
            (t["at"] + t["tokens"] == start) | (start - t["at"] <= F.least(left, F.lit(budget // 8)))))
        again = F.transform(before, lambda t: turn(t, F.when(t["tokens"] <= left, t["text"]).otherwise(
            last_words(t["text"], F.greatest(left - TURN_TOKENS, F.lit(1)))), False))
        first = F.when(F.col("system.at") < start, F.array(turn(F.struct("system.at", F.lit("system").alias("role")), F.col("system.text"), False)))
        return F.struct(start.alias("window"), F.concat(F.coalesce(first, F.slice(again, 1, 0)), again,
                                                        F.transform(new, lambda t: turn(t, t["text"], True))).alias("held"))

    whole = (starts.select("conv_id", F.explode(F.transform("starts", window)).alias("w"))
             .select("conv_id", "w.window", F.transform("w.held", lambda t: F.struct(
                 t["at"].alias("at"), t["role"].alias("role"), _marked(t["role"], 0).alias("head"),
                 escape(t["text"]).alias("body"), _marked(t["role"], 1).alias("tail"), t["new"].alias("new"))).alias("held")))
    length = lambda t: F.length(t["head"]) + F.length(t["body"]) + F.length(t["tail"])
    ahead = lambda i: F.aggregate(F.slice("held", F.lit(1), i), F.lit(0), lambda n, t: n + length(t))
    return whole.select(
        "conv_id", "window",
        F.array_join(F.transform("held", lambda t: F.concat(t["head"], t["body"], t["tail"])), "").alias("formatted"),
        F.transform("held", lambda t, i: F.struct(
            t["at"].alias("at"), t["role"].alias("role"), (ahead(i) + F.length(t["head"])).alias("start"),
            F.length(t["body"]).alias("length"), t["new"].alias("new"),
            (t["new"] & (t["role"] == "assistant")).alias("learn"))).alias("turns"))


def read_back(windows: DataFrame) -> DataFrame:
    """``conv_id, at, role, text, learn`` of every turn, from the formatted texts alone."""
    return (windows.select("conv_id", "formatted", F.explode(F.filter("turns", lambda t: t["new"])).alias("t"))
            .select("conv_id", "t.at", "t.role", restore(F.substring("formatted", F.col("t.start") + 1, F.col("t.length"))).alias("text"),
                    "t.learn"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation says and what of it is learned, read back from its windows.

    A digest covers a whole conversation, so its texts meet in one row here.
    """
    told = F.array_sort(F.collect_list(F.struct("at", "role", "text", "learn")))
    learned = F.array_join(F.transform(F.filter("told", lambda t: t["learn"]), lambda t: t["text"]), "")
    sizes = (windows.groupBy(F.col("conv_id").alias("_conv")).agg(F.sum(F.length("formatted")).alias("formatted_chars"),
                                                                  F.count(F.lit(1)).alias("n_windows")))
    return (read_back(windows).groupBy("conv_id").agg(told.alias("told"))
            .join(sizes, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("conv_id", F.size("told").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("told", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
                           256).alias("turns_sha256"),
                    F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                    "formatted_chars", "n_windows"))
