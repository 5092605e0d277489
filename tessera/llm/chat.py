"""Format conversations as training windows under a token budget, and read them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: A turn is HEAD, its role, NECK, its text and TAIL.
HEAD, NECK, TAIL = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
#: Where a text needs a backslash so that it holds no control string of a common chat template.
_INSIDE = r"(?<=<)(?=\||/?s>|/?<?/?SYS>>)|(?<=\[)(?=/?INST\])|(?=\\)"
BLOCK_TURNS = 128


def escape(text: Column) -> Column:
    """``text`` with a backslash before each backslash and inside each control string."""
    return F.regexp_replace(text, _INSIDE, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, max_tokens: int = 2048, history_tokens: int = 256, history_turns: int = 2, chars_per_token: int = 4) -> DataFrame:
    """Training windows of conversations given as rows ``conv_id, turn, role, text``.

    One row per window: ``conv_id``, ``part`` and ``window`` (its place in the conversation),
    ``formatted``, ``n_repeated`` (leading turns that earlier windows hold too) and ``loss``, the
    character spans (from 0, ``start`` and ``end``) of the assistant texts to learn from.

    Running sums of turn lengths choose spans of whole turns that fill the budget. Each later
    window repeats the conversation's first system turn and up to ``history_turns`` turns before
    its span, as far as ``history_tokens`` allows; repeated assistant turns are masked. A token is
    taken to be ``chars_per_token`` characters. A turn beyond the budget gets a window of its own.
    Spans also end after every ``BLOCK_TURNS`` turn numbers, so that a conversation of any length
    is spread over tasks.

    Turns are ordered by number, then role, then text, nulls first; repeated rows are turns of
    their own. Null roles and texts count as empty. Rows with a null ``conv_id`` make one
    conversation. Other columns are ignored, and an empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    shown = F.concat(F.lit(HEAD), escape(role), F.lit(NECK), escape(text), F.lit(TAIL))
    part = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**62)))
    own = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "conv_id", part.alias("part"), F.lit(2).alias("kind"), "turn", role.alias("role"), shown.alias("shown"))
    own = own.withColumn("tokens", F.ceil(F.length("shown") / chars_per_token))

    # Later blocks get copies of the turns just before them and of the first system turn.
    ending = F.pmod("turn", F.lit(BLOCK_TURNS)) >= BLOCK_TURNS - history_turns
    before = own.filter(ending).withColumn("part", F.col("part") + 1).withColumn("kind", F.lit(1))
    system = own.filter("role = 'system'").groupBy("key").agg(F.min(F.struct("part", "turn", "role", "shown", "tokens", "conv_id")).alias("s"))
    blocks = own.select("key", "part").distinct().join(system, "key").filter(F.col("part") > F.col("s.part"))
    opening = blocks.select("key", "s.conv_id", "part", F.lit(0).alias("kind"), "s.turn", "s.role", "s.shown", "s.tokens")
    rows = own.unionByName(before).unionByName(opening)

    order = Window.partitionBy("key", "part").orderBy("kind", "turn", "role", "shown")
    rows = rows.withColumn("upto", F.sum("tokens").over(order))
    turn = F.struct("kind", "turn", "role", "shown", "tokens", "upto")
    blocks = rows.groupBy("key", "part").agg(F.first("conv_id").alias("conv_id"), F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = blocks.withColumn("first", F.size(F.filter("turns", lambda t: t["kind"] < 2)) + 1).filter(F.col("first") <= F.size("turns"))
    lead = F.array_position(F.transform("turns", lambda t: (t["role"] == "system") & (t["kind"] != 1)), True)
    blocks = blocks.withColumn("lead", F.nullif(lead, F.lit(0).cast("long")).cast("int"))
    lead_tokens = F.coalesce(F.get("turns", F.col("lead") - 1)["tokens"], F.lit(0))

    # A span ends before the turn whose running sum leaves the room of a window.
    room = F.greatest(F.lit(max_tokens - history_tokens) - lead_tokens, F.lit(1))
    nothing = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).cast("long").alias("base"))

    def cut(state: Column, i: Column) -> Column:
        t = F.get("turns", i - 1)
        opens = (F.size(state["starts"]) == 0) | (t["upto"] - state["base"] > F.col("room"))
        return F.when(opens, F.struct(F.concat(state["starts"], F.array(i)).alias("starts"), (t["upto"] - t["tokens"]).alias("base"))).otherwise(state)

    blocks = blocks.withColumn("room", room).withColumn("starts", F.aggregate(F.sequence("first", F.size("turns")), nothing, cut)["starts"])
    spans = blocks.select("*", F.posexplode("starts").alias("window", "start"))
    end = F.coalesce(F.get("starts", F.col("window") + 1), F.size("turns") + 1)
    last = F.get("turns", F.col("start") - 2)["upto"]
    recent = F.slice("turns", F.greatest(F.col("start") - history_turns, F.lit(1)), F.least(F.lit(history_turns), F.col("start") - 1))
    recent = F.filter(recent, lambda t: (t["kind"] > 0) & (last - t["upto"] + t["tokens"] <= history_tokens) & ~F.coalesce(t == F.get("turns", F.col("lead") - 1), F.lit(False)))
    opening = F.when(F.col("lead") < F.col("start"), F.slice("turns", F.col("lead"), 1)).otherwise(F.slice("turns", 1, 0))
    spans = spans.withColumn("repeated", F.concat(opening, recent)).withColumn("new", F.slice("turns", "start", end - F.col("start")))

    # Walk the new turns to find where the assistant's texts lie in the formatted window.
    begin = F.aggregate("repeated", F.lit(0), lambda n, t: n + F.length(t["shown"]))
    state = F.struct(begin.alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("loss"))

    def mask(s: Column, t: Column) -> Column:
        after = s["at"] + F.length(t["shown"])
        text_from = s["at"] + len(HEAD + NECK) + F.length(escape(t["role"]))
        span = F.struct(text_from.alias("start"), (after - len(TAIL)).alias("end"))
        return F.struct(after.alias("at"), F.when(t["role"] == "assistant", F.concat(s["loss"], F.array(span))).otherwise(s["loss"]).alias("loss"))

    formatted = F.array_join(F.transform(F.concat("repeated", "new"), lambda t: t["shown"]), "")
    return spans.select("conv_id", "part", "window", formatted.alias("formatted"), F.size("repeated").alias("n_repeated"), F.aggregate("new", state, mask)["loss"].alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``, the role and text of each turn that no earlier window holds, and
    ``learned``, the texts under the loss mask; both are read from ``formatted`` alone."""
    pieces = F.slice(F.split("formatted", r"<\|eot_id\|>"), F.col("n_repeated") + 1, F.size(F.split("formatted", r"<\|eot_id\|>")) - 1 - F.col("n_repeated"))
    neck = r"<\|end_header_id\|>\n\n"

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(HEAD) + 1, 2**30), neck)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    learned = F.transform("loss", lambda s: unescape(F.col("formatted").substr(s["start"] + 1, s["end"] - s["start"])))
    return windows.withColumn("turns", F.transform(pieces, turn)).withColumn("learned", learned)
