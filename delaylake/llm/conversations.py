"""Chat logs as training texts, without the snapshots that a longer log contains.

Chat applications often log a conversation again after every turn.  Each such snapshot
is a prefix of the next one, so only conversations that no other one extends are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise
from delaylake.llm.arrays import running

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _role() -> Column:
    return F.coalesce("role", F.lit("user"))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _plain(text: Column) -> Column:
    """The text with a space inside each turn mark, so that no text can begin or end a turn."""
    for mark in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(mark), F.lit(f"< {mark[1:]}"))
    return text


def _turn_hash() -> Column:
    """Two independent 64-bit hashes of who says what."""
    return F.struct(F.xxhash64(_role(), _text()).alias("a"), F.xxhash64(_text(), F.lit(1), _role()).alias("b"))


def _alone() -> Column:
    """Tells rows without a conversation apart, as each is a conversation of its own."""
    said = _turn_hash()
    return F.when(F.col("conv_id").isNull(), F.concat_ws("/", "turn", said.a, said.b))


def _xor(a: Column, b: Column) -> Column:
    return F.struct(a.a.bitwiseXOR(b.a).alias("a"), a.b.bitwiseXOR(b.b).alias("b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that aren't a prefix of another: ``conv_id, alone, n_turns, copies``.

    ``turns`` has ``conv_id, turn, role, text``.  Of equal conversations the one with the
    smallest id stays, and ``copies`` says how many there were.  Each different row without an
    id is a conversation of its own, which ``alone`` identifies.
    """
    hashed = turns.select("conv_id", _alone().alias("alone"), "turn", _turn_hash().alias("said"))
    ordered = F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(2**62)).alias("turn"), "said")))
    # A prefix's hash combines its turns' hashes, each mixed with the turn's place.
    placed = F.transform(
        "turns", lambda t, i: F.struct(F.xxhash64(i, t.said.a, t.said.b).alias("a"), F.xxhash64(t.said.b, i, t.said.a).alias("b"))
    )
    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    logs = hashed.groupBy("conv_id", "alone").agg(ordered.alias("turns")).select("conv_id", "alone", running(placed, none, _xor).alias("prefixes"))
    logs = materialise(logs, "conversations")
    named = F.struct(F.col("conv_id").isNull().alias("unnamed"), "conv_id", "alone")
    whole = (
        logs.select(named.alias("named"), F.element_at("prefixes", -1).alias("log"), F.size("prefixes").alias("n_turns"))
        .groupBy("log", "n_turns")
        .agg(F.min("named").alias("named"), F.count("*").alias("copies"))
    )
    # A very common beginning becomes one row before it meets the whole conversations.
    shorter = F.slice("prefixes", 1, F.size("prefixes") - 1)
    prefixes = logs.select(F.posexplode(shorter).alias("place", "log")).select("log", (F.col("place") + 1).alias("n_turns")).distinct()
    return whole.join(prefixes, ["log", "n_turns"], "left_anti").select("named.conv_id", "named.alone", "n_turns", "copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Training text of every maximal conversation: ``conv_id, n_turns, copies, text``.

    Turns come in the order of ``turn``, null last, then by content; a turn that is logged
    twice under one number counts once.  A null role is the user's, a null text is empty,
    every row with a null id is a conversation of its own, and an empty table stays empty.  Turn marks inside roles
    and texts, and line ends inside roles, become plain text.
    """
    kept = maximal_conversations(turns).withColumnsRenamed({"conv_id": "kept_id", "alone": "kept_alone"})
    said = F.struct(F.coalesce("turn", F.lit(2**62)).alias("turn"), _turn_hash().alias("said"), _role().alias("role"), _text().alias("text"))
    rendered = F.transform(
        F.array_sort(F.collect_set("said")),
        lambda t: F.concat(F.lit(TURN_START), _plain(F.translate(t.role, "\n", " ")), F.lit("\n"), _plain(t.text), F.lit(TURN_END + "\n")),
    )
    return (
        turns.select("conv_id", _alone().alias("alone"), said.alias("said"))
        .join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")) & F.col("alone").eqNullSafe(F.col("kept_alone")))
        .groupBy("conv_id", "alone", "n_turns", "copies")
        .agg(F.array_join(rendered, "").alias("text"))
        .drop("alone")
    )
