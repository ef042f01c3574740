"""Chat transcripts for training, one from each conversation that was logged in growing snapshots.

Chat systems log a conversation again after each turn, so most logged
conversations are the start of a longer one.  A rolling hash over each one's
turns names all of its prefixes; a conversation whose whole hash is a prefix
of a longer one is dropped, and what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, digest, whole): the hash of each conversation's first ``length`` turns.

    A turn that repeats the one before it in number, role and text is the
    same log line twice and counts once.
    """
    content = F.struct(F.col("turn").alias("number"), F.coalesce("role", F.lit("")).alias("speaker"),
                       F.coalesce("text", F.lit("")).alias("said"), F.col("role").isNull(), F.col("text").isNull())
    # Turns of one number follow each other by their content's hash, so a
    # conversation has one order wherever its rows come from.
    lines = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), content).alias("a"), F.xxhash64(F.lit(2), content).alias("b"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    same = F.lag(F.struct("turn", "a", "b")).over(order).eqNullSafe(F.struct("turn", "a", "b"))
    lines = lines.withColumn("same", same).where(~F.col("same")).withColumn("length", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolled = [F.bit_xor(F.xxhash64("length", half)).over(so_far) for half in ("a", "b")]
    return lines.select("conv_id", "length", F.struct(rolled[0].alias("a"), rolled[1].alias("b")).alias("digest"),
                        F.lead("a").over(order).isNull().alias("whole"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that start no longer one.

    Equal conversations leave the one with the smallest id; ``n_copies``
    counts them.
    """
    prefixes = turn_prefixes(turns)
    whole = (prefixes.where("whole").groupBy("length", "digest")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")))
    started = prefixes.where(~F.col("whole")).select("length", "digest").distinct()
    return (whole.join(started, ["length", "digest"], "left_anti")
            .select("conv_id", F.col("length").cast("long").alias("n_turns"), "n_copies"))


def render_conversations(turns: DataFrame, turn_format: str = "<|%s|>\n%s\n") -> DataFrame:
    """(conv_id, n_turns, n_copies, text): the longest conversations written out turn by turn.

    ``turns`` has conv_id, turn, role, text.  A missing role or text is
    written as empty, turns without a number come first, and turns without
    a conv_id make up one conversation.
    """
    kept = longest_conversations(turns)
    # Numbers that repeat are written in the order of their hashes, like above.
    line = F.struct("turn", F.xxhash64("role", "text").alias("tie"),
                    F.format_string(turn_format, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("line"))
    rendered = (turns.join(kept.select(F.col("conv_id").alias("kept_id")),
                           F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")
                .groupBy("conv_id").agg(F.sort_array(F.collect_set(line)).alias("lines"))
                .select(F.col("conv_id").alias("written_id"), F.concat_ws("", "lines.line").alias("text")))
    return (kept.join(rendered, F.col("conv_id").eqNullSafe(F.col("written_id")))
            .select("conv_id", "n_turns", "n_copies", "text"))
