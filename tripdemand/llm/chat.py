"""Chat training texts from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.session import materialize

NOBODY = "unknown"


def deal_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conversations into ranges of turns, so that none has to be sorted in one task.

    Returns the turns with ``range``, ``place`` and ``before``: their number and
    the characters before them within the range.  The second table has a row per
    conv_id and range, with the turns and characters in the ranges before it.
    """
    # The start of a text keeps the order and is short enough to sample.
    dealt = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    dealt = materialize(dealt.withColumn("range", F.spark_partition_id()), "turns")
    order = Window.partitionBy("conv_id", "range").orderBy("turn", "role", "text")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("place", F.row_number().over(order)).withColumn(
        "before", F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0))
    )
    sums = dealt.groupBy("conv_id", "range").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.select(
        "conv_id",
        "range",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("chars_before"),
    )
    return placed, ranges


def rotate_perspectives(
    turns: DataFrame, context: tuple[str, ...] = ("system",), part_chars: int = 1_000_000
) -> DataFrame:
    """Render each conversation once for every participant, as the one to learn from.

    ``turns`` has conv_id, turn, role (the speaker) and text.  The chosen
    participant speaks as the assistant and all others as users under their own
    names.  Roles in ``context`` set the scene: they keep their role and get no
    view of their own.  A turn is written as ``<|im_start|>speaker``, a line
    break, its text and ``<|im_end|>`` with a line break; ``<|`` within a name
    or text becomes ``< |``, so that no text can pose as a turn.

    Returns a row per conversation, participant and part:

    - conv_id, perspective (the participant), part (from 0);
    - text: the dialogue in order of turn, then role and text;
    - loss_spans: array of (start, end), the characters of ``text`` to learn: what
      the participant said, with the end mark;
    - n_turns (long).

    A part is closed after ``part_chars`` characters of turns, so a conversation
    of any length gives rows of bounded size.  A null role speaks as "unknown"
    and a null text is empty.  Turns without a conv_id are one conversation.
    Repeated rows are repeated turns.  A conversation of context alone gives
    no rows.
    """

    def plain(column: str, null: str) -> Column:
        return F.replace(F.coalesce(column, F.lit(null)), F.lit("<|"), F.lit("< |"))

    turns = turns.select("conv_id", "turn", plain("role", NOBODY).alias("role"), plain("text", "").alias("text"))
    placed, ranges = deal_turns(turns)
    people = turns.where(~F.col("role").isin(*context)).select(
        F.col("conv_id").alias("_conv"), F.col("role").alias("perspective")
    )
    seen = ranges.join(people.distinct(), F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("conv_id")
    seen = seen.withColumnRenamed("range", "_range")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("range") == F.col("_range"))
    views = placed.join(seen, same).withColumns(
        {
            "place": F.col("place") + F.col("turns_before"),
            "part": F.floor((F.col("before") + F.col("chars_before")) / part_chars),
        }
    )
    own = F.col("role") == F.col("perspective")
    speaker = (
        F.when(own, F.lit("assistant"))
        .when(F.col("role").isin(*context), F.col("role"))
        .otherwise(F.concat(F.lit("user name="), F.col("role")))
    )
    head = F.concat(F.lit("<|im_start|>"), speaker, F.lit("\n"))
    written = views.select(
        "conv_id",
        "perspective",
        "part",
        "place",
        own.alias("own"),
        F.length(head).alias("head"),
        F.concat(head, F.col("text"), F.lit("<|im_end|>\n")).alias("written"),
    )
    keys = ["conv_id", "perspective", "part"]
    end = F.sum(F.length("written")).over(Window.partitionBy(*keys).orderBy("place"))
    spans = F.struct((F.col("end") - F.length("written") + F.col("head")).alias("start"), (F.col("end") - 1).alias("end"))
    ended = written.withColumn("end", end)
    return ended.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("place", "written"))), lambda x: x["written"]), ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("own"), spans))).alias("loss_spans"),
        F.count("*").alias("n_turns"),
    )
