"""Multi-party dialogues as training examples, one for every participant.

Each speaker in turn takes the assistant's place; the others become users with names. Only
the assistant's own words carry training loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Turns of one training example at most; longer dialogues continue in further parts.
PART_TURNS = 512


def _plain(text):
    """Text whose own control markers are broken up, so that a turn can't pose as another."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def ranked_turns(turns: DataFrame) -> DataFrame:
    """The different turns of each dialogue, numbered from 0: `dialogue, rank, role, text`.

    Turns are dealt over partitions in order, so that a dialogue of any length is numbered by many
    tasks: each numbers its own stretch and adds the sizes of those before.
    """
    order = ["turn", "role", "text"]
    said = turns.select(
        F.struct("conv_id").alias("dialogue"), "turn", F.coalesce("role", F.lit("unknown")).alias("role"), _plain(F.col("text")).alias("text")
    ).distinct()
    placed = stored(said.repartitionByRange("dialogue", *order).withColumn("stretch", F.spark_partition_id()), "dialogue-turns")
    earlier = Window.partitionBy("dialogue").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("dialogue", "stretch").count().select("dialogue", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("dialogue", "stretch").orderBy(*order)) - 1
    return placed.withColumn("place", place).join(before, ["dialogue", "stretch"]).select("dialogue", (F.col("before") + F.col("place")).alias("rank"), "role", "text")


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS, context_role: str = "system") -> DataFrame:
    """One row per dialogue part and speaker.

    Takes `conv_id, turn, role, text`, where `role` names the speaker. Returns `conv_id, part,
    speaker`, the `messages` (role, name, content, train), the `rendered` text and `mask`: the
    character ranges [start, end) of `rendered` to train on, which cover the speaker's words
    and the marker that ends them.

    Turns of `context_role` stay system messages and get no row of their own. A repeated turn
    (all four columns equal) counts once. A null text is an empty turn, a null role the speaker
    "unknown", a null turn number comes first; equal turn numbers follow role, then text.

    A part holds `part_turns` turns, whatever their numbers. Later parts begin with the system
    messages of the first one, and every speaker has a view of every part, also of those in which
    they say nothing.
    """
    ranked = stored(ranked_turns(turns), "ranked-turns")
    turn = F.struct("rank", "role", "text")
    parts = ranked.groupBy("dialogue", F.floor(F.col("rank") / part_turns).alias("part")).agg(F.sort_array(F.collect_list(turn)).alias("said"))
    opening = (
        ranked.where((F.col("role") == context_role) & (F.col("rank") < part_turns)).groupBy("dialogue").agg(F.sort_array(F.collect_list(turn)).alias("opening"))
    )
    speakers = ranked.where(F.col("role") != context_role).select("dialogue", F.col("role").alias("speaker")).distinct()
    opened = F.when((F.col("part") > 0) & F.col("opening").isNotNull(), F.concat("opening", "said")).otherwise(F.col("said"))
    views = parts.join(opening, "dialogue", "left").withColumn("said", opened).join(speakers, "dialogue").select("dialogue.conv_id", "part", "speaker", "said")

    def message(x):
        own, context = x["role"] == F.col("speaker"), x["role"] == context_role
        return F.struct(
            F.when(own, "assistant").when(context, "system").otherwise("user").alias("role"),
            F.when(~own & ~context, x["role"]).alias("name"),
            x["text"].alias("content"),
            own.alias("train"),
        )

    def head(x):
        named = F.concat(F.lit(" name="), _plain(F.regexp_replace(x["name"], r"\s+", "_")))
        return F.concat(F.lit(OPEN), x["role"], F.when(x["name"].isNull(), "").otherwise(named), F.lit("\n"))

    tail = F.lit(CLOSE + "\n")
    views = views.withColumn("messages", F.transform("said", message)).withColumn(
        "pieces", F.transform("messages", lambda x: F.struct(head(x).alias("head"), F.concat(x["content"], tail).alias("body"), x["train"]))
    )
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("mask"))

    def step(done, x):
        start = done["at"] + F.length(x["head"])
        end = start + F.length(x["body"])
        span = F.struct(start.alias("start"), (end - 1).alias("end"))
        return F.struct(
            end.alias("at"), F.when(x["train"], F.array_append(done["mask"], span)).otherwise(done["mask"]).alias("mask")
        )

    return views.select(
        "conv_id",
        "part",
        "speaker",
        "messages",
        F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"])), "").alias("rendered"),
        F.aggregate("pieces", state, step)["mask"].alias("mask"),
    )
