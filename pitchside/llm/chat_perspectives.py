"""Chat training texts from the point of view of every speaker.

Each dialogue is told once for each participant: that speaker becomes the
assistant, the others are users under their own names, and only the
assistant's words count in training. A dialogue stays one row a turn, so a
very long one is never gathered in one place; its turns in order, joined as
they are, make the training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"


def escaped(text: Column | str) -> Column:
    """A text in which no mark can begin or end: <| and |> get a backslash inside.

    One more is added where there are some already, so that taking one away
    gives the text back.
    """
    inside = F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")
    return F.regexp_replace(inside, r"\|(\\*)>", r"|$1\\>")


def rotate(turns: DataFrame, narrator: str = "system") -> DataFrame:
    """Every turn of every dialogue, told from each participant's perspective.

    turns has conv_id, turn, role (the speaker) and text. A null role speaks as
    `unknown`, and a null text is empty. The narrator takes no part: its turns
    are system messages in every perspective, and a dialogue without another
    speaker has no perspective and no rows. Equal rows are separate turns, and
    rows without a conv_id form one dialogue. Other columns are ignored.

    Texts and names can't forge a turn, as marks inside them are escaped. Turns
    stand in order of their number, nulls first, and then of speaker and text.

    Columns: conv_id, perspective, turn, speaker, chat_role, rendered,
    mask_start, mask_end and offset. The mask is the part of rendered to train
    on, the assistant's text with its end mark; it counts characters, its end is
    exclusive, and it is null for all other roles. offset is the number of
    characters before the turn when the dialogue's turns are joined.
    """
    told = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
                        F.coalesce("text", F.lit("")).alias("text"))
    participants = (told.where(F.col("speaker") != narrator)
                    .select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct())
    chat_role = (F.when(F.col("speaker") == narrator, "system")
                 .when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user"))
    name = F.when(F.col("chat_role") == "user", F.concat(F.lit(" name="), escaped("speaker"))).otherwise("")
    own = F.col("chat_role") == "assistant"
    before = (Window.partitionBy("conv_id", "perspective").orderBy(F.asc_nulls_first("turn"), "speaker", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (told.join(participants, told.conv_id.eqNullSafe(participants["of"]))
            .withColumn("chat_role", chat_role)
            .withColumn("head", F.concat(F.lit("<|"), "chat_role", name, F.lit("|>\n")))
            .withColumn("rendered", F.concat("head", escaped("text"), F.lit(END)))
            .withColumn("mask_start", F.when(own, F.char_length("head")))
            .withColumn("mask_end", F.when(own, F.char_length("rendered")))
            .withColumn("offset", F.coalesce(F.sum(F.char_length("rendered")).over(before), F.lit(0)))
            .select("conv_id", "perspective", "turn", "speaker", "chat_role", "rendered", "mask_start", "mask_end", "offset"))
