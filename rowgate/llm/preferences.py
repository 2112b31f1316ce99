"""Format pairs of a preferred and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts around a turn's role and around what it says.
TEMPLATE = ("<|", "|>\n", "<|end|>\n")


def preference_examples(turns: DataFrame, template: tuple[str, str, str] = TEMPLATE, trained_role: str = "assistant") -> DataFrame:
    """One example for each ``pair_id`` of ``turns`` (pair_id, side, turn, role, text).

    The longest run of first turns that are equal in role and text on both sides is rendered once, as ``prompt``. What
    follows it on each side is rendered as ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` cover these
    texts piece by piece: (length in characters, whether it counts for training); what ``trained_role`` says and its end
    mark do, all else doesn't. ``common_turns`` counts the prompt's turns.

    ``side`` is "chosen" or "rejected"; other rows are left out. Turns go by number, then role and text; exact repeats of
    a row count once; a null role or text is empty. A side without turns, or one that is a prefix of the other, gives an
    empty completion. Rows without ``pair_id`` form one pair of their own. Other columns are left out. A pair is one row,
    so it has to fit into a task like any text does.
    """
    opening, closing, end = template
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn)))
    pairs = turns.select("pair_id", "side", turn.alias("said")).select("pair_id", "side", "said.*").groupBy("pair_id").agg(side("chosen").alias("a"), side("rejected").alias("b"))
    least = F.least(F.size("a"), F.size("b"))
    same = F.zip_with(F.slice("a", F.lit(1), least), F.slice("b", F.lit(1), least), lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"]))
    differs = F.array_position(same, False)
    counted = pairs.withColumn("common_turns", F.when(differs > 0, differs - 1).otherwise(least).cast("int"))

    def rendered(said: Column) -> Column:
        each = F.transform(said, lambda x: F.concat(F.lit(opening), x["role"], F.lit(closing), x["text"], F.lit(end)))
        return F.array_join(each, "")

    def mask(said: Column) -> Column:
        def pieces(x: Column) -> Column:
            head = F.length(x["role"]) + len(opening + closing)
            return F.array(
                F.struct(head.alias("length"), F.lit(False).alias("trained")),
                F.struct((F.length(x["text"]) + len(end)).alias("length"), (x["role"] == trained_role).alias("trained")),
            )

        return F.flatten(F.transform(said, pieces))

    after = {"chosen": F.slice("a", F.col("common_turns") + 1, F.size("a") + 1), "rejected": F.slice("b", F.col("common_turns") + 1, F.size("b") + 1)}
    texts = [rendered(said).alias(name) for name, said in after.items()]
    masks = [mask(said).alias(f"{name}_mask") for name, said in after.items()]
    return counted.select("pair_id", "common_turns", rendered(F.slice("a", F.lit(1), F.col("common_turns"))).alias("prompt"), *texts, *masks)
