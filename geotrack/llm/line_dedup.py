"""Remove passages of three or more lines that occur earlier in the corpus.

Every run of three consecutive lines is a window. All lines that later
occurrences of a window cover are removed; its first occurrence (smallest
document id, then position) does not count as one. A line is only ever removed
because an earlier place holds it too, so every line survives somewhere. Where a
passage repeats itself so closely that a later occurrence of a window overlaps
the first one, the lines of the first one stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.session import checkpoint_root

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without repeated passages.

    Returns ``id_col``, text, n_lines, n_removed and removed (their numbers, from
    0). Lines end at a line feed. Windows of white space only do not count. A text
    of fewer than three lines holds no window and stays as it is; so do null and
    empty texts. Rows that are equal in id and text hold the same occurrence, and
    rows with a null id come first. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.struct(F.xxhash64(x).alias("h"), (F.length(F.trim(x)) > 0).alias("full")))
    windows = (rows.where(F.instr("text", "\n") > 0)
               .select("id", F.xxhash64("text").alias("text_key"), lines.alias("lines"))
               .where(F.size("lines") >= WINDOW)
               .select("id", "text_key", F.posexplode(F.expr(
                   f"transform(sequence(0, size(lines) - {WINDOW}), i -> slice(lines, i + 1, {WINDOW}))")).alias("at", "w"))
               .where(F.exists("w", lambda x: x["full"]))
               # Two hashes of 64 bits make chance matches negligible.
               .select("id", "text_key", "at", F.xxhash64("w").alias("h1"), F.xxhash64(F.lit(1), "w").alias("h2"))
               .checkpoint())
    place = F.struct("id", "text_key", "at")
    firsts = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    later = windows.join(firsts, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    overlaps = F.expr(f"id <=> first.id and text_key = first.text_key and at < first.at + {WINDOW}")
    lines_of = f"flatten(transform(%s, i -> sequence(i, i + {WINDOW - 1})))"
    cuts = (later.groupBy("id", "text_key")
            .agg(F.collect_set("at").alias("later_at"), F.collect_set(F.when(overlaps, F.col("first.at"))).alias("first_at"))
            .select("id", "text_key", F.array_sort(F.array_except(
                F.expr(lines_of % "later_at"), F.expr(lines_of % "first_at"))).alias("removed"))
            .where(F.size("removed") > 0))
    cut = rows.withColumn("text_key", F.xxhash64("text")).alias("r").join(
        cuts.alias("c"), F.expr("r.id <=> c.id and r.text_key = c.text_key"), "left")
    # Named once as ``own``, the lines are not split again for each of them.
    left_over = F.expr("""transform(array(split(text, '\\n', -1)), own -> array_join(
        transform(array_except(sequence(0, size(own) - 1), removed), i -> own[i]), '\\n'))[0]""")
    return cut.select(
        F.col("r.id").alias(id_col),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(left_over).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("removed", F.expr("cast(array() as array<int>)")).alias("removed"))
