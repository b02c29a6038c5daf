"""Mix sources to target weights by capped water-filling.

Every source gets its weight's share of the whole mix. Sources that would be
repeated more often than allowed are clamped there and their excess goes to the
others by weight, until no source is above its cap. A source's target is then
met by whole repetitions of all its documents and a seeded part of them: in a
random order, every document is taken that fits into what is still open.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrack.llm.row_results import with_results
from geotrack.session import checkpoint_root

BINS = 1024  # parts into which each source's random order is cut
SCAN = 1000  # documents of a source looked at one by one in a pass, or one part if that holds more
_BREAKS = "array<struct<at: struct<bin: int, draw: bigint, row: bigint>, open: double>>"


def fill(sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float) -> list[float]:
    """Share ``total`` by weight, no source above ``max_epochs`` times its size.

    If the caps cannot hold the total, every source gets its cap.
    """
    targets = [0.0] * len(sizes)
    open_sources, left = [i for i, w in enumerate(weights) if w > 0], total
    while open_sources:
        share = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if share * weights[i] >= max_epochs * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _breaks(rows: DataFrame, parts: dict[int, float]) -> dict[int, list]:
    """Where the random order meets documents that do not fit, and how many words are open from there on.

    Between two such places every document is taken that is no larger than what
    was open at the first. Parts of the order that fit as a whole are only summed;
    from the first one that does not, documents are followed one by one. That
    leaves less open than most documents have, so a few passes reach the end.
    """
    breaks: dict[int, list] = {number: [] for number in parts}
    state = [(number, part, 0) for number, part in parts.items() if part >= 1]
    order = Window.partitionBy("number").orderBy("bin")
    while state:
        table = rows.sparkSession.createDataFrame(state, "number int, gap double, start int")
        left = (rows.select("number", "size", "at", "at.bin").join(F.broadcast(table), "number")
                .where("size > 0 and size <= gap and bin >= start"))
        edge = (left.groupBy("number", "bin").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"), F.max("gap").alias("most"))
                .withColumn("until", F.sum("words").over(order)).where("until > most")
                .withColumn("seen", F.sum("n").over(order)).where(f"seen = n or seen <= {SCAN}")
                .select("number", "bin", (F.col("until") - F.col("words")).alias("before")))
        found = (left.join(edge, ["number", "bin"]).groupBy("number")
                 .agg(F.array_sort(F.collect_list(F.struct("at", "size"))).alias("docs"), F.max("gap").alias("gap"),
                      F.min("before").alias("before"), F.max("bin").alias("last"))
                 .select("number", "last", F.expr(f"""aggregate(docs,
                     named_struct('most', gap, 'open', gap - before, 'breaks', cast(array() as {_BREAKS})),
                     (s, x) -> case
                         when x.size > s.most then s
                         when x.size <= s.open then named_struct('most', s.most, 'open', s.open - x.size, 'breaks', s.breaks)
                         else named_struct('most', s.open, 'open', s.open, 'breaks',
                                           concat(s.breaks, array(named_struct('at', x.at, 'open', s.open)))) end)""").alias("s"))
                 .select("number", "last", "s.open", "s.breaks").collect())
        for r in found:
            breaks[r["number"]] += [*r["breaks"], ((r["last"] + 1, -2**63, 0), r["open"])]
        state = [(r["number"], r["open"], r["last"] + 1) for r in found if r["open"] >= 1 and r["last"] + 1 < BINS]
    return breaks


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], budget: float = 1.5, max_epochs: float = 2,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often every document enters the mix.

    ``weigh`` gives the weights of the sources, which it gets in code point order
    with null last; the table of sources (one row each) is held on the driver.
    ``budget`` is the size of the mix as a share of all words. Returns ``id_col``,
    source, size (words), source_size, target (words asked of its source), repeats
    and taken (size * repeats). The words taken from a source stay below its target
    by less than any document that could still be added. Null texts have size 0
    and are repeated like the others. The same seed gives the same mix.
    """
    return _mix(docs, weigh, budget, max_epochs, seed, id_col, source_col, text_col).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"))


def _draw(seed: int, id_col: str, text_col: str) -> Column:
    """A document's random number."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def _mix(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], budget: float, max_epochs: float, seed: int,
         id_col: str, source_col: str, text_col: str) -> DataFrame:
    """The rows of ``mix_sources``, each with its random number at ``at.draw``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
        _draw(seed, id_col, text_col).alias("draw"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = fill(sizes, weigh([r["source"] for r in sources]), budget * sum(sizes), max_epochs)
    plan = []
    for i, (row, target) in enumerate(zip(sources, targets)):
        whole = min(int(target // row["size"]), int(max_epochs)) if row["size"] else 0
        plan.append((i, row["source"], row["size"], target, whole, target - whole * row["size"]))
    table = spark.createDataFrame(plan, "number int, source string, source_size bigint, target double, whole int, part double")
    rows = (rows.alias("r").join(F.broadcast(table.alias("t")), F.expr("r.source <=> t.source"))
            .select("id", "r.source", "size", "number", "source_size", "target", "whole", "part",
                    F.struct(F.pmod("draw", F.lit(BINS)).cast("int").alias("bin"), "draw", "row").alias("at")))
    breaks = spark.createDataFrame(list(_breaks(rows, {p[0]: p[5] for p in plan}).items()), f"number int, breaks {_BREAKS}")
    rows = rows.join(F.broadcast(breaks), "number").withColumn("extra", F.expr(f"""
        case when size = 0 then (at.bin + 1) * source_size <= {BINS} * part
             else size <= part and forall(breaks, b -> at < b.at or size <= b.open) end"""))
    return rows.withColumn("repeats", F.col("whole") + F.col("extra").cast("int"))


def repeated_documents(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], budget: float = 1.5, max_epochs: float = 2,
                       seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: every row as often as ``mix_sources`` takes it, with all its columns.

    Equal rows are rows of their own, and null ids are allowed.
    """
    def key(draw: Column, source: Column) -> Column:
        return F.xxhash64(draw, source.isNull(), source)

    mixed = _mix(docs, weigh, budget, max_epochs, seed, id_col, source_col, text_col).select(
        key(F.col("at.draw"), F.col("source")).alias("key"), "repeats")
    own = key(_draw(seed, id_col, text_col), F.col(source_col).cast("string"))
    found = with_results(docs, own, mixed, ["repeats"])
    return found.select(F.explode(F.array_repeat("row", F.col("result.repeats").cast("int"))).alias("row")).select("row.*")
