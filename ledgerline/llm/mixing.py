"""Mix documents of several sources so that each source supplies its target number of words.

A source's target over its size gives every one of its documents the same number
of copies, usually not a whole one: 1.3 copies means one copy for certain
and another with probability 0.3.  Pivotal rounding settles these fractions
without losing the target: two documents' fractions meet, and mass moves from one to the
other, counted in words, in a random direction until one of them is whole.  The
words in expectation stay the same throughout, and the one document per source that is
open in the end is rounded to the nearer side.

The pairs form a reduction tree.  Each node settles a few hundred documents of
one source in one row and passes its open document on; the next level
settles those.  No row, task or key ever holds a whole source.  All
steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD_PATTERN, read_corpus_table, small_side, staged

# Documents that one node of the tree settles, on average.
FAN_IN = 128
DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)

UNIT = "struct<doc_id:bigint,size:bigint,p:double>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, max_copies: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source in ``sizes`` (``source``, ``size``).

    Sources in code point order, null last, take ``weights`` in turn and share ``budget`` times all words.
    No target exceeds ``max_copies`` times the source's size: with sources ordered by size per
    weight, those up to some point are capped and the rest share what is left by weight.
    Works on one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("w", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights)))
    everything = Window.partitionBy()
    rising = Window.orderBy(F.col("source_size") / F.col("w"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    cap = max_copies * F.col("source_size")
    levels = sources.withColumns({
        "cap": cap,
        "_left": budget * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)),
        "_weight": F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0)),
    }).withColumn("_level", F.col("_left") / F.col("_weight"))
    # The share per weight at the first source that stays under its cap.
    level = F.min(F.when(F.col("_level") * F.col("w") <= F.col("cap"), F.struct(F.col("source_size") / F.col("w"), "_level"))).over(everything)
    return levels.select(
        "source", "source_size", F.coalesce(F.least(F.col("cap"), level["_level"] * F.col("w")), F.col("cap")).alias("target")
    )


def _chance(*parts: Column | str) -> Column:
    """A fixed number in [0, 1) for each combination of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _settle(units: Column, salt: Column) -> Column:
    """Round an array of open documents by pairs; gives the settled ones and the one still open (or null)."""
    empty = F.struct(F.array().cast("array<struct<doc_id:bigint,extra:int>>").alias("done"), F.lit(None).cast(UNIT).alias("open"))

    def meet(state: Column, unit: Column) -> Column:
        held = state["open"]
        # Words that can move towards the held document, and away from it.
        gain = F.least((1 - held["p"]) * held["size"], unit["p"] * unit["size"])
        loss = F.least(held["p"] * held["size"], (1 - unit["p"]) * unit["size"])
        towards = _chance(salt, held["doc_id"], unit["doc_id"]) * (gain + loss) < loss
        moved = F.when(towards, gain).otherwise(-loss)
        held_full = towards & ((1 - held["p"]) * held["size"] <= unit["p"] * unit["size"])
        held_empty = ~towards & (held["p"] * held["size"] <= (1 - unit["p"]) * unit["size"])
        held_done = held_full | held_empty
        rest = F.when(
            held_done,
            F.struct(unit["doc_id"].alias("doc_id"), unit["size"].alias("size"), (unit["p"] - moved / unit["size"]).alias("p")),
        ).otherwise(F.struct(held["doc_id"].alias("doc_id"), held["size"].alias("size"), (held["p"] + moved / held["size"]).alias("p")))
        settled = F.struct(
            F.when(held_done, held["doc_id"]).otherwise(unit["doc_id"]).alias("doc_id"),
            F.when(held_done, held_full.cast("int")).otherwise((~towards).cast("int")).alias("extra"),
        )
        return F.when(held.isNull(), F.struct(state["done"].alias("done"), unit.alias("open"))).otherwise(
            F.struct(F.concat(state["done"], F.array(settled)).alias("done"), rest.cast(UNIT).alias("open"))
        )

    return F.aggregate(units, empty, meet)


def round_copies(open_docs: DataFrame, n_docs: int, seed: int = 0) -> DataFrame:
    """Settle the fractions ``p`` of ``open_docs`` (``source``, ``doc_id``, ``size``, ``p``) to 0 or 1.

    Returns ``doc_id`` and ``extra``.  ``n_docs`` is the number of rows, which sets the height of the tree.
    """
    settled, level = None, 0
    nodes = max(1, n_docs // FAN_IN)
    while True:
        salt = F.lit(seed * 1000 + level)
        unit = F.struct(F.xxhash64("doc_id", salt).alias("order"), "doc_id", "size", "p")
        rows = open_docs.groupBy("source", F.pmod(F.xxhash64("doc_id", F.lit(-1), salt), F.lit(nodes)).alias("node")).agg(
            F.array_sort(F.collect_list(unit)).alias("units")
        )
        units = F.transform("units", lambda u: F.struct(u["doc_id"].alias("doc_id"), u["size"].alias("size"), u["p"].alias("p")))
        rows = staged(rows.select("source", _settle(units, salt).alias("s")), "mix-level")
        done = rows.select(F.explode("s.done").alias("d")).select("d.doc_id", "d.extra")
        settled = done if settled is None else settled.unionByName(done)
        open_docs = rows.filter("s.open is not null").select("source", "s.open.doc_id", "s.open.size", "s.open.p")
        if nodes == 1:
            break
        nodes, level = nodes // FAN_IN or 1, level + 1
    last = open_docs.select("doc_id", (F.col("p") >= 0.5).cast("int").alias("extra"))
    return settled.unionByName(last)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
    budget: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Copies of every document in a mix that gives each source its target number of words.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.
    Null and empty texts have size 0 and are not taken.  A null source is a source of its own.
    Ids must be unique: rows that share one are settled apart and may then be taken more than ``max_copies`` times.
    The same rows always give the same mix, in whatever order and partitions they come.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = staged(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")), "mix-sizes")
    targets = staged(source_targets(sized, weights, budget, max_copies), "mix-targets")
    targets = small_side(targets.withColumnRenamed("source", "_source"), 100_000)
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = joined.withColumns({"whole": F.floor(rate).cast("int"), "p": rate - F.floor(rate)})
    fractions = rated.filter("p > 0").select("source", "doc_id", "size", "p")
    extra = round_copies(fractions, sized.count(), seed)
    return rated.join(extra, "doc_id", "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share 150% of all words, each at most twice its own size."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
