"""Mixes documents of several sources to target weights, by a budget of words.

Every source gets a share of the budget in proportion to its weight, but
no more than ``most`` times what it holds; what that leaves over goes to
the others.  A target above a source's size takes all of its documents
once for each whole time it fits.  The rest is a weighted draw without
replacement (Efraimidis and Spirakis): each document gets an exponential
key divided by its quality, and documents are taken in the order of their
keys until the budget is spent.

A running total over a source would put a large one into a single task.
So documents are first summed up by source and by slices of the logarithm
of their keys, and only those of one slice are put in order.  Exponential
noise spreads over the slices whatever the qualities: none holds more than
1 in 2,700 of a source's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from deliverlens.sources.sinks import scratch_dir

#: Slices for each unit of a key's logarithm.
SLICES = 1000


def word_count(text: Column) -> Column:
    """Number of words between white space; null text has none."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.regexp_replace(marks, r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("bigint")


def letter_share(text: Column) -> Column:
    """A plain measure of quality: the share of letters in a text, 0.1 at least."""
    other = F.length(F.regexp_replace(text, r"\p{L}+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - other / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``weight``, ``source_size``) with the ``target`` of each source.

    Targets sum to ``share`` times all sizes, or to less where all sources
    are at ``most`` times their size.  Sources at that limit are found round
    by round from totals alone, each time by the rate a unit of weight gets
    among the others; the rate only rises, so none ever leaves the limit.
    """
    cap, rate = F.col("source_size") * float(most), 0.0
    budget = share * float(sizes.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = cap <= F.col("weight") * rate
        spent, weight = sizes.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight").cast("double")))).first()
        after = (budget - (spent or 0.0)) / weight if weight else rate
        if after <= rate * (1 + 1e-12):
            return sizes.withColumn("target", F.least(cap, F.col("weight") * rate))
        rate = after


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, quality: Column | None = None, seed: int = 13) -> DataFrame:
    """How much of each document a mixture takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has one row for
    each ``source`` (null is one too) with its ``weight``, above 0.  Documents
    of other sources are left out.  ``quality`` is a column of ``docs`` above 0,
    ``letter_share`` by default: documents with twice the quality are twice as
    likely to come next.  Returned are ``document``, a struct of the row as it
    was, its ``size`` in words, ``source_size``, the source's ``target`` and
    ``taken``, the words taken: whole times the size, plus the rest for drawn
    documents, of which the last gives only as many words as are still
    wanted.  The same rows, seed and weights give the same mixture; of rows
    with equal ids and texts, any may be the last.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "mixture")
    quality = letter_share(F.col("text")) if quality is None else quality
    # A name that is never null lets one shuffle serve both the running totals and the join.
    name = lambda column: F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = docs.select(F.struct("*").alias("document"), name(F.col("source")).alias("name"), word_count(F.col("text")).alias("size"), (-F.log(chance) / quality).alias("key"))
    keyed = keyed.withColumn("slice", F.coalesce(F.floor(F.log("key") * SLICES), F.lit(0)))

    keyed.groupBy("name", "slice").agg(F.sum("size").alias("held")).write.parquet(f"{folder}/slices")
    slices = spark.read.parquet(f"{folder}/slices")
    sizes = slices.groupBy("name").agg(F.sum("held").alias("source_size")).join(weights.select(name(F.col("source")).alias("name"), "weight"), "name")
    sizes.write.parquet(f"{folder}/sources")
    targets = source_targets(spark.read.parquet(f"{folder}/sources"), share, most)

    # Slices of a source number some tens of thousands at most, however many documents it has.
    before = F.expr("sum(held) over (partition by name order by slice) - held")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    wanted = F.round("target").cast("bigint") - whole * F.col("source_size") - F.col("before")
    placed = slices.withColumn("before", before).join(targets, "name").select("name", "slice", "source_size", "target", whole.alias("whole"), wanted.alias("wanted"))

    earlier = F.expr("sum(size) over (partition by name, slice order by key, size rows between unbounded preceding and current row) - size")
    found = keyed.withColumn("earlier", earlier).join(placed, ["name", "slice"])
    rest = F.greatest(F.lit(0), F.least("size", F.col("wanted") - F.col("earlier")))
    return found.select("document", "size", "source_size", "target", (F.col("whole") * F.col("size") + rest).cast("bigint").alias("taken"))


def copies(mixed: DataFrame) -> DataFrame:
    """The texts of a mixture: one row for each time a document is taken.

    ``copy`` counts from 1, ``text`` is the document's text.  The last copy may
    hold only the first words, joined by single spaces.  Documents of which
    nothing is taken have no row.
    """
    each = mixed.where("taken > 0").select("document", F.expr("explode(sequence(1L, cast(ceil(taken / size) as bigint)))").alias("copy"), "size", "taken")
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    first = F.expr(r"regexp_extract_all(document.text, '[^\\x20\\x09-\\x0D]+', 0)")
    text = F.when(words == F.col("size"), F.col("document.text")).otherwise(F.concat_ws(" ", F.slice(first, F.lit(1), words)))
    return each.select("document", "copy", text.alias("text"))
