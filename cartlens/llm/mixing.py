"""Mixing sources to target weights by Pareto order sampling, with DataFrame functions only.

Every source gets a target in words: its share by weight, but at most a set multiple of its own
words; what is cut off there goes to the other sources. Within a source, documents of similar
length form a band. From the longest band down, each gets the number of copies that keeps the
source on its target, so that what rounding leaves over is made up by shorter documents. Copies
that every document of a band gets are certain; the rest are drawn as a sample of fixed size:
documents are ranked by the odds of a random number over their inclusion odds, and the lowest
ranks are taken. The last rank taken is found from counts, never by sorting a band in one task, so
a document knows by itself whether it is drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.tables import stored

#: Words of the mix as a multiple of all words.
SHARE = 1.5
#: Most copies of a document.
MOST_COPIES = 2
#: Length bands for each doubling of a document's words.
BANDS = 8

_SPACE = "\t\n\x0b\x0c\r "
#: Random numbers lie between 0 and 1, both left out.
_DRAWS = 1 << 40
#: Ranks are first counted in so many steps, to look closely at one step only.
_STEPS = 1 << 16


def count_words(text: F.Column) -> F.Column:
    """Number of runs of other characters than ASCII white space; 0 for null."""
    inner = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, f"[{_SPACE}]+"))).otherwise(0).cast("long")


def _chance(*values: F.Column) -> F.Column:
    """A number between 0 and 1 that depends on ``values`` alone."""
    return (F.pmod(F.xxhash64(*values), F.lit(_DRAWS)) + 0.5) / _DRAWS


def targets(sources: DataFrame, weights: DataFrame, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Words each source gives to the mix: (source, source_words, target).

    ``sources`` has ``source`` and ``words``, ``weights`` has ``source`` and ``weight``. All targets
    together are ``share`` times all words, if ``most`` times each source's words allow it. A source
    without a positive weight gives nothing. Both tables have one row per source.
    """
    known = sources.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    known = known.select("s.source", "words", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("weight"))
    # A level of words per weight holds for all sources that it does not fill. Sources fill up in
    # the order of their words per weight, and the level is highest where it becomes right.
    fills = Window.orderBy(F.col("words") / F.col("weight"), F.col("source"))
    before = F.coalesce(F.sum("words").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    rest = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    total = known.agg(F.sum("words")).first()[0] or 0
    levels = known.where("weight > 0").select(((F.lit(share * total) - before) / rest).alias("level"))
    level = levels.agg(F.max("level")).first()[0] or 0.0
    return known.select("source", F.col("words").alias("source_words"), F.least(F.col("words") * float(most), F.col("weight") * level).alias("target"))


def _copies_by_band(bands: DataFrame, most: int, seed: int) -> DataFrame:
    """Copies for each band of a source, from the longest documents to the shortest.

    ``bands`` has one row per source with its ``target``, ``source_words`` and ``bands``, an array
    of (band, n, words, favour) by falling band.
    """

    def step(state: F.Column, band: F.Column) -> F.Column:
        size = band["words"] / band["n"]
        shorter = state["shorter"] - band["words"]
        wanted = state["left"] * band["words"] / state["shorter"] / size
        # Leave no more than the shorter documents can make up for, and take no more than is left.
        least = F.ceil((state["left"] - most * shorter) / size - 1e-6)
        highest = F.floor(state["left"] / size + 1e-6)
        drawn = F.floor(wanted + _chance(F.lit(seed), F.col("source"), band["band"]))
        drawn = F.when(least > highest, F.round(state["left"] / size)).otherwise(F.least(F.greatest(drawn, least), highest))
        copies = F.least(F.greatest(drawn.cast("long"), F.lit(0).cast("long")), most * band["n"])
        return F.struct(
            (state["left"] - copies * size).alias("left"),
            shorter.alias("shorter"),
            F.concat(state["copies"], F.array(copies)).alias("copies"),
        )

    start = F.struct(
        F.col("target").alias("left"),
        F.col("source_words").cast("double").alias("shorter"),
        F.array().cast("array<bigint>").alias("copies"),
    )
    copies = F.aggregate("bands", start, step, lambda state: state["copies"])
    each = bands.withColumn("copies", copies).select("source", "source_words", "target", F.explode(F.arrays_zip("bands", "copies")).alias("x"))
    return each.select("source_words", "target", "x.bands.*", F.col("x.copies").alias("copies"))


def _last_drawn(ranked: DataFrame) -> DataFrame:
    """The last row that is drawn from each cell: (cell, last_rank, last_row).

    ``ranked`` has ``cell``, ``drawn`` (rows to draw from it), ``rank`` and ``row``. Each pass counts
    the rows of a cell by one more part of their order and keeps those that tie with the last.
    """
    rows = ranked.withColumn("step", F.floor(F.col("rank") / (F.col("rank") + 1) * _STEPS)).withColumn("part", F.shiftright("row", 33))
    for part in ("step", "rank", "part", "row"):
        counts = rows.groupBy("cell", "drawn", part).agg(F.count("*").alias("n"))
        earlier = Window.partitionBy("cell").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("drawn") - F.coalesce(F.sum("n").over(earlier), F.lit(0))
        last = counts.select("cell", part, "n", left.alias("drawn")).where("drawn between 1 and n").drop("n")
        rows = stored(rows.drop("drawn").join(last, ["cell", part]), "last-drawn")
    return rows.select("cell", F.col("rank").alias("last_rank"), F.col("row").alias("last_row"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = SHARE,
    most: int = MOST_COPIES,
    favour: F.Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """How many copies of each of ``docs`` (doc_id, text, source) a mix of sources takes.

    ``weights`` has one row (source, weight) per source; see ``targets`` for ``share`` and ``most``.
    ``favour`` is a positive number per document: among documents of similar length of a source,
    the chance of an extra copy grows in proportion to it (null, zero and less count as hardly any).

    Returns every row of ``docs`` with ``words``, ``source_words``, ``target`` (words the mix should
    take from its source) and ``copies``; columns of ``docs`` with these names give way. The same
    table and seed give the same copies. A null source is a source; a text that is null, empty or
    only white space has no words and no copies. Rows that repeat another's id, text and source are
    counted and drawn each. An empty table gives an empty result.
    """
    names = [c for c in docs.columns if c not in ("words", "source_words", "target", "copies")]
    likely = F.greatest(F.coalesce((F.lit(1.0) if favour is None else favour).cast("double"), F.lit(0.0)), F.lit(1e-9))
    words = count_words(docs["text"])
    row = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in names)).alias("doc"),
        docs["source"].alias("source"),
        words.alias("words"),
        likely.alias("favour"),
        _chance(F.lit(seed), docs["doc_id"], docs["text"]).alias("chance"),
        F.monotonically_increasing_id().alias("row"),
    )
    row = row.withColumn("band", F.floor(F.log2("words") * BANDS)).withColumn("cell", F.xxhash64(F.lit(seed), "source", F.coalesce("band", F.lit(-1))))
    sized = stored(row.drop("doc"), "sized-documents")
    sources = stored(targets(sized.groupBy("source").agg(F.sum("words").alias("words")), weights, share, most), "mix-targets")
    bands = sized.where("words > 0").groupBy("source", "cell", "band").agg(
        F.count("*").alias("n"), F.sum("words").cast("double").alias("words"), F.sum("favour").alias("favour")
    )
    listed = bands.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("band", "cell", "n", "words", "favour")), asc=False).alias("bands"))
    planned = listed.alias("b").join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))).select("s.*", "bands")
    plan = _copies_by_band(planned, most, seed).select(
        "cell", F.col("favour").alias("all_favour"),
        F.floor(F.col("copies") / F.col("n")).alias("certain"), F.pmod("copies", "n").alias("drawn"),
    )
    plan = stored(plan, "mix-plan")
    inclusion = F.greatest(F.least(F.col("drawn") * F.col("favour") / F.col("all_favour"), F.lit(1 - 1e-9)), F.lit(1e-15))
    rank = (F.col("chance") / (1 - F.col("chance"))) / (inclusion / (1 - inclusion))
    last = _last_drawn(sized.join(plan.where("drawn > 0"), "cell").select("cell", "drawn", rank.alias("rank"), "row"))
    # Stored again, so that its size is known and texts need not move to meet it.
    plan = stored(plan.join(last, "cell", "left"), "mix-plan")
    drawn = F.coalesce(F.struct(rank, F.col("row")) <= F.struct("last_rank", "last_row"), F.lit(False)) & F.col("last_row").isNotNull()
    found = row.join(plan, "cell", "left").withColumn("copies", F.coalesce(F.col("certain") + drawn.cast("long"), F.lit(0).cast("long")))
    placed = found.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    return placed.select("doc.*", "words", "source_words", "target", "copies")


def copied(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each repeated by its ``copies``; those without a copy are left out."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")
