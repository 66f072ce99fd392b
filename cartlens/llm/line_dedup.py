"""Fuzzy line de-duplication with DataFrame functions only.

Lines are normalised to lower-case words, which one fixed order ranks, long words first. Three words
together make a key, so that lines which merely share a word or two have no key in common. In a
long line, every three neighbours among the first words of that order are a key: a changed word
spoils few of them. Short lines have too few words for that; there, any three of the first
``EDITS + 3`` words are a key, and lines that differ in up to ``EDITS`` words always share one.

Lines with a common key are candidates. Where many lines of a key share a passage but are not alike,
they are candidates if they share one of their rarest words instead. A link needs a high edit similarity of the normalised
lines. Of every connected group one occurrence stays, the first by document id and position.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.components import components
from cartlens.llm.tables import stored
from cartlens.llm.wordhash import UNSPACED

#: Lines of fewer words always stay: headings and single words repeat without being copies.
SHORTEST = 5
#: Least edit similarity of linked lines: 1 - distance / length of the longer one.
SIMILARITY = 0.8
#: Words in which short lines may differ and meet for certain; long ones miss in fewer than 1 of 1000 cases.
EDITS = 3
#: Lines of more distinct words count as long.
LONG = 20
#: Keys of a long line.
NEIGHBOURS = 10
#: Longer lines are compared word by word instead of letter by letter.
MOST_LETTERS = 500
#: Most shared keys that are sent to every task; if there are more, the lines travel to meet them.
MOST_BROADCAST = 2_000_000
#: Most lines of one key that are compared with all others there; where more are left, lines meet at rare words.
MOST_APART = 32
#: Share of a line's letters in words that may differ for lines to meet at rare words for certain.
RARE = 0.25


def _normal(text: F.Column) -> F.Column:
    """Letters and digits in lower case, single spaces between, line breaks kept."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def _document(docs: DataFrame) -> F.Column:
    """Tells documents apart; rows that repeat both id and text count as one document."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _lines(docs: DataFrame) -> DataFrame:
    texts = docs.select(_document(docs).alias("document"), docs["doc_id"], _normal(docs["text"]).alias("normal"))
    lines = texts.select("document", "doc_id", F.posexplode(F.split("normal", "\n")).alias("position", "line"))
    return lines.withColumn("line", F.trim("line"))


def _ranked(words: F.Column) -> F.Column:
    """The distinct words as numbers in the fixed order: by falling length, then by hash."""

    def rank(word: F.Column) -> F.Column:
        length = F.least(F.length(word), F.lit(63)).cast("long")
        return F.shiftleft(F.lit(63) - length, 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 7))

    return F.sort_array(F.array_distinct(F.transform(words, rank)))


def _long_enough(line: F.Column, words: F.Column) -> F.Column:
    """Whether a line has ``SHORTEST`` words, each character of a script without spaces being one."""
    apart = F.regexp_replace(line, "[" + "".join(rf"\p{{Is{script}}}" for script in UNSPACED) + "]", " x ")
    return F.when(F.size(words) >= SHORTEST, True).otherwise(F.size(F.array_remove(F.split(apart, " "), "")) >= SHORTEST)


def _keys(n: F.Column, first: F.Column) -> F.Column:
    """Keys of a line by its number of distinct words and the first of them."""

    def key(places: Iterable[int]) -> F.Column:
        return F.xxhash64(*(F.get(first, F.lit(k)) for k in places))

    none = F.array().cast("array<bigint>")
    # Lines near a bound have the keys of both sides, as their near copies may lie across it.
    return F.concat(
        F.when(n < 6, F.array(*map(key, combinations(range(5), 2)))).otherwise(none),
        F.when((n > 3) & (n <= LONG + EDITS), F.array(*map(key, combinations(range(EDITS + 3), 3)))).otherwise(none),
        F.when(n > LONG, F.array(*(key(range(k, k + 3)) for k in range(NEIGHBOURS)))).otherwise(none),
    )


def _signed_lines(docs: DataFrame) -> DataFrame:
    """Every line of at least ``SHORTEST`` words with its hash, length and first words."""
    lines = _lines(docs).withColumn("words", F.split("line", " ")).where(_long_enough(F.col("line"), F.col("words")))
    ranked = lines.select("document", "doc_id", "position", F.xxhash64("line").alias("hash"), F.length("line").alias("length"), _ranked(F.col("words")).alias("ranked"))
    n = F.size("ranked")
    first = F.slice("ranked", 1, F.when(n > LONG, NEIGHBOURS + 2).otherwise(EDITS + 3))
    return ranked.select("document", "doc_id", "position", "hash", "length", n.alias("n"), first.alias("first"))


def _links(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (hash, hash) between different normalised lines that are similar enough."""
    index = signed.select("hash", "length", F.explode(_keys(F.col("n"), F.col("first"))).alias("key"))
    shared = index.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("key", "low")
    shared = stored(shared, "line-keys")
    few = shared.count() <= MOST_BROADCAST
    group = stored(index.join(F.broadcast(shared) if few else shared, "key").distinct(), "line-groups")
    # One place of each candidate line, so that only documents with such a place are read for texts.
    wanted = signed.join(group.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(F.min("document").alias("document"))
    wanted = stored(wanted, "wanted-lines")
    own = docs.select("doc_id", "text")
    holders = own.join(wanted.select("document").distinct(), _document(own) == F.col("document"), "left_semi")
    texts = _lines(holders).select("document", F.xxhash64("line").alias("hash"), "line").join(wanted, ["hash", "document"], "left_semi")
    texts = stored(texts.groupBy("hash").agg(F.first("line").alias("line")), "candidate-lines")
    # Each line against the least it shares a key with, then those not connected with the least of a
    # group against all others there. Copies of one line are connected after the first step.
    held = group.groupBy("hash").agg(F.min("low").alias("low")).where("hash != low")
    links = stored(_similar(held, texts), "line-links")
    connected = components(links)
    of_line = connected.select(F.col("node").alias("hash"), F.col("component").alias("part"))
    of_low = connected.select(F.col("node").alias("low"), F.col("component").alias("low_part"))
    placed = group.join(of_line, "hash", "left").join(of_low, "low", "left").select(
        "key", "hash", "length", F.coalesce("part", "hash").alias("part"), F.coalesce("low_part", "low").alias("low_part")
    )
    placed = stored(placed, "placed-lines")
    apart = placed.where("part != low_part")
    crowded = apart.groupBy("key").agg(F.count("*").alias("lines")).where(F.col("lines") > MOST_APART).select("key")
    crowded = stored(crowded, "crowded-keys")
    pairs = _pairs(apart.join(F.broadcast(crowded), "key", "left_anti"), placed)
    links = links.union(_similar(pairs.join(held, ["hash", "low"], "left_anti"), texts))
    if crowded.isEmpty():
        return links
    lines = placed.join(F.broadcast(crowded), "key", "left_semi").select("hash", "length").distinct()
    return _crowded_links(lines, texts, stored(links, "line-links"))


def _pairs(apart: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs (hash, low) of a line of ``apart`` and one of ``lines`` with a common key, in different parts."""
    apart = apart.select("key", *(F.col(c).alias(f"a_{c}") for c in ("hash", "length", "part")))
    pairs = apart.join(lines, "key").where((F.col("part") != F.col("a_part")) & _near("length", "a_length"))
    return pairs.select(F.greatest("hash", "a_hash").alias("hash"), F.least("hash", "a_hash").alias("low")).distinct()


def _crowded_links(lines: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` and those between ``lines``, many of which share a passage and little else.

    These lines meet at their rarest words, so a passage counts only in lines that hold little else.
    """
    group = stored(_rare_words(lines, texts), "rare-words")
    # Each line against the next longer one at each word, then those outside the largest part there
    # against all others.
    following = F.lead("hash").over(Window.partitionBy("key").orderBy("length", "hash"))
    held = group.select("hash", following.alias("next")).where(F.col("next").isNotNull())
    held = held.select(F.greatest("hash", "next").alias("hash"), F.least("hash", "next").alias("low")).distinct()
    links = stored(links.union(_similar(held, texts)), "line-links")
    part = components(links).select(F.col("node").alias("hash"), F.col("component").alias("part"))
    placed = stored(group.join(part, "hash", "left").withColumn("part", F.coalesce("part", "hash")), "placed-lines")
    largest = placed.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    apart = placed.join(largest, "key").where("part != largest")
    return links.union(_similar(_pairs(apart, placed).join(held, ["hash", "low"], "left_anti"), texts))


def _rare_words(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """The rarest words of each line as keys: (key, hash, length).

    Lines that differ in up to ``EDITS`` words, or in words of up to ``RARE`` of their letters, have one in common.
    """
    words = lines.join(texts, "hash").select("hash", "length", F.explode(F.array_distinct(F.split("line", " "))).alias("word"))
    words = words.select("hash", "length", F.xxhash64("word").alias("key"), F.length("word").alias("letters"))
    counted = words.join(words.groupBy("key").agg(F.count("*").alias("n")), "key")
    order = Window.partitionBy("hash").orderBy("n", "key")
    counted = counted.withColumns({"place": F.row_number().over(order), "sum": F.sum("letters").over(order)})
    rare = (F.col("place") <= EDITS + 1) | (F.col("sum") - F.col("letters") <= RARE * F.col("length"))
    return counted.where(rare & (F.col("n") > 1)).select("key", "hash", "length")


def _near(a: str, b: str) -> F.Column:
    """Whether lines of these lengths can be similar enough."""
    return F.least(a, b) >= F.lit(SIMILARITY - 1e-9) * F.greatest(a, b)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (hash, low) whose lines have a high enough edit similarity."""
    # One letter for each word of a very long line.
    letter = "decode(unhex(lpad(hex(19968 + pmod(xxhash64(w), 20000)), 4, '0')), 'UTF-16BE')"
    short = F.when(F.length("line") > MOST_LETTERS, F.expr(f"array_join(transform(split(line, ' '), w -> {letter}), '')"))
    texts = texts.select("hash", "line", short.alias("short"))
    low = texts.select(F.col("hash").alias("low"), F.col("line").alias("low_line"), F.col("short").alias("low_short"))
    both = pairs.join(texts, "hash").join(low, "low").where(_near(F.length("line"), F.length("low_line")))
    long = F.least(F.length("line"), F.length("low_line")) > MOST_LETTERS

    def close(a: str, b: str) -> F.Column:
        return F.expr(f"levenshtein({a}, {b}, cast(floor({1 - SIMILARITY:.3f} * greatest(length({a}), length({b}))) as int)) >= 0")

    return both.where(F.when(long, close("short", "low_short")).otherwise(close("line", "low_line"))).select("hash", "low")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Positions of lines that repeat an earlier line: (document, positions)."""
    signed = stored(_signed_lines(docs), "lines")
    groups = components(_links(docs, signed)).select(F.col("node").alias("hash"), "component")
    placed = signed.select("document", "doc_id", "position", "hash").join(groups, "hash", "left")
    placed = placed.select("document", "doc_id", "position", F.coalesce("component", "hash").alias("group"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "position", "document")
    first = placed.groupBy("group").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stored(first.select("group", "first.document", "first.position"), "first-lines")
    first = first.toDF("group", "first_document", "first_position")
    later = (F.col("document") != F.col("first_document")) | (F.col("position") != F.col("first_position"))
    return placed.join(first, "group").where(later).groupBy("document").agg(F.collect_list("position").alias("positions"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Remove lines of ``docs`` that repeat another line, exactly or nearly.

    Returns the columns of ``docs``, with ``text`` less its repeated lines; a text whose every line
    was a repeat is left out with its row. Texts without repeats are unchanged to the character, and so are null
    and empty ones. Rows that repeat both id and text count as one document and keep the same
    lines. Lines of fewer than five words always stay. Extra columns pass through.
    """
    repeats = repeated_lines(docs)
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), _document(docs).alias("document"))
    joined = rows.join(repeats, "document", "left")
    lines = F.split("row.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "positions")
    text = F.when(F.col("positions").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    kept = joined.withColumn("text", text).where(F.col("positions").isNull() | (F.trim("text") != ""))
    return kept.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
