"""Toxic passages: maximum-scoring segments over token log-odds.

Every word is seen as several tokens: itself and its first bytes, so that inflected and compounded
words share evidence. A token's log-odds between toxic and clean labelled texts is smoothed by a
Dirichlet prior and lowered by its standard error; other words cost a constant. One linear scan
per text finds all maximal passages of positive total. How long and how high passages get in clean
texts (an exponential tail, hence extreme values of the best) turns their totals into one
statistic per text, and that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import stored
from cartlens.llm.wordhash import NON_ALNUM, Words, mix, text_bytes, word_pieces, words_of

#: Lengths in bytes at which a word's beginning is a token of its own; None is the whole word.
BEGINNINGS = (None, 4, 5, 6, 7, 8)
#: Texts' worth of prior evidence that a token is as frequent in toxic as in all texts.
PRIOR = 4.0
#: Standard errors taken off a token's log-odds.
CAUTION = 3.0
#: What a word without toxic tokens costs a passage.
COST = 1.0
#: Most tokens a model keeps, those of the highest log-odds: bounds what tasks are sent.
MOST_TOKENS = 1_000_000
#: Most passages of a text that count together.
PASSAGES = 3
#: Columns of a fitted table: log-odds from either half of the labelled texts, and from all.
HALVES = ("first", "second", "both")


@dataclass
class Passages:
    """Token scores, sorted by token, and the passages they make."""

    tokens: np.ndarray
    scores: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        best = np.full(len(words.starts), -COST)
        if len(self.tokens):
            for length in BEGINNINGS:
                tokens = token_hashes(words, length)
                at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
                best = np.maximum(best, np.where(self.tokens[at] == tokens, self.scores[at], -COST))
        return best

    @staticmethod
    def maximal(scores: np.ndarray) -> list[tuple[int, int, float]]:
        """All maximal passages (start, end, total) of a text's word scores, in linear time."""
        totals = np.concatenate([[0.0], np.cumsum(scores)])
        stack: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, lower left
        for i in np.flatnonzero(scores > 0).tolist():
            start, left, right = i, float(totals[i]), float(totals[i + 1])
            while True:
                lower = len(stack) - 1
                while lower >= 0 and stack[lower][2] >= left:
                    lower = stack[lower][4]
                if lower < 0 or stack[lower][3] >= right:
                    stack.append((start, i + 1, left, right, lower))
                    break
                start, left = stack[lower][0], stack[lower][2]
                del stack[lower:]
        return [(a, b, right - left) for a, b, left, right, _ in stack]


def token_hashes(words: Words, length: int | None) -> np.ndarray:
    return words.hashes(length) + np.uint64(length or 0)


@dataclass
class ToxicityModel:
    """Passages of the whole labelled set, the tail of clean passages, and a logistic curve."""

    passages: Passages
    decay: float
    rate: float
    weights: np.ndarray

    def probability(self, totals: list[float], n_words: int) -> float:
        return float(1 / (1 + np.exp(-(self.weights @ surprise(totals, n_words, self.decay, self.rate)))))


def surprise(totals: list[float], n_words: int, decay: float, rate: float) -> tuple[float, float, float]:
    """How high a text's best passages are, against what chance gives a clean text of its length.

    In clean texts, totals decay exponentially and passages come at a steady rate per word, so
    the best of them is an extreme value around the logarithm of their expected number.
    """
    best = decay * sum(sorted(totals, reverse=True)[:PASSAGES])
    return float(np.log1p(best)), float(np.log1p(rate * n_words)), 1.0


def _log_odds(toxic: str, clean: str, n_toxic: int, n_clean: int) -> F.Column:
    """A token's log-odds less its standard errors, from the numbers of texts that hold it."""
    share = (F.col(toxic) + F.col(clean)) / F.lit(n_toxic + n_clean + 1)
    in_toxic, in_clean = F.col(toxic) + PRIOR * share + 0.5, F.col(clean) + PRIOR * share + 0.5
    odds = F.log(in_toxic / F.lit(n_toxic + PRIOR + 1)) - F.log(in_clean / F.lit(n_clean + PRIOR + 1))
    return odds - CAUTION * F.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per token, the number of texts of each half and label that hold it."""
    for batch in batches:
        group = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for at, _, words in word_pieces(batch.column(0), NON_ALNUM):
            rows = words.rows()
            tokens = np.concatenate([token_hashes(words, length) for length in BEGINNINGS])
            rows = np.tile(rows, len(BEGINNINGS))
            order = np.lexsort((rows, tokens))
            tokens, rows = tokens[order], rows[order]
            once = np.ones(len(tokens), bool)
            once[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
            tokens, rows = tokens[once], rows[once]
            begins = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else []
            columns = [np.add.reduceat((group[rows + at] == g).astype(np.int64), begins) if len(tokens) else [] for g in range(4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[begins].view(np.int64) if len(tokens) else [], pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                ["token", "clean_first", "toxic_first", "clean_second", "toxic_second"],
            )


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two least hashes of three neighbouring words per text, which most copies of it share."""
    for batch in batches:
        for at, to, words in word_pieces(batch.column(1), NON_ALNUM):
            hashes = words.hashes()
            runs = hashes + np.uint64(3) * np.roll(hashes, -1) + np.uint64(5) * np.roll(hashes, -2)
            some = np.flatnonzero(np.diff(words.first))
            least = np.zeros(to - at, np.uint64)
            if len(some):
                for k in (1, 2):
                    least[some] = mix(least[some] + np.minimum.reduceat(mix(runs + np.uint64(k)), words.first[some]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), pa.array(least.view(np.int64))], ["doc_id", "sketch"])


def one_per_copy(labelled: DataFrame) -> DataFrame:
    """Keep one text of most groups of copies, since copies are no evidence of their own."""
    sketches = labelled.select("doc_id", "text").mapInArrow(_sketch, "doc_id bigint, sketch bigint")
    kept = sketches.groupBy("sketch").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return labelled.join(F.broadcast(kept), "doc_id", "left_semi")


def _fit_curve(rows: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, with a slight ridge."""
    beta, ridge = np.zeros(rows.shape[1]), 0.01
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - ridge * beta
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(beta))
        step = np.clip(np.linalg.solve(bend, slope), -2, 2)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, toxic 0/1, half 0/1); rows with a null label are left out.

    Expects a bounded sample (``tables.label_sample``), since its document ids are broadcast.

    The curve is fitted on texts scored by the tokens of the other half, so that it knows how
    much the tokens are worth on texts they were not learnt from. Without texts of both labels,
    every text gets the same low score.
    """
    rows = one_per_copy(labelled.where(F.col("toxic").isin(0, 1))).select("text", (F.col("toxic") + 2 * F.col("half")).alias("part"))
    sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    clean, toxic = [sizes.get(g, 0) for g in (0, 2)], [sizes.get(g, 0) for g in (1, 3)]
    names = ["clean_first", "toxic_first", "clean_second", "toxic_second"]
    counts = rows.mapInArrow(_count_tokens, "token bigint, " + ", ".join(f"{c} bigint" for c in names))
    sums = counts.groupBy("token").agg(*(F.sum(c).alias(c) for c in names))
    sums = sums.withColumns({"clean_both": F.expr("clean_first + clean_second"), "toxic_both": F.expr("toxic_first + toxic_second")})
    totals = zip(HALVES, [*toxic, sum(toxic)], [*clean, sum(clean)])
    odds = sums.select("token", *(_log_odds(f"toxic_{h}", f"clean_{h}", t, c).alias(h) for h, t, c in totals))
    top = odds.where(F.greatest(*HALVES) > 0).orderBy(F.greatest(*HALVES).desc(), "token").limit(MOST_TOKENS).toPandas()
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    models = []
    for half in HALVES:
        values = top[half].to_numpy(float)
        keep = np.flatnonzero(values > 0)
        keep = keep[np.argsort(tokens[keep])]
        models.append(Passages(tokens[keep], values[keep]))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(1).to_pylist()
            n_words, found = [], []
            for text, p in zip(batch.column(0), part):
                data, offsets = text_bytes(pa.array([text.as_py()], pa.string()))
                words = words_of(data, offsets, NON_ALNUM)
                n_words.append(len(words.starts))
                other = models[1 - p // 2]
                found.append([x for *_, x in other.maximal(other.word_scores(words))])
            yield pa.RecordBatch.from_arrays(
                [pa.array([p % 2 for p in part], pa.int32()), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(pa.float64()))],
                ["toxic", "n_words", "totals"],
            )

    if not sum(toxic) or not sum(clean):
        return ToxicityModel(models[2], 1.0, 1.0, np.array([0.0, 0.0, 5.0 if sum(toxic) else -5.0]))
    seen = stored(rows.mapInArrow(passages, "toxic int, n_words bigint, totals array<double>"), "toxic-passages")
    tail = seen.where("toxic = 0").agg(
        F.sum(F.size("totals")).alias("n"), F.sum("n_words").alias("words"),
        F.sum(F.aggregate("totals", F.lit(0.0), lambda a, x: a + x)).alias("total"),
    ).first()
    # Totals of clean passages decay exponentially; their number follows the number of words.
    decay = (tail["n"] + 1) / ((tail["total"] or 0.0) + 1)
    rate = (tail["n"] + 1) / ((tail["words"] or 0) + 1)

    @F.pandas_udf("array<double>")
    def measured(totals: pd.Series, n_words: pd.Series) -> pd.Series:
        return totals.combine(n_words, lambda t, n: np.round(surprise(list(t), n, decay, rate), 1))

    bins = seen.groupBy(measured("totals", "n_words").alias("x"), "toxic").count().toPandas()
    weights = _fit_curve(np.stack(bins["x"].to_list()), bins["toxic"].to_numpy(float), bins["count"].to_numpy(float))
    return ToxicityModel(models[2], decay, rate, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every text of ``docs`` (doc_id, text).

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1) and ``passages``, those of
    positive total as (start_word, end_word, total). A null text counts as empty; an empty text
    has no passages and the lowest score; repeated rows give repeated results; other columns are
    ignored. Memory is bounded by the longest single text.
    """
    struct = pa.struct([("start_word", pa.int64()), ("end_word", pa.int64()), ("total", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_pieces(batch.column(1), NON_ALNUM):
                values, first, scores, passages = model.passages.word_scores(words), words.first.tolist(), [], []
                for a, b in zip(first[:-1], first[1:]):
                    found = model.passages.maximal(values[a:b])
                    scores.append(model.probability([x for *_, x in found], b - a))
                    passages.append([{"start_word": s, "end_word": e, "total": x} for s, e, x in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(struct))],
                    ["doc_id", "score", "passages"],
                )

    schema = "doc_id bigint, score double, passages array<struct<start_word:bigint,end_word:bigint,total:double>>"
    return docs.select("doc_id", "text").mapInArrow(score, schema)
