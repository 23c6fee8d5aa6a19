"""Toxicity scores from a learned lexicon, misspellings and the context of each hit."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrow import map_batches
from gridmart.llm.lexicon import FuzzyLexicon
from gridmart.llm.storage import kept

WORD = re.compile(r"[^\W_]+")
# The model is fitted on at most this many labelled documents, those with the smallest hashes.
LABELLED_ROWS = 40_000
# This share of the contexts a term is seen in must be toxic, and more than SURE_PRECISION with high confidence:
# DEVIATIONS standard deviations below the share seen. That takes at least four contexts, however large the corpus.
LEAST_PRECISION, SURE_PRECISION, DEVIATIONS = 0.7, 0.49, 2.0
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3
WINDOW = 60
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
REPORTED = re.compile(r"\b(said|says|called|wrote|quoted?|word|term|means?|dit|écrit|sagte|schrieb|dijo|escribió)\b")
MOST_EVIDENCE = 12.0


def is_quoted(text: str, start: int, end: int, marks_before: int) -> bool:
    """Whether the words around a hit report speech: quotation marks on both sides, or a verb before it.

    ``marks_before`` is the number of straight quotation marks before ``start``: an odd one opens speech.
    """
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    opened = max(map(before.rfind, OPENING))
    marks = opened >= 0 and "\n" not in before[opened:] and min((at for at in map(after.find, CLOSING) if at >= 0), default=-1) >= 0
    if marks and before[opened] == '"':
        marks = marks_before % 2 == 1
    return marks or bool(REPORTED.search(before[-20:]))


@dataclass
class Model:
    """Terms, their weights when spelled exactly or not, and the weights of the evidence."""

    terms: list[str]
    exact: np.ndarray
    fuzzy: np.ndarray
    weights: np.ndarray

    def evidence(self, lexicon: FuzzyLexicon, text: str) -> tuple[float, float]:
        """Summed weights of plain and of quoted hits, each term counting once."""
        plain: dict[int, float] = {}
        quoted: dict[int, float] = {}
        for term, edits, in_quotes in hits(lexicon, text):
            weight = float(self.fuzzy[term] if edits else self.exact[term])
            side = quoted if in_quotes else plain
            side[term] = max(side.get(term, 0.0), weight)
        return min(MOST_EVIDENCE, sum(plain.values())), min(MOST_EVIDENCE, sum(quoted.values()))

    def score(self, lexicon: FuzzyLexicon, text: str) -> float:
        bias, plain, quoted = self.weights
        a, b = self.evidence(lexicon, text)
        return 1 / (1 + math.exp(-(bias + plain * a + quoted * b)))


def hits(lexicon: FuzzyLexicon, text: str) -> list[tuple[int, int, bool]]:
    """Term, edits and whether it is quoted, for each place where a term occurs."""
    text = text.lower()
    found = {word: hit for word in set(WORD.findall(text)) if (hit := lexicon.find(word))}
    if not found:
        return []
    places, marks, last = [], 0, 0
    for match in WORD.finditer(text):
        if match[0] in found:
            marks += text.count('"', last, match.start())
            last = match.start()
            places.append((*found[match[0]], is_quoted(text, *match.span(), marks)))
    return places


def _odds(toxic: float, clean: float, toxic_all: int, clean_all: int) -> float:
    return max(0.0, math.log((toxic + 0.5) / (toxic_all + 1)) - math.log((clean + 0.5) / (clean_all + 1)))


def words_in_context(text: str) -> dict[str, str]:
    """The text's words, each with its neighbours where it occurs first."""
    words = WORD.findall(text.lower())
    around = [*words[1:], ""]
    return {word: f"{before} {after}" for before, word, after in reversed(list(zip(["", *words], words, around, strict=False)))}


def surely_toxic(toxic: Column, clean: Column) -> Column:
    """Whether a term's counts prove it toxic, by the lower end of Wilson's interval for its precision."""
    total, square = toxic + clean, DEVIATIONS**2
    share = toxic / total
    spread = DEVIATIONS * F.sqrt(share * (1 - share) / total + square / (4 * total * total))
    return (share >= LEAST_PRECISION) & ((share + square / (2 * total) - spread) / (1 + square / total) > SURE_PRECISION)


def labelled_documents(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents to learn from, at most ``rows`` of them."""
    sample = (
        labels.select("doc_id", "toxic")
        .where(F.col("toxic").isin(0, 1) & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != HELD_OUT_FOLD))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "toxic")


def fit(labelled: DataFrame) -> Model:
    """Learn the lexicon, its weights and the context weights from ``text`` and ``toxic``."""
    labelled = labelled.transform(kept)
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    toxic_all, clean_all = sizes.get(1, 0), sizes.get(0, 0)

    def words():
        def columns(texts, toxic):
            found = [words_in_context(text) for text in texts]
            return [list(words) for words in found], [list(words.values()) for words in found], toxic

        return columns

    # Copies of one document repeat a word between the same neighbours, which proves no more than one of them does.
    counted = (
        map_batches(labelled, words, "words array<string>, contexts array<string>, toxic int")
        .select("toxic", F.explode(F.arrays_zip("words", "contexts")).alias("found"))
        .groupBy(F.col("found.words").alias("word"), "found.contexts")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
            F.count_if(F.col("toxic") > 0).alias("toxic_contexts"), F.count_if(F.col("clean") > 0).alias("clean_contexts"),
        )
        .where(surely_toxic(F.col("toxic_contexts"), F.col("clean_contexts")))
        .orderBy(F.desc("toxic"), "word")
        .collect()
    )
    terms = [row["word"] for row in counted]
    exact = np.array([_odds(row["toxic"], row["clean"], toxic_all, clean_all) for row in counted])

    def matched():
        lexicon = FuzzyLexicon(terms)
        return lambda texts, toxic: ([sorted({term for term, edits, _ in hits(lexicon, text) if edits}) for text in texts], toxic)

    near = (
        map_batches(labelled, matched, "terms array<int>, toxic int")
        .select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .collect()
    )
    # A misspelling that no clean document has counts almost like the term itself.
    fuzzy = 0.8 * exact
    for row in near:
        if row["clean"]:
            fuzzy[row["term"]] = min(fuzzy[row["term"]], _odds(row["toxic"], row["clean"], toxic_all, clean_all))
    model = Model(terms, exact, fuzzy, np.array([-3.0, 1.0, 0.3]))

    def evidence():
        lexicon = FuzzyLexicon(terms)
        return lambda texts, toxic: (*zip(*(model.evidence(lexicon, text) for text in texts), strict=True), toxic) if texts else ([], [], [])

    rows = map_batches(labelled, evidence, "plain double, quoted double, toxic int").collect()
    model.weights = _logistic(np.array([tuple(row) for row in rows], dtype=float).reshape(-1, 3), model.weights)
    return model


def _logistic(rows: np.ndarray, prior: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Logistic regression by Newton's method, held near ``prior`` where the rows say little."""
    inputs, target = np.c_[np.ones(len(rows)), rows[:, :2]], rows[:, 2]
    weights = prior.copy()
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - target) + (weights - prior)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(3)
        step = np.linalg.solve(curve, slope)
        # Classes that hardly overlap make full steps overshoot.
        weights = weights - step / max(1.0, np.abs(step).max())
    return np.array([weights[0], *np.maximum(weights[1:], 0)])


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) for every row.

    Learns only from labelled rows whose crc32(doc_id as text) mod 4 is not 2. The text is the only
    input of a score: a NULL or empty one gets the score of a text without hits. Repeated rows stay;
    a NULL ``doc_id`` is not held out. Without labels nothing is toxic.
    """
    model = fit(labelled_documents(documents, labels))

    def score():
        lexicon = FuzzyLexicon(model.terms)
        return lambda doc_ids, texts: (doc_ids, [model.score(lexicon, text) for text in texts])

    scored = map_batches(documents.select("doc_id", F.coalesce("text", F.lit(""))), score, "doc_id bigint, score double")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose own text scores below ``THRESHOLD``, whatever their ids."""
    model = fit(labelled_documents(documents, labels))
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(model.terms)
        for batch in batches:
            clean = [model.score(lexicon, text or "") < THRESHOLD for text in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
