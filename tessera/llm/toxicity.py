"""Toxicity by a weighted lexicon.

Texts are folded first: letters that look like Latin ones, and digits used as
letters, become the letters they stand for, and everything else a space.  An
Aho-Corasick automaton then finds all terms in one pass.  A term is a word or the
beginning of words; its weight is the log odds of toxic against clean texts.  Hits
inside an exception phrase do not count.  The summed weight is set against the
text's length by a two-feature logistic curve.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_fold, sampled, stored, table

#: About how many labelled texts of either kind a lexicon is learned from.
TRAINING_ROWS = 10_000

#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "sore loser", "stupid simple")

#: Cyrillic and Greek letters and the Latin ones they look like.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһкмтвнαεορτυικνχ", "aeopcyxijsdhkmtbhaeoptuiknx", strict=True))

#: Digits and signs that stand for letters.
SUBSTITUTES = dict(zip("0134578@", "oieastba", strict=True))

#: Lengths of the word beginnings that can become terms.
SHORTEST, LONGEST = 4, 9

#: A term's least log odds, and its least likelihood ratio against chance.
LEAST_ODDS, LEAST_EVIDENCE = 2.5, 22.0

#: In so many toxic texts a term has to occur, however many there are.
LEAST_TEXTS = 3


class _Folding(dict):
    """A translation table that fills itself: look-alikes, lower case, and spaces for the rest."""

    def __missing__(self, code: int) -> str:
        letter = chr(code).lower()
        letter = HOMOGLYPHS.get(letter, SUBSTITUTES.get(letter, letter))
        self[code] = letter if letter.isalpha() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    return f" {text.translate(_FOLDING)} "


def _terms(text: str) -> set[str]:
    """Word beginnings (a space, then letters) and whole words (a space on both sides)."""
    words = set(fold(text).split())
    found = {f" {w} " for w in words if len(w) > 2}
    return found.union(f" {w[:n]}" for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1))


def _document_counts(docs: DataFrame) -> DataFrame:
    """In how many texts each term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(_terms(text or ""))
                if len(found) > 500_000:
                    yield pd.DataFrame({"term": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    return docs.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    curve: tuple[float, float, float] = (1.0, -0.1, -1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        for term, weight in self.lexicon.items():
            found.add_word(term, (len(term), weight))
        found.make_automaton()
        return found


def measure(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """The logs of a text's summed term weight and of its length.

    Of terms that begin at one place the heaviest counts; an exception phrase
    cancels the hits that begin inside it.
    """
    folded = fold(text)
    hits: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight:
                hits[start] = max(weight, hits.get(start, 0.0))
            else:
                excepted.append((start, end))
    total, excepted, reached = 0.0, sorted(excepted, reverse=True), 0
    for at in sorted(hits):
        while excepted and excepted[-1][0] <= at:
            reached = max(reached, excepted.pop()[1])
        if at >= reached:
            total += hits[at]
    return math.log1p(total), math.log1p(len(folded))


def _evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """The likelihood ratio (G) of a term's counts against one that ignores the label."""
    part = lambda seen, n: seen * math.log(seen * (n_toxic + n_clean) / (n * (toxic + clean))) if seen else 0.0
    return 2 * (part(toxic, n_toxic) + part(clean, n_clean))


def _odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def _telling_terms(toxic: DataFrame, clean: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Terms that odds and evidence both admit, with their toxic and clean texts: (term, n, n_clean)."""

    def admit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = ((t, c, n_toxic, n_clean) for t, c in zip(batch["n"].tolist(), batch["n_clean"].tolist(), strict=True))
            yield batch[np.array([_odds(*c) > LEAST_ODDS and _evidence(*c) > LEAST_EVIDENCE for c in counts], bool)]

    often = _document_counts(toxic).where(F.col("n") >= LEAST_TEXTS)
    both = often.join(_document_counts(clean).withColumnRenamed("n", "n_clean"), "term", "left").fillna(0, ["n_clean"])
    return both.mapInPandas(admit, "term string, n long, n_clean long")


def _choose(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Terms with their log odds; a longer one only where it says clearly more than its beginning.

    So many terms are tried that odds alone would admit words that occur in a few
    toxic texts by chance; the evidence has to outweigh that.
    """
    chosen: dict[str, float] = {}
    for term in sorted(toxic, key=lambda t: (len(t), t)):
        seen = clean.get(term, 0)
        odds = _odds(toxic[term], seen, n_toxic, n_clean)
        shorter = max((chosen[term[:n]] for n in range(2, len(term)) if term[:n] in chosen), default=0.0)
        if odds > max(LEAST_ODDS, shorter + 0.7) and _evidence(toxic[term], seen, n_toxic, n_clean) > LEAST_EVIDENCE:
            chosen[term] = odds
    return chosen


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, exceptions: Sequence[str] = EXCEPTIONS
) -> ToxicityModel:
    """Learn a lexicon and its curve from texts (doc_id, text) and labels (doc_id, toxic: 0 or 1).

    About ``max_rows`` labels of each kind are used, chosen by a hash of doc_id.
    Rows without a label teach nothing.  Without toxic or without clean rows the
    lexicon is empty.
    """
    sizes = {r["toxic"]: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    share = lambda kind: min(1.0, max_rows / max(1, sizes.get(kind, 0)))
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel({}, exceptions)
    picked = lambda kind: (F.col("toxic") == kind) & sampled(F.col("doc_id"), share(kind))
    chosen = labels.where(picked(0) | picked(1)).select("doc_id", "toxic")
    # about twice max_rows small rows, so every task can hold them and no text moves
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    toxic, clean = (texts.where(F.col("toxic") == kind) for kind in (1, 0))
    n_toxic, n_clean = (max(1, round(sizes.get(k, 0) * share(k))) for k in (1, 0))
    # so few terms pass that they can be held here
    found = _telling_terms(toxic, clean, n_toxic, n_clean).collect()
    seen = ({r["term"]: r[n] for r in found} for n in ("n", "n_clean"))
    model = ToxicityModel(_choose(*seen, n_toxic, n_clean), exceptions)

    def points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            found = [measure(t or "", automaton) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "w": [x[0] for x in found], "n": [x[1] for x in found]})

    sample = toxic.unionByName(clean).select("toxic", "text").mapInPandas(points, "toxic int, w double, n double").toPandas()
    weight = np.where(sample["toxic"] == 1, 1 / share(1), 1 / share(0))
    return ToxicityModel(model.lexicon, exceptions, _fit_curve(sample[["w", "n"]].to_numpy(), sample["toxic"].to_numpy(), weight))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small ridge."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * w
        w = w - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(map(float, w))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 (higher: more likely toxic) of a whole text; null is scored as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        a, b, c = model.curve
        for texts in batches:
            z = ((w, n) for w, n in (measure(t or "", automaton) for t in texts))
            yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, a * w + b * n + c)))) for w, n in z], dtype="float64")

    return score(text)


def predicted_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = learn_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
