"""Toxicity scores from many weak voters.

Each voter knows one beginning of words that toxic texts have, or have often, and others
hardly do; more voters look at patterns such as shouting. A generative model estimates how reliable the
voters are and how much they repeat each other, from how their votes fall together. Its
posterior labels train a linear classifier, which scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

#: Labelled documents that voters and classifier are learned from, at most.
LEARNED_ROWS = 20_000
#: Voters with a beginning of words, at most.
LEXICON = 300
#: How often a given label is taken to be right.
LABEL_ACCURACY = 0.95
#: Letters of the beginnings; shorter words aren't looked at.
STEMS = (4, 5, 6)
#: A beginning is frequent in a text that has it twice or more, and in one of so many words.
FREQUENT = 200
_WORD = re.compile(r"[^\W\d_]{4,}")

#: Patterns that vote as well: doubled marks, capitals in a row, a repeated word.
PATTERNS = [re.compile(r"[!?]{2}"), re.compile(r"[A-Z]{4,} [A-Z]{4,}"), re.compile(r"\b(\w{4,}) \1\b")]


def stems(words: list[str], n_words: int) -> set[str]:
    """The beginnings of words, and those that are frequent among ``n_words`` once more with a
    plus: what chance spells now and then in clean texts is telling where it recurs."""
    times = Counter(word[:n] for word in words for n in STEMS if len(word) >= n)
    return {*times, *(stem + "+" for stem, k in times.items() if k > 1 and k * FREQUENT >= n_words)}


class Voters:
    """Votes of a lexicon of word beginnings, of the patterns and, as the last voter, of any
    part of the lexicon."""

    def __init__(self, lexicon: list[str]):
        self.lexicon = lexicon
        self.place = {stem: i for i, stem in enumerate(lexicon)}
        self.short = {stem[: STEMS[0]] for stem in lexicon}

    def votes(self, text: str) -> set[int]:
        """The numbers of the voters that find something."""
        words, short = _WORD.findall(text.lower()), self.short
        likely = [word for word in words if word[: STEMS[0]] in short]
        out = {self.place[stem] for stem in stems(likely, len(words)) if stem in self.place}
        if out:
            out.add(len(self) - 1)
        return out | {len(self.lexicon) + i for i, pattern in enumerate(PATTERNS) if pattern.search(text)}

    def __len__(self) -> int:
        return len(self.lexicon) + len(PATTERNS) + 1


@dataclass
class LabelModel:
    """How often each voter speaks up on clean and on toxic texts, and the weight that its
    correlation with the others leaves it. A silent voter abstains, but the last one, which
    speaks for the whole lexicon, counts either way."""

    prior: float
    rates: np.ndarray
    weights: np.ndarray

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Probability of each row to be toxic, its label being one more vote."""
        spoken = np.log(self.rates[1] / self.rates[0]) * self.weights
        silent = np.log((1 - self.rates[1, -1]) / (1 - self.rates[0, -1]))
        logit = np.log(self.prior / (1 - self.prior)) + votes @ spoken + (1 - votes[:, -1]) * silent
        logit += (2 * labels - 1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_label_model(votes: np.ndarray, labels: np.ndarray, steps: int = 30) -> LabelModel:
    """Expectation maximisation, starting from the given labels.

    What two voters have in common beyond the label counts as correlation; a voter's weight
    is divided by the sum of its correlations."""
    belief = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(steps):
        sides = np.stack([1 - belief, belief])
        rates = (sides @ votes + 0.5) / (sides.sum(1, keepdims=True) + 1)
        rest = votes - sides.T @ rates
        scale = np.sqrt((rest**2).mean(0)) + 1e-9
        common = np.clip((rest.T @ rest) / len(votes) / np.outer(scale, scale), 0, 1)
        weights = 1 / np.maximum(1, np.where(common > 0.1, common, 0).sum(0))
        model = LabelModel(float(np.clip(belief.mean(), 0.001, 0.999)), rates, weights)
        belief = model.posterior(votes, labels)
    return model


def fit_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 0.05, steps: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the bias."""
    x = np.column_stack([votes, np.ones(len(votes))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + penalty * weights
        curve = (x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_toxicity(docs: DataFrame, labelled: DataFrame, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns and ``score`` (0 to 1) of every row of ``docs`` (text and others).

    ``labelled`` (doc_id, text, toxic) holds the documents to learn from; rows without a
    label are left out. A null text scores like an empty one. Without labels of both kinds
    every score is the share of toxic labels, or 0.
    """
    sample = labelled.where("toxic is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = cut_lineage(sample.orderBy(F.xxhash64("doc_id", "text")).limit(LEARNED_ROWS))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = _WORD.findall(text.lower())
                counts[label].update(stems(words, len(words)))
        for label, counter in enumerate(counts):
            yield pa.RecordBatch.from_pydict({"stem": pa.array(counter.keys(), pa.string()), "toxic": pa.array([label] * len(counter), pa.int32()), "n": pa.array(counter.values(), pa.int64())})

    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_rows = totals.get(1, 0), sum(totals.values())
    if not 0 < n_toxic < n_rows:
        return docs.select(*carried, F.lit(n_toxic / n_rows if n_rows else 0.0).alias("score"))
    frequent = sample.mapInArrow(tally, "stem string, toxic int, n long").groupBy("stem").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean")
    )
    telling = (F.col("toxic") >= max(3, 0.02 * n_toxic)) & (F.col("toxic") >= 19 * F.col("clean"))
    frequent = frequent.where(telling).orderBy(F.desc("toxic"), "stem").limit(LEXICON).collect()
    voters = Voters([r["stem"] for r in frequent])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [sorted(voters.votes(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(votes, pa.list_(pa.int32()))], ["toxic", "votes"])

    cast = sample.mapInArrow(vote, "toxic int, votes array<int>").collect()
    votes = np.zeros((len(cast), len(voters)))
    for row, found in enumerate(cast):
        votes[row, found["votes"]] = 1
    labels = np.array([r["toxic"] for r in cast])
    model = fit_label_model(votes, labels)
    weights = fit_classifier(votes, model.posterior(votes, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([weights[-1] + weights[list(voters.votes(text or ""))].sum() for text in batch["text"].to_pylist()])
            scores = pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in carried], scores], [*carried, "score"])

    kinds = dict(docs.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in carried)
    return docs.select(*dict.fromkeys([*carried, "text"])).mapInArrow(score, f"{schema}, score double")
