"""Toxicity of documents by a chain of linear classifiers.

Each category has a linear model over the words of a text. The models stand in a chain: a
later one also sees the probabilities of the categories before it. In training these come
from models that have not seen the document, as they will when new documents are scored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from pitchside.workspace import staged

#: Labelled documents that are used in training at most, chosen by a hash of their id.
LABELLED = 20_000
#: Words that the models may use, those that labels depend on most, and documents of the training set that must hold each.
WORDS, LEAST_DOCS = 1 << 11, 5
FOLDS = 3
#: Weight of the penalty that keeps most words out of a model, and steps of a fit at most.
PENALTY, STEPS = 0.001, 40
LETTERS = re.compile(r"[^\W\d_]+")


def words_in(text: str | None) -> set[str]:
    """The distinct runs of letters, in lower case."""
    return set(LETTERS.findall((text or "").lower()))


@F.pandas_udf(ArrayType(StringType()))
def distinct_words(texts: pd.Series) -> pd.Series:
    # The empty word is in every text, so no vocabulary is empty.
    return texts.map(lambda text: ["", *sorted(words_in(text))])


@dataclass
class Chain:
    """Weights of the fitted models: by word, a number per category; by category, those of the earlier ones."""

    words: dict[str, np.ndarray]
    earlier: np.ndarray
    intercepts: np.ndarray
    thresholds: list[float]

    def probabilities(self, text: str | None) -> np.ndarray:
        """The probability of each category, in order."""
        sums = self.intercepts + sum(self.words[w] for w in words_in(text) & self.words.keys())
        for i in range(len(sums)):
            sums[i] = 1 / (1 + np.exp(-np.clip(sums[i] + self.earlier[i, :i] @ sums[:i], -500, 500)))
        return sums


def best_threshold(rows: DataFrame, category: str) -> float:
    """The probability, in hundredths, from which the category's F1 score is best; above 1 without any positive."""
    counts = rows.groupBy(F.floor(F.col(f"p_{category}") * 100).alias("at")).agg(F.sum(category).alias("hits"), F.count("*").alias("held"))
    steps = counts.orderBy(F.desc("at")).collect()  # at most 101 rows
    hits, held = np.cumsum([r["hits"] for r in steps]), np.cumsum([r["held"] for r in steps])
    if not hits[-1]:
        return 1.01
    return max(0.01, steps[int((hits / (hits[-1] + held)).argmax())]["at"] / 100)


def telling_words(rows: DataFrame, categories: Sequence[str]) -> list[str]:
    """The words whose documents' labels lie furthest from the average, in standard errors; the empty word comes first."""
    rates = rows.agg(*(F.avg(c).alias(c) for c in categories)).first()
    counts = rows.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("held"), *(F.sum(c).alias(c) for c in categories)).where(F.col("held") >= LEAST_DOCS)
    apart = [F.abs(F.col(c) - F.col("held") * rates[c]) / F.sqrt(F.col("held") * (rates[c] * (1 - rates[c])) + 1) for c in categories]
    best = counts.where("word <> ''").orderBy(F.desc(F.greatest(F.lit(0.0), *apart)), "word").limit(WORDS)
    return ["", *(r["word"] for r in best.collect())]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text") -> Chain | None:
    """Fits the chain on labelled documents; ``labels`` has ``id_col`` and a 0/1 column per category.

    Rows with a null label or id are left out. Of the others, at most ``LABELLED`` are used. None where
    no labelled document is found.
    """
    wanted = labels.dropna(subset=[id_col, *categories]).select(F.col(id_col).alias("label_id"), *(F.col(c).cast("int").alias(c) for c in categories))
    chosen = wanted.orderBy(F.xxhash64("label_id"), "label_id").limit(LABELLED)
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "label_id")
    rows = staged(texts.select("label_id", *categories, distinct_words("text").alias("words")))
    if rows.isEmpty():
        return None
    vocabulary = CountVectorizerModel.from_vocabulary(telling_words(rows, categories), "words", "words_found").setBinary(True)
    fold = F.pmod(F.xxhash64("label_id", F.lit("fold")), F.lit(FOLDS))
    # The training set has a bound, so few tasks serve each of the many short steps of a fit.
    rows = staged(vocabulary.transform(rows).withColumn("fold", fold).drop("words").coalesce(2))

    models: list[LogisticRegressionModel] = []
    thresholds = []
    for i, category in enumerate(categories):
        features = VectorAssembler(inputCols=["words_found", *(f"p_{c}" for c in categories[:i])], outputCol="features")
        linked = features.transform(rows).persist()
        learner = LogisticRegression(labelCol=category, regParam=PENALTY, elasticNetParam=1.0, maxIter=STEPS, tol=1e-4, family="binomial")
        models.append(learner.fit(linked))
        unseen = []
        for k in range(FOLDS):
            rest = linked.where(F.col("fold") != k)
            model = models[-1] if rest.isEmpty() else learner.fit(rest)
            scored = model.transform(linked.where(F.col("fold") == k))
            unseen.append(scored.select(*rows.columns, vector_to_array("probability")[1].alias(f"p_{category}")))
        rows = staged(unseen[0].unionByName(unseen[1]).unionByName(unseen[2]))
        linked.unpersist()
        thresholds.append(best_threshold(rows, category))

    known, count = vocabulary.vocabulary, len(models)
    size = len(known)
    weights = np.array([np.pad(m.coefficients.toArray(), (0, count - 1 - i)) for i, m in enumerate(models)])
    used = np.flatnonzero(weights[:, :size].any(axis=0))
    return Chain({known[j]: weights[:, j] for j in used}, weights[:, size:], np.array([m.intercept for m in models]), thresholds)


def with_toxicity(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``{category}_probability`` double for each category and ``rejected`` boolean.

    ``categories`` are columns of ``labels``, in the order of the chain. A document is rejected where
    the last one's probability reaches the threshold with the best F1 score on held-out documents.

    Null and empty texts have no words and are scored by the models' intercepts. Rows that repeat are
    scored alike. Columns of ``docs`` with the names of the new ones are replaced. Without any
    labelled document, probabilities are null and nothing is rejected.
    """
    names = [f"{c}_probability" for c in categories]
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in [*names, "rejected"]]
    chain = fit_chain(docs, labels, categories, id_col, text_col)
    if chain is None:
        return rows.select(*kept, *(F.lit(None).cast("double").alias(c) for c in names), F.lit(False).alias("rejected"))

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(chain.probabilities)

    scored = rows.select("row", score("text").alias("found"))
    return scored.select(
        *kept, *(F.col("found")[i].alias(c) for i, c in enumerate(names)), (F.col("found")[len(names) - 1] >= chain.thresholds[-1]).alias("rejected"))
