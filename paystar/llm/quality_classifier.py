"""Learned text quality: a linear score fitted to preference pairs.

Every pair holds a text marked good and one marked poor. Bradley-Terry takes
the chance that the first is preferred as the logistic function of the
difference of their scores, so the weights come from logistic regression on
feature differences. The pass mark is the quantile of the scores at which the
labelled documents split in the shares of their labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.quality_rules import text_figures
from paystar.session import materialize

PASS_SCORE = 0.3
PAIRS_PER_ROW = 5
ROWS_OF_RARER_LABEL = 50  # in each group that pairs are drawn from, on average
RIDGE = 1e-3


def _features() -> dict[str, Column]:
    """Bounded features, so that one odd value cannot carry a score."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))

    def share(value: Column, of: Column, top: float = 1.0) -> Column:
        return F.least(value / of, F.lit(top))

    return {
        "words": F.least(F.log1p("n_words"), F.lit(12.0)),
        "few_words": (F.col("n_words") < 5).cast("double"),
        "word_chars": share(F.col("word_chars"), words, 15.0),
        "symbols": share(F.col("n_symbols"), words),
        "symbols_present": share(F.col("n_symbols"), words, 0.05) * 20,
        "stop_words": share(F.col("n_stop_words"), words, 0.5),
        "repeated_lines": share(F.col("n_dup_lines"), F.greatest(F.col("n_lines"), F.lit(1))),
        "repeated_words": share(F.col("n_repeat_words"), words),
        "capitals": share(F.col("n_capitals"), chars),
        "exclamations": share(F.col("n_exclamations"), words, 0.5),
    }


def text_features(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and an array ``features`` per row; NULL texts count as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    marked = docs.select(
        *keys,
        body.alias(text),
        F.regexp_count(body, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(body, F.lit("!")).alias("n_exclamations"),
    )
    figures = text_figures(marked, text, (*keys, "n_capitals", "n_exclamations"))
    return figures.select(*keys, F.array(*[f.cast("double") for f in _features().values()]).alias("features"))


def _features_of(docs: DataFrame, key: str) -> DataFrame:
    return docs.select(key, "features") if "features" in docs.columns else text_features(docs, keys=(key,))


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    pass_mark: float

    def margin(self) -> Column:
        """The weighted sum over a column ``features``."""
        return sum((F.col("features")[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self) -> Column:
        """0 to 1, over a column ``features``; PASS_SCORE at the pass mark."""
        shift = float(np.log(PASS_SCORE / (1 - PASS_SCORE))) - self.pass_mark
        return 1 / (1 + F.exp(-(self.margin() + shift)))


def _preferences(rows: DataFrame, scale: list[float], groups: int) -> DataFrame:
    """Pairs of a good and a poor text: ``diff``, the first's scaled features less
    the second's, and ``preferred``, 1 where the first is the good one.

    Rows are dealt by a hash into small groups that hold both labels. Each group
    makes PAIRS_PER_ROW pairs for each of its rows, and every row takes part.
    """

    def pair(group: pd.DataFrame) -> pd.DataFrame:
        features, good = np.array(group["features"].tolist()) / scale, group["_good"].to_numpy()
        better, worse = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
        if not len(better) or not len(worse):
            return pd.DataFrame({"diff": [], "preferred": []})
        draw, n = np.random.default_rng(7), PAIRS_PER_ROW * len(group)
        dealt = [np.concatenate([draw.permutation(side) for _ in range(-(-n // len(side)))])[:n] for side in (better, worse)]
        good_first = np.arange(n) % 2
        diff = (features[dealt[0]] - features[dealt[1]]) * (2 * good_first - 1)[:, None]
        return pd.DataFrame({"diff": list(diff), "preferred": good_first.astype(float)})

    group = F.pmod(F.xxhash64(F.lit("pairs"), "_key"), F.lit(groups))
    return rows.groupBy(group).applyInPandas(pair, "diff array<double>, preferred double")


def _pass_mark(margins: DataFrame, n_poor: int, n: int) -> float:
    """The quantile of all margins at which the rows split in the shares of their labels."""
    share = n_poor / n
    below = margins.agg(F.percentile_approx("margin", share, 100_000)).first()[0]
    higher = F.col("margin") > below
    above, n_higher = margins.agg(F.min(F.when(higher, F.col("margin"))), F.count_if(higher)).first()
    # Equal margins may reach past the split; it then lies on them.
    return below if n_higher < n - n_poor else below + (1 - share) * (above - below)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Fit on every document with a label 0 or 1; NULL labels are left out.

    ``docs`` are documents or, to compute them only once, their stored ``text_features``.
    Only sums over the rows reach the Spark driver, so labels may grow with the documents.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_good"))
    marked = _features_of(docs, key).withColumnRenamed(key, "_key")
    rows = materialize(marked.join(known, "_key"))
    width = len(_features())
    spread = [F.stddev_pop(F.col("features")[i]) for i in range(width)]
    n, n_good, *scale = rows.agg(F.count("*"), F.sum("_good"), *spread).first()
    n_good = n_good or 0
    if n_good in (0, n):  # nothing to compare: every text passes
        return QualityModel((0.0,) * width, 0.0)
    scale = [s + 1e-9 for s in scale]
    pairs = _preferences(rows, scale, max(1, min(n_good, n - n_good) // ROWS_OF_RARER_LABEL))
    pairs = materialize(pairs).withColumn("diff", array_to_vector("diff"))
    logistic = LogisticRegression(
        featuresCol="diff", labelCol="preferred", fitIntercept=False, standardization=False, regParam=RIDGE
    )
    weights = tuple(float(w / s) for w, s in zip(logistic.fit(pairs).coefficients, scale, strict=True))
    model = QualityModel(weights, 0.0)
    return QualityModel(weights, _pass_mark(rows.select(model.margin().alias("margin")), n - n_good, n))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` (documents or their ``text_features``): key,
    score (0 to 1, higher is better) and predicted (1 from PASS_SCORE on). Empty
    and NULL texts are scored too."""
    scored = _features_of(docs, key).select(key, model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))
