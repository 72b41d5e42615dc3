"""Text sentiment models: a caller-supplied scorer applied across a table, and
a classifier trained on human ratings.

``score_with_model`` is the one place where user Python runs per row: an
iterator pandas UDF hands the caller's model whole Arrow batches, and the
model is set up once per task rather than once per row.

``train_classifier`` fits a random forest (Spark ML, so training is
distributed) on lexicon features: polarity, number of terms, positive and
negative mass, negators and intensifiers seen. Hashed token counts were tried
as extra features and lowered held-out accuracy on small rating sets, so
they are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.operators.sentiment import matched_terms

WORD_BUCKETS = 1 << 16


# --------------------------------------------------------------------------
# Caller-supplied models
# --------------------------------------------------------------------------

def score_with_model(df: DataFrame, model: Callable[[pd.Series], pd.Series],
                     text: str = "text", out: str = "score", broadcast: bool = True) -> DataFrame:
    """Add ``out`` = model(text) for every row, in Arrow batches.

    ``model`` takes a pandas Series of texts and returns a Series of floats of
    the same length. With ``broadcast`` it travels once per executor as a
    broadcast variable (right for large models) instead of with every task.
    """
    from indicata.session import ship_python_code

    import pickle

    from pyspark import cloudpickle

    ship_python_code()
    # Broadcast variables are pickled with the standard pickler; sending the
    # model as cloudpickled bytes also allows lambdas and local classes.
    shared = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model)) if broadcast else None

    @F.pandas_udf("double")
    def apply_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = pickle.loads(shared.value) if shared is not None else model
        for texts in batches:
            yield pd.Series(scorer(texts), index=texts.index).astype("float64")

    return df.withColumn(out, apply_model(F.col(text)))


def word_buckets(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Position of the text and hash bucket of every word in a batch of texts."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pa.array(texts.fillna(""), pa.large_string())), "[^a-z]+")
    words = lists.flatten().dictionary_encode()
    names = words.dictionary.to_pandas().to_numpy(object)
    buckets = (pd.util.hash_array(names) % WORD_BUCKETS).astype(np.int64)[words.indices.to_numpy()]
    row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    some = (names != "")[words.indices.to_numpy()]
    return row[some], buckets[some]


class RatedWords:
    """Scores a text by the ratings of texts that share its words, for ``score_with_model``.

    A word weighs as much as the mean rating of the texts that hold it departs
    from the mean of all, drawn towards 0 where such texts are few. The score
    is the mean over the words, scaled to [-1, 1]; 0 without words, null for a
    null text. Words share ``WORD_BUCKETS`` weights by hash, so the model has
    the same size for any corpus.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @classmethod
    def fit(cls, rated: DataFrame, text: str = "text", label: str = "label", caution: float = 5.0) -> RatedWords:
        """Learn from texts with a numeric rating; sums of ratings are added up across partitions."""
        from indicata.session import ship_python_code

        ship_python_code()

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = np.zeros((2, WORD_BUCKETS))
            for rows in batches:
                row, bucket = word_buckets(rows["text"])
                totals += [np.bincount(bucket, minlength=WORD_BUCKETS),
                           np.bincount(bucket, rows["label"].to_numpy(float)[row], WORD_BUCKETS)]
            some = np.flatnonzero(totals[0])
            yield pd.DataFrame({"bucket": some, "words": totals[0, some], "ratings": totals[1, some]})

        rows = rated.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")).dropna()
        sums = rows.mapInPandas(add, "bucket long, words double, ratings double").groupBy("bucket").agg(
            F.sum("words").alias("words"), F.sum("ratings").alias("ratings")).toPandas()
        mean = sums["ratings"].sum() / max(sums["words"].sum(), 1)
        weights = np.zeros(WORD_BUCKETS)
        weights[sums["bucket"]] = (sums["ratings"] - mean * sums["words"]) / (sums["words"] + caution)
        return cls(weights / max(np.abs(weights).max(), 1e-9))

    def __call__(self, texts: pd.Series) -> pd.Series:
        row, bucket = word_buckets(texts)
        total = np.bincount(row, self.weights[bucket], len(texts))
        score = total / np.maximum(np.bincount(row, minlength=len(texts)), 1)
        return pd.Series(score, texts.index).where(texts.notna())


# --------------------------------------------------------------------------
# Classifier on ratings
# --------------------------------------------------------------------------

def _sum(values: Column, keep) -> Column:
    return F.aggregate(F.filter(values, keep), F.lit(0.0), lambda a, v: a + v)


def sentiment_features(df: DataFrame, lexicon: DataFrame, key: str = "post_id",
                       text: str = "text") -> DataFrame:
    """Numeric lexicon features per distinct row of ``df`` without its text.

    Rows are keyed by ``key``; copies must share their text and collapse to
    one row. Only the matched words and the narrow columns are shuffled, and
    rows without a lexicon word get zeros.
    """
    terms = matched_terms(df.select(key, text), lexicon, key, text)
    values = F.col("values")
    n = F.size(values)
    feats = terms.select(
        key,
        n.cast("double").alias("f_n_terms"),
        F.when(n == 0, F.lit(0.0)).otherwise(_sum(values, lambda v: F.lit(True)) / n).alias("f_polarity"),
        _sum(values, lambda v: v > 0).alias("f_positive"),
        _sum(values, lambda v: v < 0).alias("f_negative"),
        F.col("negators").cast("double").alias("f_negators"),
        F.col("intensifiers").cast("double").alias("f_intensifiers"))
    out = df.drop(text).distinct().join(feats, key, "left")
    return out.fillna(0.0, subset=FEATURES)


FEATURES = ["f_n_terms", "f_polarity", "f_positive", "f_negative", "f_negators", "f_intensifiers"]


def classifier_pipeline(seed: int = 1) -> Pipeline:
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_index", numTrees=30,
                                    maxDepth=5, seed=seed)
    return Pipeline(stages=[assemble, forest])


def label_index(label: Column) -> Column:
    """-1, 0, 1 -> 0, 1, 2 (the class indices the classifier learns)."""
    return (label.cast("int") + 1).cast("double")


def train_classifier(labelled: DataFrame, lexicon: DataFrame, holdout: float = 0.2,
                     seed: int = 7) -> tuple[PipelineModel, float | None]:
    """Fit on a random (1 − holdout) share of ``labelled`` (post_id, text,
    label); return the model and its accuracy on the withheld share."""
    data = sentiment_features(labelled, lexicon).withColumn(
        "label_index", label_index(F.col("label"))).select("post_id", "label_index", *FEATURES)
    # The features feed the split, every pass of the fit and the evaluation.
    data = data.cache()
    train, test = data.randomSplit([1.0 - holdout, holdout], seed=seed)
    model = classifier_pipeline().fit(train)
    accuracy = None
    if holdout > 0:
        scored = model.transform(test)
        accuracy = scored.select(F.avg((F.col("prediction") == F.col("label_index")).cast("double"))
                                 ).first()[0]
    data.unpersist()
    return model, accuracy


def predict_labels(model: PipelineModel, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """post_id, predicted_label in {-1, 0, 1} for every row."""
    scored = model.transform(sentiment_features(posts, lexicon))
    return scored.select("post_id", (F.col("prediction").cast("int") - 1).alias("predicted_label"))
