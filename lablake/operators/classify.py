"""Classifying free-text exam results from reviewer labels.

Featurisation is part of the saved pipeline (a SQL stage), so a reloaded
model labels new text exactly as it was trained.  Features come from the
normalised result only, so case and white-space runs never change a label:
word tokens, word bigrams, the first word, the shape of the whole text
(digit runs as 9, words as a, runs of words as a+: '<9,9', '9.9,9', 'a+ (a)')
and a length bucket.  A multinomial naive Bayes model learns
the labels in one aggregation pass over the labelled rows, so training cost
grows linearly with them; noisy labels are outvoted by their clean
neighbours.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.functions.text import WHITESPACE_CLASS

LABELS = ("detected", "not_detected", "inconclusive", "invalid_sample", "numeric", "comment", "empty")


def _sql_literal(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def token_sql(text_col: str = "de_resultado") -> str:
    """SQL statement adding `tokens` (array<string>) for a text column of __THIS__."""
    ws = _sql_literal(WHITESPACE_CLASS + "+")
    letters = _sql_literal(r"\p{L}+")
    non_word = _sql_literal(r"[^\p{L}\p{N}]+")
    return f"""
SELECT *, concat(
  array(concat('shape:', regexp_replace(regexp_replace(regexp_replace(__norm, '[0-9]+', '9'), '{letters}', 'a'),
                                        '(?:a )+a', 'a+'))),
  array(concat('first:', coalesce(get(__words, 0), ''))),
  transform(__words, w -> concat('w:', w)),
  CASE WHEN size(__words) >= 2
       THEN transform(sequence(1, size(__words) - 1), i -> concat('b:', __words[i - 1], ' ', __words[i]))
       ELSE array() END,
  array(concat('len:', CASE WHEN length(__norm) = 0 THEN 'zero' WHEN length(__norm) < 30 THEN 'short'
                            WHEN length(__norm) < 200 THEN 'mid' ELSE 'long' END))
) AS tokens
FROM (SELECT *, filter(split(__norm, '{non_word}'), x -> x != '') AS __words
      FROM (SELECT *, trim(regexp_replace(lower(coalesce({text_col}, '')), '{ws}', ' ')) AS __norm FROM __THIS__))
"""


def build_pipeline(smoothing: float = 0.5, num_features: int = 1 << 16) -> Pipeline:
    """Featurisation, hashing, label indexing and naive Bayes, untrained."""
    return Pipeline(stages=[
        SQLTransformer(statement=token_sql()),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True),
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="error",
                      stringOrderType="alphabetAsc"),
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=smoothing),
    ])


def fit(labelled: DataFrame, **kw) -> PipelineModel:
    """Train on rows with a non-NULL label (columns de_resultado, label)."""
    base = build_pipeline(**kw).fit(labelled.where(F.col("label").isNotNull()))
    indexer = base.stages[2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return PipelineModel(stages=[base.stages[0], base.stages[1], base.stages[3], to_label])


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """texts with a `predicted_label` column added (all input columns kept)."""
    cols = texts.columns
    return model.transform(texts).select(*cols, "predicted_label")


def accuracy(model: PipelineModel, labelled: DataFrame) -> float:
    """Share of labelled rows whose predicted label equals the reviewer label."""
    scored = predict(model, labelled.where(F.col("label").isNotNull()))
    row = scored.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else float("nan")
