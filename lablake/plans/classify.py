"""Classification of free-text exam results from reviewer labels."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.operators import classify
from lablake.session import work_dir
from lablake.sources.tables import read_table


def classify_result_text(spark: SparkSession, folder: str) -> DataFrame:
    """Train on reviewer labels, save the model and its held-out accuracy, label every distinct result."""
    labels = read_table(spark, folder, "result_labels")
    held_out = (F.col("label_id") % 5) == 0
    trial = classify.fit(labels.where(~held_out))
    acc = classify.accuracy(trial, labels.where(held_out))
    model = classify.fit(labels)
    out = work_dir(spark, "result-classifier")
    model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([(json.dumps({"held_out_accuracy": acc}),)], "value string") \
        .write.mode("overwrite").text(f"{out}/metrics")
    texts = read_table(spark, folder, "raw_exams").select("de_exame", "de_analito", "de_resultado").distinct()
    return classify.predict(model, texts).withColumnRenamed("predicted_label", "label")


def held_out_accuracy(spark: SparkSession, folder: str) -> float:
    """Accuracy on labels whose label_id is divisible by 5, training on the others."""
    labels = read_table(spark, folder, "result_labels")
    held_out = (F.col("label_id") % 5) == 0
    return classify.accuracy(classify.fit(labels.where(~held_out)), labels.where(held_out))
