"""Quality score of every document, from a classifier fitted on the labelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.sampling import in_fold, labelled_sample
from shiftlens.llm.subword_classifier import SubwordClassifier, fit, with_class_probability
from shiftlens.sources.tables import read_table

#: Labelled documents that the classifier is fitted on, at most.
MAX_TRAINING_DOCUMENTS = 6000

#: One in FOLDS documents is held out of training, to measure the classifier on.
FOLDS, HELD_OUT_FOLD = 3, 1


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_DOCUMENTS) -> SubwordClassifier:
    """Learn ``labels.quality`` (1 good, 0 bad) from the labelled documents outside the held-out fold."""
    known = labels.where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD)).select("doc_id", F.col("quality").alias("label"))
    return fit(labelled_sample(documents, known, "doc_id", max_rows))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of good quality and the class it gives (doc_id, held_out, score, predicted)."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, tables_dir, "labels"))
    return with_class_probability(documents.select("doc_id", "text"), model, 1, "score").select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
