"""Prepare a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

``run`` applies the stages in order. Each stage works on everything that the one before it kept,
which is written to the shared folder in between, and all but the last return the columns of the
documents table as they came. The columns that a stage works with get names that the table doesn't
use, so further columns of any name pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.decontamination import is_contaminated, with_benchmark_hits
from shiftlens.llm.language_mixture import fit_document_languages, with_languages
from shiftlens.llm.mixing import mix_to_targets, weighted_targets, word_count
from shiftlens.llm.quality import fit_quality_model
from shiftlens.llm.simhash import near_duplicates, with_simhash
from shiftlens.llm.subword_classifier import with_class_probability
from shiftlens.llm.written import written
from shiftlens.sources.tables import read_table

#: A document stays if this share of it is in one language.
MIN_LANGUAGE_SHARE = 0.4


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it as long as ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if 1 not in model.classes:
        return docs
    quality = unused_name(docs, "quality")
    return with_class_probability(docs, model, 1, quality).where(F.col(quality) >= 0.5).drop(quality)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language has a fair share of.

    If no document names its language there is nothing to tell languages by, and all stay.
    """
    models = fit_document_languages(docs)
    if not models.languages:
        return docs
    languages = unused_name(docs, "languages")
    share = F.get(languages, F.lit(0))["share"]
    return with_languages(docs, models, languages).where(share >= MIN_LANGUAGE_SHARE).drop(languages)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Rows are numbered for this, as ids may be null or repeat, and written so that the numbers last.
    """
    simhash, row = unused_name(docs, "simhash"), unused_name(docs, "row")
    numbered = written(with_simhash(docs, simhash).withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered.select(F.col(row).alias("row"), F.col(simhash).alias("simhash")), "row")
    first = groups.where("row = component_id").select(F.col("row").alias(row))
    return numbered.join(first, row, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    hits = unused_name(docs, "hits")
    found = with_benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), hits)
    return found.where(~is_contaminated(hits)).drop(hits)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share of words.

    The last column, ``copy`` unless the documents have one, numbers the copies of each from 1.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("document"))
    _, targets = weighted_targets(sized.select("source", "size"))
    mixed = mix_to_targets(sized, targets).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.select("document.*", copies.alias(unused_name(docs, "copy")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for position, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, sf_dir), f"corpus-stage-{position}")
    return docs
