"""The corpus pipeline over tables with nulls and repeated rows, and over an empty one."""

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import STAGES
from shiftlens.llm.written import written


@pytest.mark.parametrize("rows", ["all", "none"])
def test_stages_keep_the_columns_and_only_drop_rows(spark, tables_root, rows):
    tables = os.path.join(tables_root, "odd")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    docs = docs if rows == "all" else docs.limit(0)
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), "pipeline-test")
        if name != STAGES[-1][0]:
            assert docs.columns == columns
            assert 0.8 * before <= docs.count() <= before
            before = docs.count()
    assert {row.copy for row in docs.select("copy").distinct().collect()} == ({1, 2} if before else set())


def test_further_columns_of_any_name_pass_through(spark, tables_root):
    tables = os.path.join(tables_root, "odd")
    names = ["copy", "copies", "size", "simhash", "quality", "_quality", "languages", "_languages", "hits", "_hits", "row", "_row", "Row_", "_part", "_source"]
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).limit(300)
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    columns = docs.columns
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables), "pipeline-test")
    assert docs.columns == [*columns, "copy_"]
    rows = docs.collect()
    assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)
