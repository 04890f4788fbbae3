"""Every stage of the corpus pipeline on made-up documents with missing and repeated ids, no rows, and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

CLASHING = ("copies", "copy", "starts", "needs", "n_lines", "n_removed", "score", "kept", "id", "size", "quality", "lang")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of distinct random words, so that no stage has a reason to drop any."""
    rng = random.Random(4)
    texts = ["\n".join(" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(12)) for _ in range(5)) for _ in range(40)]
    rows = [(None if i % 10 == 0 else i, text, "s", len(text)) for i, text in enumerate(texts)] + [(7, texts[7], "s", len(texts[7])), (99, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    docs.select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHING)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", " ".join(["zzzz"] * 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = stage(spark, docs, tables)
    last = name == STAGES[-1][0]
    assert sorted(kept.columns) == sorted(docs.columns)
    assert last or kept.columns == docs.columns
    own = [c for c in CLASHING if not (last and c == "copy")]
    assert kept.where(" or ".join(f"{c} is distinct from 'own {c}'" for c in own)).count() == 0
    words = docs.where("text is not null").select("doc_id", "text")
    assert words.exceptAll(kept.select("doc_id", "text")).count() == 0
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_all_stages(spark, tables):
    assert run(spark, tables).where("doc_id is null").count() >= 4
