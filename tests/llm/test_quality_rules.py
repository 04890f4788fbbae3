"""Text statistics against Python, and rules learned from made-up labels."""

import os
import random
import re

from pyspark.sql import functions as F

from careledger.llm import quality_rules as qr


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again)}


def test_statistics(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "\n\n a", "a " * 500, "é b|c\r\nx\r\nx\n", "𝄞# 1!"] + [
        "".join(rng.choice(("a", "b", "É ", " ", "\n", " b c d e f g h i j\n", "*")) for _ in range(rng.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = qr.text_statistics(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        assert {k: r[k] for k in statistics("")} == statistics(texts[r.doc_id]), repr(texts[r.doc_id])


def test_rules_find_two_kinds_of_bad_rows(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("c"))
    rows = rows.withColumn("bad", F.expr("int(a > 0.9 or (b <= 0.3 and c > 0.5))"))
    rules = qr.learn_rules(rows, ["a", "b", "c"])
    wrong = rows.where(qr.failed_rule(rules).isNotNull() != (F.col("bad") == 1)).count()
    assert 2 <= len(rules) <= qr.MAX_RULES and wrong < 200


def test_no_labels_no_rules(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    assert qr.apply_rules(docs, labels).first().failed_rule is None


def test_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    checked = qr.quality_verdicts(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    kept = {r.quality: r.kept for r in checked.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.3
