"""Document probabilities against a walk through every segmentation."""

import math
import os
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from careledger.llm import lattice_model as lm


@pytest.fixture(scope="module")
def tokenizer():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def test_word_scores_add_up_all_segmentations(tokenizer):
    lattice = lm.build_lattice(tokenizer, {i: i % 97 for i in range(32_000)}, 10)
    look = lambda piece, table: float(lm._look_up(lm._hashes([piece]), table)[0])

    def ways(rest):
        if not rest:
            return 1.0
        return sum(math.exp(look(rest[:k], lattice.inner)) * ways(rest[k:]) for k in range(1, len(rest) + 1))

    for word in ("a", "the", "letters", "größe", "\U0001f600x"):
        data = word.encode()
        expected = math.exp(lattice.empty) * ways(data) + sum(
            math.exp(look(data[:k], lattice.first)) * ways(data[k:]) for k in range(1, len(data) + 1))
        found = lm.word_scores(np.frombuffer(data, np.uint8), np.array([0]), np.array([len(data)]), lattice)
        assert math.isclose(found[0], math.log(expected), rel_tol=1e-9)


def test_word_model_equals_its_formula(spark, tokenizer):
    texts = ["a b a", "B  c\n", None, "", "x " * 3000, "ünd a", "new words here a"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, name int")
    found = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") < 6, tokenizer).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    seen = [w for row in tokens[:6] for w in row]
    for i, row in enumerate(tokens):
        base = sum(math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in row)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(row), sum(w in seen for w in row), len(seen))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_without_training_rows(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm.score_texts(docs, F.lit(False), tokenizer).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0
    assert lm.score_texts(docs.limit(0), F.lit(True), tokenizer).count() == 0
