"""Token alignment against a token-by-token merge of both encodings."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from careledger.llm.token_alignment import LONG_SPACE, byte_vocabulary, common_ends, diagonals, document_alignments

#: Null and empty texts, repeated rows, special strings, a character that one vocabulary turns into a space.
TEXTS = [
    (1, "The cat sat on the mat, and the dog sat on the cat."), (2, None), (3, ""), (4, " "), (5, "<s>a</s> <|endoftext|>\x00"),
    (6, "a▁b"), (7, "介護サービス 🙂 naïve\n\n\tcafé  1234567"), (8, "word " * 3000), (8, "word " * 3000), (None, "the the the"),
    (9, "x" * 5000 + " " * 3000 + "y")]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def merged(text, plain, model, pieces):
    """Groups of one text, walking through both lists of tokens."""
    a, b = plain.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)
    bytes_b = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, model.id_to_piece(b), strict=True)]
    if b"".join(bytes_b) != f" {text}".encode():
        return []
    groups, at, end_b, k = [([], [])], 0, 0, 0
    for i in a:
        at += len(pieces[i])
        groups[-1][0].append(i)
        while end_b < at:
            groups[-1][1].append(b[k])
            end_b, k = end_b + len(bytes_b[k]), k + 1
        if end_b == at:
            groups.append(([], []))
    # a token of the second list that goes on belongs to the group that is open
    return groups[:-1]


def test_documents_equal_a_plain_merge(spark, scratch_dir, files):
    spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, n_a string").write.parquet(f"{scratch_dir}/documents.parquet")
    plain, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    plain.encode_special_tokens = True
    pieces = byte_vocabulary(files[0]).pieces.to_pylist()
    groups = [merged(text, plain, model, pieces) if text else [] for _, text in TEXTS]
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = []
    for (doc_id, _), own in zip(TEXTS, groups, strict=True):
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        links = [(a[-1], b[-1]) for a, b in own]
        expected.append((doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
                         sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                         sha256(listed.encode()).hexdigest() if own else ""))
    found = [tuple(row) for row in document_alignments(spark, scratch_dir).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert expected[5][1] == 0 < expected[4][1]


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_alignments(spark, scratch_dir).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_find_the_same_common_ends(size):
    rng = np.random.default_rng(size)
    for _ in range(50):
        a, b = (np.unique(rng.integers(1, 60, rng.integers(0, 40))) for _ in range(2))
        at_a, at_b = common_ends(a, b, size)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
        pieces = np.diff(np.add(*diagonals(a, b, size)))
        assert all(pieces[:-1] == size) and pieces.sum() == len(a) + len(b)


def test_both_encoders_agree_beyond_very_long_white_space(files):
    vocabulary = byte_vocabulary(files[0])
    text = "one  two" + " \n" * 1_000_000 + "three"
    assert LONG_SPACE.search(text)
    _, data = vocabulary.tokens([text, "one"])
    assert data == f" {text} one".encode()
    plain = Tokenizer.from_file(files[0])
    assert vocabulary.encode([text[:3000]])[0] == plain.encode(f" {text[:3000]}").ids
