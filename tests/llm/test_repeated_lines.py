"""Removal of repeated line runs against a search from every line."""

import random

import pytest

from careledger.llm.repeated_lines import cut_repeated_lines


def brute_force(rows, least_words):
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        if text is None:
            found[doc_id] = (None, 0, 0)
            continue
        lines = text.split("\n")
        filled = [k for k, line in enumerate(lines) if line.split()]
        gone = set()
        for i in range(len(filled)):
            for j in range(i, len(filled)):
                run = tuple(lines[k] for k in filled[i:j + 1])
                if sum(len(line.split()) for line in run) >= least_words:
                    if run in seen:
                        gone |= set(range(filled[i], filled[j] + 1))
                    seen.add(run)
        found[doc_id] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(filled), len(gone & set(filled)))
    return found


@pytest.mark.parametrize("least_words", [1, 4, 11])
def test_kept_lines_equal_brute_force(spark, least_words):
    rng = random.Random(8)
    lines = [" ".join(rng.choice("abc") for _ in range(rng.choice((1, 1, 2, 5, 12)))) for _ in range(9)] + ["", " "]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 25))) for _ in range(60)]
    texts += [None, "", "\n", "a\n\n", texts[0], texts[1], texts[1], "a\n" * 300]
    rows = list(zip(rng.sample(range(-9, 10**6), len(texts)), texts, strict=True))
    docs = spark.createDataFrame([(t, i, 7, None) for i, t in rows], "text string, doc_id long, n_lines int, extra string")
    found = cut_repeated_lines(docs, least_words)
    assert found.columns == ["text", "doc_id", "extra", "n_lines", "n_removed"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()} == brute_force(rows, least_words)


def test_short_last_lines_of_a_copy_go_too(spark):
    text = "\n".join(" ".join(f"{name}{k}" for k in range(n)) for name, n in (("a", 40), ("b", 20), ("c", 2)))
    docs = spark.createDataFrame([(1, text), (2, f"{text}\nown line")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in cut_repeated_lines(docs).collect()} == {1: text, 2: "own line"}


def test_rows_that_repeat_an_id(spark):
    text, other = "\n".join("ab" * 150), "\n".join("cd" * 40)
    docs = spark.createDataFrame([(1, text)] * 3 + [(2, other), (2, f"own\n{other}"), (3, other)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_lines, r.n_removed) for r in cut_repeated_lines(docs, 200).collect())
    assert found == [(1, 300, 298)] * 3 + [(2, 80, 0), (2, 81, 0), (3, 80, 0)]
    found = [r.text for r in cut_repeated_lines(docs.where("doc_id > 1"), 80).collect()]
    assert sorted(map(len, found)) in ([0, 3, len(other)], [0, 0, len(other) + 4])


def test_empty_table(spark):
    assert cut_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_lines_of_two_letters_stay_apart(spark):
    # texts whose sums of powers agree modulo 2 ** 64
    one = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    rows = [(1, one), (2, one.translate({97: "b", 98: "a"})), (3, one)]
    found = cut_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 1)
    assert {r.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: 0, 3: 1}
