"""Personal data in texts.  All addresses and numbers here are made up for the test."""

import random
import re
import time

from careledger.llm.personal_data import find_personal_data, luhn, mod_97, spans_in


def plain_kinds(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    double = lambda d: 2 * d - 9 * (d > 4)
    check = lambda s: sum(double(int(d)) if i % 2 else int(d) for i, d in enumerate(reversed(s))) % 10 == 0
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and check(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15))
    return [(kind, m.start(), m.end()) for kind, pattern, valid in rules for m in re.finditer(pattern, text) if valid(m[0])]


def test_plain_kinds(spark):
    rng = random.Random(6)
    parts = ["4111 1111 1111 1111", "a.b@c-d.org", "@", "x@y", "10.0.0.1", "1.2.3.4.5", "0010.256.1.1", "+49 (0) 30 1234567", "+1", "-",
             " ", "é𝄞", "\n", "378282246310005", "0", "7", ".", "٣", "4111-1111-1111-1112"]
    texts = [None, "", "0" * 5000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    for r in find_personal_data(docs).collect():
        found = [(s.kind, s.start, s.end) for s in r.found if s.kind not in ("iban", "national_id")]
        assert found == plain_kinds(texts[r.doc_id] or ""), texts[r.doc_id]


def test_checksums_and_context(spark):
    assert luhn("79927398713") and not luhn("79927398714")
    assert mod_97("GB82 WEST 1234 5698 7654 32") and not mod_97("GB82 WEST 1234 5698 7654 33")
    docs = spark.createDataFrame([(1, "IBAN GB82 WEST 1234 5698 7654 32."), (2, "her SSN: 123-45-6789"), (3, "part 123-45-6789")],
                                 "doc_id long, text string")
    assert {r.doc_id: [s.kind for s in r.found] for r in find_personal_data(docs).collect()} == {1: ["iban"], 2: ["national_id"], 3: []}


def test_account_numbers_end_before_the_next_word():
    for number in ("ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00",
                   "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "GB82WEST12345698765432"):
        for after in ("", " BIC", " EUR 50", " 2026", " 7", ", 2026", " ABCD 1234"):
            found = [(s["start"], s["end"]) for s in spans_in(f"to {number}{after}") if s["kind"] == "iban"]
            assert found == [(3, 3 + len(number))], (number, after)


def test_long_runs_take_linear_time():
    digits, letters = "1" * 2_000_000, "x" * 2_000_000
    text = f"{digits} {letters} + - a.b@c-d.org {letters}@ 10.0.0.1 {digits}"
    start = time.perf_counter()
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in spans_in(text)]
    assert found == [("email", "a.b@c-d.org"), ("ip", "10.0.0.1")]
    assert time.perf_counter() - start < 30
