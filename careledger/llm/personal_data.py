"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Places are counted in code points, from 0, with exclusive ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT = 40
#: Spans of kinds that need context are reported from this score on.
LEAST_SCORE = 0.5
#: Characters before the @ of a mail address.
MAILBOX = "[A-Za-z0-9._%+-]++"


def luhn(text: str) -> bool:
    """Check digit of payment cards; separators are ignored."""
    digits = [int(c) for c in text if c in "0123456789"]
    return sum(digits[-1::-2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) % 10


def mod_97(text: str) -> bool:
    """Check digits of international bank account numbers."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


#: Characters of an account number by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers as long as their country has them, so that what follows is no part of them; other codes: any length."""
    listed = {size: codes.replace(" ", "|") for size, codes in ACCOUNT_LENGTHS.items()}
    exact = [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{size // 4 - 1}}}" + rf"\x20?[A-Z0-9]{{{size % 4}}}" * (size % 4 > 0)
             for size, codes in listed.items()]
    other = rf"(?!{'|'.join(listed.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*exact, other])})\b"


def _digits(text: str) -> int:
    return sum(c in "0123456789" for c in text)


class Kind(NamedTuple):
    """A kind of personal data: only texts with ``needs`` are searched; ``score`` counts before context.

    A pattern that begins with a run of any length also matches the run alone, for
    ``valid`` to refuse: where the run's start fits nothing, no later character of it
    does, and a long run is passed over at once.
    """

    name: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    needs: str
    score: float
    context: re.Pattern


def _words(*words: str) -> re.Pattern:
    return re.compile("|".join(words), re.IGNORECASE)


KINDS = (
    Kind("email", re.compile(rf"{MAILBOX}(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"), lambda s: "@" in s, "@", 0.9,
         _words("mail", "contact", "write to")),
    Kind("ip", re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
         lambda s: "." in s and all(int(x[-4:]) < 256 and len(x.lstrip("0")) < 4 for x in s.split(".")),
         ".", 0.7, _words("ip", "address", "host", "server")),
    Kind("card", re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda s: 13 <= _digits(s) <= 19 and luhn(s), "", 0.8,
         _words("card", "visa", "payment", "credit")),
    Kind("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda s: 9 <= _digits(s) <= 15, "+", 0.7,
         _words("phone", "call", "tel", "mobile")),
    Kind("iban", re.compile(_account_pattern()),
         lambda s: 15 <= len(s.replace(" ", "")) <= 34 and mod_97(s), "", 0.8, _words("iban", "account", "bank", "konto")),
    Kind("national_id", re.compile(r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b"), lambda _: True, "-", 0.3,
         _words("ssn", "social security", "tax id")),
)


def spans_in(text: str) -> list[dict]:
    """Personal data in one text, in the order of ``KINDS`` and then of place."""
    found = []
    for kind in KINDS:
        if kind.needs not in text:
            continue
        for match in kind.pattern.finditer(text):
            if kind.valid(match[0]):
                start, end = match.span()
                near = kind.context.search(text, max(0, start - CONTEXT), start) or kind.context.search(text, end, end + CONTEXT)
                score = min(1.0, kind.score + 0.3 * bool(near))
                if score >= LEAST_SCORE:
                    found.append({"kind": kind.name, "start": start, "end": end, "score": score})
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text: ``doc_id, found``, an array of ``kind, start, end, score``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Mail and
    network addresses, payment cards, phone numbers and bank accounts are
    reported with or without context, national ids only near words that name
    them.  Null and empty texts have none.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_in(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, found array<struct<kind:string,start:int,end:int,score:double>>")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the stored documents: counts by kind, a digest of the plain kinds, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    plain = [kind.name for kind in KINDS[:4]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind.name) for kind in KINDS),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
