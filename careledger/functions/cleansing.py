"""Column expressions that clean and parse raw text cells.

Raw files carry every cell as text.  These expressions run inside Spark's
generated code on whole columns; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space stripped from both ends of a cell: the Unicode White_Space
#: characters plus the ASCII separators U+001C-U+001F, which is what
#: Python's ``str.strip()`` removes (tabs and U+3000 included).
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

#: Full-width digits and their ASCII counterparts.
_FULL_DIGITS = "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789"

#: Prefectures by their two-digit JIS X 0401 code, 01 to 47.
PREFECTURES = (
    "北海道", "青森県", "岩手県", "宮城県", "秋田県", "山形県", "福島県",
    "茨城県", "栃木県", "群馬県", "埼玉県", "千葉県", "東京都", "神奈川県",
    "新潟県", "富山県", "石川県", "福井県", "山梨県", "長野県", "岐阜県",
    "静岡県", "愛知県", "三重県", "滋賀県", "京都府", "大阪府", "兵庫県",
    "奈良県", "和歌山県", "鳥取県", "島根県", "岡山県", "広島県", "山口県",
    "徳島県", "香川県", "愛媛県", "高知県", "福岡県", "佐賀県", "長崎県",
    "熊本県", "大分県", "宮崎県", "鹿児島県", "沖縄県",
)

#: Words removed from a facility name before it is compared with
#: corporation names, in this order.
FACILITY_NAME_NOISE = ("デイサービス", "訪問介護", "施設")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space (Unicode included) at both ends; NULL stays NULL."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def clean_cell(c: str | Column) -> Column:
    """A cell as the loaders see it: NULL read as '', then stripped."""
    return strip_ws(F.coalesce(col_of(c), F.lit("")))


def is_blank(c: str | Column) -> Column:
    """True for NULL and for cells that are empty after stripping."""
    return clean_cell(c) == ""


def blank_to_null(c: str | Column) -> Column:
    """NULL when the stripped cell is empty, else the stripped cell."""
    s = clean_cell(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def raw_or_null(c: str | Column) -> Column:
    """The cell as read, or NULL when it is blank."""
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(col_of(c))


def ascii_digits(c: str | Column) -> Column:
    """Full-width digits replaced by ASCII digits."""
    return F.translate(col_of(c), _FULL_DIGITS, _ASCII_DIGITS)


def decode_prefecture(area_code: str | Column) -> Column:
    """Prefecture named by the first two characters of an area code, else ''.

    No zero padding is added: '1100' is Saitama (11), and '01100' Hokkaido.
    """
    code = F.substring(clean_cell(area_code), 1, 2)
    mapping = F.create_map(*[x for i, name in enumerate(PREFECTURES, start=1)
                             for x in (F.lit(f"{i:02d}"), F.lit(name))])
    return F.coalesce(F.try_element_at(mapping, code), F.lit(""))


def prefecture_decodes(area_code: str | Column) -> Column:
    """True when the area code starts with a code from 01 to 47."""
    code = F.substring(clean_cell(area_code), 1, 2)
    return code.isin([f"{i:02d}" for i in range(1, len(PREFECTURES) + 1)])


def parse_capacity(c: str | Column) -> Column:
    """Digits only (ASCII or full-width) as an int; anything else NULL.

    Signs, decimals, separators, words and blanks give NULL.
    """
    s = ascii_digits(clean_cell(c))
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("int"))


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(c: str | Column, to: str = "long") -> Column:
    """A decimal number in text, truncated toward zero.

    Accepts an optional sign, ASCII or full-width digits, a fraction and an
    exponent ('1e3' is 1000, '１２.５' is 12).  Thousands separators, words
    and blanks give NULL, and so does what ``to`` cannot hold.  The text is checked first, because Spark's own
    number parser accepts forms such as '1d' that a loader must refuse.
    """
    s = ascii_digits(clean_cell(c))
    # without an exponent the digits before the point are the result, however many follow
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1)
    return (F.when(whole != "", whole.try_cast("long"))
            .when(s.rlike(_NUMBER), s.try_cast("decimal(38,18)").try_cast("long"))).try_cast(to)


def parse_date(c: str | Column) -> Column:
    """A date written yyyy-MM-dd, yyyy/M/d or yyyy-MM (first of month).

    Any other text, impossible dates included, gives NULL.
    """
    s = clean_cell(c)
    iso = F.regexp_extract(s, r"^(\d{4})-(\d{2})-(\d{2})$", 0) != ""
    slash = F.regexp_extract(s, r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 0) != ""
    month = F.regexp_extract(s, r"^(\d{4})-(\d{2})$", 0) != ""

    def make(pattern: str, has_day: bool) -> Column:
        y = F.regexp_extract(s, pattern, 1).cast("int")
        m = F.regexp_extract(s, pattern, 2).cast("int")
        d = F.regexp_extract(s, pattern, 3).cast("int") if has_day else F.lit(1)
        return F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")

    return (F.when(iso, make(r"^(\d{4})-(\d{2})-(\d{2})$", True))
            .when(slash, make(r"^(\d{4})/(\d{1,2})/(\d{1,2})$", True))
            .when(month, make(r"^(\d{4})-(\d{2})$", False)))


def strip_hyphens(c: str | Column) -> Column:
    """Postal codes are stored without hyphens."""
    return F.regexp_replace(col_of(c), "-", "")


def clean_facility_name(c: str | Column) -> Column:
    """Facility name as compared with corporation names.

    Each noise word is removed everywhere, one word after the other (one
    alternation is not the same: removing a word can join the pieces of
    another), then the ends are stripped and the text lower-cased.
    """
    out = col_of(c)
    for word in FACILITY_NAME_NOISE:
        out = F.replace(out, F.lit(word), F.lit(""))
    return F.lower(strip_ws(out))
