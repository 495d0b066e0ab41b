"""Personal data replaced by pseudonyms of the same format.

Addresses, numbers and dates are found by their format and checked (card and
account checksums, octets, calendar dates), then permuted within the set of all
values of that format by a keyed Feistel network. Equal values get equal
pseudonyms in every document, so links between documents survive; without the
key they cannot be traced back, with it they can.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from math import prod
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .common import add_columns, read_table

KINDS = ["email", "ip", "iban", "card", "phone", "ssn", "date"]
ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31
# What a character may turn into. Letters and digits of other scripts have alphabets of their own (see ``_alphabet``).
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâäçèéêëíîïñóôöùúûü", "ÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ"]
_ALPHABET = {c: a for a in ALPHABETS for c in a}

_FOUND = re.compile(
    r"(?P<email>[\w.%+-]*[^\W_][\w%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<date>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]|\.\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w))"
    r"|(?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]))",
)


@lru_cache(maxsize=None)
def _alphabet(c: str) -> str | None:
    """The characters that may stand for ``c``; None if it is no letter or digit.

    In scripts not listed they are those of the same kind (capital, small, other)
    in the same 256 code points, so a name stays in its script.
    """
    if not c.isalnum() or c in _ALPHABET:
        return _ALPHABET.get(c)
    start = ord(c) & ~255
    near = (chr(x) for x in range(start, start + 256))
    return "".join(x for x in near if x.isalnum() and x not in _ALPHABET and category(x) == category(c))


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _feistel(self, x: int, size: int, about: str, back: bool) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        rounds = range(ROUNDS)[::-1] if back else range(ROUNDS)
        while True:  # values outside the set are permuted again until they fall inside
            left, right = x >> half, x & mask
            for r in rounds:
                seen = left if back else right
                mixed = blake2b(f"{about}:{size}:{r}:{seen}".encode(), key=self.key).digest()
                f = int.from_bytes(mixed, "big") & mask
                left, right = (right ^ f, left) if back else (right, left ^ f)
            x = left << half | right
            if x < size:
                return x

    def move(self, x: int, size: int, about: str, back: bool = False) -> int:
        """Another number below ``size``; never ``x`` itself unless it is the only one."""
        placed = self._feistel(x, size, about, False)
        return self._feistel((placed + (-1 if back else 1)) % size, size, about, True)


def _luhn(digits: str) -> int:
    """Check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _permute_text(text: str, permutation: Permutation, about: str, back: bool) -> str:
    """Each letter and digit becomes another of its alphabet; everything else stays."""
    sets = [_alphabet(c) for c in text]
    x = 0
    for c, a in zip(text, sets):
        if a:
            x = x * len(a) + a.index(c)
    shape = "".join(c if not a else str(ALPHABETS.index(a)) if a in ALPHABETS else a[0] for c, a in zip(text, sets))
    x = permutation.move(x, prod(len(a) for a in sets if a), f"{about}:{shape}", back)
    out = list(text)
    for k in range(len(text) - 1, -1, -1):
        if sets[k]:
            x, digit = divmod(x, len(sets[k]))
            out[k] = sets[k][digit]
    return "".join(out)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its letters and digits replaced one by one."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def pseudonym(kind: str, value: str, permutation: Permutation, back: bool = False) -> str | None:
    """The value that stands for ``value``, or None if it is not a valid one of its kind."""
    digits = "".join(c for c in value if c.isalnum())
    if kind == "email":
        name, _, host = value.partition("@")
        return f"{_permute_text(name, permutation, kind, back)}@{host}"
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255:
            return None
        x = permutation.move(int.from_bytes(bytes(octets), "big"), 1 << 32, kind, back)
        return ".".join(map(str, x.to_bytes(4, "big")))
    if kind == "iban":
        country, account = digits[:2], digits[4:]
        if _iban_check(country, account) != digits[2:4]:
            return None
        account = _permute_text(account, permutation, f"{kind}:{country}", back)
        return _refill(value, country + _iban_check(country, account) + account)
    if kind == "card":
        if _luhn(digits[:-1]) != int(digits[-1]):
            return None
        body = _permute_text(digits[:-1], permutation, kind, back)
        return _refill(value, f"{body}{_luhn(body)}")
    if kind == "date":
        parts = re.split(r"[-/.]", value)
        year_first = len(parts[0]) == 4
        year, month, day = parts if year_first else parts[::-1]
        month_first = not year_first and int(month) > 12  # no day-first date, but maybe a month-first one
        if month_first:
            month, day = day, month
        try:
            old = date(int(year), int(month), int(day))
        except ValueError:
            return None
        x = (old - _FIRST_DAY).days
        if not 0 <= x < _DAYS:
            return None
        # Days after the 12th stay after it, so the order of day and month can be told from the pseudonym too.
        while True:
            x = permutation.move(x, _DAYS, kind, back)
            new = _FIRST_DAY + timedelta(x)
            if (new.day > 12) == (old.day > 12):
                break
        return _refill(value, new.strftime("%Y%m%d" if year_first else "%m%d%Y" if month_first else "%d%m%Y"))
    if kind == "ssn":
        return _refill(value, _permute_text(digits, permutation, kind, back))
    # The country code of a telephone number stays; its own digits decide, however they are spaced.
    country = re.match(r"\+\d{1,3}(?=[ .(-])", value)
    kept = len(country[0]) - 1 if country else 0
    return _refill(value, digits[:kept] + _permute_text(digits[kept:], permutation, kind, back))


def replace_personal_data(text: str, permutation: Permutation, back: bool = False) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts: dict[str, int] = {}

    def replaced(m: re.Match) -> str:
        new = pseudonym(m.lastgroup, m[0], permutation, back)
        if new is None or new == m[0]:
            return m[0]
        counts[m.lastgroup] = counts.get(m.lastgroup, 0) + 1
        return new

    return _FOUND.sub(replaced, text), counts


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace personal data in the text and add the counts ``n_email`` to ``n_date``.

    Values that fail their check (a card number with a wrong check digit, an
    impossible date) are no personal data and stay. Null texts stay null. The
    same key gives the same pseudonyms in every run. Columns that have the name of
    a count are replaced by it; all others stay.
    """
    permutation = Permutation(key)
    made_name = f"{max(docs.columns, key=len)}_"  # longer than any name, so it is free
    fields = StructType([StructField(made_name, StringType()), *[StructField(f"n_{k}", LongType()) for k in KINDS]])
    # Every value has an @, two digits in a row or, if it is an IP address, a dot between two digits.
    hint = re.compile(r"@|\d\.?\d")

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            found = [
                replace_personal_data(t, permutation) if t and hint.search(t) else (t, {}) for t in column.to_pylist()
            ]
            yield [
                pa.array([f[0] for f in found], pa.string()),
                *[pa.array([f[1].get(k, 0) for f in found], pa.int64()) for k in KINDS],
            ]

    made = add_columns(docs, fields, compute, text_col)
    return made.drop(text_col).withColumnRenamed(made_name, text_col)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret in the setting ``spark.regscope.pseudonymSecret``, or a fresh one for this run only.

    Spark hides settings with "secret" in their name in its logs.
    """
    given = spark.conf.get("spark.regscope.pseudonymSecret", None)
    return blake2b(given.encode()).digest() if given else secrets.token_bytes(64)


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymise(read_table(spark, source_dir, "documents", ["doc_id", "text"]), pseudonym_key(spark))
