"""Personal data in texts by anchor expansion.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, schemes
and words that announce an account. From each anchor a small parser reads the
address or number around it to its exact ends and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = frozenset("0123456789")
LABEL = DIGITS | frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ-")
LOCAL = LABEL | frozenset("._%+")
DIALLED = DIGITS | frozenset(" ().-")

#: Kinds found by their form alone, in the order of the result.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds found after a scheme or a word that announces them.
ANNOUNCED_KINDS = ("login", "iban", "account")
KINDS = BASE_KINDS + ANNOUNCED_KINDS

#: Words for a bank account in English, German, Spanish and French.
ACCOUNT_WORDS = ("account", "konto", "cuenta", "compte")
_LOGIN = re.compile(r"[^\s/?#@<>\"']{1,200}@[^\s<>\"']{1,2000}")
_IBAN = re.compile(r"[\s:.#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(r"[a-zA-Z-]{0,8}(?: (?:number|no|nr|num))?[\s:.#]{0,4}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])")


def _past(text: str, at: int, allowed: frozenset) -> int:
    """The first place from ``at`` on whose character isn't allowed."""
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def read_email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """The address around the at-sign at ``at``, which may begin from ``free`` on."""
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    end = _past(text, at + 1, LABEL)
    if start == at or end == at + 1:
        return None
    last = end
    while last < len(text) and text[last] == ".":
        stop = _past(text, last + 1, LABEL)
        if stop == last + 1:
            break
        last = stop
    return (start, last, True) if last > end else None


def read_ip(text: str, at: int, free: int) -> tuple[int, int, bool]:
    """Four numbers joined by full stops from the digit at ``at`` on."""
    parts, end = 1, _past(text, at, DIGITS)
    numbers = [text[at:end]]
    while parts < 4 and text[end : end + 1] == "." and text[end + 1 : end + 2] in DIGITS:
        stop = _past(text, end + 1, DIGITS)
        numbers.append(text[end + 1 : stop])
        parts, end = parts + 1, stop
    return at, end, parts == 4 and all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in numbers)


def read_card(text: str, at: int, free: int) -> tuple[int, int, bool]:
    """Digits with at most one space or hyphen between two from ``at`` on; 13 to 19 that pass the Luhn check."""
    end = _past(text, at, DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in DIGITS:
        end = _past(text, end + 1, DIGITS)
    if end - at > 37:
        return at, end, False
    digits = [int(c) for c in text[at:end] if c in DIGITS]
    doubled = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
    return at, end, 13 <= len(digits) <= 19 and doubled % 10 == 0


def read_phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """An international number from the plus sign at ``at`` on, of 9 to 15 digits."""
    if text[at + 1 : at + 2] not in DIGITS:
        return None
    end = _past(text, at + 2, DIALLED)
    while end > at + 3 and text[end - 1] not in DIGITS:
        end -= 1
    return (at, end, 9 <= sum(c in DIGITS for c in text[at:end]) <= 15) if end > at + 3 else None


def read_login(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """A link with a user's name before its host, around the ``://`` at ``at``."""
    start = at
    while start > max(free, at - 20) and text[start - 1] in LABEL:
        start -= 1
    found = _LOGIN.match(text, at + 3)
    return (start, found.end(), True) if found and start < at else None


def read_iban(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """The account number after the word IBAN at ``at``: the longest one with right check digits."""
    found = _IBAN.match(text, at + 4)
    if not found:
        return None
    start, end = found.span(1)
    while end - start >= 15:
        plain = text[start:end].replace(" ", "")
        if text[end - 1] != " " and len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return start, end, True
        end -= 1
    return None


def read_account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """The 6 to 17 digits after a word for an account that begins at ``at``."""
    found = _ACCOUNT.match(text, _past(text, at, LABEL - DIGITS))
    return (*found.span(1), True) if found else None


READERS = {
    "email": read_email, "ip": read_ip, "card": read_card, "phone": read_phone,
    "login": read_login, "iban": read_iban, "account": read_account,
}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = {"@": ("email",), "+": ("phone",), "://": ("login",), **{d: ("ip", "card") for d in DIGITS}}
    found |= {w: ("iban",) for w in ("IBAN", "Iban", "iban")}
    found |= {form: ("account",) for w in ACCOUNT_WORDS for form in (w, w.upper(), w.capitalize())}
    automaton = ahocorasick.Automaton()
    for word, kinds in found.items():
        automaton.add_word(word, (len(word), kinds))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of the personal data in a text, by kind and then by place."""
    free, found = dict.fromkeys(KINDS, 0), []
    for last, (size, kinds) in _anchors().iter(text):
        at = last + 1 - size
        for kind in kinds:
            # What a parser has read, kept or not, isn't read again for that kind.
            if at >= free[kind]:
                read = READERS[kind](text, at, free[kind])
                if read:
                    free[kind] = read[1]
                    if read[2]:
                        found.append((kind, read[0], read[1]))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def _masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with the kind in brackets instead of each stretch of personal data."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = [personal_spans(t) if t else [] for t in texts]
        yield pd.DataFrame({
            "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found],
            "clean_text": [_masked(t, s) if s else t for t, s in zip(texts, found)],
        })


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find and mask personal data in ``doc_id, text``: ``doc_id, spans, clean_text``.

    ``spans`` lists ``kind, start, end`` in code points, the end exclusive, by
    the order of ``KINDS`` and then by ``start``:

    * ``email``: an address whose domain has a full stop; ``ip``: four numbers up
      to 255; ``card``: 13 to 19 digits, also in groups, that pass the Luhn check;
      ``phone``: a plus sign and 9 to 15 digits.
    * ``login``: a link with a user's name before its host; ``iban``: an account
      number with right check digits behind the word IBAN; ``account``: 6 to 17
      digits behind a word for an account.

    Spans of one kind don't overlap; those of several kinds may. ``clean_text``
    has the kind in brackets instead. NULL texts have no spans and stay NULL.
    Every row gives one row, repeated ones too; other columns are ignored.
    """
    judge = F.pandas_udf(_judge, "spans array<struct<kind: string, start: long, end: long>>, clean_text string")
    return docs.select("doc_id", judge(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
