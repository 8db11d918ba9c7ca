"""Fields of the oral scoring payload.

The payload is text in one of two styles, ``key=value`` or JSON
(``"key":value``), with keys in any order. A key's value is the text after the
first occurrence of that exact key (not the tail of a longer name such as
``n`` inside ``pronunciation``) directly followed by ``=`` or ``":``, up to the
next comma, closing brace or bracket, with spaces and double quotes removed.
Everything is one JVM regular expression per field, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.functions.json_fields import number


def _key_pattern(key: str) -> str:
    return r'(?<![A-Za-z0-9_])' + re.escape(key) + r'(?:=|":)([^,}\]]*)'


def _value(c: Column, key: str) -> Column:
    # translate() deletes spaces and double quotes without a second regex pass.
    return F.translate(F.regexp_extract(c, _key_pattern(key), 1), ' "', "")


def payload_text(payload: Column | str, key: str) -> Column:
    """The raw text of ``key``; NULL when the key does not occur."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.when(c.rlike(_key_pattern(key)), _value(c, key))


def payload_number(payload: Column | str, key: str) -> Column:
    """The value of ``key`` read as a double; NULL when absent or not a number.

    An absent key and an empty value both read as NULL, so one regular
    expression per key suffices.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    return number(_value(c, key))
