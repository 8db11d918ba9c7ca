"""Prompt-text rewrite rules as Column expressions.

Only ASCII capitals are lowercased, as in the product's text tools. A "word
character" is a letter (any script), a digit or an underscore.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{Nd}_]"


def lower_ascii(c: Column) -> Column:
    """Lowercase A-Z only; other scripts are left as they are."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def ascii_letters_lower(c: Column) -> Column:
    """The ASCII letters of a text, lowercased (a dictionary lookup token)."""
    return lower_ascii(F.regexp_replace(c, r"[^A-Za-z]", ""))


def collapse_space_pairs(c: Column) -> Column:
    """Replace each non-overlapping pair of spaces, left to right, by one space."""
    return F.regexp_replace(c, "  ", " ")


def strip_spaces(c: Column) -> Column:
    """Remove spaces (not tabs) at both ends."""
    return F.regexp_replace(c, r"^ +| +\z", "")
