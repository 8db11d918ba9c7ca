"""JSON payload fields read with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: What JSON and plain decimal text write as a number; not ``NaN``, ``12d`` or ``Infinity``.
NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def is_json(doc: Column) -> Column:
    """Whether ``doc`` is exactly one valid JSON value, with nothing behind it."""
    alone = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(alone) == 1, F.lit(False))


def number(text: Column) -> Column:
    """``text`` as a double if it is written as a number, else NULL."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def json_whole_number(doc: Column, path: str) -> Column:
    """A whole number at ``path``, written as ``{"$numberLong": "n"}``, a bare number or a numeric string.

    Anything else (missing, empty, fractional, non-numeric, unparsable JSON) is NULL.
    """
    doc = F.when(is_json(doc), doc)
    wrapped = F.get_json_object(doc, f"{path}['$numberLong']")
    plain = F.get_json_object(doc, path)
    return F.coalesce(wrapped.try_cast("bigint"), plain.try_cast("bigint"))


# One utterance of an oral exercise: score is read as text so that quoted numbers survive.
UTTERANCE = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("voiceUrl", T.StringType()),
])

# The part of a question document that holds the spoken prompt.
QUESTION_CONTENT = T.StructType([
    T.StructField(
        "sub_contents",
        T.ArrayType(T.StructType([
            T.StructField(
                "oral_dict",
                T.StructType([
                    T.StructField(
                        "options",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    )
                ]),
            )
        ])),
    )
])


def first_prompt_text(content: Column) -> Column:
    """Text of the first option of the first sub-content; NULL if the document lacks it."""
    doc = F.from_json(F.when(is_json(content), content), QUESTION_CONTENT)
    first_sub = F.try_element_at(doc["sub_contents"], F.lit(1))
    first_opt = F.try_element_at(first_sub["oral_dict"]["options"], F.lit(1))
    return first_opt["text"]
