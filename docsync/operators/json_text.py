"""Strict parsing of JSON text into VARIANT."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "end of text"

# From one number to the next: strings and other characters are stepped over, so digits inside strings
# stay as they are. No part gives back what it took, so long texts need no more stack than short ones.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parsed_json(df: DataFrame, column: str) -> Column:
    """The column's JSON value as VARIANT, null when the text is not exactly one JSON value.

    The parser stops after the first value, so the text is read as the first of two elements:
    anything behind its value breaks the list or makes it longer. Objects with a repeated key
    are JSON too; the last value wins, as in common parsers.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit(f',"{END}"]')))
    values = F.call_function("try_variant_get", both, F.lit("$"), F.lit("array<variant>"))
    last = F.call_function("try_variant_get", both, F.lit("$[1]"), F.lit("string"))
    return F.when((F.size(values) == 2) & (last == END), F.get(values, 0))


def numbers_as_strings(text: Column) -> Column:
    """JSON text with every number turned into a string of the same characters.

    Parsed numbers lose their written form: ``7.10`` becomes ``7.1``, and long ones are rounded.
    """
    return F.regexp_replace(text, F.lit(NEXT_NUMBER), F.lit('$1"$2"'))
