"""JSON text as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def json_value(text: Column | str) -> Column:
    """The VARIANT of a text that holds exactly one JSON value, else NULL.

    Spark's parser stops where the first value ends, so the text is put inside
    an array: what follows the value then shows as an error or as another
    element.  Only a text with a closing bracket of its own could end the array
    early; that one must also parse inside an object.  Of a field name that
    an object repeats, the last value counts.
    """
    # Read when the expression is built; Spark else rejects repeated names.
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    col = F.col(text) if isinstance(text, str) else text
    array = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    single = F.try_variant_get(array, "$[1]", "variant").isNull() & (~F.contains(col, F.lit("]")) | member.isNotNull())
    return F.when(single, F.try_variant_get(array, "$[0]", "variant"))
