"""JSON validity checks.

``from_json`` returns partial results for truncated text, so it cannot tell a
broken body from a sparse one. ``json_object_keys`` returns NULL unless the
text begins with a valid JSON object, but ignores what follows it. Set as the only
element of an array and as the only field of an object, a text with anything
after its end breaks one of the two.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as a JSON object; false for NULL or broken text."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & closed, F.lit(False))
