"""JSON message encoding and decoding.

A message is a ``(key, value)`` pair of strings; the value is a JSON object.
Encoding leaves out fields whose value is NULL, as the topic consumers
expect; decoding takes a declared schema, so no inference pass is needed and
malformed input gives NULL fields instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event times keep their microseconds in messages.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def json_encode(fields: Sequence[str] | Mapping[str, Column | str]) -> Column:
    """One JSON object from columns; a mapping renames (output name -> column).

    NULL fields are omitted.
    """
    if isinstance(fields, Mapping):
        cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    else:
        cols = [F.col(f) for f in fields]
    return F.to_json(F.struct(*cols), {"timestampFormat": JSON_TIMESTAMP_FORMAT,
                                       "ignoreNullFields": "true"})


def to_message(df: DataFrame, key: Column | None,
               fields: Sequence[str] | Mapping[str, Column | str]) -> DataFrame:
    """Rows to ``(key, value)`` messages: ``value`` is the JSON of ``fields``."""
    key_col = key.cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), json_encode(fields).alias("value"))


def json_decode(value: Column | str, schema: T.StructType | str) -> Column:
    """Bytes or text holding JSON to a struct of the declared fields.

    Fields that are absent, JSON null or of the wrong type come back NULL;
    quoted ``"NaN"`` is not taken for a number.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.from_json(c.cast("string"), schema,
                       {"allowNonNumericNumbers": "false",
                        "allowSingleQuotes": "false",
                        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
