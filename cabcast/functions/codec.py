"""Message codec: keys and JSON payloads of trip events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.time import format_ts
from cabcast.functions.util import col

EVENT_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("start_lat", T.DoubleType()),
    ]
)

# Strict JSON: bare NaN or Infinity tokens are not numbers, and quotes are double.
_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def strict_object(text, schema: T.DataType) -> Column:
    """Text that is exactly one JSON object, parsed; null for anything else.

    The reader ignores what follows an object.  As the only element of a
    list, an object with text or another object after it does not parse.
    """
    text = col(text)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), _JSON_OPTIONS)
    one = F.transform(F.array(parsed), lambda x: F.when(F.size(x) == 1, x[0]))[0]
    return F.when(text.rlike(r"(?s)\A\s*\{.*\}\s*\z"), one)


def message_key(lon, lat) -> Column:
    """``"lon:lat"`` with each coordinate rounded half-even to 2 decimals.

    The key only routes a zone's events to one topic partition; zones are
    always derived from the payload, never from the key.
    """
    return F.concat_ws(
        ":",
        F.bround(col(lon), 2).cast("string"),
        F.bround(col(lat), 2).cast("string"),
    )


def encode_event(ts, lon, lat) -> Column:
    """JSON payload of one pickup event, time as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_json(
        F.struct(
            format_ts(ts).alias("pickup_datetime"),
            col(lon).alias("start_lon"),
            col(lat).alias("start_lat"),
        )
    )


def decode_event(value) -> Column:
    """Bytes or text of a JSON object to a struct of the three event fields.

    A payload that is not UTF-8 text of one JSON object, a field of the wrong JSON type, or a
    quoted coordinate leaves the corresponding field null.
    """
    return strict_object(F.try_validate_utf8(col(value).cast("string")), EVENT_PAYLOAD_SCHEMA)


def finite(c) -> Column:
    """The value when it is a finite number, else null."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)

