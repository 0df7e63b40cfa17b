"""The request log: one row per API call, delivered at least once, with a raw JSON body.

Staging keeps one row per ``seq`` (a repeated delivery is a full copy of the row) and turns the
body into a text map. Validation and every write job read the staged calls.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

CALL_COLUMNS = [
    "seq", "received_at", "resource", "action", "actor_id", "actor_role", "actor_ref_id", "target_id",
]


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _as_text(value) -> str:
    """The JSON text of a value, numbers as they were written; nesting may be as deep as the parser takes."""
    if isinstance(value, str):
        return value
    out, left = [], [value]
    while left:
        value = left.pop()
        if isinstance(value, _Raw):
            out.append(value.text)
        elif isinstance(value, dict):
            items = [part for key, item in value.items() for part in (_Raw(","), _Raw(json.dumps(key, ensure_ascii=False) + ":"), item)]
            left += [_Raw("}"), *reversed(items[1:]), _Raw("{")]
        elif isinstance(value, list):
            items = [part for item in value for part in (_Raw(","), item)]
            left += [_Raw("]"), *reversed(items[1:]), _Raw("[")]
        else:
            out.append(json.dumps(value, ensure_ascii=False))
    return "".join(out)


def _encodable(text: str) -> str:
    """Text with lone surrogates, which JSON escapes can spell but UTF-8 cannot hold, as U+FFFD."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def parse_fields(body: str | None) -> tuple[bool, list[str], list[str], list[str]]:
    """``(parse_ok, keys, values, text_keys)`` for one body; ``text_keys`` are those whose value was a string.

    Numbers keep their JSON spelling. A null body is fine and empty. Anything but exactly one JSON object
    (arrays, scalars, truncated text, trailing text) is not ok and gives no fields. JSON nulls are left out
    and a repeated key keeps its last value.
    """
    if body is None:
        return True, [], [], []
    try:
        parsed = json.loads(body, parse_float=_Raw, parse_int=_Raw, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, [], [], []
    if not isinstance(parsed, dict):
        return False, [], [], []
    fields = {
        _encodable(key): (_encodable(_as_text(value)), isinstance(value, str))
        for key, value in parsed.items() if value is not None
    }
    return True, list(fields), [text for text, _ in fields.values()], [key for key, (_, is_text) in fields.items() if is_text]


def parse_body(body: str | None) -> tuple[bool, list[str], list[str]]:
    """``(parse_ok, keys, values)`` for one body."""
    return parse_fields(body)[:3]


class _Raw:
    """A piece of JSON text, such as a number as it was written."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


_PARSED = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("vals", T.ArrayType(T.StringType())),
    T.StructField("texts", T.ArrayType(T.StringType())),
])


@pandas_udf(_PARSED)
def _parse_bodies(bodies: pd.Series) -> pd.DataFrame:
    clean = [None if b is None or (isinstance(b, float) and pd.isna(b)) else b for b in bodies]
    return pd.DataFrame([parse_fields(b) for b in clean], columns=["ok", "keys", "vals", "texts"])


# Otherwise a filter on parsed fields would parse every body once more, in a second Python process beside the first.
_parse_bodies = _parse_bodies.asNondeterministic()


def distinct_calls(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries are copies of the same call."""
    return requests.dropDuplicates(["seq"])


def staged_calls(requests: DataFrame, resources: Sequence[str] = (), actions: Sequence[str] = ()) -> DataFrame:
    """Distinct calls, of the given ``resources`` and ``actions`` only if there are any, with ``parse_ok``, ``fields`` (map of body key to text value), ``text_keys`` (keys
    whose JSON value was a string) and the raw body.

    Repeated deliveries are full copies, so the log is filtered before they are dropped and bodies parsed.
    """
    if resources:
        requests = requests.where(F.col("resource").isin(*resources))
    if actions:
        requests = requests.where(F.col("action").isin(*actions))
    calls = distinct_calls(requests)
    parsed = calls.withColumn("_p", _parse_bodies(F.col("body")))
    return parsed.select(
        *CALL_COLUMNS,
        F.col("_p.ok").alias("parse_ok"),
        F.map_from_arrays(F.col("_p.keys"), F.col("_p.vals")).alias("fields"),
        F.col("_p.texts").alias("text_keys"),
        "body",
    )


def field(name: str) -> Column:
    """The text value of body key ``name``, null when missing."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def calls_of(staged: DataFrame, resource: str | None, *actions: str) -> DataFrame:
    out = staged
    if resource is not None:
        out = out.where(F.col("resource") == resource)
    if actions:
        out = out.where(F.col("action").isin(*actions))
    return out


def ingest_requests(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """Stage the log: write the staged calls and a quarantine of unparsable bodies; return the staged table."""
    staged = staged_calls(requests)
    staged_path = f"{out_dir}/staged_calls"
    staged.write.mode("errorifexists").parquet(staged_path)
    written = spark.read.parquet(staged_path)
    written.where(~F.col("parse_ok")).select("seq", "body").write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine"
    )
    return written.select(*CALL_COLUMNS, "parse_ok", "fields")
