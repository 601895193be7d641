"""Decode JSON text records by a fixed record schema, with a reason for each
record that cannot be decoded.

The rules follow a strict object mapper bound by field name:

* ``malformed``: no text, not JSON, single-quoted, or not one JSON object
  (text after the closing brace is ignored);
* ``unknown_field``: a key outside the schema (case matters);
* ``bad_type``: an object or array in any field, or a boolean or non-numeric
  string in a numeric field;
* ``ok`` otherwise.  Missing or null fields are null, a repeated key keeps its
  last value, scalars in text fields become their text, and numbers or numeric
  strings in numeric fields become BIGINT, truncated toward zero.

Everything runs as built-in expressions: one ``from_json`` into text fields,
so no Python touches the rows.  It rewrites some numbers (7.10 becomes 7.1) and
gives objects as their text.  The few fields that look like either are looked
up in the record's own text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse import schemas as S

_CORRUPT = "_corrupt_record"

#: A JSON string, and what may stand between the parts of an object.
_STRING, _BLANK = r'"(?:[^"\\]++|\\.)*+"', r"[ \t\r\n]*+"
#: Text that a number or a container may have been turned into.
_LOOKS_REWRITTEN = r'^(?:-?0|-?[0-9]*\.[0-9]+(?:E-?[0-9]+)?|".*|[\[{].*)$'


def _as_written(text: Column, key: str) -> Column:
    """The last value of ``key`` in an object without inner ones, as it was
    written: a number or a string; of a container only its first character."""
    value = rf"(-?[0-9][0-9.eE+-]*+|[\[{{]|{_STRING})"
    return F.regexp_extract(
        text, rf'(?s)^{_BLANK}\{{(?:"{re.escape(key)}"{_BLANK}:{_BLANK}{value}|{_STRING}|[^"}}]++)*+', 1)


def _to_long(text: Column) -> Column:
    """Numeric text to BIGINT, truncating toward zero; null if not numeric.

    The decimals of a plain number are cut off its text, so that none are
    rounded; other forms, such as those with an exponent, are rare and go
    through a decimal.
    """
    whole = F.regexp_extract(text, r"^\s*([+-]?\d+)(?:\.\d*)?\s*$", 1)
    return F.coalesce(whole.try_cast("bigint"), text.try_cast("decimal(38,18)").try_cast("bigint"),
                      text.try_cast("decimal(38,0)").try_cast("bigint"))


def _parse(text: Column, fields: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    schema = ", ".join(f"`{key}` string" for key, _, _ in fields) + f", `{_CORRUPT}` string"
    parsed = F.from_json(text, schema, {
        "columnNameOfCorruptRecord": _CORRUPT,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "mode": "PERMISSIVE",
    })
    return parsed, F.json_object_keys(text)


def _malformed(text: Column, parsed: Column, keys: Column) -> Column:
    return (text.isNull() | parsed.isNull() | parsed[_CORRUPT].isNotNull()
            | keys.isNull() | ~text.rlike(r"^[ \t\r\n]*\{"))


def _unknown(keys: Column, fields: Sequence[tuple[str, str, str]]) -> Column:
    wire_keys = F.array(*[F.lit(k) for k, _, _ in fields])
    return F.size(F.array_except(keys, wire_keys)) > 0


def _typed(kind: str, value: Column, written: Column) -> tuple[Column, Column]:
    """A field's value and whether its JSON type is wrong."""
    exact = F.when(written.rlike("^-?[0-9]"), written).otherwise(value)
    if kind == "long":
        number = _to_long(exact)
        return number, value.isNotNull() & number.isNull()
    if kind != "text":
        raise ValueError(f"unknown field kind {kind!r}")
    return exact, F.coalesce(written.isin("{", "["), F.lit(False))


def _status(malformed: Column, unknown: Column, bad_type: Column) -> Column:
    return (F.when(malformed, F.lit(S.MALFORMED))
            .when(unknown, F.lit(S.UNKNOWN_FIELD))
            .when(bad_type, F.lit(S.BAD_TYPE))
            .otherwise(F.lit(S.OK)))


def _any(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def decode_records(df: DataFrame, fields: Sequence[tuple[str, str, str]],
                   value_col: str = "value", keep: Sequence[str] = (),
                   keep_text: bool = False) -> DataFrame:
    """Decode the UTF-8 JSON in ``value_col`` of each record.

    ``fields`` lists (wire key, column name, kind) with kind ``text`` or
    ``long``.  Returns ``keep`` columns, ``status``, one column per field and,
    with ``keep_text``, ``value_text`` for the records that did not decode.

    The parsed fields pass through ``inline``.  Filters on what is derived
    from them, such as the status, can't be moved below it, where they would
    parse the text once more for every mention.  So each record is parsed
    once, inside the scan's stage, with no shuffle.
    """
    keep = list(keep)
    parsed, keys = _parse(F.col("_text"), fields)
    p = F.col("_p")
    a = (df.select(*keep, F.col(value_col).cast("string").alias("_text"))
         .select(*keep, "_text", parsed.alias("_p"), keys.alias("_k"))
         .select(*keep, "_text", F.inline(F.array(F.struct(
             _malformed(F.col("_text"), p, F.col("_k")).alias("_malformed"),
             _unknown(F.col("_k"), fields).alias("_unknown"),
             *[p[key].alias(f"_s_{name}") for key, name, _ in fields])))))
    b = a.select("*", *[F.when(F.col(f"_s_{name}").rlike(_LOOKS_REWRITTEN), _as_written(F.col("_text"), key))
                        .alias(f"_w_{name}") for key, name, _ in fields])
    typed = {name: _typed(kind, F.col(f"_s_{name}"), F.col(f"_w_{name}")) for _, name, kind in fields}
    d = b.select(*keep, "_text", *[value.alias(f"_v_{name}") for name, (value, _) in typed.items()],
                 _status(F.col("_malformed"), F.col("_unknown"), _any([bad for _, bad in typed.values()])).alias("status"))
    ok = F.col("status") == S.OK
    out = [*keep, "status", *[F.when(ok, F.col(f"_v_{name}")).alias(name) for _, name, _ in fields]]
    if keep_text:
        out.append(F.when(~ok, F.col("_text")).alias("value_text"))
    return d.select(*out)
