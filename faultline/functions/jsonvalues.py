"""Strict JSON type checks on parsed (VARIANT) records.

A cast is not a type check: casting the JSON text ``"1"`` or ``true`` to a
number succeeds. These helpers look at the JSON type of each value instead,
using Spark's VARIANT functions, so a record is parsed once and every field
is checked and extracted from the same binary value.

Fit rules: a string fits STRING; a whole number within 64 bits fits BIGINT
(``1.0`` and ``1e3`` fit, ``1.5`` does not); true or false fits BOOLEAN; JSON
null or an absent field fits any type.

The checks take the value and its JSON type text (``json_type``) separately,
so callers can compute the type once per field and reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline import schemas as S

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_TWO_63 = 9.223372036854775808e18


def whole_object(text: Column) -> Column:
    """Text that is exactly one JSON value as a VARIANT; null for anything else, also for text after the value.

    The parser stops after the first complete value. So the text is parsed as the first element of an array whose
    second element is the text's own hash, which the text can't hold.
    """
    end = F.md5(text.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == end, F.try_variant_get(pair, "$[0]", "variant"))


def member(record: Column, name: str) -> Column:
    """The top-level member ``name`` of a parsed record as a VARIANT (null when absent)."""
    return F.try_variant_get(record, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def plain_type(value: Column) -> Column:
    """The type of a VARIANT value in JSON terms; ``integer`` is any number without a fraction, such as 3 or 1.0."""
    t, number = json_type(value), F.try_variant_get(value, "$", "double")
    whole = t.isin(*_INTEGER_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)")) | (
        t.isin("DOUBLE", "FLOAT") & ((F.abs(number) >= F.lit(2.0 ** 53)) | (number == F.floor(number))))
    return (F.when(t == "STRING", F.lit("string")).when(t == "BOOLEAN", F.lit("boolean")).when(t == "VOID", F.lit("null"))
            .when(t.startswith("OBJECT<"), F.lit("object")).when(t.startswith("ARRAY<"), F.lit("array"))
            .when(whole, F.lit("integer")).otherwise(F.lit("number")))


def _null_or(t: Column, cond: Column) -> Column:
    return F.coalesce(t.isNull() | (t == F.lit("VOID")) | cond, F.lit(False))


def fits_string(value: Column, t: Column) -> Column:
    return _null_or(t, t == F.lit("STRING"))


def fits_bigint(value: Column, t: Column) -> Column:
    whole_decimal = F.when(t.startswith("DECIMAL("),
                           t.endswith(",0)") & F.try_variant_get(value, "$", "bigint").isNotNull())
    as_double = F.try_variant_get(value, "$", "double")
    whole_double = F.when(t.isin("DOUBLE", "FLOAT"),
                          (as_double == F.floor(as_double)) & (as_double >= F.lit(-_TWO_63))
                          & (as_double < F.lit(_TWO_63)))
    return _null_or(t, t.isin(*_INTEGER_TYPES) | F.coalesce(whole_decimal, whole_double, F.lit(False)))


def fits_boolean(value: Column, t: Column) -> Column:
    return _null_or(t, t == F.lit("BOOLEAN"))


# Type text of an object whose members are all strings or null. Member names that need quoting
# appear in backticks; they are replaced by a plain name before matching.
_QUOTED_NAME = r"`(?:[^`]|``)*`"
_TEXT_OBJECT = r"^OBJECT<(|[^:<>,` ]+: (STRING|VOID)(, [^:<>,` ]+: (STRING|VOID))*)>$"
# Type text of an array of objects holding only tag and value, both strings or null.
_TAG_VALUE_ARRAY = r"^ARRAY<OBJECT<(|tag: (STRING|VOID)(, value: (STRING|VOID))?|value: (STRING|VOID))>>$"


def fits_tag_map(value: Column, t: Column) -> Column:
    """An object whose member values are strings or null.

    The JSON type text settles the common case without visiting members; only
    objects whose text does not show that shape are checked member by member.
    """
    plain = F.regexp_replace(t, _QUOTED_NAME, "k")
    members = F.try_variant_get(value, "$", "map<string,variant>")
    exact = F.forall(F.map_values(members), lambda v: fits_string(v, json_type(v)))
    return _null_or(t, F.when(plain.rlike(_TEXT_OBJECT), F.lit(True))
                    .when(t.startswith("OBJECT<"), exact).otherwise(F.lit(False)))


def fits_tag_array(value: Column, t: Column) -> Column:
    """An array of objects whose ``tag`` and ``value`` members are strings or null.

    The array's type text merges its elements and hides null elements, so the
    fast path also checks that the typed array has no null entry. Other shapes
    are checked element by element.
    """
    typed = F.try_variant_get(value, "$", "array<struct<tag:string,value:string>>")
    no_null_entries = F.size(typed) == F.size(F.array_compact(typed))
    elements = F.try_variant_get(value, "$", "array<variant>")

    def entry_fits(e: Column) -> Column:
        tag, val = member(e, "tag"), member(e, "value")
        return (F.coalesce(json_type(e).startswith("OBJECT<"), F.lit(False))
                & fits_string(tag, json_type(tag)) & fits_string(val, json_type(val)))

    return _null_or(t, F.when(t.rlike(_TAG_VALUE_ARRAY) & F.coalesce(no_null_entries, F.lit(False)), F.lit(True))
                    .when(t.startswith("ARRAY<"), F.forall(elements, entry_fits)).otherwise(F.lit(False)))


_FITS = {
    S.STRING: fits_string,
    S.BIGINT: fits_bigint,
    S.BOOLEAN: fits_boolean,
    S.TAG_MAP: fits_tag_map,
    S.TAG_ARRAY: fits_tag_array,
}

_EXTRACT_TYPES = {
    S.STRING: "string",
    S.BIGINT: "bigint",
    S.BOOLEAN: "boolean",
    S.TAG_MAP: "map<string,string>",
    S.TAG_ARRAY: "array<struct<tag:string,value:string>>",
}


def fits(value: Column, kind: str, t: Column | None = None) -> Column:
    """Whether a VARIANT value fits the logical kind (see module notes)."""
    return _FITS[kind](value, json_type(value) if t is None else t)


def cast_to(value: Column, kind: str) -> Column:
    """The value as the kind's Spark type, without a type check (for values known to fit)."""
    return F.try_variant_get(value, "$", _EXTRACT_TYPES[kind])


def extract(value: Column, kind: str, t: Column | None = None) -> Column:
    """The value as the kind's Spark type; null when it does not fit."""
    return F.when(fits(value, kind, t), cast_to(value, kind))


# Kinds a flat record contract may name, in JSON Schema terms.
def fits_number(value: Column, t: Column) -> Column:
    return _null_or(t, t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL("))


def fits_object(value: Column, t: Column) -> Column:
    return _null_or(t, t.startswith("OBJECT<"))


def fits_array(value: Column, t: Column) -> Column:
    return _null_or(t, t.startswith("ARRAY<"))


CONTRACT_KINDS = {
    "integer": fits_bigint,
    "number": fits_number,
    "string": fits_string,
    "boolean": fits_boolean,
    "object": fits_object,
    "array": fits_array,
}
