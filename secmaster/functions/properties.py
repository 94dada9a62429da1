"""Decoding of event envelopes and normalisation of their property values.

An envelope is a JSON object with ``kind``, ``event_type``, ``message``,
``properties`` (an object of arbitrary values) and ``source``. Values are
parsed once into Spark's VARIANT type so their JSON types stay visible to the
normalisation, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_envelope(value: Column) -> Column:
    """VARIANT of a record value; NULL when NULL or not one valid JSON value.

    The parser stops after the first value, so the text is read as the only element of a
    list, where anything that follows is an error or another element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    """True when the variant holds a JSON object; false for NULL, arrays and scalars."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def field_text(variant: Column, path: str) -> Column:
    """A field as text; NULL when absent or JSON null."""
    return F.try_variant_get(variant, path, "string")


def properties_variant_map(variant: Column) -> Column:
    """``properties`` as map<string, variant>; NULL when absent or not an object."""
    return F.try_variant_get(variant, "$.properties", "map<string,variant>")


def _without_exponent(text: Column) -> Column:
    """Plain decimal form of a number with a fraction whose text is like 1.5E-7 or 1.23456785E7."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, r"^(-?)(\d)\.?(\d*?)0*E(-?\d+)$", i)

    digits, power = F.concat(part(2), part(3)), part(4).try_cast("int")
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(part(1), F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits)))
    return F.when(text.contains("E"), F.when(power < 0, small).otherwise(large)).otherwise(text)


def _number_text(value: Column) -> Column:
    # Decimals are exact as text; doubles over 2^53 are whole and print without an exponent.
    text = _without_exponent(value.cast("string"))
    as_double = F.try_variant_get(value, "$", "double")
    whole = F.when(F.schema_of_variant(value).startswith("DECIMAL"), text.rlike(r"^-?\d+(\.0*)?$")).otherwise(as_double == F.rint(as_double))
    digits = F.coalesce(F.try_variant_get(value, "$", "decimal(38,0)").cast("string"),
                        F.replace(F.format_number(as_double, 0), F.lit(","), F.lit("")))
    return F.when(whole, digits).otherwise(text)


def _scalar_text(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(F.is_variant_null(value), F.lit(None).cast("string"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(value))
            .when((kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL"), _number_text(value))
            .otherwise(value.cast("string")))


def _list_text(value: Column, depth: int) -> Column:
    """Elements joined by commas; lists in it likewise for ``depth`` levels, as JSON below."""
    def element(item: Column) -> Column:
        if depth == 1:
            return _scalar_text(item)
        return F.when(F.schema_of_variant(item).startswith("ARRAY"), _list_text(item, depth - 1)).otherwise(_scalar_text(item))

    return F.array_join(F.transform(F.try_variant_get(value, "$", "array<variant>"), element), ",", "null")


def value_text(value: Column) -> Column:
    """Normalised text of one property value.

    A list becomes its elements' text joined by commas; a number with no
    fractional part prints as an integer (4.0 gives 4, 1e3 gives 1000), other
    numbers in shortest decimal form; strings stay as they are; booleans
    print as true/false; JSON null gives NULL; an object gives compact JSON.
    """
    kind = F.schema_of_variant(value)
    return F.when(kind.startswith("ARRAY"), _list_text(value, 3)).otherwise(_scalar_text(value))


def normalised_properties(variant: Column) -> Column:
    """``properties`` as map<string, string> of normalised values; NULL when absent."""
    return F.transform_values(properties_variant_map(variant), lambda _k, v: value_text(v))
