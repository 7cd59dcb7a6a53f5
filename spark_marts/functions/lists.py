"""Lists and maps that arrive as loosely written text or under technical names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One item of an array literal after its comma: quoted, with backslash escapes, or plain.
_LITERAL_ITEM = r'(?s),\s*("(?:[^"\\]|\\.)*+"|[^,]*)'


def loose_items(text: Column) -> Column:
    """The items of a list written as a JSON array, an array literal (``{a,"b,c"}``), a JSON string or with commas, as an array of strings.

    Null text gives null; blank text, ``[]`` and ``{}`` give no items. An unquoted NULL in a literal, and a null in JSON, are null items. Between
    plain commas, items are trimmed and blank ones left out. Quotes keep commas, blanks and empty items. A JSON object is one item.
    """
    trimmed = F.trim(text)
    parsed = F.try_parse_json(F.when(trimmed.rlike(r'(?s)^[\[{"]'), trimmed))
    kind = F.schema_of_variant(parsed)
    array = F.transform(F.try_variant_get(parsed, "$", "array<variant>"), lambda v: F.try_variant_get(v, "$", "string"))
    found = F.regexp_extract_all(F.concat(F.lit(","), F.substr(trimmed, F.lit(2), F.length(trimmed) - 2)), F.lit(_LITERAL_ITEM), F.lit(1))
    literal = F.transform(found, lambda item: F.when(item.startswith('"'), F.regexp_replace(F.substr(item, F.lit(2), F.length(item) - 2), r"(?s)\\(.)", "$1"))
                          .when(F.upper(F.trim(item)) != "NULL", F.trim(item)))
    plain = F.filter(F.transform(F.split(trimmed, ","), lambda item: F.trim(item)), lambda item: item != "")
    none = F.array().cast("array<string>")
    return (F.when(text.isNull(), F.lit(None)).when(trimmed.rlike(r"^\{\s*\}$"), none).when(kind.startswith("ARRAY"), array)
            .when(kind.startswith("OBJECT"), F.array(trimmed)).when(kind == "STRING", F.array(F.try_variant_get(parsed, "$", "string")))
            .when(trimmed.rlike(r"(?s)^\{.*\}$"), literal).otherwise(plain))


def relabel_map(fields: Column, labels: Column) -> Column:
    """A map with its keys replaced by their ``labels`` (a map from key to label); keys without one stay.

    If several keys get one name, the value of the smallest key is kept.
    """
    entries = F.transform(F.array_sort(F.map_keys(fields)), lambda k: F.struct(F.coalesce(F.try_element_at(labels, k), k).alias("name"), F.element_at(fields, k).alias("value")))
    empty = F.map_filter(fields, lambda k, v: F.lit(False))
    return F.aggregate(entries, empty, lambda done, e: F.when(F.map_contains_key(done, e["name"]), done).otherwise(F.map_concat(done, F.create_map(e["name"], e["value"]))))
