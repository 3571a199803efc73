"""Parse JSON objects whose members may have any type.

`from_json` with string values accepts every member, but it cannot distinguish the string "12" from
the number 12 and it reformats numbers, while the variant type rejects duplicate keys. Values are
therefore tagged with a type marker first: the string "12" becomes "s12" and the number 12 becomes
"12s". No other JSON value starts or ends with the marker, so a member's text identifies its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKER = "s"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# A number followed by a colon is left unquoted so that it is not accepted as a key.
_STRING_OR_NUMBER = rf'"({_STRING_BODY})"|({_NUMBER})(?!\s*+:)'
_MARKED_STRING_OR_NUMBER = rf'("){_MARKER}({_STRING_BODY}")|"({_NUMBER}){_MARKER}"'
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(document: Column) -> Column:
    """Parse a document into tagged (key, value) structs; null unless it is exactly one JSON object.

    Spark ignores anything after the first value. To detect trailing content, the document is wrapped
    in an array that ends with an untagged sentinel, which the tagged document cannot contain.
    """
    tagged = F.regexp_replace(document, _STRING_OR_NUMBER, f'"$2{_MARKER}$1"')
    wrapped = F.concat(F.lit("["), tagged, F.lit(',{"end":0}]'))
    parsed = F.array(F.from_json(wrapped, "array<map<string,string>>", _STANDARD_JSON))
    validated = F.filter(
        parsed, lambda values: F.map_contains_key(F.get(values, 1), "end")
    )
    return F.map_entries(F.get(F.get(validated, 0), 0))


def get_members(value: Column) -> Column:
    """Return the members of a tagged value, or null if it is not an object."""
    return F.when(
        value.startswith("{"), F.map_entries(F.from_json(value, "map<string,string>"))
    )


def deduplicate_keys(members: Column) -> Column:
    """Deduplicate members by key, keeping the last occurrence."""
    keys = members["key"]
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    deduplicated = F.filter(
        members,
        lambda member, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), member["key"]
        ),
    )
    return F.when(has_duplicates, deduplicated).otherwise(members)


def get_member(members: Column, key: str) -> Column:
    """Return the last member with the given key, or null if absent. Its `value` is null for a JSON null."""
    return F.try_element_at(
        F.filter(members, lambda entry: entry["key"] == _MARKER + key), F.lit(-1)
    )


def as_string(value: Column) -> Column:
    """Return a tagged key or string without its marker, or null for other types."""
    return F.when(value.startswith(_MARKER), F.substr(value, F.lit(len(_MARKER) + 1)))


def as_number(value: Column) -> Column:
    """Return a tagged value as a double, or null if it is not a JSON number."""
    return _number_text(value).try_cast("double")


def as_json(value: Column) -> Column:
    """Return the JSON text of a tagged non-string value, preserving the original number formatting."""
    return F.coalesce(
        _number_text(value), F.regexp_replace(value, _MARKED_STRING_OR_NUMBER, "$1$2$3")
    )


def _number_text(value: Column) -> Column:
    return F.when(
        value.endswith(_MARKER) & ~value.startswith(_MARKER),
        F.substring_index(value, _MARKER, 1),
    )
