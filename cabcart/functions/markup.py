"""HTML link extraction in the JVM, using a single regex pass over each page.

Possessive quantifiers prevent backtracking and stack overflows on very large or truncated
pages.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?>"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_HREF = r"href(?=[\s/>=])"

# Patterns for the constructs that can follow "<".
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = (
    rf"(script|style|textarea|title){_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_NAME_END}|\z)"
)
_ANCHOR = rf"a{_NAME_END}(?:[\s/]++|(?!{_HREF}){_ATTRIBUTE})*+{_HREF}\s*+=\s*+({_VALUE}){_ATTRIBUTES}>"
_OTHER_TAG = rf"[a-z][^\s/>]*+(?!>){_ATTRIBUTES}|[!?][^>]*+"

# Also consume non-anchor markup to skip any link-like text inside it. Group 2 captures the href.
_MARKUP = f"(?is)<(?:{_COMMENT}|{_RAW_TEXT}|{_ANCHOR}|{_OTHER_TAG})"

# In attributes, a name with no semicolon is not an entity if "=" follows, e.g. "?a=1&copy=2".
_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z0-9]++(?:;|(?!=)))"


def anchor_hrefs(html: Column | str) -> Column:
    """Extract non-empty ``href`` values from ``a`` elements in document order, including quotes."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(_MARKUP), 2), "")


def start_tags(html: Column | str, *tag_names: str) -> Column:
    """Extract start tags with the given names in document order, without angle brackets."""
    tag_pattern = rf"((?:{'|'.join(tag_names)}){_NAME_END}{_ATTRIBUTES})>"
    markup_pattern = f"(?is)<(?:{_COMMENT}|{_RAW_TEXT}|{tag_pattern}|{_OTHER_TAG})"
    return F.array_remove(F.regexp_extract_all(html, F.lit(markup_pattern), 2), "")


def raw_attribute(tag: Column | str, name: str) -> Column:
    """Extract an attribute value, with quotes, from a ``start_tags`` element; empty if missing."""
    name_regex = rf"{name}(?=[\s/>=])"
    pattern = rf"(?is)\A[^\s/]++(?:[\s/]++|(?!{name_regex}){_ATTRIBUTE})*+{name_regex}\s*+=\s*+({_VALUE})"
    return F.regexp_extract(tag, pattern, 1)


def attribute_text(raw: Column) -> Column:
    """Strip the quotes from an attribute value and decode its character entities."""
    is_quoted = raw.startswith('"') | raw.startswith("'")
    text = F.when(is_quoted, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
    fully_decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    ampersands_decoded = F.replace(text, F.lit("&amp;"), F.lit("&"))
    return F.when(raw.rlike("&(?!amp;)"), fully_decoded).otherwise(ampersands_decoded)


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _ENTITY, 1)
    entity_map = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")
    decoded = F.when(entity.startswith("#"), _decode_numeric_entity(entity)).otherwise(
        entity_map[entity]
    )
    return F.coalesce(F.concat(decoded, F.substr(piece, F.length(entity) + 2)), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, "#[xX]?0*([0-9a-fA-F]+)", 1)
    decimal = F.when(
        F.lower(entity).startswith("#x"), F.conv(digits, 16, 10)
    ).otherwise(digits)
    code_point = F.when(F.length(digits) <= 7, decimal.cast("bigint"))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return F.when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")
