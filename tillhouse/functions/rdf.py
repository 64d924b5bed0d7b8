"""Column expressions for RDF terms: N-Triples escaping, typed literals and numeric values.

A *term* is encoded as a single string: either a bare IRI or a literal written as ``"text"``, ``"text"^^<datatype>``
or ``"text"@lang``. IRIs cannot contain quotes, so term equality is the same as string equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    decode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from tillhouse.functions import ColumnOrName

XSD_INTEGER = "xsd:integer"
XSD_DECIMAL = "xsd:decimal"
XSD_STRING = "xsd:string"
XSD_DATE = "xsd:date"

# Characters with a short escape sequence in N-Triples. The backslash must be escaped first.
SHORT_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r", "\t": "\\t"}

# Matches one token of escaped text: a run of plain characters, a surrogate pair, or a single escape sequence.
_ESCAPE_TOKEN_PATTERN = r"[^\\]+|\\u[Dd][89ABab]..\\u[Dd][C-Fc-f]..|\\u.{4}|\\U.{8}|\\."
_INVALID_CODE_POINT_PATTERN = r"(?i)^((0000)?D[89A-F]..|(?!000|0010).{8})\z"
_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def escape_text(text: ColumnOrName) -> Column:
    for character, escape in SHORT_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def unescape_text(text: Column) -> Column:
    """Decode well-formed escape sequences in a single left-to-right pass. Invalid code points become U+FFFD."""
    decoded = array_join(
        transform(
            regexp_extract_all(text, lit(_ESCAPE_TOKEN_PATTERN), 0), _unescape_token
        ),
        "",
    )
    return when(text.contains("\\"), decoded).otherwise(text)


def _unescape_token(piece: Column) -> Column:
    unescape_map = create_map(
        *[
            lit(item)
            for character, escape in SHORT_ESCAPES.items()
            for item in (escape, character)
        ]
    )
    hex_digits = substr(piece, lit(3))
    return (
        when(~piece.startswith("\\"), piece)
        .when(hex_digits == "", unescape_map[piece])
        .when(hex_digits.rlike(_INVALID_CODE_POINT_PATTERN), "\ufffd")
        .when(piece.rlike(r"^\\U(?!0000)"), decode(unhex(hex_digits), "UTF-32"))
        .otherwise(decode(unhex(regexp_replace(piece, r"\\u|\\U0000", "")), "UTF-16BE"))
    )


def lexical_form(value: Column, datatype: str) -> Column:
    """Return the canonical lexical form of a value. Decimals have exactly one fractional digit and no exponent."""
    return (value.cast("decimal(38, 1)") if datatype == XSD_DECIMAL else value).cast(
        "string"
    )


def literal_number(text: Column, datatype: Column) -> Column:
    """Parse a well-formed integer or decimal literal as a double. Return null for anything else."""
    return when(
        datatype.isin(XSD_INTEGER, XSD_DECIMAL) & text.rlike(_NUMBER_PATTERN),
        text.try_cast("double"),
    )


def literal_term(
    text: ColumnOrName, datatype: ColumnOrName, lang: ColumnOrName
) -> Column:
    suffix = coalesce(
        concat(lit("^^<"), datatype, lit(">")), concat(lit("@"), lang), lit("")
    )
    return concat(lit('"'), text, lit('"'), suffix)


def is_literal(term: Column) -> Column:
    return term.startswith('"')


def term_text(term: Column) -> Column:
    """Extract the text between a literal's quotes. IRIs are returned unchanged."""
    text = substr(term, lit(2), length(term) - length(_suffix(term)) - 2)
    return when(term.startswith('"'), text).otherwise(term)


def term_datatype(term: Column) -> Column:
    is_typed_literal = term.startswith('"') & term.endswith(">")
    return when(
        is_typed_literal, substring_index(substring_index(term, "<", -1), ">", 1)
    )


def term_lang(term: Column) -> Column:
    suffix = _suffix(term)
    return when(term.startswith('"') & suffix.startswith("@"), substr(suffix, lit(2)))


def term_number(term: Column) -> Column:
    return literal_number(term_text(term), term_datatype(term))


def _suffix(term: Column) -> Column:
    return substring_index(term, '"', -1)
