"""Read and write N-Triples, a line-based RDF format. Unlike Turtle, it is splittable and can be read in parallel."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

from tillhouse.functions.rdf import (
    escape_text,
    literal_term,
    term_datatype,
    term_lang,
    term_text,
    unescape_text,
)

log = logging.getLogger(__name__)

TRIPLE_SCHEMA = "subject string, predicate string, object_value string, is_iri boolean, datatype string, lang string"

# Gzip is not splittable, so cap the size of the file that a single task has to read.
LINES_PER_FILE = 1_000_000

_WHITESPACE = r"[ \t]*+"
_IRI = r'<[^ \t"<>]++>'
_LITERAL = rf'"(?:[^"\\]++|\\["\\nrt]|\\u\p{{XDigit}}{{4}}|\\U\p{{XDigit}}{{8}})*+"(?:\^\^{_IRI}|@[A-Za-z0-9-]++)?'
_TRIPLE = rf"^{_WHITESPACE}{_IRI}{_WHITESPACE}{_IRI}{_WHITESPACE}({_IRI}|{_LITERAL}){_WHITESPACE}\.{_WHITESPACE}\r?\z"
_BLANK_OR_COMMENT = rf"^{_WHITESPACE}(#|\r?\z)"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``file_name`` and ``line_text`` of every line in the given files or folders."""
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return lines.select("_metadata.file_name", col("value").alias("line_text"))


def write_lines(lines: DataFrame, path: str, compression: str = "gzip") -> int:
    """Write ``line_text`` as text files, overwriting ``path``, and return the line count.

    Every line repeats its subject and predicate, so the files are gzipped unless ``compression`` is ``"none"``.
    """
    observation = Observation()
    writer = (
        lines.select("line_text")
        .observe(observation, count("*").alias("lines"))
        .write.mode("overwrite")
    )
    writer.option("maxRecordsPerFile", LINES_PER_FILE).option(
        "zlib.compress.level", "THREE"
    ).text(path, compression)
    log.info("%s: %d lines written", path, observation.get["lines"])
    return observation.get["lines"]


def parse_triples(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into a triple, keeping duplicates.

    Subject and predicate are extracted without the validation regex. A filter on the predicate is
    therefore pushed down, and the regex never runs on lines with other predicates.
    """
    term = col("term")
    is_iri = term.startswith("<")
    return (
        lines.withColumns(
            {"subject": _nth_iri("line_text", 1), "predicate": _nth_iri("line_text", 2)}
        )
        .withColumn("term", explode(regexp_extract_all("line_text", lit(_TRIPLE), 1)))
        .select(
            "subject",
            "predicate",
            when(is_iri, _nth_iri("term", 1))
            .otherwise(unescape_text(term_text(term)))
            .alias("object_value"),
            is_iri.alias("is_iri"),
            term_datatype(term).alias("datatype"),
            term_lang(term).alias("lang"),
        )
    )


def broken_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines: those that are not a valid triple, a comment or blank."""
    text = col("line_text")
    return lines.where(~text.rlike(_TRIPLE) & ~text.rlike(_BLANK_OR_COMMENT))


def format_triples(triples: DataFrame) -> DataFrame:
    """Serialize each triple to ``line_text``. The output round-trips through :func:`parse_triples`."""
    iri = concat(lit("<"), "object_value", lit(">"))
    term = when(col("is_iri"), iri).otherwise(
        literal_term(escape_text("object_value"), "datatype", "lang")
    )
    line = concat(
        lit("<"), "subject", lit("> <"), "predicate", lit("> "), term, lit(" .")
    )
    return triples.select(line.alias("line_text"))


def _nth_iri(text: str, position: int) -> Column:
    return substring_index(substring_index(text, ">", position), "<", -1)
