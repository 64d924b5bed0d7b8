"""Synthetic texts and tables for the corpus tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
TEXT, NUMBER = pa.string(), pa.int64()
ARROW_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": NUMBER,
            "text": TEXT,
            "lang": TEXT,
            "source": TEXT,
            "n_chars": NUMBER,
        }
    ),
    "pages": pa.schema({"page_id": NUMBER, "url": TEXT, "html": TEXT}),
    "labels": pa.schema({"doc_id": NUMBER, "quality": pa.int32(), "toxic": pa.int32()}),
}

# Edge cases: null or blank text, unusual whitespace, non-Latin scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "a  b \n\n c \n d\te  ",
    "it's we'll 'tis x'S 3.14 1,000 -- <|endoftext|>",
    "É é İ ß 😀 漢字。 a b a   b c 　d\x85e",
    "\x00\x01\x1c ��",
    "a b c a b c a b c d",
    "same\nsame\r\nsame\n \n \nsame",
]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=5000):
    """Generate sentences of random synthetic words, about five sentences per line."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [50, 4, 1])[0] for word in words
        ).strip()
        + "."
    )


def apply_random_edits(text, seed, n_edits, vocabulary=10**9):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(vocabulary)}"
    return " ".join(words)


def awkward_corpus():
    article = generate_text("article", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        *[article] * 6,
        *[apply_random_edits(article, seed, seed) for seed in range(1, 9)],
        *[
            f" Accept all cookies\r\n{generate_text(seed, 70)}\nAccept all cookies"
            for seed in range(12)
        ],
    ]
    sources = ["web", None, "books", "Web", "é", "", "code"]
    doc_ids = [-(2**62), 2**62 + 1, *range(len(texts) - 2, 0, -1)]
    documents = [
        (i, text, None, sources[i % 7], len(text or ""))
        for i, text in zip(doc_ids, texts, strict=True)
    ]
    bodies = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        texts[12],
    ]
    pages = [
        (20 - i, None if i % 3 else f"http://example.com/{i}\r\nA: b", html)
        for i, html in enumerate(bodies)
    ]
    return {
        "documents": documents,
        "pages": pages,
        "labels": [(i, None, [0, 1, None][i % 3]) for i in doc_ids],
    }


def read_table_rows(corpus_dir, table_name, *columns):
    records = pq.read_table(
        f"{corpus_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit(name) for name in column_names})


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|InArrow", physical_plan(df)))
