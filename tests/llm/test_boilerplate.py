from pyspark.sql.functions import lit, parse_url

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm.boilerplate import (
    find_cross_site_lines,
    line_occurrences,
    remove_boilerplate,
)

DOCS = [
    (1, "menu\nfirst\nmenu", "a"),
    (2, " menu\r\n\nsecond", "b"),
    (2, " menu\r\n\nsecond", "b"),
    (2, "signature\nmenu\nsignature", "b"),
    (3, "menu", None),
    (4, "signature\nsignature", "b"),
    (None, None, None),
]


def test_threshold_counts_distinct_sites_not_occurrences(frame):
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(frame(DOCS), "cut", "row", "n_removed_lines"),
        min_sites=3,
    )
    expected = [
        (1, "first", 2),
        (2, "\nsecond", 1),
        (2, "\nsecond", 1),
        (2, "signature\nsignature", 1),
        (3, "", 1),
    ]
    expected += [(4, "signature\nsignature", 0), (None, None, 0)]
    actual = rows(cleaned_df, "doc_id", "text", "n_removed_lines", "cut", "row")
    assert_same_rows(actual, [(*row, "cut", "row") for row in expected])


def test_optionally_keeps_first_occurrence_and_drops_emptied_documents(frame):
    cleaned_df = remove_boilerplate(
        frame(DOCS), min_sites=3, keep_first=True, drop_emptied=True, count_column=None
    )
    assert_same_rows(
        rows(cleaned_df.where("source IS DISTINCT FROM 'b'")),
        [(1, "menu\nfirst", "a"), (None, None, None)],
    )


def test_low_precision_sketch_uses_exact_counts_near_threshold(frame):
    site_counts = [2, *range(290, 310), 3000]
    pages_df = frame(
        [
            (site, f"on {n} sites", f"https://s{site}.example/")
            for n in site_counts
            for site in range(n)
        ]
    )
    occurrences_df = line_occurrences(pages_df, parse_url("source", lit("HOST")))
    *near_threshold, most_common = sorted(
        rows(
            find_cross_site_lines(occurrences_df, min_sites=300, sketch_bits=7),
            "n_sites",
            "exact",
        )
    )
    assert near_threshold == [(n, True) for n in range(300, 310)]
    assert 2000 < most_common[0] < 4000 and not most_common[1]
