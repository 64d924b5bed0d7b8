from collections import Counter
from dataclasses import replace
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows, column, rows
from tillhouse.functions.rdf import term_number
from tillhouse.graph import export, labels, questions
from tillhouse.graph.paths import SequencePath, AlternativePath, RepeatPath, follow_path
from tillhouse.graph.patterns import PatternGroup, match_patterns
from tillhouse.graph.vocabulary import PRODUCT
from tillhouse.operators.frames import create_literal_df
from tillhouse.segments.rules import Condition, Rule, RuleSet
from tillhouse.sources import ntriples


@pytest.fixture
def graph(spark):
    """Return a function that parses ``subject predicate object`` triples; bare numbers become integer literals."""

    def format_term(token):
        return (
            token
            if token.startswith('"')
            else f'"{token}"^^<xsd:integer>' if token.isdigit() else f"<{token}>"
        )

    def parse(*statements):
        lines = [
            " ".join([*map(format_term, statement.split()), "."])
            for statement in statements
        ]
        return ntriples.parse_triples(
            create_literal_df(spark, zip(lines), "line_text string")
        )

    return parse


def test_ntriples_round_trip_preserves_text(spark, tmp_path):
    texts = [
        "Sénégal 🌿",
        'a "b" .',
        "back\\slash\\n\\",
        "two\r\nlines\t",
        "",
        " <c> # ",
        '"@fr',
        "\u2028\x00\x85",
    ]
    literal_forms = [("xsd:string", None), (None, "fr-CI"), (None, None)]
    triples = [
        ("kg:a", "kg:p", text, False, *form) for text in texts for form in literal_forms
    ]
    triples.append(("kg:é", "kg:p", "kg:back\\n", True, None, None))
    lines = ntriples.format_triples(
        create_literal_df(spark, triples, ntriples.TRIPLE_SCHEMA)
    )
    assert ntriples.write_lines(lines, str(tmp_path / "graph")) == len(triples)
    assert_same_rows(
        rows(
            ntriples.parse_triples(ntriples.read_lines(spark, str(tmp_path / "graph")))
        ),
        triples,
    )


def test_ontology_declares_all_classes_and_properties_and_documents_rules(spark):
    ontology = export.ontology(spark)
    assert Counter(column(ontology, "predicate")) == {
        "rdf:type": 26,
        "rdfs:comment": 26,
        "rdfs:label": 11,
        "rdfs:subClassOf": 8,
        "rdfs:domain": 15,
        "rdfs:range": 15,
        "owl:disjointWith": 5,
    }
    [(name, rule)] = rows(
        questions.explain_category(ontology, "kg:ClientVIP"),
        "display_name",
        "rule_text",
    )
    assert name == "VIP customer" and "revenue >= 500000 and order_count >= 8" in rule
    assert questions.explain_category(ontology, "kg:clientvip").count() == 0


def test_matches_are_independent_of_pattern_order(graph):
    triples = graph(
        "a knows b",
        "a knows b",
        "b knows c",
        "c age 30",
        "b age 20",
        'a knows "b"',
        "a is person",
    )
    for patterns in permutations(
        [("?x", "is", "person"), ("?x", "knows", "?y"), ("?y", "age", "?age")]
    ):
        assert rows(
            match_patterns(triples, patterns), "x", "y", term_number(col("age"))
        ) == [("a", "b", 20.0)]


def test_patterns_support_filters_negation_literals_and_repeated_variables(graph):
    triples = graph(
        "a age 10", "b age 20", "c age 30", "c likes c", "b likes a", 'a name "Awa"@fr'
    )
    adults = match_patterns(
        triples,
        [("?x", "age", "?age")],
        [term_number(col("age")) > 17],
        not_exists=[[("?x", "likes", "?x")]],
    )
    assert column(adults, "x") == ["b"]
    assert rows(match_patterns(triples, [("?x", "?how", '"Awa"@fr')])) == [
        ("a", "name")
    ]


def test_alternatives_are_unioned_and_optional_groups_never_match_partially(graph):
    triples = graph(
        "a is vip",
        "a age 40",
        "b age 50",
        "c age 10",
        "a owns k",
        "k price 45",
        "b owns m",
        "b owns k",
    )
    age = term_number(col("age"))
    price = term_number(col("price"))
    matches = match_patterns(
        triples,
        alternatives=[
            [("?x", "is", "vip")],
            PatternGroup([("?x", "age", "?age")], [age > 17]),
        ],
        optional=[
            PatternGroup(
                [("?x", "owns", "?thing"), ("?thing", "price", "?price")], [price < age]
            )
        ],
    )
    assert_same_rows(
        rows(matches, "x", age, "thing"),
        [("a", None, None), ("a", 40.0, None), ("b", 50.0, "k")],
    )


def test_later_optional_group_binds_only_unbound_variables(graph):
    triples = graph(
        "a is person",
        "b is person",
        "c is person",
        "a nick al",
        "a name alan",
        "b name bea",
    )
    name_groups = [[("?x", "nick", "?called")], [("?x", "name", "?called")]]
    matches = match_patterns(triples, [("?x", "is", "person")], optional=name_groups)
    assert_same_rows(rows(matches), [("a", "al"), ("b", "bea"), ("c", None)])


def test_rejects_patterns_requiring_cross_join(graph):
    with pytest.raises(ValueError, match="nothing connects"):
        match_patterns(graph(), [("?a", "p", "?b"), ("?c", "p", "?d")])


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("p", "ab1"),
        (AlternativePath(["p", "q"]), "ab1 bc1 cb1"),
        (AlternativePath(["p", SequencePath(["p", "q"])]), "ab1 ac2"),
        (RepeatPath("q", at_least_once=True), "bc1 cb1 bb2 cc2"),
        (RepeatPath("q"), "aa0 bb0 cc0 bc1 cb1"),
        (SequencePath([RepeatPath("p"), "q"]), "ac2 bc1 cb1"),
        (SequencePath(["p", RepeatPath(SequencePath(["q", "q"]))]), "ab1"),
    ],
)
def test_follow_path_supports_sequences_alternatives_and_repetition(
    graph, path, expected
):
    actual = rows(follow_path(graph("a p b", "b q c", "c q b", 'c q "a"'), path))
    assert sorted(f"{start}{end}{hops}" for start, end, hops in actual) == sorted(
        expected.split()
    )


def test_inference_supports_custom_rules_and_multivalued_properties(graph):
    rules = RuleSet(
        [Rule("Mixed", [Condition("revenue", ">", 5), Condition("revenue", "<", 3)])],
        "Plain",
    )
    type_statements = [
        "a rdf:type kg:Produit",
        "b rdf:type kg:Produit",
        "c rdf:type kg:Produit",
    ]
    triples = graph(
        *type_statements,
        "a kg:aCaProduit 1",
        "a kg:aCaProduit 9",
        "b kg:aCaProduit 9",
        "d kg:aCaProduit 9",
    )
    inferred_df = labels.infer_labels(triples, [replace(PRODUCT, rules=rules)])
    assert_same_rows(
        rows(inferred_df, "entity", "label"),
        [("a", "kg:Mixed"), ("b", "kg:Plain"), ("c", "kg:Plain")],
    )


def test_reports_entities_without_exactly_one_label(graph):
    type_statements = [
        f"{entity} rdf:type kg:Client" for entity in ("none", "one", "two")
    ]
    triples = graph(
        *type_statements,
        "one rdf:type kg:A",
        "one rdf:type owl:Thing",
        "two rdf:type kg:B",
        "two rdf:type kg:A",
    )
    violations = rows(
        labels.check_single_label(triples), "entity", "label_count", "label_list"
    )
    assert_same_rows(violations, [("none", 0, ""), ("two", 2, "kg:A,kg:B")])
