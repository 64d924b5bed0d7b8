"""Builders for small test feeds. All people, addresses and numbers are synthetic; malformed text is intentional."""

import csv
import io
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.feeds import FEEDS

DAY_1 = date(2024, 3, 11)
DAY_2 = date(2024, 3, 12)
DAY_3 = date(2024, 3, 15)

COLUMNS = {
    **{feed.raw_table: feed.columns for feed in FEEDS},
    **{feed.delivery_table: [*feed.columns, "feed_date"] for feed in FEEDS},
    "feed_files": ["file_path", "file_text"],
    "graph_lines": ["file_name", "line_text"],
}

MISSING_VALUES = [None, "", "  ", "nan", " NaN "]
BAD_NUMBERS = ["12.0", "#3", "\t4", "5\n", "9223372036854775808", "٣", "1e2", "+", "NA"]
TIMES = [
    "2024-03-10 12:00:00",
    "2024-3-7 12:0:0",
    "2024-03-07 12:00:01",
    "9/3/2024 8:05",
    "11/03/2024 23:59:59",
    "03-14-2024 7:30:00",
    " 02-29-2024 ",
    "2024-03-12",
    "31/12/2022",
    "2020-01-01",
    "12-31-2023 23:59",
    "2023-02-01",
    "2024-03-10 12:00",
    "31/02/2023",
    "2024-03-10 24:00:00",
    "2024-003-10",
    "24-03-10",
    "4 mars 2024",
]
NAMES = [
    "jEAN pAUL",
    " élodie ",
    "N'Da",
    "Жанна",
    "澪 🌿",
    'Dit "Bob"',
    "a\\nb",
    "two\r\nlines",
    "tab\tbed",
    "null",
]


def write_feeds(feed_dir, **tables):
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            [
                (column, pa.date32() if column == "feed_date" else pa.string())
                for column in columns
            ]
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.pop(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{feed_dir}/{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(feed_dir)


def create_raw_df(spark, table, records):
    schema = ", ".join(
        f"{name} {'date' if name == 'feed_date' else 'string'}"
        for name in COLUMNS[table]
    )
    return create_literal_df(spark, records, schema)


def customer(
    customer_id,
    email=None,
    signup="2024-01-01",
    city="Abidjan",
    country="CI",
    phone=None,
):
    return customer_id, email, "Awa", "Koné", city, country, signup, phone


def product(
    product_id,
    price="1000",
    cost="600",
    status="actif",
    name="Stylo",
    category="Papeterie",
):
    return product_id, name, category, price, cost, status


def order(order_id, order_time, customer_id="5", status="livree", channel="site_web"):
    return order_id, customer_id, order_time, status, channel


def line(line_id, order_id, quantity="1", product_id="7"):
    return line_id, order_id, product_id, quantity


def payment(
    payment_id, order_id, amount="1000", status="reussi", method="mobile_money"
):
    return payment_id, order_id, amount, method, status


def on(feed_date, *records):
    return [(*record, feed_date) for record in records]


def generate_dirty_tables(seed=1):
    """Generate low-cardinality feeds with frequent key collisions and bad values in about 10% of cells."""
    rng = random.Random(seed)

    def choice_sampler(*values):
        return lambda: rng.choice(MISSING_VALUES if rng.random() < 0.08 else values)

    def int_sampler(*values):
        formats = ["{}"] * 12 + [" {} ", "{:+}", "{:05}"]
        return choice_sampler(
            *[fmt.format(value) for value in values for fmt in formats], *BAD_NUMBERS
        )

    customer_id = int_sampler(*range(-1, 30))
    product_id = int_sampler(*range(1, 14))
    order_id = int_sampler(*range(100, 160))
    price = choice_sampler(
        "2000",
        "2000 XOF",
        "1301",
        " 900 XOF ",
        "0",
        "450000",
        "150000",
        "7 300 XOF",
        "7300XOF",
        "-5",
    )
    column_samplers = {
        "customers": [
            customer_id,
            choice_sampler(
                *[
                    fmt.format(n)
                    for n in range(22)
                    for fmt in ("p{}@shop.example", " P{}@Shop.Example ")
                ]
            ),
            choice_sampler(*NAMES),
            choice_sampler(*NAMES),
            choice_sampler("Abidjan", " ABIDJAN", "Dakar", "a, b\nc"),
            choice_sampler(
                "CI", "côte d'ivoire", "SÉNÉGAL", " fr ", "Mali", "Togo", "togo"
            ),
            choice_sampler(*TIMES),
            choice_sampler(
                *[
                    fmt.format(n)
                    for n in range(60)
                    for fmt in ("+999 00 {}", "99900{}")
                ],
                "inconnu",
            ),
        ],
        "products": [
            product_id,
            choice_sampler("Stylo bleu", " Stylo bleu ", "STYLO", "Ballon", *NAMES),
            choice_sampler("Papeterie", " Sport "),
            price,
            price,
            choice_sampler("actif", " ACTIF", "inactif", "épuisé"),
        ],
        "orders": [
            order_id,
            customer_id,
            choice_sampler(*TIMES),
            choice_sampler(
                "livree", " LIVREE ", "expediee", "Annulee", "annulée", "retournee"
            ),
            choice_sampler("site_web", "WhatsApp"),
        ],
        "order_lines": [
            int_sampler(*range(3_000_000_000, 3_000_000_250)),
            order_id,
            product_id,
            int_sampler(1, 2, 3, 0, -2, 40),
        ],
        "payments": [
            int_sampler(*range(500, 600)),
            order_id,
            int_sampler(2000, 4000, 0, -2000),
            choice_sampler("mobile_money", " Mobile Money", "carte  bancaire"),
            choice_sampler("reussi", " REUSSI ", "echoue", "en_attente"),
        ],
    }

    def generate_records(feed, count):
        records = [
            tuple(sampler() for sampler in column_samplers[feed.name])
            for _ in range(count)
        ]
        return records + records[: count // 10]

    tables = {"feed_files": [], "graph_lines": _generate_dirty_graph(rng)}
    for feed, count in zip(FEEDS, (40, 18, 90, 220, 110), strict=True):
        tables[feed.raw_table] = initial_records = generate_records(feed, count)
        tables[feed.delivery_table] = []
        for day in (DAY_1, DAY_2, DAY_3):
            unchanged_records = (
                rng.sample(initial_records, count * 3 // 4)
                if feed.delivered_in_full
                else []
            )
            tables[feed.delivery_table] += on(
                day, *unchanged_records, *generate_records(feed, count // 4)
            )
        for branch in ("north", "_sud é+%41", "a/.b"):
            tables["feed_files"].append(
                (
                    f"{branch}/{feed.name}.csv",
                    _csv_text(rng, feed.columns, generate_records(feed, 8)),
                )
            )
    tables["feed_files"] += [
        ("orders.csv", "order_id,Status"),
        ("north/..csv", 'a\n\n""\n \nx,\n'),
    ]
    return tables


def _csv_text(rng, columns, records):
    column_indices = rng.sample(range(len(columns) + 1), len(columns))
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    writer.writerow([[*columns, "remark"][i] for i in column_indices])
    for record in records:
        fields = [[*record, 'said "no",\n\ntwice'][i] for i in column_indices]
        writer.writerow(rng.choice([fields] * 5 + [fields[:2], [*fields, ""], []]))
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


def _generate_dirty_graph(rng):
    customers = [f"<kg:client_{n}>" for n in range(-1, 14)] + [
        "<kg:anonymous>",
        "<other:client_x>",
    ]
    products = [f"<kg:produit_{n}>" for n in range(8)] + ["<kg:client_3>"]
    sales = [f"<kg:vente_{n}>" for n in range(25)]
    classes = ["<kg:ClientVIP>", "<kg:ProduitStar>", "<kg:Unused>"]
    texts = [
        r'"a \"b\" ."',
        r'"\\n\n\t\u00E9\U0001F33F"@fr-CI',
        '""',
        '"<b> #1"^^<xsd:string>',
    ]
    texts += ['"x"@fr', '"x"', "<kg:x>"]

    def make_literals(*values):
        numeric_formats = [
            '"{}"^^<xsd:integer>',
            '"{}.0"^^<xsd:decimal>',
            '"{:+}"^^<xsd:integer>',
        ]
        non_numeric_formats = ['"{}"', '"{}."^^<xsd:decimal>']
        return [
            fmt.format(value)
            for value in values
            for fmt in numeric_formats + non_numeric_formats
        ]

    triple_specs = [
        (customers, "rdf:type", ["<kg:Client>"], 35),
        (
            customers,
            "rdf:type",
            ["<kg:ClientVIP>", "<kg:ClientStandard>", "<owl:Thing>", '"kg:ClientVIP"'],
            28,
        ),
        (
            products,
            "rdf:type",
            ["<kg:Produit>"] * 4
            + ["<kg:ProduitMargeFaible>"] * 2
            + ["<kg:ProduitStar>"],
            25,
        ),
        (sales, "rdf:type", ["<kg:Vente>"], 25),
        (customers, "kg:aIdClient", make_literals(-1, 2, 3, 4, 5), 12),
        (customers, "kg:aCaTotal", make_literals(299_999, 300_000, 500_000), 40),
        (customers, "kg:aNbCommandes", make_literals(2, 3, 7, 8), 35),
        (customers, "kg:aJoursInactivite", make_literals(365, 366), 20),
        (customers, "kg:aAncienneteJours", make_literals(180, 181), 30),
        (customers, "kg:aNomClient", texts, 25),
        (products, "kg:aCaProduit", make_literals(14_999_999, 15_000_000), 18),
        (products, "kg:aTauxMarge", make_literals(34, 35, 45), 18),
        (sales, "kg:aMontantVente", make_literals(5, -7, 100), 35),
        (sales, "kg:aPourClient", [*customers, '"kg:client_2"'], 30),
        (sales, "kg:aPourProduit", products, 30),
        (customers, "owl:sameAs", [*customers, '"kg:client_2"'], 18),
        (classes, "rdfs:label", texts, 5),
        (classes, "rdfs:comment", texts, 5),
    ]
    line_formats = ["{} <{}> {} ."] * 8 + [
        "{}<{}>{}.",
        " \t{}\t<{}>  {} . ",
        "{} <{}> {}",
        "# {} <{}> {} .",
    ]
    lines = [
        rng.choice(line_formats).format(
            rng.choice(subjects), predicate, rng.choice(objects)
        )
        for subjects, predicate, objects, count in triple_specs
        for _ in range(count)
    ]
    lines += [
        "",
        r'<a> <b> "\q" .',
        r'<a> <b> "\u12" .',
        "<> <b> <c> .",
        "<a b> <b> <c> .",
        "<a> <b> <c> . <d>",
    ]
    return [(f"part_{i % 3}.nt", text) for i, text in enumerate(lines + lines[::9])]
