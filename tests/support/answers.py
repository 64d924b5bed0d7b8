"""Expected query results, computed from SQL specifications or naive Python reference implementations."""

import csv
import io
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import duckdb
import pyarrow as pa

from tests.support.feeds import COLUMNS
from tillhouse import sql_specs
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)

SALES_FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)


def connect(feed_dir):
    """Open an in-process DuckDB with a view per feed table, plus ``first_<feed>`` views of the initial exports."""
    conn = duckdb.connect(config={"threads": 2})
    views = {table: table for table in COLUMNS} | {
        f"first_{feed.name}": feed.raw_table for feed in FEEDS
    }
    for view, table in views.items():
        conn.execute(
            f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{feed_dir}/{table}.parquet')"
        )
    return conn


def run_sql_spec(conn, name, provided_tables=()):
    return conn.execute(sql_specs.statement(name, provided_tables)).fetchall()


def _query(conn, sql):
    return conn.execute(sql_specs.expand_macros(sql)).fetchall()


def _materialize_spec(conn, name):
    conn.execute(f"CREATE OR REPLACE TABLE {name} AS {sql_specs.statement(name)}")


def _days(conn, feeds):
    return sorted(
        {
            day
            for feed in feeds
            for (day,) in _query(conn, f"SELECT feed_date FROM {feed.delivery_table}")
        }
    )


def _set_feed_day(conn, day):
    """Redefine the raw views as snapshots of the feeds as of ``day``."""
    for feed in FEEDS:
        partition_key = (
            "1" if feed.delivered_in_full else f"$integer({feed.columns[0]})"
        )
        _query(
            conn,
            f"""CREATE OR REPLACE VIEW {feed.raw_table} AS SELECT * EXCLUDE (feed_date) FROM (
                    SELECT *, DATE '0001-01-01' AS feed_date FROM first_{feed.name}
                    UNION ALL SELECT * FROM {feed.delivery_table} WHERE feed_date <= DATE '{day}'
                ) QUALIFY {partition_key} IS NULL OR feed_date = max(feed_date) OVER (PARTITION BY {partition_key})""",
        )


def _upsert_recent(conn, fact_table, key):
    [(watermark,)] = _query(conn, f"SELECT max(order_time) FROM {fact_table}")
    lookback_filter = (
        f"order_time > TIMESTAMP '{watermark - timedelta(hours=72)}'"
        if watermark
        else "true"
    )
    source_sql = sql_specs.statement(fact_table)
    conn.execute(
        f"CREATE OR REPLACE TABLE taken AS SELECT * FROM ({source_sql}) WHERE {key} IS NOT NULL AND {lookback_filter}"
    )
    conn.execute(f"DELETE FROM {fact_table} WHERE {key} IN (SELECT {key} FROM taken)")
    conn.execute(f"INSERT INTO {fact_table} SELECT * FROM taken")


def _run_daily_loads(conn, fact_table, key, feeds):
    _materialize_spec(conn, fact_table)
    for day in _days(conn, feeds):
        _set_feed_day(conn, day)
        _upsert_recent(conn, fact_table, key)
    return _query(conn, f"SELECT * FROM {fact_table}")


def load_sales_incremental(conn):
    return _run_daily_loads(conn, "fact_sales", "line_id", SALES_FEEDS)


def load_payments_incremental(conn):
    return _run_daily_loads(
        conn, "fact_payments", "payment_id", (CUSTOMERS, ORDERS, PAYMENTS)
    )


def incremental_drift(conn):
    sales_by_line = defaultdict(lambda: ([], []))
    for side, sales in enumerate(
        [load_sales_incremental(conn), run_sql_spec(conn, "fact_sales")]
    ):
        for sale in sales:
            sales_by_line[sale[0]][side].append(sale)

    def sum_revenue(sales):
        return sum(
            sale[8] or 0
            for sale in sales
            if sale[5] not in (None, "annulee", "retournee")
        )

    def classify_drift(incremental, rebuilt):
        return (
            "changed"
            if incremental and rebuilt
            else "extra" if incremental else "missing"
        )

    return [
        (
            line_id,
            classify_drift(incremental, rebuilt),
            len(incremental),
            len(rebuilt),
            sum_revenue(incremental),
            sum_revenue(rebuilt),
        )
        for line_id, (incremental, rebuilt) in sales_by_line.items()
        if line_id is not None and Counter(incremental) != Counter(rebuilt)
    ]


def stream_sales_fact(conn):
    for day in _days(conn, SALES_FEEDS)[-1:]:
        _set_feed_day(conn, day)
    return run_sql_spec(conn, "fact_sales")


def track_segment_changes(conn):
    def get_labels():
        return {
            (entity_type, entity_id): label
            for entity_type, entity_id, label in run_sql_spec(
                conn, "build_knowledge_graph"
            )
        }

    new, changes = get_labels(), []
    for day in _days(conn, SALES_FEEDS):
        _set_feed_day(conn, day)
        old, new = new, get_labels()
        changes += [
            (day, *key, old.get(key), new.get(key))
            for key in old | new
            if old.get(key) != new.get(key)
        ]
    return changes


def load_vault_incremental(conn):
    stored = defaultdict(list)
    last_hashes = defaultdict(dict)
    report = []
    links_and_sats = [
        "link_sale",
        "link_payment",
        "link_same_as",
        "sat_customer",
        "sat_product",
        "sat_sale",
        "sat_payment",
    ]
    for load_number, day in enumerate([None, *_days(conn, FEEDS)]):
        if day:
            _set_feed_day(conn, day)
        hub_rows = run_sql_spec(conn, "vault_hubs")
        hub_names = ("hub_customer", "hub_order", "hub_product")
        hubs = {
            name: {row[1:-2] for row in hub_rows if row[0] == name}
            for name in hub_names
        }
        for name, candidates in (
            hubs
            | {
                name: {row[:-2] for row in run_sql_spec(conn, name)}
                for name in links_and_sats
            }
        ).items():
            inserted = candidates - set(stored[name])
            if name.startswith("sat_"):
                inserted, hashes = [
                    row
                    for row in candidates
                    if row[-1] not in last_hashes[name].get(row[0], ())
                ], {}
                for key, *_, hash_diff in candidates:
                    hashes.setdefault(key, set()).add(hash_diff)
                last_hashes[name] |= hashes
            new_keys = {row[0] for row in inserted} - {row[0] for row in stored[name]}
            stored[name] += inserted
            report.append(
                (
                    load_number,
                    name,
                    day,
                    len(inserted),
                    len(new_keys),
                    len(stored[name]),
                )
            )
    return report


def _csv_files(conn):
    for path, text in _query(conn, "SELECT * FROM feed_files"):
        header, *records = filter(
            None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        )
        yield path.split("/")[-1].removesuffix(".csv"), path, header, records


def _cells(header, record):
    return (
        sorted(zip(header, record + [""] * len(header), strict=False))
        if len(record) <= len(header)
        else []
    )


def ingest_csv_feeds(conn):
    return [
        (
            table,
            path,
            len(record) <= len(header),
            "|".join(map("=".join, _cells(header, record))) or None,
        )
        for table, path, header, records in _csv_files(conn)
        for record in records
    ]


def check_feed_contracts(conn):
    feed_schemas = {feed.name: feed.column_types for feed in FEEDS}
    violations, cells = [], []
    for table, path, header, records in _csv_files(conn):
        if column_types := feed_schemas.get(table):
            violations += [
                (path, name, "missing", None)
                for name in column_types
                if name not in header
            ]
            violations += [
                (path, name, "extra", None)
                for name in header
                if name not in column_types
            ]
            for name, cell in (
                pair for record in records for pair in _cells(header, record)
            ):
                cells.append(
                    {
                        "path": path,
                        "name": name,
                        "kind": column_types.get(name),
                        "cell": cell,
                    }
                )
    schema = pa.schema(
        [(name, pa.string()) for name in ("path", "name", "kind", "cell")]
    )
    conn.register("cells", pa.Table.from_pylist(cells, schema))
    return violations + _query(
        conn,
        """SELECT path, name, 'mistyped', count(*) FROM cells
           WHERE NOT $missing(cell) AND CASE kind WHEN 'integer' THEN $integer(cell) IS NULL
               WHEN 'price' THEN $price(cell) IS NULL WHEN 'time' THEN $time(cell) IS NULL END
           GROUP BY 1, 2""",
    )


def bfs_distances(adjacency, sources):
    """Return the hop count to every node reachable from ``sources``, using breadth-first search."""
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def follow_graph_path(conn):
    sale_edges = defaultdict(set)
    same_as_edges = defaultdict(set)
    edges_by_predicate = {
        "kg:aPourClient": sale_edges,
        "kg:aPourProduit": sale_edges,
        "owl:sameAs": same_as_edges,
    }
    for subject, predicate, target, is_iri, _, _ in run_sql_spec(conn, "import_graph"):
        if is_iri and predicate in edges_by_predicate:
            edges_by_predicate[predicate][subject].add(target)
    return [
        (sale, node, hops + 1)
        for sale, targets in sale_edges.items()
        for node, hops in bfs_distances(same_as_edges, targets).items()
    ]


def identity_clusters(conn):
    adjacency, ids = defaultdict(set), set()
    for customer_id, email, phone in _query(
        conn, "SELECT $integer(customer_id), email, phone FROM raw_customers"
    ):
        if customer_id is not None:
            ids.add(customer_id)
            digits = "".join(
                character for character in phone or "" if character in "0123456789"
            )
            for contact in [
                ("email", (email or "").strip(" ").lower()),
                ("phone", digits),
            ]:
                if contact[1] not in ("", "nan"):
                    adjacency[customer_id].add(contact)
                    adjacency[contact].add(customer_id)
    result = []
    while ids:
        cluster = ids & bfs_distances(adjacency, [next(iter(ids))]).keys()
        result += [(member, min(cluster), len(cluster)) for member in cluster]
        ids -= cluster
    return result


def profile_associations(conn):
    result = []
    for feed in FEEDS:
        for a, b in combinations(sorted(feed.columns_of("text")), 2):
            pairs = _query(
                conn,
                f"SELECT {a}, {b} FROM {feed.raw_table} WHERE NOT $missing({a}) AND NOT $missing({b})",
            )
            if pairs:
                result.append((feed.raw_table, a, b, len(pairs), _cramers_v(pairs)))
    return result


def _cramers_v(pairs):
    n, observed = len(pairs), Counter(pairs)
    left, right = map(Counter, zip(*pairs, strict=True))
    if not (1 < len(left) < n and 1 < len(right) < n):
        return None
    expected = {(a, b): left[a] * right[b] / n for a in left for b in right}
    chi_square = sum(
        (observed[cell] - count) ** 2 / count for cell, count in expected.items()
    )
    phi_square = max(0.0, chi_square / n - (len(left) - 1) * (len(right) - 1) / (n - 1))
    levels = min(
        len(marginal) - (len(marginal) - 1) ** 2 / (n - 1) for marginal in (left, right)
    )
    return round(min(1.0, math.sqrt(phi_square / (levels - 1))), 6)
