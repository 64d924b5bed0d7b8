"""Catalog of derived tables, with their build functions, upstream dependencies and schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning import identity
from tillhouse.cleaning import tables as cleaning
from tillhouse.graph import labels
from tillhouse.operators.schemas import enforce_schema
from tillhouse.sources.feeds import FEEDS, FeedFolder
from tillhouse.sources.scratch import release, stage
from tillhouse.star import dimensions, facts, features, schemas
from tillhouse.vault import tables as vault


@dataclass(frozen=True)
class Model:
    """A derived table, named after the function that builds it from the ``inputs`` tables and the run's ``options``.

    ``drops_repeats`` means the function deduplicates its output when passed ``distinct=True``, which is
    cheaper than calling ``distinct()`` afterwards.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    options: tuple[str, ...] = ()
    schema: str | None = None
    drops_repeats: bool = False


def _index_by_name(*models: Model) -> dict[str, Model]:
    return {model.build.__name__: model for model in models}


CLEANED = _index_by_name(
    Model(cleaning.clean_customers, ("raw_customers",), ("merge_missing_emails",)),
    Model(cleaning.clean_products, ("raw_products",)),
    Model(cleaning.clean_orders, ("raw_orders",)),
    Model(cleaning.clean_order_lines, ("raw_order_lines",)),
    Model(cleaning.clean_payments, ("raw_payments",)),
    Model(identity.identity_crosswalk, ("raw_customers",), ("merge_missing_emails",)),
)
MARTS = _index_by_name(
    Model(dimensions.dim_customer, ("clean_customers",), schema=schemas.DIM_CUSTOMER),
    Model(dimensions.dim_product, ("clean_products",), schema=schemas.DIM_PRODUCT),
    Model(
        dimensions.dim_calendar,
        options=("spark", "first_day", "last_day"),
        schema=schemas.DIM_CALENDAR,
    ),
    Model(
        facts.fact_sales,
        ("clean_order_lines", "clean_orders", "clean_products", "identity_crosswalk"),
        schema=schemas.FACT_SALES,
    ),
    Model(
        facts.fact_payments,
        ("clean_payments", "clean_orders", "identity_crosswalk"),
        schema=schemas.FACT_PAYMENTS,
    ),
)
FEATURES = _index_by_name(
    Model(features.customer_features, ("fact_sales", "dim_customer")),
    Model(features.product_features, ("fact_sales", "dim_product")),
)
VAULT = _index_by_name(
    Model(vault.hub_customer, ("raw_customers",), ("load_time",)),
    Model(vault.hub_order, ("clean_orders",), ("load_time",)),
    Model(vault.hub_product, ("clean_products",), ("load_time",)),
    Model(
        vault.link_sale,
        ("clean_order_lines", "clean_orders"),
        ("load_time",),
        drops_repeats=True,
    ),
    Model(vault.link_payment, ("clean_payments",), ("load_time",)),
    Model(vault.link_same_as, ("identity_crosswalk",), ("load_time",)),
    Model(vault.sat_customer, ("raw_customers",), ("load_time",)),
    Model(vault.sat_product, ("raw_products",), ("load_time",)),
    Model(
        vault.sat_sale,
        ("clean_order_lines", "clean_products"),
        ("load_time",),
        drops_repeats=True,
    ),
    Model(vault.sat_payment, ("clean_payments",), ("load_time",)),
)
LABELS = _index_by_name(
    Model(labels.entity_labels, ("customer_features", "product_features"))
)

# A table depends only on raw feeds and on tables in earlier layers.
LAYERS = (CLEANED, MARTS | VAULT, FEATURES, LABELS)
MODELS = CLEANED | MARTS | FEATURES | VAULT | LABELS
RAW = {feed.raw_table: feed for feed in FEEDS}


class Tables(Mapping[str, DataFrame]):
    """Mapping of raw and derived table names to DataFrames, as of ``day`` (by default the initial snapshot).

    Tables are built lazily on first access. Assigning a DataFrame to a name, typically the persisted copy
    of that table, overrides it for all tables built afterwards.
    """

    def __init__(
        self,
        feeds: FeedFolder,
        day: date | None = None,
        *,
        load_time: datetime | None = None,
        first_day: date = dimensions.FIRST_DAY,
        last_day: date = dimensions.LAST_DAY,
        merge_missing_emails: bool = True,
    ):
        self.feeds = feeds
        self.day = day
        self._options = {
            "spark": feeds.spark,
            "load_time": load_time or datetime.now(UTC),
            "first_day": first_day,
            "last_day": last_day,
            "merge_missing_emails": merge_missing_emails,
        }
        self._known: dict[str, DataFrame] = {}
        self._locks = {name: RLock() for name in self}

    def derive(
        self, name: str, *, distinct: bool = False, **inputs: DataFrame
    ) -> DataFrame:
        """Rebuild a table, with ``inputs`` overriding its upstream tables, and enforce its declared schema."""
        model = MODELS[name]
        input_dfs = [
            inputs[table] if table in inputs else self[table] for table in model.inputs
        ]
        options = {option: self._options[option] for option in model.options}
        if model.drops_repeats:
            options["distinct"] = distinct
        df = model.build(*input_dfs, **options)
        if distinct and not model.drops_repeats:
            df = df.distinct()
        return enforce_schema(df, model.schema, name) if model.schema else df

    def stage(self, *names: str) -> Tables:
        """Materialize tables in the given order so that downstream tables do not recompute them."""
        for name in names:
            self[name] = stage(self[name])
        return self

    @contextmanager
    def staged(self, *names: str) -> Iterator[Tables]:
        """Stage tables within a ``with`` block. On exit, release them and evict any tables derived from them."""
        previous_dfs = dict(self._known)
        try:
            yield self.stage(*names)
        finally:
            release(
                *[
                    df
                    for name, df in self._known.items()
                    if name in names and df is not previous_dfs.get(name)
                ]
            )
            self._known = previous_dfs

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._known:
                self._known[name] = (
                    self.feeds.as_of(RAW[name], self.day)
                    if name in RAW
                    else self.derive(name)
                )
            return self._known[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        with self._locks[name]:
            self._known[name] = rows

    def __contains__(self, name: object) -> bool:
        return name in RAW or name in MODELS

    def __iter__(self) -> Iterator[str]:
        return iter(RAW | MODELS)

    def __len__(self) -> int:
        return len(RAW) + len(MODELS)


def open_tables(
    spark: SparkSession, feed_dir: str, day: date | None = None, **options
) -> Tables:
    """Return the table catalog for the feeds in ``feed_dir``. See :class:`Tables` for the options."""
    return Tables(FeedFolder(spark, feed_dir), day, **options)
