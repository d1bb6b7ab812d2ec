"""Schemas and keys of the six source datasets that make up a delivery."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from larder.operators.schema import project, require_tables
from larder.operators.tally import union_with_label


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """A source table definition: file name, primary key and business column schema."""

    name: str
    file_name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.names)

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key business columns."""
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def loaded_schema(self) -> StructType:
        """The Bronze schema: business columns followed by ingestion metadata columns."""
        return StructType([*self.schema, *INGESTION_METADATA_SCHEMA])


INGESTION_METADATA_SCHEMA = build_schema(
    _ingested_at=TimestampType(), _source_file=StringType(), _batch_id=StringType()
)
INGESTION_METADATA_COLUMNS = tuple(INGESTION_METADATA_SCHEMA.names)

ITEM_KEY = ("order_id", "product_id")
ITEM_SCHEMA = build_schema(
    order_id=LongType(),
    product_id=LongType(),
    add_to_cart_order=IntegerType(),
    reordered=IntegerType(),
)
ITEM_COLUMNS = tuple(ITEM_SCHEMA.names)

ORDERS = Dataset(
    "orders",
    "orders.csv",
    ("order_id",),
    build_schema(
        order_id=LongType(),
        user_id=LongType(),
        eval_set=StringType(),
        order_number=IntegerType(),
        order_dow=IntegerType(),
        order_hour_of_day=IntegerType(),
        days_since_prior_order=DoubleType(),
    ),
)
PRODUCTS = Dataset(
    "products",
    "products.csv",
    ("product_id",),
    build_schema(
        product_id=LongType(),
        product_name=StringType(),
        aisle_id=LongType(),
        department_id=LongType(),
    ),
)
AISLES = Dataset(
    "aisles",
    "aisles.csv",
    ("aisle_id",),
    build_schema(aisle_id=LongType(), aisle=StringType()),
)
DEPARTMENTS = Dataset(
    "departments",
    "departments.csv",
    ("department_id",),
    build_schema(department_id=LongType(), department=StringType()),
)
PRIOR = Dataset(
    "order_products_prior", "order_products__prior.csv", ITEM_KEY, ITEM_SCHEMA
)
TRAIN = Dataset(
    "order_products_train", "order_products__train.csv", ITEM_KEY, ITEM_SCHEMA
)

# Stages load and publish the datasets in this order.
DATASETS = {
    dataset.name: dataset
    for dataset in (ORDERS, PRODUCTS, AISLES, DEPARTMENTS, PRIOR, TRAIN)
}

# Eval sets that have item data. The basket of a test order is unknown, not empty.
ITEM_SETS = {"prior": PRIOR, "train": TRAIN}
EVAL_SETS = (*ITEM_SETS, "test")


class Delivery(Mapping[str, DataFrame]):
    """A mapping from each of the six dataset names to its DataFrame, in publication order.

    ``read`` is called lazily and memoized, so a job reads only the tables it needs and sees the
    same files throughout. ``version`` returns a dataset's storage version. ``read_current`` reads
    the latest version, for cases where ``read`` is pinned to an earlier one.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        version: Callable[[str], str] | None = None,
        read_current: Callable[[str], DataFrame] | None = None,
    ) -> None:
        self._read = cache(read)
        self._read_current = read_current or read
        self._version = version or (lambda name: "unversioned")

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Delivery:
        """Create a delivery from existing DataFrames. All six datasets are required."""
        require_tables(tables, DATASETS)
        return cls(dict(tables).__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(DATASETS[name].name)

    def __iter__(self) -> Iterator[str]:
        return iter(DATASETS)

    def __len__(self) -> int:
        return len(DATASETS)

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS.name]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS.name]

    @property
    def aisles(self) -> DataFrame:
        return self[AISLES.name]

    @property
    def departments(self) -> DataFrame:
        return self[DEPARTMENTS.name]

    @property
    def prior(self) -> DataFrame:
        return self[PRIOR.name]

    @property
    def train(self) -> DataFrame:
        return self[TRAIN.name]

    @property
    def order_items(self) -> DataFrame:
        """The union of prior and train items, with each row's source in ``item_set``."""
        return union_with_label("item_set", {"prior": self.prior, "train": self.train})

    def versions(self) -> dict[str, str]:
        """Return each dataset's storage version, for audit and release records."""
        return {name: self._version(name) for name in self}

    def reopened(self) -> dict[str, DataFrame]:
        """Reread the latest version of all six datasets, bypassing memoized reads."""
        return {name: self._read_current(name) for name in self}

    def business(self) -> Delivery:
        """Select only the business columns. Missing or duplicate column names raise on read."""
        return self._derived(
            lambda name, read: project(read(name), DATASETS[name].columns)
        )

    def replacing(self, **tables: DataFrame) -> Delivery:
        """Return a copy of this delivery with the named datasets replaced."""
        require_tables(DATASETS, tables)
        return self._derived(
            lambda name, read: tables[name] if name in tables else read(name)
        )

    def redelivered(self) -> dict[str, DataFrame]:
        """Return the datasets refreshed by every delivery: all except aisles and departments."""
        return {
            dataset.name: self[dataset.name]
            for dataset in (ORDERS, PRODUCTS, PRIOR, TRAIN)
        }

    def _derived(self, view: Callable[..., DataFrame]) -> Delivery:
        pinned, current = (
            partial(view, read=reader) for reader in (self._read, self._read_current)
        )
        return Delivery(pinned, self._version, current)
