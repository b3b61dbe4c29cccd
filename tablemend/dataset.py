"""A collection of related tables, keyed by name."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame

from tablemend.operators.joins import NonNullKeys

TableSource = DataFrame | Callable[[], DataFrame]


class Dataset(Mapping[str, DataFrame]):
    """An immutable mapping from table names to DataFrames.

    A table passed as a callable is loaded lazily on first access, so a job opens only the tables
    it reads.

    ``scope`` lists columns, present in every table, that partition the tables into independent
    datasets, such as one per input directory. Checks and repairs add these columns to every key,
    so a single Spark job can process any number of datasets in isolation.

    ``filled_ids`` declares that ``id`` is never null, so joins can drop null foreign keys early.
    """

    def __init__(
        self,
        tables: Mapping[str, TableSource],
        scope: Sequence[str] = (),
        filled_ids: bool = False,
    ):
        self._tables = {
            name: source if isinstance(source, DataFrame) else cache(source)
            for name, source in tables.items()
        }
        self.scope = tuple(scope)
        self.filled_ids = filled_ids

    def __getitem__(self, name: str) -> DataFrame:
        source = self._tables[name]
        return source if isinstance(source, DataFrame) else source()

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: TableSource) -> Dataset:
        """Return a copy of the dataset with the given tables added or replaced."""
        return Dataset({**self._tables, **tables}, self.scope, self.filled_ids)

    def transform(self, function: Callable[[DataFrame], DataFrame]) -> Dataset:
        """Return a copy of the dataset with ``function`` applied lazily to every table."""

        def transform_table(name: str) -> DataFrame:
            return function(self[name])

        return self.replace(**{name: partial(transform_table, name) for name in self})

    def key(self, *columns: str) -> list[str]:
        """Return a grouping key made of the scope columns followed by ``columns``."""
        return [*self.scope, *columns]

    def link(self, left_col: str, right_col: str = "id") -> dict[str, str]:
        """Return a left-to-right join key mapping that includes the scope columns."""
        keys = {**{name: name for name in self.scope}, left_col: right_col}
        return (
            NonNullKeys(keys)
            if self.filled_ids and list(keys.values()) == ["id"]
            else keys
        )
