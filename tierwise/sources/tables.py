"""Reading the operational tables with declared schemas and column checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.sources.schemas import FURTHER_SCHEMAS, SOURCE_SCHEMAS


class SchemaError(ValueError):
    """A table lacks a column a job needs, or holds it in an incompatible type."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail early, naming every missing column, before a join or aggregate runs."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise SchemaError(f"{what} lacks column(s) {missing}; it has {sorted(have)}")


_WHOLE = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
_TIMES = (T.TimestampType, T.TimestampNTZType)


def widens(src: T.DataType, to: T.DataType) -> bool:
    """Whether every value of ``src`` has its equal in ``to``.

    Money may come as decimals and is then held as doubles. Whole numbers up to 32 bits
    fit a double, and an empty column of no type fits all.
    """
    if src == to or isinstance(src, T.NullType):
        return True
    if src in _WHOLE and to in _WHOLE:
        return _WHOLE.index(src) <= _WHOLE.index(to)
    if isinstance(to, T.DoubleType):
        return src in _WHOLE[:3] or isinstance(src, (T.FloatType, T.DecimalType))
    return isinstance(to, _TIMES) and isinstance(src, (*_TIMES, T.DateType))


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Columns are matched by exact name; extra columns are dropped so that
    column pruning reaches the scan. A missing column raises ``SchemaError``, and so
    does a type whose values the declared one could not hold.
    """
    require_columns(df, schema.fieldNames(), what)
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = actual[field.name]
        if src == field.dataType:
            cols.append(F.col(field.name))
        elif not widens(src, field.dataType):
            raise SchemaError(f"{what}.{field.name} is {src.simpleString()}, "
                              f"expected {field.dataType.simpleString()}")
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Sources:
    """The nine operational tables, each conformed to its declared schema.

    Tables are opened on first use, so a job that needs only payments never
    lists or reads the footers of the other eight.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(SOURCE_SCHEMAS)
        if unknown:
            raise ValueError(f"unknown source tables {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"source table {name} was not supplied")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def preload(self, names: Iterable[str] | None = None) -> "Sources":
        """Open several tables at once; each open reads a file footer in its own
        small Spark job, and these run concurrently instead of one by one."""
        from concurrent.futures import ThreadPoolExecutor

        todo = [n for n in (names or SOURCE_SCHEMAS) if n not in self._frames]
        if self._loader is not None and len(todo) > 1:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                for name, df in zip(todo, pool.map(self._loader, todo)):
                    self._frames[name] = df
        return self

    def replace(self, **frames: DataFrame) -> "Sources":
        """The same tables with some replaced (for example a stream or a filter)."""
        return Sources(self._loader, **{**self._frames, **frames})


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<location>/<name>.<fmt>`` and conform it to the declared schema."""
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    schema = SOURCE_SCHEMAS.get(name) or FURTHER_SCHEMAS[name]
    return conform(spark.read.format(fmt).load(path), schema, name)


def load_sources(spark: SparkSession, location: str, fmt: str = "parquet") -> Sources:
    """The nine operational tables stored under ``location``, opened on use."""
    return Sources(lambda name: read_table(spark, location, name, fmt))


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Build ``Sources`` from DataFrames already in hand (tests, catalog tables)."""
    return Sources(**{name: conform(frames[name], schema, name)
                      for name, schema in SOURCE_SCHEMAS.items()})
