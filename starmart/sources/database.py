"""Parallel JDBC reads and writes for declared tables in a relational database."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmart.plans.checkpoints import materialize
from starmart.sources.tables import Table

log = logging.getLogger(__name__)

REQUIRED_SETTINGS = ("url", "user", "password", "schema")

_CONFIG_PREFIX = "spark.starmart.database"
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
_JDBC_BATCH_SIZE = "10000"
_INSERT_ATTEMPTS = 3


def get_connection_settings(spark: SparkSession) -> dict[str, str]:
    """Return the connection settings configured on the session under `spark.starmart.database.`."""
    names = (*REQUIRED_SETTINGS, "connections")
    settings = {
        name: spark.conf.get(f"{_CONFIG_PREFIX}.{name}", None) for name in names
    }
    return {name: value for name, value in settings.items() if value is not None}


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[dict[str, str]]:
    """Yield settings for a temporary in-process Derby database, which other hosts cannot reach."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"a cluster needs a database: set {', '.join(REQUIRED_SETTINGS)} under {_CONFIG_PREFIX}"
        )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    _connect(spark, f"{url};create=true").close()
    try:
        yield {"url": url, "user": "starmart", "password": "", "schema": "star"}
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            _connect(spark, f"{url};drop=true")


def _connect(spark: SparkSession, url: str, *credentials: str):
    return spark._jvm.java.sql.DriverManager.getConnection(url, *credentials)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _fetch_column(result_set, column_index: int) -> list:
    with closing(result_set):
        return [
            result_set.getObject(column_index) for _ in iter(result_set.next, False)
        ]


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby schema. `connections` limits how many tasks access it concurrently."""

    spark: SparkSession
    url: str
    user: str
    password: str = field(repr=False)
    schema: str
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, settings: Mapping[str, str | None]
    ) -> "Database":
        """Create a `Database` from settings, reporting all missing settings in a single error."""
        missing = [name for name in REQUIRED_SETTINGS if settings.get(name) is None]
        if missing:
            raise ValueError(f"absent database settings: {', '.join(missing)}")
        connections = int(settings.get("connections") or cls.connections)
        return cls(spark, *(settings[name] for name in REQUIRED_SETTINGS), connections)

    def declaration(self, table: Table) -> str:
        """Return the CREATE TABLE statement, with unbounded text columns and primary and foreign keys."""
        sql_types = {
            **_SQL_TYPES,
            "string": "CLOB" if self.url.startswith("jdbc:derby") else "TEXT",
        }
        definitions = [
            f"{_quote_identifier(name)} {sql_types[dtype]}"
            for name, dtype in table.columns.items()
        ]
        definitions.append(f"PRIMARY KEY ({_quote_identifier(table.key)})")
        definitions += [
            f"FOREIGN KEY ({_quote_identifier(name)}) REFERENCES {self._name(parent)} ({_quote_identifier(parent.key)})"
            for name, parent in table.foreign_keys.items()
        ]
        return f"CREATE TABLE {self._name(table)} ({', '.join(definitions)})"

    def reset(self, tables: Sequence[Table]) -> None:
        """Drop and recreate `tables` (listed parents first) in one transaction. Other tables are unaffected."""
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            if self.schema not in _fetch_column(metadata.getSchemas(), 1):
                statement.execute(f"CREATE SCHEMA {_quote_identifier(self.schema)}")
            existing_tables = _fetch_column(
                metadata.getTables(None, self.schema, "%", None), 3
            )
            for table in reversed(tables):
                if table.name in existing_tables:
                    statement.execute(f"DROP TABLE {self._name(table)}")
            for table in tables:
                statement.execute(self.declaration(table))

    def insert(self, df: DataFrame, table: Table) -> None:
        """Insert each row of `df` exactly once. Primary keys must be unique.

        A task lost just after committing is rerun and violates the primary key constraint, so a
        failed write is retried with only the rows whose keys are not yet in the table.
        """
        pending_df = df = table.conform(df)
        for attempt in range(1, _INSERT_ATTEMPTS + 1):
            try:
                pending_df.write.format("jdbc").options(**self._options(table)).mode(
                    "append"
                ).save()
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _INSERT_ATTEMPTS:
                    raise
                log.warning(
                    "writing %s failed; resuming with the absent rows", table.name
                )
                existing_keys = self.read(table).select(table.key)
                pending_df = materialize(df.join(existing_keys, table.key, "left_anti"))

    def read(self, table: Table) -> DataFrame:
        """Read the full table, partitioned by primary key range."""
        with self._transaction() as statement:
            min_key, max_key = (
                _fetch_column(
                    statement.executeQuery(f"SELECT {bound} FROM {self._name(table)}"),
                    1,
                )[0]
                for bound in (
                    f"MIN({_quote_identifier(table.key)})",
                    f"MAX({_quote_identifier(table.key)})",
                )
            )
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(table), partitionColumn=table.key)
            .options(lowerBound=min_key or 0, upperBound=max_key or 0)
            .load()
        )

    def _name(self, table: Table) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(table.name)}"

    def _options(self, table: Table) -> dict[str, str]:
        return {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "dbtable": self._name(table),
            "numPartitions": str(self.connections),
            "batchsize": _JDBC_BATCH_SIZE,
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
        }

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a transactional JDBC statement for SQL that Spark's writer cannot express, such as key constraints."""
        with closing(
            _connect(self.spark, self.url, self.user, self.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()
