"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.session import is_local
from tillworks.sources.warehouse import checkpoint

SETTINGS_PREFIX = "spark.tillworks.jdbc."

_ROW_NUMBER = "staged_row"
_LOAD_ID = "load_id"


@dataclass(frozen=True)
class Database:
    """Connection settings: a JDBC URL and Spark JDBC options such as `user` and `password`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Configure a database from `spark.tillworks.jdbc.*`, falling back to an embedded one in local mode."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return an empty in-memory Derby database for local test runs. Other processes cannot access it."""
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:tillworks_{uuid.uuid4().hex};create=true")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read an entire table."""
        return spark.read.jdbc(self.url, table, properties=dict(self.options))

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append rows in order, creating the table if it does not exist."""
        self._load(df, table, replace_by=())

    def append_once(self, df: DataFrame, table: str, load_id: int) -> None:
        """Append idempotently, inserting no rows if the 64-bit `load_id` is already recorded in `<table>_loads`."""
        self.ensure_table(
            df.select(F.lit(0).cast("bigint").alias(_LOAD_ID)), f"{table}_loads"
        )
        self._load(df, table, replace_by=(), load_id=load_id)

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert `df` using null-safe matching on `keys`, leaving other rows unchanged."""
        self._load(df, table, replace_by=keys)

    def ensure_table(self, df: DataFrame, table: str) -> None:
        """Create a table with the schema of `df` if it does not exist."""
        self._insert(df.limit(0), table)

    def _load(
        self,
        df: DataFrame,
        table: str,
        replace_by: Sequence[str],
        load_id: int | None = None,
    ) -> None:
        """Write to a staging table from the executors, then load the target table in a single transaction.

        A task retried after executor loss may stage its rows twice. Each row is assigned a unique ID
        first so that the staged rows can be deduplicated.
        """
        indexed_df = checkpoint(
            df.withColumn(_ROW_NUMBER, F.monotonically_increasing_id())
        )
        self.ensure_table(indexed_df.drop(_ROW_NUMBER), table)
        staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
        with closing(self._connect(df.sparkSession)) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            quoted_names = {
                name: f"{quote}{name}{quote}" for name in indexed_df.columns
            }
            columns = ", ".join(quoted_names[name] for name in df.columns)
            key_match = " AND ".join(
                f"(s.{key} = {table}.{key} OR (s.{key} IS NULL AND {table}.{key} IS NULL))"
                for key in map(quoted_names.get, replace_by)
            )
            load_exists_query = f"SELECT 1 FROM {table}_loads WHERE {quote}{_LOAD_ID}{quote} = {load_id}"
            idempotency_filter = (
                "" if load_id is None else f"WHERE NOT EXISTS ({load_exists_query})"
            )
            statements = [
                f"INSERT INTO {table} ({columns}) SELECT {columns} "
                f"FROM (SELECT DISTINCT * FROM {staging}) s {idempotency_filter} ORDER BY {quoted_names[_ROW_NUMBER]}"
            ]
            if replace_by:
                statements.insert(
                    0,
                    f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {key_match})",
                )
            if load_id is not None:
                statements.append(f"INSERT INTO {table}_loads VALUES ({load_id})")
            self.ensure_table(indexed_df, staging)
            try:
                self._insert(indexed_df, staging)
                _execute_in_transaction(connection, statements)
            finally:
                _execute_in_transaction(connection, [f"DROP TABLE {staging}"])

    def _insert(self, df: DataFrame, table: str) -> None:
        options = {"numPartitions": str(self.max_connections), **self.options}
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        connection.setAutoCommit(False)
        return connection


def _execute_in_transaction(connection: JavaObject, statements: Sequence[str]) -> None:
    cursor = connection.createStatement()
    try:
        for statement in statements:
            cursor.executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        cursor.close()
