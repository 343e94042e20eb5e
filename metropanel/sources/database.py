"""JDBC access to a copy of the star schema in a relational database.

Uses standard SQL with quoted lower-case identifiers. The database's JDBC jar must be on Spark's classpath.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metropanel.session import is_local_mode
from metropanel.warehouse.schema import Field, TableSpec

URL_SETTING = "spark.metropanel.jdbc.url"
CREDENTIAL_SETTINGS = {
    "user": "spark.metropanel.jdbc.user",
    "password": "spark.metropanel.jdbc.password",
}

# Maps Spark types to SQL column types. The VARCHAR length is the maximum that Derby allows.
SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "string": "VARCHAR(32672)",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

# Derby's defaults suit a few thousand rows: 4 MB of cache, and a checkpoint after every 10 MB of log.
SANDBOX_DERBY_PROPERTIES = {
    "derby.storage.pageCacheSize": "16000",
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.logSwitchInterval": str(2**24),
    "derby.storage.checkpointInterval": str(2**27),
}


class Database:
    """Client for the database at a JDBC ``url``. ``connections`` caps the executor connections per table.

    ``renames`` maps the database's column names to the star schema's, where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        login: Mapping[str, str] | None = None,
        connections: int = 16,
        renames: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.login = dict(login or {})
        self.connections = connections
        self._their_names = {
            schema_name: db_name for db_name, schema_name in (renames or {}).items()
        }
        self._is_derby = url.startswith("jdbc:derby:")

    @classmethod
    def from_settings(
        cls,
        spark: SparkSession,
        renames: Mapping[str, str] | None = None,
        url: str | None = None,
    ) -> "Database":
        """Create a client from the URL and credentials in the session config. ``url`` overrides the configured URL."""
        url = url or spark.conf.get(URL_SETTING, None)
        if not url:
            raise RuntimeError(
                f"Set {URL_SETTING} to the JDBC address of the database."
            )
        login = {
            name: value
            for name, key in CREDENTIAL_SETTINGS.items()
            if (value := spark.conf.get(key, None))
        }
        return cls(spark, url, login, renames=renames)

    @property
    def takes_tables_side_by_side(self) -> bool:
        """Whether tables can be written concurrently.

        Every write creates and drops staging tables, so concurrent writes can deadlock on Derby's catalog.
        """
        return not self._is_derby

    def create(self, spec: TableSpec) -> None:
        """Create a table if it does not exist, with its keys, defaults and comments (unsupported on Derby)."""
        with self._connection() as connection:
            if (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), spec.name, None)
                .next()
            ):
                return
        db_spec = spec.renamed(self._their_names)
        self.execute(
            table_ddl(db_spec, self._padded_keys(db_spec)),
            *([] if self._is_derby else comment_ddl(db_spec)),
        )

    def count(self, table: str) -> int:
        return self._number(f'SELECT COUNT(*) FROM "{table}"')

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert rows atomically."""
        db_spec = spec.renamed(self._their_names)
        with self._staged(
            db_spec, spec.conform(df).toDF(*db_spec.columns)
        ) as staging_query:
            self.execute(
                f'INSERT INTO "{spec.name}" ({_quote_columns(db_spec.columns)}) {staging_query}'
            )

    def merge(self, spec: TableSpec, df: DataFrame) -> None:
        """Upsert rows by key atomically."""
        # Load the rows into a temporary table with the same keys, so the statements can use its index for lookups.
        db_spec = spec.renamed(self._their_names)
        source_spec = replace(spec, name=f"new_{uuid.uuid4().hex}", parent=None)
        target = f'"{spec.name}"'
        source = f'"{source_spec.name}"'
        columns = _quote_columns(db_spec.columns)
        key = [
            *db_spec.key,
            *(
                _length_column_name(name)
                for name in self._padded_keys(db_spec)
                if name in db_spec.key
            ),
        ]
        key_condition = " AND ".join(
            f'{target}."{name}" = {source}."{name}"' for name in key
        )
        value_columns = (f'"{name}"' for name in db_spec.columns if name not in key)
        assignments = ", ".join(
            f"{name} = (SELECT {name} FROM {source} WHERE {key_condition})"
            for name in value_columns
        )
        self.create(source_spec)
        try:
            self.insert(source_spec, df)
            self.execute(
                f"UPDATE {target} SET {assignments} WHERE EXISTS (SELECT 1 FROM {source} WHERE {key_condition})",
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source} "
                f"WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {key_condition})",
            )
        finally:
            self.execute(f"DROP TABLE {source}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, partitioning the read by ``metro_id`` range if that column is part of the key."""
        db_spec = spec.renamed(self._their_names)
        reader = self.spark.read.options(fetchsize=10_000, preferTimestampNTZ=True)
        if "metro_id" in spec.key:
            id_column = self._their_names.get("metro_id", "metro_id")
            min_id, max_id = (
                self._number(f'SELECT {agg}("{id_column}") FROM "{spec.name}"')
                for agg in ("MIN", "MAX")
            )
            reader = reader.options(
                partitionColumn=id_column,
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=self.connections,
            )
        df = reader.jdbc(self.url, f'"{spec.name}"', properties=self.login)
        return df.select(
            *(col(field.name).cast(field.data_type) for field in db_spec.fields)
        ).toDF(*spec.columns)

    def execute(self, *statements: str) -> None:
        """Run statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    @contextmanager
    def _staged(self, spec: TableSpec, df: DataFrame) -> Iterator[str]:
        """Write rows to a staging table without keys and yield a query for loading them in one statement.

        With direct writes, a task retried after its commit would violate the primary key, and an interrupted
        job would leave a partially loaded table that looks complete.
        """
        staging_table = f"staging_{uuid.uuid4().hex}"
        options = {"numPartitions": self.connections, "batchsize": 10_000}
        # Spark binds null strings as the dialect's own text type, so only non-null columns can override that type.
        if string_columns := _required_string_columns(spec):
            options["createTableColumnTypes"] = ", ".join(
                f"{name} {SQL_TYPES['string']}" for name in string_columns
            )
        df.limit(0).write.options(**options).jdbc(
            self.url, f'"{staging_table}"', "error", self.login
        )
        try:
            # Sort by key so that index pages are filled sequentially rather than at random.
            sorted_df = df.repartitionByRange(*spec.key).sortWithinPartitions(*spec.key)
            sorted_df.write.options(**options).jdbc(
                self.url, f'"{staging_table}"', "append", self.login
            )
            distinct = "" if self.count(staging_table) == df.count() else "DISTINCT "
            exprs = [
                f'CAST("{field.name}" AS {SQL_TYPES[field.data_type]}) AS "{field.name}"'
                for field in spec.fields
            ]
            exprs += [
                f'LENGTH("{name}") AS "{_length_column_name(name)}"'
                for name in self._padded_keys(spec)
            ]
            yield f'SELECT {_quote_columns(spec.columns)} FROM (SELECT {distinct}{", ".join(exprs)} FROM "{staging_table}") staged'
        finally:
            self.execute(f'DROP TABLE "{staging_table}"')

    def _padded_keys(self, spec: TableSpec) -> list[str]:
        """Return the key columns where the database ignores trailing spaces, so ``'sfr'`` would equal ``'sfr '``."""
        return _required_string_columns(spec) if self._is_derby else []

    def _number(self, query: str) -> int:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.login.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def get_sandbox_database(
    spark: SparkSession, renames: Mapping[str, str] | None = None
) -> Database:
    """Return the configured database, falling back to a new embedded Derby database in local mode.

    Derby runs inside Spark's JVM and opens no port, so remote executors could not reach it.
    """
    if spark.conf.get(URL_SETTING, None) or not is_local_mode(spark):
        return Database.from_settings(spark, renames)
    temp_dir = tempfile.mkdtemp(prefix="metropanel-derby-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    for name, value in {
        **SANDBOX_DERBY_PROPERTIES,
        "derby.stream.error.file": f"{temp_dir}/derby.log",
    }.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)
    return Database(
        spark,
        f"jdbc:derby:{temp_dir}/database;create=true",
        connections=4,
        renames=renames,
    )


def table_ddl(spec: TableSpec, padded_columns: Sequence[str] = ()) -> str:
    """Build the ``CREATE TABLE`` statement, including the table's constraints.

    Each of ``padded_columns`` adds a generated length column to its key, so that trailing spaces are
    significant, as they are in the warehouse.
    """

    def format_key(columns: Sequence[str]) -> str:
        return _quote_columns(
            [
                *columns,
                *(
                    _length_column_name(name)
                    for name in columns
                    if name in padded_columns
                ),
            ]
        )

    def format_column(field: Field) -> str:
        not_null = " NOT NULL" * (field.name in spec.required)
        default = " DEFAULT CURRENT_TIMESTAMP" * field.stamped
        return f'"{field.name}" {SQL_TYPES[field.data_type]}{default}{not_null}'

    clauses = [format_column(field) for field in spec.fields]
    clauses.extend(
        f'"{_length_column_name(name)}" INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("{name}"))'
        for name in padded_columns
    )
    clauses.append(f"PRIMARY KEY ({format_key(spec.key)})")
    clauses.extend(f"UNIQUE ({format_key([name])})" for name in spec.unique)
    if spec.parent:
        foreign_key = _quote_columns(spec.parent.key)
        clauses.append(
            f'FOREIGN KEY ({foreign_key}) REFERENCES "{spec.parent.name}" ({foreign_key})'
        )
    return f'CREATE TABLE "{spec.name}" ({", ".join(clauses)})'


def comment_ddl(spec: TableSpec) -> list[str]:
    """Build the ``COMMENT ON`` statements for a table and its columns."""
    comments = {f'TABLE "{spec.name}"': spec.comment}
    comments |= {
        f'COLUMN "{spec.name}"."{field.name}"': field.comment for field in spec.fields
    }
    return [
        "COMMENT ON {} IS '{}'".format(target, text.replace("'", "''"))
        for target, text in comments.items()
    ]


def _required_string_columns(spec: TableSpec) -> list[str]:
    return [
        field.name
        for field in spec.fields
        if field.data_type == "string" and field.name in spec.required
    ]


def _length_column_name(name: str) -> str:
    return f"{name}_length"


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
