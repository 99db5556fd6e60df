"""Run the sales, identity and table jobs from the command line."""

import argparse
import inspect
import logging
import os
import re
from collections.abc import Callable, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillworks.identity.keys import RULES
from tillworks.identity.records import RECORD_SCHEMA
from tillworks.plans import table_upkeep
from tillworks.plans.identity_resolution import IncrementalMatching, resolve
from tillworks.plans.sales_batch import SalesBatch
from tillworks.plans.sales_increments import IncrementalSales
from tillworks.queries import (
    exploration,
    identity,
    learning,
    sales_analysis,
    sales_etl,
    tables,
)
from tillworks.session import build_session
from tillworks.sources.catalog import Layout, Table
from tillworks.sources.database import Database
from tillworks.sources.files import WRITE_OPTIONS, write_folder
from tillworks.sources.iceberg import IcebergTable
from tillworks.sources.invoice_csv import stream_invoice_csv
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.literals import literal_table
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import sales as sales_streams
from tillworks.streaming.day_closing import DayClosing

PASSWORD_ENV_VAR = "TILLWORKS_JDBC_PASSWORD"

_SALES_STREAMS = {
    job.name: job
    for job in (
        sales_streams.CleanLines,
        sales_streams.DistinctLines,
        sales_streams.DailyTotals,
        sales_streams.ColorSpend,
        sales_streams.LargestPurchases,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a Spark session and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = build_session(
        f"tillworks {options.command}",
        options.master,
        dict(options.conf),
        options.metastore,
    )
    result_df = options.action(spark, options)
    if result_df is not None:
        result_df.show(options.show_rows, truncate=False)


def execute(spark: SparkSession, argv: Sequence[str]) -> DataFrame | None:
    """Run a command in an existing Spark session and return its full result DataFrame, if any."""
    options = _build_parser().parse_args(argv)
    return options.action(spark, options)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir)` job functions in `tillworks.queries`, keyed by name."""
    return {
        name: function
        for module in (
            sales_etl,
            sales_analysis,
            identity,
            tables,
            exploration,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _sales_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load invoice CSV files into the clean table and derive the four sales outputs from it."""
    targets = _build_warehouse(spark, options), _build_database(options)
    batch = SalesBatch(
        options.input, *targets, options.timestamp_format, options.rank_type
    )
    batch.run(options.run_id)
    return batch.audit()


def _sales_increment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load invoice CSV files added since the last run and upsert the affected days."""
    sales = IncrementalSales(
        options.input, _build_warehouse(spark, options), options.timestamp_format
    )
    sales.load_new_files()
    sales.publish_changed_days(_build_database(options))


def _sales_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a sales output as invoice CSV files arrive."""
    lines_df = stream_invoice_csv(
        spark, options.input, options.files_per_batch, options.timestamp_format
    )
    _SALES_STREAMS[options.job](_build_warehouse(spark, options)).start(
        lines_df, options.every
    ).awaitTermination()


def _close_days(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream invoice CSV files and append each day's sales to the database once, after the allowed lateness."""
    lines_df = stream_invoice_csv(
        spark, options.input, options.files_per_batch, options.timestamp_format
    )
    allowed_lateness = timedelta(hours=options.lateness_hours)
    job = DayClosing(
        _build_warehouse(spark, options),
        _build_database(options),
        allowed_lateness,
        options.quorum,
    )
    job.start(lines_df, options.every).awaitTermination()


def _resolve(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Match consumer and partner records, write each stage as CSV and show the overlap summary."""
    paths = options.consumers, options.partners, options.output
    summary_df = resolve(
        spark, *paths, options.rules, options.symmetric, options.ignore_email_case
    )
    return summary_df.orderBy("omni_id_count", ascending=False)


def _match_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the stored match detail with a batch of records from one or both parties."""
    empty_df = literal_table(spark, [], RECORD_SCHEMA)
    party_dfs = (
        spark.read.parquet(path) if path else empty_df
        for path in (options.consumers, options.partners)
    )
    IncrementalMatching(_build_warehouse(spark, options), options.rules).load(
        options.name, *party_dfs
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate a partitioned Parquet folder in place to a catalog table with string partition columns."""
    fields = [
        field
        for field in spark.read.parquet(options.folder).schema
        if field.name not in options.partition_by
    ]
    schema = StructType(
        fields + [StructField(name, StringType()) for name in options.partition_by]
    )
    table_cls = IcebergTable if options.iceberg else Table
    table = table_cls(
        spark,
        options.table,
        options.folder,
        Layout(partition_by=tuple(options.partition_by)),
    )
    table_upkeep.migrate_folder(table, schema, options.metadata_path)


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create an empty Parquet table. Fails if the table already exists."""
    table = Table(
        spark,
        options.table,
        options.data_path,
        Layout(partition_by=tuple(options.partition_by)),
    )
    table_upkeep.create_with_locations(
        table, StructType.fromDDL(options.schema), options.metadata_path
    )


def _append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a Parquet dataset to a table, matching columns by name."""
    Table.named(spark, options.table).append(spark.read.parquet(options.input))


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register new files from a table's data path or from an external folder."""
    table_upkeep.adopt_new_files(Table.named(spark, options.table), options.folder)


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact a partitioned table's small files."""
    return table_upkeep.compact(Table.named(spark, options.table))


def _show_properties(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a table's properties."""
    properties = Table.named(spark, options.table).properties()
    return literal_table(spark, sorted(properties.items()), "key string, value string")


def _unused_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data files that compaction has superseded. Nothing is deleted."""
    for file in Table.named(spark, options.table).unused_files():
        print(file)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a SQL statement against the warehouse tables. Reference parameters as :name."""
    warehouse = _build_warehouse(spark, options)
    warehouse.restore_tables()
    KeyedTable.restore_all(warehouse)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(warehouse.namespace)
    try:
        result_df = spark.sql(
            options.statement,
            {name: _parse_sql_param(text) for name, text in options.param},
        )
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
    return _output_result(result_df, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a built-in job on a folder of Parquet datasets and show or write its result."""
    job = discover_jobs()[options.job]
    parameters = {
        name: _parse_job_param(job, name, text) for name, text in options.param
    }
    return _output_result(job(spark, options.data, **parameters), options)


def _output_result(
    result_df: DataFrame, options: argparse.Namespace
) -> DataFrame | None:
    if not options.output:
        return result_df
    write_folder(result_df, options.output, options.format, mode="errorifexists")
    return None


def _parse_sql_param(text: str) -> int | Decimal | str:
    """Parse a plain numeric literal as an int or Decimal. Other values, such as '007', remain strings."""
    if not re.fullmatch(r"-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?", text):
        return text
    return Decimal(text) if "." in text else int(text)


def _parse_job_param(job: Callable, name: str, text: str) -> int | str | list:
    """Parse a job parameter, inferring its type from its default value."""
    defaults = {
        key: parameter.default
        for key, parameter in inspect.signature(job).parameters.items()
    }
    types = {
        key: type(value[0] if isinstance(value, tuple) and value else value)
        for key, value in defaults.items()
    }
    if types.get(name) not in (int, str):
        supported_params = [
            key for key, param_type in types.items() if param_type in (int, str)
        ]
        raise ValueError(
            f"{job.__name__} takes the parameters {supported_params}, not {name!r}"
        )
    return (
        list(map(types[name], text.split(",")))
        if isinstance(defaults[name], tuple)
        else types[name](text)
    )


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _build_database(options: argparse.Namespace) -> Database:
    jdbc_options = dict(options.jdbc_option)
    if PASSWORD_ENV_VAR in os.environ:
        jdbc_options["password"] = os.environ[PASSWORD_ENV_VAR]
    return Database(options.jdbc_url, jdbc_options)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "KEY=VALUE",
    }
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    parser.add_argument(
        "--no-metastore",
        dest="metastore",
        action="store_false",
        help="forget catalog tables on exit",
    )
    parser.add_argument(
        "--show-rows", type=int, default=100, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    invoices, warehouse, database, stream, rules, table, query = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    invoices.add_argument(
        "--input", required=True, help="the folder of invoice CSV files"
    )
    invoices.add_argument(
        "--timestamp-format",
        nargs="+",
        default=(),
        help="patterns to use in place of ISO 8601",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the root folder of the outputs"
    )
    warehouse.add_argument(
        "--namespace", default="tillworks", help="the catalog namespace of its tables"
    )
    database.add_argument(
        "--jdbc-url",
        required=True,
        help=f"the database; its password is ${PASSWORD_ENV_VAR}",
    )
    database.add_argument(
        "--jdbc-option", help="a JDBC option, such as user=etl", **key_value_kwargs
    )
    stream.add_argument(
        "--every",
        help="keep watching at this interval, such as '1 minute'; else just catch up",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    rules.add_argument("--rules", nargs="+", choices=RULES, default=["address"])
    table.add_argument("--table", required=True, help="the table's name in the catalog")
    query.add_argument(
        "--param",
        help="a named parameter; lists are separated by commas",
        **key_value_kwargs,
    )
    query.add_argument("--output", help="a new folder for the whole result")
    query.add_argument("--format", choices=WRITE_OPTIONS, default="parquet")

    batch_cmd = add_command("sales-batch", _sales_batch, invoices, warehouse, database)
    batch_cmd.add_argument(
        "--run-id", help="a name for this run; giving it again resumes the run"
    )
    batch_cmd.add_argument(
        "--rank-type",
        choices=["int", "bigint"],
        default="int",
        help="the type of quantityrank",
    )
    add_command("sales-increment", _sales_increment, invoices, warehouse, database)
    add_command(
        "sales-stream", _sales_stream, invoices, warehouse, stream
    ).add_argument("job", choices=_SALES_STREAMS)
    close_cmd = add_command(
        "close-days", _close_days, invoices, warehouse, database, stream
    )
    close_cmd.add_argument("--lateness-hours", type=float, default=72)
    close_cmd.add_argument(
        "--quorum",
        type=int,
        default=5,
        help="the lines it takes to believe that a day has begun",
    )

    resolve_cmd = add_command("resolve", _resolve, rules)
    resolve_cmd.add_argument(
        "--output", required=True, help="the folder for the stages"
    )
    resolve_cmd.add_argument(
        "--symmetric", action="store_true", help="standardize consumers like partners"
    )
    resolve_cmd.add_argument("--ignore-email-case", action="store_true")
    delivery_cmd = add_command("match-delivery", _match_delivery, rules, warehouse)
    delivery_cmd.add_argument(
        "--name", required=True, help="the delivery's name; a known name adds nothing"
    )
    for party in ("consumers", "partners"):
        resolve_cmd.add_argument(
            f"--{party}", required=True, help=f"the {party}' Parquet records"
        )
        delivery_cmd.add_argument(
            f"--{party}", help=f"the {party}' new Parquet records"
        )

    migrate_cmd = add_command("migrate", _migrate, table)
    migrate_cmd.add_argument("--folder", required=True)
    migrate_cmd.add_argument("--partition-by", nargs="+", required=True)
    migrate_cmd.add_argument("--metadata-path", required=True)
    migrate_cmd.add_argument(
        "--iceberg", action="store_true", help="make an Apache Iceberg table"
    )
    create_cmd = add_command("create", _create, table)
    create_cmd.add_argument(
        "--schema", required=True, help="the columns, such as 'id bigint, name string'"
    )
    create_cmd.add_argument("--partition-by", nargs="+", default=())
    create_cmd.add_argument("--data-path", required=True)
    create_cmd.add_argument("--metadata-path", required=True)
    add_command("append", _append, table).add_argument(
        "--input", required=True, help="the Parquet dataset"
    )
    add_command("adopt", _adopt, table).add_argument(
        "--folder", help="a folder outside the table's data path"
    )
    add_command("compact", _compact, table)
    add_command("show-properties", _show_properties, table)
    add_command("unused-files", _unused_files, table)

    add_command("sql", _sql, warehouse, query).add_argument("statement")
    run_cmd = add_command("run", _run, query)
    run_cmd.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="one of: %(choices)s"
    )
    run_cmd.add_argument(
        "--data", required=True, help="the folder of <dataset>.parquet inputs"
    )
    return parser
