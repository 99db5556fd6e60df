"""Read and write CSV, JSON and Parquet folders with options that round-trip values losslessly."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.filesystem import size_in_bytes

_BYTES_PER_CORE = 32 * 2**20

# CSV follows RFC 4180: null is an empty field, an empty string is "", and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's default JSON timestamp format truncates to milliseconds.
_JSON_DIALECT = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

WRITE_OPTIONS = {"csv": _CSV_DIALECT, "json": _JSON_DIALECT, "parquet": {}}
READ_OPTIONS = {
    **WRITE_OPTIONS,
    # With the default nullValue (the empty string), a quoted "" would also be read as null.
    "csv": {**_CSV_DIALECT, "multiLine": "true", "nullValue": "\x1fnull\x1f"},
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset's Parquet file or folder, `<data_dir>/<name>.parquet`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset from `data_dir` using the schema stored in its files."""
    return spark.read.parquet(dataset_path(data_dir, name))


def for_all_cores(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it reads only a few small files, to parallelize costly per-row work."""
    spark = scan.sparkSession
    files = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files) >= cores
        or sum(size_in_bytes(spark, unquote(file)) for file in files)
        > cores * _BYTES_PER_CORE
    ):
        return scan
    return scan.repartition(cores)


def cluster_for_write(rows: DataFrame, cluster_by: Sequence[Column]) -> DataFrame:
    """Cluster rows by the given columns to avoid writing many small files.

    Unlike repartitioning, rebalancing splits skewed keys across several tasks.
    """
    if not cluster_by:
        return rows
    keys = {f"_layout_{index}": column for index, column in enumerate(cluster_by)}
    return rows.withColumns(keys).hint("rebalance", *keys).drop(*keys)


def write_folder(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    **options: str,
) -> None:
    """Write `rows` to `path`, with one subfolder per partition value. Overwrite mode replaces the entire folder."""
    (
        cluster_for_write(rows, [rows[name] for name in partition_by])
        .write.options(
            **(WRITE_OPTIONS[file_format] | options), partitionOverwriteMode="static"
        )
        .save(
            path, format=file_format, mode=mode, partitionBy=list(partition_by) or None
        )
    )


def read_folder(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_folder`. The schema also applies to partition columns, so '007' stays a string."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = spark.read.options(**READ_OPTIONS[file_format]).load(
        path, format=file_format, schema=schema
    )
    return df.select(*schema.names)


def export(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `path` with `rows` and read them back, so downstream steps do not recompute them."""
    write_folder(rows, path, file_format, partition_by)
    return read_folder(rows.sparkSession, path, file_format, rows.schema)


def export_in_order(
    rows: DataFrame, path: str, sort_column: str, files_per_folder: int = 10_000
) -> DataFrame:
    """Export rows already range-partitioned by `sort_column` to Parquet files whose paths sort in the same order.

    Like `export`, this returns the rows read back from `path`.

    Spark only zero-pads part numbers to five digits, so files are grouped into numbered folders. Part numbers
    within a folder have equal width, provided `files_per_folder` is a power of ten up to 100,000.
    """
    folder_id = F.lpad(
        F.floor(F.spark_partition_id() / files_per_folder).cast("string"), 9, "0"
    )
    sorted_df = rows.withColumn("range", folder_id).sortWithinPartitions(
        "range", sort_column
    )
    sorted_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partitionBy="range"
    )
    return read_folder(rows.sparkSession, path, "parquet", rows.schema)
