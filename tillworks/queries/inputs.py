"""Readers for the input datasets shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.identity.records import PARTIES, union_parties
from tillworks.sources.files import dataset_path, for_all_cores, read_dataset


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned invoice lines."""
    return read_dataset(spark, data_dir, "invoice_lines")


def party_paths(data_dir: str) -> list[str]:
    """Return the paths of the consumer and partner identity datasets."""
    return [dataset_path(data_dir, f"{party}_identities") for party in PARTIES]


def read_parties(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the consumer and partner records as separate DataFrames."""
    return [spark.read.parquet(path) for path in party_paths(data_dir)]


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the consumer and partner records, partitioned for parallel parsing."""
    return union_parties(*map(for_all_cores, read_parties(spark, data_dir)))
