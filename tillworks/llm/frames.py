"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.functions.columns import ColumnOrName
from tillworks.llm.ragged import iter_batch_slices
from tillworks.sources.warehouse import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_text_udf(
    func: Callable[[pa.Array], Sequence],
    text: ColumnOrName,
    schema_ddl: str,
    max_bytes: int = 1 << 19,
    max_rows: int | None = None,
) -> Column:
    """Apply `func` to size-limited batches of `text` as an Arrow UDF, returning a struct column.

    `func` must return one array per field in `schema_ddl`.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = [
            _batch(func(texts[row_slice]), arrow_schema)
            for row_slice in iter_batch_slices(texts, max_bytes, max_rows)
        ]
        return pa.concat_batches(results).to_struct_array()

    return apply_to_slices(text)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    size_by: str,
    max_bytes: int = 1 << 19,
) -> DataFrame:
    """Map `func` over Arrow batches of `rows`, sliced to about `max_bytes` of the `size_by` column.

    Each call may return any number of rows, as one array per field in `schema_ddl`.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch[size_by], max_bytes):
                yield _batch(func(batch[row_slice]), arrow_schema)

    return rows.mapInArrow(apply_to_slices, schema)


def _batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def materialize_and_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and immediately delete the upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ensure_deterministic_order(rows: DataFrame, *key: str) -> DataFrame:
    """Ensure that a task retried after executor loss reads its rows in the same order.

    File scans are already deterministic. Row order after an exchange is not, so each partition is sorted by `key`.
    """
    has_exchange = "Exchange" in rows._jdf.queryExecution().executedPlan().toString()
    return rows.sortWithinPartitions(*key) if has_exchange else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most `MAX_BROADCAST_ROWS`.

    Expects a materialized DataFrame with a few fixed-width columns. Broadcasting avoids shuffling the text side of
    the join. Larger inputs fall back to a shuffle join with the same result.
    """
    return rows.hint("broadcast") if rows.count() <= MAX_BROADCAST_ROWS else rows


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null `doc_id` are dropped. Among duplicates, the row with the lexicographically smallest text is kept.
    Finding duplicates reads only the id column, and only the duplicates' texts are shuffled.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = materialize_and_cleanup(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    same_id = docs["doc_id"] == duplicate_ids["doc_id"]
    min_text_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    deduplicated = (
        docs.join(duplicate_ids, same_id, "semi")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("row.*")
    )
    return docs.join(duplicate_ids, same_id, "anti").union(deduplicated)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is in `excluded` using a null-safe anti join, preserving all columns."""
    ids = broadcast_if_small(materialize_and_cleanup(excluded.select("doc_id")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "anti")


def deduplicate_labels(labels: DataFrame, name: str) -> DataFrame:
    """Return one (doc_id, label) row per document, dropping nulls. A document is positive if any of its labels is."""
    valid_labels = labels.select(
        "doc_id", (F.col(name).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_by_id(rows: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` materialized rows by a hash of `doc_id`. Only about twice that many are sorted."""
    total = max(rows.count(), 1)
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(total))
    return (
        rows.where(hash_bucket < 2 * limit + 100)
        .orderBy(hash_bucket, "doc_id")
        .limit(limit)
    )
