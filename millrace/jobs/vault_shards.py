"""Co-bucketed keys and documents that can be joined and decrypted without a shuffle.

Both tables are bucketed by Spark's hash of the id, with one sorted file per shard. A manifest next
to the documents identifies the two folders and the shard count, so the store doesn't depend on a
catalog, and becomes visible only once both tables are fully written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import vault as operators
from millrace.sources.catalog import quote_sql_literal
from millrace.sources.folders import Folder
from millrace.sources.tables import SCHEMAS

DEFAULT_SHARDS = 16

_MANIFEST = "shards.json"
_TABLES = ("key_store", "sealed_documents")
# Captures the bucket id in Spark's bucket file names.
_BUCKET_IN_NAME = r"_(\d+)\.[^_]*$"


class ShardedVault:
    """A fully written sharded vault, stored at two paths. Any session can open it."""

    def __init__(self, spark: SparkSession, keys_path: str, documents_path: str):
        documents_folder = Folder(spark, documents_path)
        if documents_folder.last_name(_MANIFEST) is None:
            raise FileNotFoundError(
                f"{documents_path} holds no complete sharded store."
            )
        manifest = documents_folder.read_json(_MANIFEST)
        self.shards: int = manifest["shards"]
        self._tables = [
            _read_buckets(
                spark, _folder(spark, path, name, manifest["store"]), name, self.shards
            )
            for name, path in zip(_TABLES, (keys_path, documents_path))
        ]

    @classmethod
    def store(
        cls,
        keys: DataFrame,
        documents: DataFrame,
        keys_path: str,
        documents_path: str,
        num_shards: int = DEFAULT_SHARDS,
    ) -> ShardedVault:
        """Copy both tables, byte for byte, to paths that don't contain a sharded store yet.

        One task writes or decrypts a whole shard, so set ``num_shards`` to keep each within 1 GB.
        """
        spark = keys.sparkSession
        store_id = uuid.uuid4().hex
        if num_shards < 1:
            raise ValueError("A store has at least one shard.")
        if Folder(spark, documents_path).last_name(_MANIFEST) is not None:
            raise FileExistsError(f"{documents_path} holds a sharded store already.")
        for name, rows, path in zip(
            _TABLES, (keys, documents), (keys_path, documents_path)
        ):
            writer = rows.repartition(num_shards, "doc_id").write.bucketBy(
                num_shards, "doc_id"
            )
            with _temporary_table_name(spark) as table:
                folder = _folder(spark, path, name, store_id)
                writer.sortBy("doc_id").saveAsTable(table, "parquet", path=folder)
        Folder(spark, documents_path).publish_json(
            _MANIFEST, {"store": store_id, "shards": num_shards}
        )
        return cls(spark, keys_path, documents_path)

    def read(self, shard_no: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Read keys and documents from one or all shards, adding each file's ``shard_no``."""
        if shard_no is not None and not 0 <= shard_no < self.shards:
            raise ValueError(f"The shards are numbered from 0 to {self.shards - 1}.")
        bucket_id = F.regexp_extract("_metadata.file_name", _BUCKET_IN_NAME, 1).cast(
            "int"
        )
        shard_filter = F.lit(True) if shard_no is None else bucket_id == shard_no
        keys, documents = (
            table.filter(shard_filter).withColumn("shard_no", bucket_id)
            for table in self._tables
        )
        return keys, documents

    def decrypt(self, shard_no: int | None = None) -> DataFrame:
        """Return every id in one or all shards, with its ``text`` if decryption succeeds.

        ``has_key_row`` and ``has_document_row`` flag which tables contain it. Nothing is written.
        """
        keys, documents = self.read(shard_no)
        keys = keys.withColumnRenamed("shard_no", "key_shard_no")
        decrypted = operators.with_decrypted_json(
            operators.join_keys_and_documents(keys, documents), in_place=True
        )
        shard = F.coalesce("shard_no", "key_shard_no").alias("shard_no")
        return decrypted.select(
            "doc_id", shard, "has_key_row", "has_document_row", "text"
        )


def _folder(spark: SparkSession, location: str, table: str, store_id: str) -> str:
    return Folder(spark, f"{location}/{table}-{store_id}").path


def _read_buckets(
    spark: SparkSession, folder: str, name: str, num_shards: int
) -> DataFrame:
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(
            f"{folder} is missing; are these two locations of one store?"
        )
    with _temporary_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({SCHEMAS[name]}) USING parquet CLUSTERED BY (doc_id) "
            f"SORTED BY (doc_id) INTO {num_shards:d} BUCKETS LOCATION {quote_sql_literal(folder)}"
        )
        return spark.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table dropped on exit; bucketing briefly needs the catalog."""
    name = f"millrace_shards_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
