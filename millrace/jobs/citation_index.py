"""A persistent inverted index of citations, with incremental refresh and phrase search.

The index folder has three Parquet tables, each partitioned by year: lower-cased ``records`` sorted
by record id, ``postings`` sorted by n-gram, and n-gram counts in ``grams``. A search reads the
postings of each phrase's rarest n-grams, and then only the records that contain all of them.

A refresh appends a batch to each table and writes tombstones to a fourth, ``replaced``. A batch
becomes visible only once a manifest lists it, so a search never reads a partial batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.citations import records, trigrams
from millrace.operators.skew import lookup_join
from millrace.scratch import materialize, measured, materialize_with_metrics
from millrace.sizing import hint_hash_join, row_count, ensure_parallelism
from millrace.sources.folders import Folder

_MANIFESTS = "index-*.json"
# Keep pages and row groups small, so selective n-gram or record lookups read little extra data.
_ROW_GROUP_BYTES = 16 << 20
_PAGE_ROWS = {"records": 128, "postings": 1024, "grams": 20_000, "replaced": 20_000}
# Maximum number of n-grams or record ids to push down as an IN filter for page skipping.
_MAX_NAMED = 1000


class SearchResult(NamedTuple):
    """Search hits and per-phrase counts.

    ``hits`` has ``phrase``, ``pmid``, ``in_title`` and ``in_abstract``. ``counts`` has ``phrase``,
    ``hit_count`` and ``records_examined``, and includes phrases with no hits.
    """

    hits: DataFrame
    counts: DataFrame


class CitationIndex:
    """A snapshot of the index at a location, taken when opened. Any session can open it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        if (manifest_name := self._folder.last_name(_MANIFESTS)) is None:
            raise FileNotFoundError(f"{location} holds no complete citation index.")
        self._manifest = self._folder.read_json(manifest_name)

    @classmethod
    def build(cls, fetches: DataFrame, location: str) -> CitationIndex:
        """Index the title and abstract of each publication's latest record in a new folder."""
        folder = Folder(fetches.sparkSession, location)
        if folder.last_name(_MANIFESTS) is not None:
            raise FileExistsError(f"{location} holds a citation index already.")
        _publish(folder, 1, _write_batch(folder, _get_latest_records(fetches)))
        return cls(fetches.sparkSession, location)

    def refresh(self, fetches: DataFrame) -> DataFrame:
        """Incrementally index responses, and return each incoming ``pmid`` with its ``outcome``.

        The outcome is ``added``, ``replaced``, or ``kept`` if the indexed record is at least as
        recent. Late and duplicate responses are safe: search results match a full rebuild. Only
        new and updated records are written, and no indexed text is read. If two refreshes run
        concurrently, the later raises ``FileExistsError``; reopen the index and retry.
        """
        incoming = materialize(_get_latest_records(fetches))
        version = F.struct(*records.RECORD_ORDER)
        versions = measured(incoming.select("pmid", version.alias("arrived")))
        outcome = (
            F.when(F.col("arrived") > version, "replaced")
            .otherwise("kept")
            .alias("outcome")
        )
        matched = self._current(self._read("records")).join(
            hint_hash_join(versions), "pmid"
        )
        existing = measured(matched.select("pmid", "pub_year", "record_id", outcome))
        outcomes, metrics = materialize_with_metrics(
            versions.join(existing, "pmid", "left")
            .select("pmid", "outcome")
            .fillna("added"),
            changes=F.count_if(F.col("outcome") != "kept"),
        )
        if metrics["changes"]:
            changed = incoming.join(
                outcomes.filter("outcome != 'kept'"), "pmid", "left_semi"
            )
            tables = _write_batch(self._folder, changed, self._next_record_id())
            replaced = existing.filter("outcome = 'replaced'").select(
                "pub_year", "record_id"
            )
            tables["replaced"] = _write(self._folder, "replaced", replaced)
            for name, previous_entry in self._manifest["tables"].items():
                tables[name]["batches"] += previous_entry["batches"]
            self._advance(tables)
        return outcomes

    def compact(self) -> None:
        """Reindex the current records as a single batch. Old batch files are not deleted."""
        current = self._current(self._read("records")).drop("record_id")
        self._advance(_write_batch(self._folder, current))

    def keywords(self) -> DataFrame:
        """Return every author keyword of the indexed records in a ``phrase`` column."""
        return self._current(self._read("records")).select(
            F.explode("keywords").alias("phrase")
        )

    def search(self, phrases: Iterable[str] | DataFrame, year: int) -> SearchResult:
        """Find the records of a year whose title or abstract contains a phrase, ignoring case.

        ``phrases`` are strings, or a DataFrame with a ``phrase`` column. They are lower-cased and
        deduplicated; null and empty ones are ignored. Matching is literal, with no wildcards.
        """
        if not isinstance(phrases, DataFrame):
            values = [phrases] if isinstance(phrases, str) else phrases
            phrases = self.spark.createDataFrame(
                [(value,) for value in values], "phrase string"
            )
        lowered = phrases.select(F.lower("phrase").alias("phrase"))
        queries = materialize(lowered.filter(F.col("phrase") != "").distinct())
        counts, postings, texts = (
            self._read(name).filter(F.col("pub_year") == year)
            for name in ("grams", "postings", "records")
        )
        if self._is_refreshed():
            counts = counts.groupBy("gram").agg(F.sum("records").alias("records"))
        ngrams = measured(trigrams.select_lookup_ngrams(queries, counts))
        lookup_keys = measured(ngrams.select("gram").distinct())
        postings = lookup_join(
            _narrowed(postings, "gram", lookup_keys), lookup_keys, ["gram"], "left_semi"
        )
        candidates = measured(
            self._current(trigrams.find_candidate_records(ngrams, postings))
        )
        texts = _narrowed(texts, "record_id", candidates).join(
            hint_hash_join(candidates), "record_id"
        )
        verified = trigrams.verify_candidates(
            ngrams, postings, texts, "title", "abstract"
        )

        is_hit = F.col("in_title") | F.col("in_abstract")
        totals = verified.groupBy("phrase").agg(
            F.count_if(is_hit).alias("hit_count"),
            F.count("*").alias("records_examined"),
        )
        return SearchResult(
            verified.filter(is_hit), queries.join(totals, "phrase", "left").fillna(0)
        )

    def _read(self, name: str) -> DataFrame:
        return _read(self.spark, self._folder, name, self._manifest["tables"][name])

    def _is_refreshed(self) -> bool:
        return "replaced" in self._manifest["tables"]

    def _current(self, rows: DataFrame) -> DataFrame:
        """Filter out rows whose ``record_id`` was replaced by a refresh."""
        if not self._is_refreshed():
            return rows
        replaced = self._read("replaced").select("record_id")
        return lookup_join(rows, replaced, ["record_id"], "left_anti")

    def _next_record_id(self) -> int:
        """Return the first id of an unused segment, so that no two batches share a posting."""
        max_id = self._read("records").agg(F.max("record_id")).first()[0] or 0
        return (max_id // trigrams.SEGMENT_RECORDS + 1) * trigrams.SEGMENT_RECORDS

    def _advance(self, tables: dict[str, dict]) -> None:
        self._manifest = _publish(self._folder, self._manifest["version"] + 1, tables)


def _get_latest_records(fetches: DataFrame) -> DataFrame:
    return records.get_latest_records(
        records.split_records(fetches),
        records.pub_year(),
        F.lower(records.title()).alias("title"),
        F.lower(records.abstract()).alias("abstract"),
        records.keywords(),
    )


def _write_batch(
    folder: Folder, latest: DataFrame, first_id: int = 0
) -> dict[str, dict]:
    """Assign record ids, write one index batch, and return each table's manifest entry."""
    tables = {}

    def write_table(name: str, rows: DataFrame) -> DataFrame:
        tables[name] = _write(folder, name, rows)
        return _read(rows.sparkSession, folder, name, tables[name])

    record_id = F.monotonically_increasing_id() + first_id
    with_ids = write_table(
        "records",
        _range_partition_and_sort(latest, "pmid").withColumn("record_id", record_id),
    )
    postings = trigrams.postings(ensure_parallelism(with_ids), "title", "abstract")
    write_table(
        "grams",
        trigrams.count_ngrams(
            write_table(
                "postings", _range_partition_and_sort(postings, "gram", "segment")
            )
        ),
    )
    return tables


def _write(folder: Folder, name: str, rows: DataFrame) -> dict:
    batch_id = uuid.uuid4().hex
    writer = rows.write.partitionBy("pub_year")
    writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.option("parquet.page.row.count.limit", _PAGE_ROWS[name])
    writer.parquet(f"{folder.path}/{name}/batch={batch_id}")
    return {"schema": rows.schema.toDDL(), "batches": [batch_id]}


def _read(spark: SparkSession, folder: Folder, name: str, entry: dict) -> DataFrame:
    base_path = f"{folder.path}/{name}"
    reader = spark.read.schema(f"{entry['schema']}, batch string").option(
        "basePath", base_path
    )
    return reader.parquet(
        *(f"{base_path}/batch={batch_id}" for batch_id in entry["batches"])
    ).drop("batch")


def _publish(folder: Folder, version: int, tables: dict[str, dict]) -> dict:
    manifest = {"version": version, "tables": tables}
    folder.publish_json(f"index-{version:09}.json", manifest)
    return manifest


def _range_partition_and_sort(rows: DataFrame, *sort_columns: str) -> DataFrame:
    return rows.repartitionByRange("pub_year", *sort_columns).sortWithinPartitions(
        "pub_year", *sort_columns
    )


def _narrowed(table: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Filter ``column`` to the values in ``wanted``, or skip the filter if there are too many."""
    if row_count(wanted) > _MAX_NAMED:
        return table
    return table.filter(F.col(column).isin({row[column] for row in wanted.collect()}))
