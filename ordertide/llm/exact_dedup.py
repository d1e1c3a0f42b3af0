"""Exact deduplication as a stateful stream over Parquet files.

The state store (RocksDB, on disk, no TTL) holds one entry per digest: the id and locator (file and row index) of the
first document seen with that digest. It stores no text. A later document with the same digest is a duplicate candidate;
both texts are then fetched by locator and compared in full. Each micro-batch appends its documents to a ledger, from
which the duplicate groups are derived.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    first,
    floor,
    lit,
    pmod,
    sha2,
    sqrt,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ordertide.folders import HadoopDirectory, escape_glob_path
from ordertide.llm.documents import session_settings, temp_column_name
from ordertide.operators.joins import lookup_join
from ordertide.session import cached, materialize, new_scratch_path
from ordertide.sources.inputs import stream_files

_LOCATOR_TYPE = "struct<file: string, row: long>"
_MEMBERS_SCHEMA = f"doc_id long, digest string, locator {_LOCATOR_TYPE}, first {_LOCATOR_TYPE}, seen long"
_COLLISIONS_SCHEMA = f"locator {_LOCATOR_TYPE}, own_text string"
_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Micro-batches are large and infrequent, so unload each partition's store between them to free memory.
    "unloadOnCommit": "true",
}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds duplicate documents in ``source``, a Parquet file or directory, and stores its state in ``folder``.

    Documents are duplicates if their full texts match after ``normalize``, which by default treats null as empty. The
    row with the largest ``doc_id`` in each group is kept. Null ids sort lowest, and exactly one of any tied or identical
    rows is kept. Other columns are ignored, and an empty source yields no groups. Files may be added to the source at
    any time, but existing files must not change because locators reference their rows.
    """

    spark: SparkSession
    source: str
    folder: str
    normalize: Callable[[Column], Column] = ascii_lower
    digest: Callable[[Column], Column] = sha256
    bytes_per_batch: int = 1 << 40

    @classmethod
    def of(cls, docs: DataFrame) -> ExactDeduplicator:
        """Run to completion on a DataFrame. A plain Parquet table is streamed in place; other inputs are staged first."""
        spark = docs.sparkSession
        source = _get_parquet_source_path(docs)
        if source is None:
            source = new_scratch_path(spark, "documents")
            docs.write.parquet(source)
        return cls(spark, source, new_scratch_path(spark, "exact-dedup")).catch_up()

    def catch_up(self) -> ExactDeduplicator:
        """Process all files not yet recorded in this folder's checkpoint, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with the given trigger. After a failure, it resumes from the last committed micro-batch."""
        stream = stream_files(self.spark, self.source, self.bytes_per_batch)
        # Both branches below reuse this shuffle, so each text is read and hashed only once.
        hashed_docs = stream.select(
            self.digest(self.normalize(col("text"))).alias("digest"),
            struct(
                col("doc_id").cast("long").alias("doc_id"),
                _row_locator(stream).alias("locator"),
            ).alias("document"),
        ).repartition("document")
        # The batch timestamp is the first struct field, so min() never replaces an entry already in the state store.
        entry = struct(current_timestamp().alias("arrived"), "document")
        by_digest = hashed_docs.withColumn("entry", entry).groupBy("digest")
        entries = by_digest.agg(F.min("entry").alias("entry"), count("*").alias("seen"))
        writer = hashed_docs.unionByName(
            entries, allowMissingColumns=True
        ).writeStream.outputMode("update")
        settings = {
            f"spark.sql.streaming.stateStore.{name}": value
            for name, value in _STATE_STORE_CONFIG.items()
        }
        with session_settings(self.spark, settings):
            return (
                writer.foreachBatch(self._record)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/state")
            )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed document."""
        members = lookup_join(
            self._ledger("members", _MEMBERS_SCHEMA),
            self._ledger("collisions", _COLLISIONS_SCHEMA),
            ["locator"],
            "left",
        ).select(
            "digest",
            struct("first", "own_text").alias("group"),
            struct("doc_id", "locator").alias("own"),
        )
        group_stats = members.groupBy("group").agg(
            F.max("own").alias("keeper"), count("*").alias("size")
        )
        canonical = coalesce("keeper", "own")
        return lookup_join(
            members, materialize(group_stats.filter("size > 1")), ["group"], "left"
        ).select(
            "own.doc_id",
            canonical.doc_id.alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (canonical.locator == col("own.locator")).alias("kept"),
            "digest",
            "own.locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows with all their columns, excluding the duplicates found so far."""
        docs = self._documents()
        join_key = temp_column_name()
        duplicates = materialize(
            self.groups().filter("NOT kept").select(col("locator").alias(join_key))
        )
        return lookup_join(
            docs.withColumn(join_key, _row_locator(docs)),
            duplicates,
            [join_key],
            "left_anti",
        ).drop(join_key)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the ledger idempotently: a retry skips outputs that were already committed."""
        with cached(batch_df):
            repeated = batch_df.filter("seen > 1").select(
                "digest", col("entry.document.locator").alias("first"), "seen"
            )
            new_docs = batch_df.filter("seen IS NULL").select("digest", "document.*")
            members = lookup_join(new_docs, repeated, ["digest"], "left")
            self._publish(
                members.withColumn("first", coalesce("first", "locator")),
                f"members/{batch_id}",
            )
        candidates = self._ledger(f"members/{batch_id}", _MEMBERS_SCHEMA).filter(
            "first != locator"
        )
        self._publish(self._collisions(candidates), f"collisions/{batch_id}")

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return the locator and normalized text of candidates that differ from the first document with their digest.

        Only files containing a required text are read. To limit skew, n duplicates are salted into sqrt(n) buckets.
        """
        salted = candidates.select(
            "locator",
            "first",
            pmod(xxhash64("locator"), floor(sqrt("seen"))).alias("slice"),
        )
        originals = salted.withColumn("locator", col("first")).distinct()
        to_fetch = materialize(salted.unionByName(originals))
        files = [
            escape_glob_path(unquote(row.file))
            for row in to_fetch.select("locator.file").distinct().collect()
        ]
        if not files:
            return self.spark.createDataFrame([], _COLLISIONS_SCHEMA)
        docs = self.spark.read.parquet(*files)
        texts = lookup_join(
            docs.select(_row_locator(docs).alias("locator"), "text"),
            to_fetch,
            ["locator"],
        )
        original_first_window = Window.partitionBy("first", "slice").orderBy(
            col("locator") != col("first")
        )
        return (
            texts.withColumn("own_text", self.normalize(col("text")))
            .withColumn(
                "differs",
                col("own_text") != first("own_text").over(original_first_window),
            )
            .filter("differs")
            .select("locator", "own_text")
        )

    def _publish(self, df: DataFrame, name: str) -> None:
        folder = HadoopDirectory(self.spark, self.folder)
        if not folder.has(name):
            with folder.draft() as staging_dir:
                df.write.parquet(folder.path(staging_dir))
                folder.rename(staging_dir, name)

    def _ledger(self, name: str, schema: str) -> DataFrame:
        folder = HadoopDirectory(self.spark, self.folder)
        if not folder.has(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            escape_glob_path(folder.path(name)), recursiveFileLookup=True
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob_path(self.source))


def _row_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))


def _get_parquet_source_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a full, untransformed scan of a Parquet file or directory, else None."""
    for file in map(unquote, docs.inputFiles()[:1]):
        for location in (file, file.rpartition("/")[0]):
            # Plans only match if their path strings match, and a local path may have been given without a scheme.
            for path_variant in {
                location,
                location.removeprefix("file://"),
                location.replace("file://", "file:"),
            }:
                if docs.sameSemantics(
                    docs.sparkSession.read.schema(docs.schema).parquet(
                        escape_glob_path(path_variant)
                    )
                ):
                    return location
    return None
