import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from ordertide.llm.exact_dedup import ExactDeduplicator
from tests.llm.support import documents, edge_case_documents
from tests.support import collect_sorted_rows, create_df


def add(spark, source, *rows):
    create_df(spark, list(rows), "doc_id long, text string").coalesce(1).write.parquet(
        source, mode="append"
    )


def collect_dedup_decisions(dedup):
    return collect_sorted_rows(
        dedup.groups().select("doc_id", "keep_id", "group_size", "kept")
    )


def test_deduplicates_across_runs_and_resolves_hash_collisions_by_content(
    spark, folder
):
    # Using the length as the digest makes all but the last text collide.
    source = f"{folder}/docs [new]"
    dedup = ExactDeduplicator(
        spark, source, f"{folder}/job", digest=lambda text: length(text).cast("string")
    )
    add(spark, source, (5, "Same"), (2, "sAME"), (3, "élan"))
    assert collect_dedup_decisions(dedup.catch_up()) == [
        (2, 5, 2, False),
        (3, 3, 1, True),
        (5, 5, 2, True),
    ]
    add(spark, source, (9, "same"), (1, "éLAN"), (4, "Élan"), (0, "same "))
    assert collect_dedup_decisions(dedup.catch_up()) == [
        (0, 0, 1, True),
        (1, 3, 2, False),
        (2, 9, 3, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 9, 3, False),
        (9, 9, 3, True),
    ]
    assert collect_sorted_rows(dedup.kept_documents()) == [
        (0, "same "),
        (3, "élan"),
        (4, "Élan"),
        (9, "same"),
    ]


def test_retried_batch_is_counted_once_in_rocksdb_state(
    spark, folder, monkeypatch, capsys
):
    dedup = ExactDeduplicator(spark, f"{folder}/docs", f"{folder}/job")
    add(
        spark,
        dedup.source,
        *((doc_id, "one text") for doc_id in range(50)),
        (50, "another"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ExactDeduplicator, "_collisions", lambda *_: 1 / 0)
        dedup.catch_up()
    query = dedup.start(availableNow=True)
    query.awaitTermination()
    assert collect_dedup_decisions(dedup) == [
        *((doc_id, 49, 50, doc_id == 49) for doc_id in range(50)),
        (50, 50, 1, True),
    ]
    [state] = query.lastProgress.stateOperators
    assert state.numRowsTotal == 2 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )
    query.explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_edge_case_rows_deduplicate_to_one_row_per_text(spark):
    docs = edge_case_documents(spark)
    dedup = ExactDeduplicator.of(docs)
    assert collect_dedup_decisions(dedup) == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (1, 1, 1, True),
        (1, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 4, 3, False),
        (4, 4, 3, True),
        *((doc_id, doc_id, 1, True) for doc_id in (5, 6, 7)),
    ]
    deduplicated_rows = collect_sorted_rows(dedup.kept_documents())
    assert [row[0] for row in deduplicated_rows] == [None, 1, 2, 4, 5, 6, 7] and set(
        deduplicated_rows
    ) <= set(collect_sorted_rows(docs))


def test_only_unfiltered_table_is_streamed_in_place(spark, folder):
    documents(spark, ["a", "b"]).write.parquet(folder)
    docs = spark.read.parquet(folder)
    assert ExactDeduplicator.of(docs).source.endswith(folder)
    empty_dedup = ExactDeduplicator.of(docs.filter("doc_id > 5"))
    assert (
        collect_dedup_decisions(empty_dedup)
        == empty_dedup.kept_documents().collect()
        == []
    )
