import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring

from tableferry.llm import jobs
from tableferry.llm.exact_dedup import (
    ExactDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tableferry.operators.frames import MAX_BROADCAST_BYTES_SETTING
from tableferry.session import session_settings
from tests.llm.support import (
    create_df_with_clashing_columns,
    data_dir,
    sort_rows,
    generate_text,
)

LONG_TEXT = generate_text(200_000, 1)
ROWS = [
    (1, "a b"),
    (2, "a \t\n\v\f\rb"),
    (3, "a\N{NO-BREAK SPACE}b"),
    (4, None),
    (5, ""),
    (6, " "),
    (8, "x😀 y"),
    (7, "x 😀y"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "!"),
    (11, LONG_TEXT),
    (12, "twice"),
    (12, "twice"),
    (None, "twice"),
    (None, "nameless"),
]
CANONICAL_IDS_AND_SIZES = [
    (2, 2),
    (2, 2),
    (3, 1),
    (6, 3),
    (6, 3),
    (6, 3),
    (7, 2),
    (7, 2),
    (9, 2),
    (10, 1),
    (9, 2),
]
CANONICAL_IDS_AND_SIZES += [(12, 3), (12, 3), (12, 3), (None, 1)]
EXPECTED = sort_rows(
    (doc_id, canonical_id, size, doc_id == canonical_id)
    for (doc_id, _), (canonical_id, size) in zip(ROWS, CANONICAL_IDS_AND_SIZES)
)


def write_documents(spark, rows, path):
    create_df_with_clashing_columns(spark, rows).write.mode("append").parquet(str(path))
    return str(path)


def collect_decisions(decisions_df):
    return sort_rows(decisions_df.drop("digest").collect())


def test_job_matches_equivalent_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir()}/documents.parquet").create_view("documents")
    expected = connection.sql(jobs.equivalent_sql("exact_dedup")).fetchall()
    assert sort_rows(jobs.exact_dedup(spark, data_dir()).collect()) == sort_rows(
        expected
    )


def test_hash_collisions_do_not_merge_distinct_texts_across_restarts(spark, tmp_path):
    source_path = write_documents(spark, ROWS[::2], tmp_path / "a table")

    def create_deduplicator():
        return ExactDeduplicator(
            spark,
            source_path,
            str(tmp_path / "memory"),
            digest=lambda text: substring(text, 1, 0),
        )

    create_deduplicator().catch_up()
    write_documents(spark, ROWS[1::2], source_path)
    create_deduplicator().catch_up(files_per_batch=2)
    create_deduplicator().catch_up()
    assert collect_decisions(create_deduplicator().decisions()) == EXPECTED
    assert list(
        (tmp_path / "memory").glob("state/state/0/*/*.zip")
    ), "the state is kept as RocksDB snapshots"


def test_batch_replay_is_idempotent(spark, tmp_path):
    class FailingDeduplicator(ExactDeduplicator):
        def _settle(self, batch_df, batch_id):
            super()._settle(batch_df, batch_id)
            raise RuntimeError("lost after publishing")

    args = (
        spark,
        write_documents(spark, ROWS, tmp_path / "table"),
        str(tmp_path / "memory"),
    )
    with pytest.raises(StreamingQueryException):
        FailingDeduplicator(*args).catch_up()
    ExactDeduplicator(*args).catch_up()
    assert collect_decisions(ExactDeduplicator(*args).decisions()) == EXPECTED


def test_keeps_one_row_per_text_with_broadcast_disabled(spark):
    docs_df = create_df_with_clashing_columns(spark, ROWS)
    with session_settings(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        deduped_df = drop_exact_duplicates(docs_df)
        assert deduped_df.dtypes == docs_df.dtypes
        expected = [ROWS[i] for i in (1, 2, 5, 7, 8, 9, 11, 14)]
        assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
            expected
        )


def test_empty_and_single_row_inputs(spark, tmp_path):
    assert find_exact_duplicates(
        spark, write_documents(spark, [], tmp_path / "none")
    ).isEmpty()
    assert collect_decisions(
        find_exact_duplicates(
            spark, write_documents(spark, [(1, "a")], tmp_path / "one")
        )
    ) == [(1, 1, 1, True)]
