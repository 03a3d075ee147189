from pyspark.sql.functions import asc_nulls_last

import corpus_pipeline
from tableferry.storage import ScratchSpace
from tests.llm.support import (
    CLASHING_NAMES,
    create_df_with_clashing_columns,
    data_dir,
    generate_text,
    read_stored_rows,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def ids_after_each_stage(spark, docs_df):
    ids_by_stage, input_dtypes = {}, docs_df.dtypes
    with ScratchSpace(spark, "test") as scratch:
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = scratch.materialize(stage(spark, docs_df, data_dir()))
            ids_by_stage[name] = [
                row.doc_id
                for row in docs_df.select("doc_id")
                .orderBy(asc_nulls_last("doc_id"))
                .collect()
            ]
    return ids_by_stage


def test_each_stage_removes_expected_documents(spark):
    long_text = generate_text(100_000, 1)
    # A synthetic toxic document, an exact duplicate and a near-duplicate, mixed with edge cases and normal rows.
    texts = [
        "You stupid, worthless idiot",
        long_text,
        long_text.replace(" ", "", 1),
        f"New {long_text}",
        None,
        "",
    ]
    texts += [generate_text(3000, seed) for seed in range(2, 60)]
    rows = [
        (doc_id, text, None, ("a", "a", None)[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_df_with_clashing_columns(
        spark, [*rows, rows[-1], (None, "nameless", "en", "a", 8)], DOCUMENTS_SCHEMA
    )
    assert set(CLASHING_NAMES) < set(docs_df.columns)
    ids_by_stage = ids_after_each_stage(spark, docs_df)
    normal_ids = [*range(6, len(texts)), None]
    assert ids_by_stage["toxicity"] == [
        1,
        2,
        3,
        4,
        5,
        *normal_ids[:-1],
        *normal_ids[-2:],
    ]
    assert ids_by_stage["exact_dedup"] == [1, 3, 4, *normal_ids]
    assert ids_by_stage["jaccard_join"] == [1, 4, *normal_ids]
    assert set(ids_by_stage["source_mixing"]) < set(ids_by_stage["jaccard_join"])
    assert ids_by_stage["tokenize"] == ids_by_stage["source_mixing"]


def test_stages_handle_empty_input(spark):
    assert not any(
        ids_after_each_stage(
            spark, create_df_with_clashing_columns(spark, [], DOCUMENTS_SCHEMA)
        ).values()
    )


def test_full_pipeline_filters_toxic_and_duplicate_documents(spark):
    texts = dict(read_stored_rows("documents", "doc_id", "text"))
    toxic_labels = dict(read_stored_rows("labels", "doc_id", "toxic"))
    rows = corpus_pipeline.run(spark, data_dir()).collect()
    assert 0.5 * len(texts) < len(rows) == len({texts[row.doc_id] for row in rows})
    assert sum(toxic_labels.get(row.doc_id, 0) for row in rows) < 0.4 * sum(
        toxic_labels.values()
    )
    assert all(row.round_trips for row in rows)
