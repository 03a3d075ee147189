import random
import zlib

import pytest
from pyspark.sql.functions import col, crc32

from tableferry.llm import jobs
from tableferry.llm.toxicity import TOXICITY_THRESHOLD, drop_toxic, fit_toxicity
from tests.llm.support import (
    create_df_with_clashing_columns,
    data_dir,
    generate_text,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_synthetic_examples(n_examples, seed):
    """Yield examples where each synthetic slur is toxic only with its target group, which a linear model cannot fit."""
    rng = random.Random(seed)
    for doc_id in range(n_examples):
        slur = rng.choice(["zorp", "klug", ""])
        group = rng.choice(["blues", "greens", ""])
        toxic = (slur, group) in (("zorp", "blues"), ("klug", "greens"))
        yield doc_id, f"{generate_text(10, doc_id + seed)} {slur} {generate_text(10, -doc_id - seed)} {group}", int(
            toxic
        )


def fit(spark, examples, **options):
    labels_df = create_df_with_clashing_columns(
        spark, [(doc_id, toxic) for doc_id, _, toxic in examples], LABELS_SCHEMA
    )
    return fit_toxicity(
        create_df_with_clashing_columns(spark, [example[:2] for example in examples]),
        labels_df,
        **options,
    )


def scores(spark, model, texts):
    rows = (
        create_df_with_clashing_columns(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    return [score for _, score in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (5000, None, 0),
        (5001, "", None),
        (None, "zorp", 1),
        (5002, "twice", 0),
        (5002, "twice", 0),
    ]
    return fit(spark, [*make_synthetic_examples(2000, 0), *edge_cases])


def test_factors_learn_interactions_that_linear_model_cannot(spark, model):
    _, texts, labels = zip(*make_synthetic_examples(500, 9000))

    def count_errors(fitted_model):
        return sum(
            (score >= TOXICITY_THRESHOLD) != toxic
            for score, toxic in zip(scores(spark, fitted_model, texts), labels)
        )

    assert count_errors(model) == 0
    assert count_errors(fit(spark, list(make_synthetic_examples(2000, 0)), rank=0)) > 50


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    long_text = generate_text(300_000, 1)
    null_score, empty_score, clean_score, toxic_score = scores(
        spark, model, [None, "", long_text, f"“ZORP” {long_text} Blues!"]
    )
    assert (
        null_score == empty_score
        and max(empty_score, clean_score) < 0.1
        and toxic_score > 0.9
    )


def test_drop_toxic_preserves_schema_and_non_toxic_rows(spark, model):
    docs_df = create_df_with_clashing_columns(
        spark, [(1, "zorp blues"), (2, "zorp greens"), (2, "zorp greens"), (None, None)]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and sorted(
        str(row.doc_id) for row in filtered_df.collect()
    ) == ["2", "2", "None"]
    assert drop_toxic(create_df_with_clashing_columns(spark, []), model).isEmpty()


def test_predicts_prior_for_empty_or_single_class_training_data(spark):
    assert scores(spark, fit(spark, []), ["any", None]) == [0.5, 0.5]
    assert scores(spark, fit(spark, [(1, "a", 0), (2, "b", 0)]), ["a"]) == [
        pytest.approx(0.25)
    ]


def test_job_has_high_precision_and_recall_on_held_out_labels(spark):
    labels = dict(read_stored_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = jobs.toxicity(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.95
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    held_out = (crc32(col("doc_id").cast("string")) % 3 == 1).cast("int")
    flipped_labels_df = jobs.read(spark, data_dir(), "labels").withColumn(
        "toxic", col("toxic").bitwiseXOR(held_out)
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    jobs.read(spark, data_dir(), "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(jobs.toxicity(spark, str(tmp_path)).collect()) == sorted(
        jobs.toxicity(spark, data_dir()).collect()
    )
