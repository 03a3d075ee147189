import random
import re
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, least, lit, md5, overlay, substring

from tableferry.llm import jobs
from tableferry.llm.edit_distance import (
    edit_distance,
    may_be_within_distance,
    parity_signature,
)
from tableferry.llm.line_dedup import LineMatch, dedup_lines, find_similar_lines
from tableferry.operators.frames import local_table
from tests.llm.support import (
    create_df_with_clashing_columns,
    data_dir,
    sort_rows,
    generate_text,
    read_stored_rows,
)

ALPHABET = "ab é😀"


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def levenshtein_distances(pairs):
    """Return each pair's Levenshtein distance. DuckDB counts bytes, so characters are first remapped to ASCII."""

    def remap_to_ascii(pair):
        char_map = {
            ord(char): 1 + i for i, char in enumerate(sorted(set("".join(pair))))
        }
        return {"a": pair[0].translate(char_map), "b": pair[1].translate(char_map)}

    table = duckdb.from_arrow(
        pa.Table.from_pylist([remap_to_ascii(pair) for pair in pairs])
    )
    return [distance for (distance,) in table.select("levenshtein(a, b)").fetchall()]


def brute_force_links(docs, match):
    """Return the first (doc_id, line_no) of each distinct non-blank line and all near-duplicate links between them."""
    first_occurrences = {}
    for doc_id, text in sorted(docs):
        for line_no, line in enumerate(text.split("\n")):
            if line.strip(" \t\v\f\r"):
                first_occurrences.setdefault(line, (doc_id, line_no))
    lines = [line for line in first_occurrences if len(line) >= match.min_length]
    pairs = [
        (a, b)
        for a, b in combinations(lines, 2)
        if abs(len(a) - len(b)) <= match.max_edits
    ]
    pair_distances = zip(pairs, levenshtein_distances(pairs))
    return first_occurrences, [
        (*first_occurrences[b], *first_occurrences[a], distance)
        for (a, b), distance in pair_distances
        if distance <= match.max_edits
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_distance_and_prefilter_agree_with_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 3, 8, 150])))
        for _ in range(3000)
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randrange(2 * max_edits + 3), rng))
        for text in texts
    ]
    left, right = col("a"), col("b")
    signatures = parity_signature(left), parity_signature(right)
    result_df = local_table(spark, pairs, "a string, b string").select(
        least(edit_distance(left, right, max_edits), lit(max_edits + 1)),
        may_be_within_distance(
            *signatures, F.abs(F.length(left) - F.length(right)), max_edits
        ),
    )
    distances, candidate_flags = zip(*result_df.collect())
    assert list(distances) == [
        min(distance, max_edits + 1) for distance in levenshtein_distances(pairs)
    ]
    assert all(
        is_candidate
        for distance, is_candidate in zip(distances, candidate_flags)
        if distance <= max_edits
    )


@pytest.mark.parametrize(
    "match",
    [LineMatch(1, 2), LineMatch(2, 3, 4), LineMatch(3, 10), LineMatch(2, 9, 4, 2)],
)
def test_finds_all_similar_pairs_across_line_lengths(spark, match):
    rng = random.Random(match.max_edits)
    originals = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in [*range(1, 70), *range(94, 135)]
    ]
    docs = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(line, rng.randrange(5), rng) for line in originals
            ),
        )
        for doc_id in range(10)
    ]
    assert sort_rows(
        find_similar_lines(
            create_df_with_clashing_columns(spark, docs), match
        ).collect()
    ) == sort_rows(brute_force_links(docs, match)[1])


def test_job_matches_brute_force(spark):
    docs = read_stored_rows("documents", "doc_id", "text", scale="sf0.001")
    first_occurrences, links = brute_force_links(docs, LineMatch())
    retained_positions = set(first_occurrences.values()) - {link[:2] for link in links}
    expected = {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) in retained_positions or not line.strip()
        )
        for doc_id, text in docs
    }
    result_df = jobs.line_dedup(spark, data_dir("sf0.001"))
    assert {row.doc_id: row.text for row in result_df.collect()} == expected
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_removes_only_near_duplicates_among_many_templated_lines(spark):
    def build_line(token):
        return concat(
            lit("Your request "),
            token,
            lit(" could not be served, so please try again later."),
        )

    token = substring(md5(col("id").cast("string")), 1, 16)
    originals_df = spark.range(10_000).select(
        col("id").alias("doc_id"), build_line(token).alias("text")
    )
    typos_df = spark.range(50).select(
        col("id") + 10_000, build_line(overlay(token, lit("?"), 7, 2))
    )
    removed_df = (
        dedup_lines(originals_df.union(typos_df))
        .where("n_near_removed > 0")
        .select("doc_id")
    )
    assert sorted(doc_id for (doc_id,) in removed_df.collect()) == list(
        range(10_000, 10_050)
    )


def test_edge_case_documents(spark):
    long_text = generate_text(40_000, 1)
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "yes\n\n \nyes\nyet\nno id\n"),
        (4, f"a{long_text}b"),
        (5, f"kept\nx{long_text}y"),
        (6, "said twice over"),
        (6, "said twice over"),
        (7, "said twice ever"),
    ]
    assert sort_rows(
        dedup_lines(create_df_with_clashing_columns(spark, docs)).collect()
    ) == sort_rows(
        [
            (None, "no id", 1, 0, 0),
            (1, None, 0, 0, 0),
            (2, "", 0, 0, 0),
            (3, "yes\n\n \nyet\n", 4, 2, 0),
            (4, f"a{long_text}b", 1, 0, 0),
            (5, "kept", 2, 0, 1),
            (6, "said twice over", 1, 0, 0),
            (6, "said twice over", 1, 0, 0),
            (7, "", 1, 0, 1),
        ]
    )
    assert dedup_lines(create_df_with_clashing_columns(spark, [])).isEmpty()
