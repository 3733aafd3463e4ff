import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from rowtide.llm import exact_dedup, queries, queries_sql
from rowtide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows


def brute_force(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for position, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), position == ids.index(keep_id), digest


def make_skewed_rows():
    duplicates = [(100 + i, "copied " * 9 + "ab"[i % 5 == 0]) for i in range(600)]
    return [
        *make_edge_case_rows(),
        *duplicates,
        *[(7_000, "one row, many times")] * 200,
        (None, duplicates[1][1]),
    ]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force(spark, rows, keep, choose):
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), keep=keep),
        brute_force(rows, choose),
    )


def test_skewed_texts_are_salted_and_recombined(spark):
    rows = make_skewed_rows()
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows)), brute_force(rows, min)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup.F, "xxhash64", lambda content: F.shiftright(F.length(content), 30)
    )
    rows = make_skewed_rows()
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows)), brute_force(rows, min)
    )


def test_deduplicates_on_normalised_text_and_preserves_original_rows(spark):
    rows = [
        (3, " Hello\n World"),
        (4, "hello world"),
        (5, "hello, world"),
        (6, None),
        (7, " "),
    ]
    deduped_df = drop_exact_duplicates(
        documents(spark, rows + rows), fold_case_and_space
    )
    assert_rows_equal(deduped_df, documents(spark, [rows[0], rows[2], rows[3]]))


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS).fetchall()
    assert_rows_equal(queries.content_sort_dedup(spark, sample_dir), expected)
