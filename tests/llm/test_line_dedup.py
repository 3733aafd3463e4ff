from collections import defaultdict

import duckdb
import numpy as np
import pytest

from rowtide.errors import ConfigurationError
from rowtide.llm import queries, queries_sql
from rowtide.llm.kernels.cuckoo import CuckooFilter
from rowtide.llm.line_dedup import LineIndex
from tests.compare import assert_rows_equal
from tests.llm.corpus import ascii_lower, documents, id_sort_key


def brute_force(rows, indexed_rows, min_chars=40, min_docs=5):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalise(line)].add(id_sort_key(doc_id))

    def should_keep(line, doc_id):
        ids = ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < min_chars
            or len(ids) < min_docs
            or id_sort_key(doc_id) == max(ids)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_cuckoo_filter_delete_removes_only_given_keys():
    members, non_members = np.random.default_rng(0).integers(
        2**64, size=(2, 13_000), dtype=np.uint64
    )
    cuckoo = CuckooFilter.of(members)
    assert (
        cuckoo.contains(members).all() and cuckoo.contains(non_members).mean() < 0.001
    )
    cuckoo.delete(members[::2])
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).mean() < 0.001
    )
    assert (
        cuckoo.insert(non_members[:6_000])
        and cuckoo.contains(non_members[:6_000]).all()
    )
    assert not cuckoo.insert(non_members[6_000:])


def test_report_and_clean_match_brute_force(spark, rows):
    docs_df = documents(spark, rows)
    expected = list(brute_force(rows, rows))
    index = LineIndex.of(docs_df)
    assert_rows_equal(index.report(docs_df), expected)
    cleaned_rows = [
        (doc_id, text and report_row[-1])
        for (doc_id, text), report_row in zip(rows, expected)
    ]
    assert_rows_equal(
        index.clean(docs_df).drop("n_chars"),
        documents(spark, cleaned_rows).drop("n_chars"),
    )


def test_thresholds_count_code_points_and_distinct_documents(spark):
    long = "é" * 40
    short = "😀" * 39
    rare = "x" * 50
    rows = [
        (n, f" {long}\r\n{short}\n{long}" + f"\n{rare}\n{rare}" * (n < 4))
        for n in range(5)
    ]
    docs_df = documents(spark, rows)
    drop_counts_df = LineIndex.of(docs_df).report(docs_df)["doc_id", "n_dropped"]
    assert_rows_equal(drop_counts_df, [(0, 2), (1, 2), (2, 2), (3, 2), (4, 0)])


def test_incremental_upserts_and_deletes_match_full_rebuild(spark, folder, tiny_pieces):
    def make_rows(ids, shift=0):
        return [
            (n, "\n".join(f"line {(n + shift) % k} of {k}" for k in range(1, 30)))
            for n in ids
        ]

    all_rows = make_rows(range(60))

    def assert_index_matches(index, indexed_rows):
        assert_rows_equal(
            index.report(documents(spark, all_rows)),
            brute_force(all_rows, indexed_rows, 5, 3),
        )

    first_index = LineIndex.create(folder, 3, min_chars=5, min_docs=3)
    first_index = first_index.insert(documents(spark, all_rows[:20]))
    assert_index_matches(first_index, all_rows[:20])
    second_index = first_index.insert(documents(spark, all_rows[15:]))
    assert_index_matches(second_index, all_rows)
    third_index = second_index.delete(spark.range(20, 99).toDF("doc_id"))
    assert_index_matches(third_index, all_rows[:20])
    third_index.insert(documents(spark, make_rows([18, 19, 59], shift=7)))
    assert_index_matches(
        LineIndex(folder), all_rows[:18] + make_rows([18, 19, 59], shift=7)
    )
    assert_index_matches(LineIndex(folder, version=second_index.version), all_rows)
    with pytest.raises(ConfigurationError, match="another version"):
        first_index.insert(documents(spark, []))
    assert_index_matches(LineIndex(folder).delete(spark.range(99).toDF("doc_id")), [])


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.TEXTS_WITHOUT_COMMON_LINES).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows_equal(queries.cuckoo_line_dedup(spark, sample_dir), expected)
