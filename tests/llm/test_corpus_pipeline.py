import re
from collections import Counter

import pytest

import corpus_pipeline
from rowtide.llm import queries
from rowtide.llm.runtime import write_work_table
from rowtide.session import create_local_dataframe
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import test_line_dedup, test_simhash
from tests.llm.corpus import documents
from tests.llm.test_packing import split_into_chunks, sequence_lengths


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    tables = [queries.read(spark, sample_dir)]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(write_work_table(stage(spark, tables[-1], sample_dir), name))
    *doc_tables, packed = tables
    assert all(table.dtypes == tables[0].dtypes for table in doc_tables)
    assert all(
        table.filter("n_chars != length(text)").isEmpty() for table in doc_tables
    )
    raw, non_toxic, line_deduped, near_deduped, mixed = (
        collect_rows(table["doc_id", "text"]) for table in doc_tables
    )

    toxicity_labels = dict(
        queries.read(spark, sample_dir, "labels")["doc_id", "toxic"].collect()
    )
    before, after = (
        Counter(toxicity_labels.get(doc_id) for doc_id, _ in rows)
        for rows in (raw, non_toxic)
    )
    assert (
        set(non_toxic) <= set(raw)
        and after[1] < 0.15 * before[1]
        and after[0] > 0.98 * before[0]
    )
    expected = {
        (row[0], row[-1]) for row in test_line_dedup.brute_force(non_toxic, non_toxic)
    }
    assert set(line_deduped) == expected != set(non_toxic)
    assert sorted(near_deduped) == sorted(
        {canonical for *_, canonical in test_simhash.brute_force(line_deduped)}
    )
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert_rows_equal(
        packed["doc_id", "piece", "start", "length", "ids"],
        split_into_chunks(mixed, 1024),
    )
    sequence_lengths(packed, 1024)


def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = create_local_dataframe(
        spark, [(1, 0), (2, None), (40, 0)], "doc_id bigint, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert bool(sequence_lengths(packed, 1024)) == bool(rows)


@pytest.mark.parametrize("name", ["line_dedup", "simhash_near_dedup", "source_mixing"])
def test_stage_shuffles_text_once(spark, data_root, capsys, name):
    data_dir = str(data_root / "sf0.001")
    stage = dict(corpus_pipeline.STAGES)[name]
    stage(spark, queries.read(spark, data_dir), data_dir).explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert (
        sum(
            bool(re.search(r"\b(row|text|valueSet)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )
