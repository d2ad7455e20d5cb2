"""Tests for the built-in text jobs and the corpus pipeline, using shared datasets and test-generated tables."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from repoweave.llm import queries, queries_sql
from repoweave.sources.scratch import materialize
from tests.compare import assert_tables_equal, run_sql, sql_rows
from tests.llm.corpus import make_edge_case_documents, split_words


def parametrize_shared_dataset(job):
    return pytest.mark.parametrize(("job", "dataset"), [(job, "sf0.01")])


def held_out_accuracy(result, column, labels, num_folds, fold):
    rows = result.to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % num_folds == fold)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    correct = [
        row[column] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    return sum(correct) / len(correct)


@pytest.mark.parametrize("dataset", ["sf0.001"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.line_quality, queries_sql.TEXT_METRICS),
        (queries.license_report, queries_sql.LICENSE_PHRASES),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["figures", "phrases", "components"],
)
def test_job_matches_reference_sql(folder, result, statement):
    expected = run_sql(folder, statement)
    assert_tables_equal(result.select(expected.column_names), expected)


@parametrize_shared_dataset(queries.toxicity_scores)
def test_toxicity_held_out_accuracy(folder, result):
    labels = dict(sql_rows(folder, "SELECT doc_id, toxic FROM labels"))
    assert held_out_accuracy(result, "predicted", labels, 5, 0) >= 0.95


@parametrize_shared_dataset(queries.quality_scores)
def test_quality_held_out_accuracy(folder, result):
    labels = dict(sql_rows(folder, "SELECT doc_id, quality FROM labels"))
    assert held_out_accuracy(result, "predicted", labels, 3, 1) >= 0.97


@parametrize_shared_dataset(queries.language_predictions)
def test_language_held_out_accuracy(folder, result):
    labels = dict(sql_rows(folder, "SELECT doc_id, lang FROM documents"))
    assert held_out_accuracy(result, "lang_pred", labels, 5, 0) >= 0.99


@parametrize_shared_dataset(queries.source_mix)
def test_source_mix_meets_per_source_targets(result):
    rows = result.to_pylist()
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert all(
        row["taken"] <= 2 * row["size"] and row["target"] <= 2 * row["source_size"]
        for row in rows
    )
    assert all(
        sum(row["taken"] for row in rows if row["source"] == name)
        == round(targets[name])
        for name in targets
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folders):
    docs = queries.read_documents(spark, folders("sf0.001"))
    original = corpus_pipeline.clean(spark, docs, "").filter("n_chars > 3000").first()
    # Inject boilerplate, numbers with no language, an exact duplicate and a near-duplicate.
    injected_texts = [
        "menu | " * 30,
        " ".join(map(str, range(40))) + ".",
        original.text,
        f"{original.text} The end.",
    ]
    rows = [
        (9000 + i, text, original.lang, "planted", len(text))
        for i, text in enumerate(injected_texts)
    ]
    stage_dfs = [docs.union(spark.createDataFrame(rows, docs.schema))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folders("sf0.001"))))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])

    _, cleaned, identified, deduplicated, mixed, encoded = (
        df.collect() for df in stage_dfs
    )
    ids = [{row.doc_id for row in rows} for rows in (cleaned, identified, deduplicated)]
    assert ids[0] & {9000, 9001, 9002, 9003} == {9001, 9002, 9003} and ids[0] - ids[
        1
    ] == {9001}
    assert ids[1] - ids[2] >= {9002, 9003} and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated) > 0.8 * len(ids[1])
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=20) and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    ("condition", "survivors"), [("true", [6, 6]), ("false", [])], ids=["odd", "empty"]
)
def test_pipeline_handles_edge_case_rows(spark, tmp_path, condition, survivors):
    make_edge_case_documents(spark).filter(condition).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == survivors
