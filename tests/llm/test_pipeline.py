"""Pipeline tests on a synthetic corpus that includes a test case for each stage."""

import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from metropanel.llm import queries
from metropanel.llm.tokens import Decoder
from metropanel.scratch import materialize
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    make_documents,
    make_corrupted_text,
    make_numbered_documents,
    make_prose,
)

FOOTER = "Kari tomu nesha lo mu."
QUESTION = make_prose(999, 70)
CLEAN_DOCS = {i: make_prose(i, 60 + 5 * i) for i in range(60)}
CORRUPTED_DOCS = {100 + i: make_corrupted_text(i) for i in range(30)}
# These become exact duplicates of clean documents only after the footer is removed.
NEAR_DUPLICATE_DOCS = {200 + i: f"{CLEAN_DOCS[i]}\n{FOOTER}" for i in range(12)}
# The question appears on enough sites that line deduplication removes its middle line.
CONTAMINATED_DOCS = {
    400 + i: f"{make_prose(400 + i)} {QUESTION} {make_prose(500 + i)}"
    for i in range(12)
}
# Without its middle line, this question would be too short to detect.
MULTILINE_QUESTION = f"Kari.\n{make_prose(998, 30)}\nTomu nesha."
CONTAMINATED_DOCS |= {
    600 + i: f"{make_prose(600 + i)} {MULTILINE_QUESTION} {make_prose(700 + i)}"
    for i in range(6)
}
INJECTED_DOCS = {300: f"{FOOTER}\n{make_prose(300)}", **CONTAMINATED_DOCS}


@pytest.fixture(scope="module")
def data_folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = CLEAN_DOCS | CORRUPTED_DOCS | NEAR_DUPLICATE_DOCS | INJECTED_DOCS
    tables = {
        "documents": make_documents(
            (doc_id, text, "xa", f"site {doc_id % 20}") for doc_id, text in docs.items()
        ),
        "labels": make_df(
            "doc_id long, quality int",
            [
                (doc_id, int(doc_id in CLEAN_DOCS))
                for doc_id in CLEAN_DOCS | CORRUPTED_DOCS
            ],
        ),
        "benchmark": make_df(
            "item_id long, text string", [(1, QUESTION), (2, MULTILINE_QUESTION)]
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, data_folder):
    rows = collect_sorted(
        corpus_pipeline.run(spark, data_folder),
        "doc_id",
        "token_ids",
        "n_chars",
        "round_trip",
    )
    decode = Decoder(queries.default_vocabulary(spark))
    expected = CLEAN_DOCS | {300: make_prose(300)}
    assert [
        (doc_id, decode(token_ids), *rest) for doc_id, token_ids, *rest in rows
    ] == [(doc_id, text, len(text), True) for doc_id, text in expected.items()]


def test_tokenizes_one_intact_copy_of_document_duplicated_across_sources(
    spark, data_folder
):
    docs_df = make_documents(
        (doc_id, CLEAN_DOCS[20], "xa", f"site {doc_id}") for doc_id in range(15)
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_folder))
    decode = Decoder(queries.default_vocabulary(spark))
    assert [
        (doc_id, decode(token_ids))
        for doc_id, token_ids in collect_sorted(docs_df, "doc_id", "token_ids")
    ] == [(0, CLEAN_DOCS[20])]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_folder, name, stage):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_prose(1, 50_000)]),
        *[(None, make_prose(2), None, None)] * 2,
    ]
    result_df = materialize(
        stage(spark, with_extra_columns(make_documents(rows).coalesce(1)), data_folder)
    )
    assert result_df.where("doc_id IS NULL").count() == (
        1 if name == "simhash_near_dedup" else 2
    )
    if name in ("line_dedup", "benchmark_decontamination"):
        assert collect_sorted(result_df) == collect_sorted(make_documents(rows))
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == make_numbered_documents([]).dtypes
    assert stage(spark, make_numbered_documents([]), data_folder).collect() == []


def test_drops_boilerplate_only_documents(spark, data_folder):
    # Vary the indentation to make the texts distinct, since exact duplicates count as one site.
    rows = [
        (i, " " * i + FOOTER + "\n own" * (i == 3), "xa", f"site {i}")
        for i in range(10)
    ]
    assert collect_sorted(
        corpus_pipeline.remove_boilerplate(spark, make_documents(rows), data_folder)
    ) == [(3, " own", "xa", "site 3", 4)]


def test_tasks_deserialize_without_library_installed(
    spark, small_data, tmp_path, monkeypatch
):
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_record(serializer, task):
        pickled = original_dumps(serializer, task)
        if not isinstance(task, Broadcast):
            (tmp_path / f"{hash(pickled)}.task").write_bytes(pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_record)
    for query in (
        queries.document_languages,
        queries.url_verdicts,
        queries.quality_verdicts,
        corpus_pipeline.run,
    ):
        query(spark, small_data)
    task_paths = [str(path) for path in tmp_path.glob("*.task")]
    load_script = "import pickle, sys; sys.modules['metropanel'] = None; [pickle.load(open(p, 'rb')) for p in sys.argv[1:]]"
    assert len(task_paths) > 10
    subprocess.run([sys.executable, "-c", load_script, *task_paths], check=True)
