"""Tests for each stage of the corpus pipeline, using synthetic documents."""

from pathlib import Path

import pytest

import corpus_pipeline
from marketloom.sources.workspace import (
    materialize,
    get_shared_dir,
    create_small_dataframe,
)
from tests.llm.support import random_words, reference_token_ids

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " kept string, score string, row string, n_lines string"
)


def make_article(seed: int, lines: int = 4, words: int = 30) -> str:
    return "\n".join(random_words(1000 * seed + line, words) for line in range(lines))


def table(spark, texts: dict, languages: dict):
    rows = [
        (doc_id, text, languages.get(doc_id), None, len(text or ""), *"abcd")
        for doc_id, text in texts.items()
    ]
    return create_small_dataframe(spark, rows + rows[:1], SCHEMA)


def test_each_stage_removes_only_its_target_documents(spark):
    scripts = {"la": "etaoinshrdlu", "cy": "етаоинсхрдлу", "gr": "εταοινσηρδλυ"}
    languages = {doc_id: list(scripts)[doc_id % 3] for doc_id in range(60)}
    clean_texts = {
        doc_id: make_article(doc_id).translate(
            str.maketrans(scripts["la"], scripts[lang])
        )
        for doc_id, lang in languages.items()
    }
    clean_texts |= {
        60: make_article(60, lines=1, words=200),
        61: make_article(61, lines=900),
        None: make_article(62),
    }
    dirty_texts = {
        100: None,
        101: " ",
        102: "buy now " * 50,
        110: random_words(1, 90).translate(
            str.maketrans(scripts["la"], "אבגדהוזחטיכל")
        ),
        120: clean_texts[0],
        121: f"{make_article(121)}\n{clean_texts[3]}",
        130: clean_texts[60] + " one more",
    }
    removed_ids_by_stage = [{100, 101, 102}, {110}, {120}, {130}]

    docs_df, remaining_ids = table(spark, clean_texts | dirty_texts, languages), set(
        clean_texts | dirty_texts
    )
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        result = materialize(stage(spark, docs_df, ""))
        assert result.dtypes == docs_df.dtypes
        docs_df, remaining_ids = result, remaining_ids - removed_ids
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids

    expected = clean_texts | {121: make_article(121)}
    assert set(docs_df.collect()) == set(table(spark, expected, languages).collect())
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, "")
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(reference_token_ids(t)) + 1 for n, t in expected.items()
    }


@pytest.mark.parametrize(("stage", "count"), list(enumerate([0, 4, 4, 3, 4])))
def test_each_stage_handles_unlabelled_null_and_blank_texts(spark, stage, count):
    docs_df = table(spark, {1: None, 2: "", None: " \n"}, {})
    assert corpus_pipeline.STAGES[stage][1](spark, docs_df, "").count() == count


def test_full_run_leaves_no_intermediate_tables_on_shared_storage(spark, tmp_path):
    texts = {0: make_article(0), 1: make_article(1), 2: make_article(0), 3: None}
    table(spark, texts, {}).write.parquet(str(tmp_path / "documents.parquet"))
    existing_tables = set(Path(get_shared_dir(spark)).glob("table-*"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(Path(get_shared_dir(spark)).glob("table-*")) - existing_tables) == 1
    assert sorted(row.doc_id for row in result.collect()) == [0, 1]


def test_empty_corpus(spark, tmp_path):
    table(spark, {}, {}).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        result.columns
    )
