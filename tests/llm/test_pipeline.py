from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from hellometer.llm.queries import ENCODING_RANKS
from hellometer.llm.vocabularies import resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, random_text, collect_sorted

ITEM = random_text(50, 30)
PASSAGE = random_text(51, 60)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_docs_df(spark, [(1, ITEM), (None, None)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    texts = {
        0: f"{random_text(11, 15)} {'spam ' * 100}",
        1: random_text(11, 100),
        2: random_text(12, 3_000),
        3: random_text(12, 3_000),
        4: random_text(12, 2_999),
        5: f"{random_text(15, 100)}\n{PASSAGE}",
        6: f"{random_text(16, 100)}\n{PASSAGE} end",
        7: f"{random_text(17, 100)} {ITEM}",
        8: "too short",
    }
    docs_df = make_docs_df(spark, texts.items()).withColumns(
        {"source": lit("web"), "n_chars": length("text").cast("long")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    expected_texts = {
        1: texts[1],
        2: texts[2],
        5: texts[5],
        6: f"{random_text(16, 100)}\nend",
    }
    encode = plain.library_encoding(
        resolve_tokenizer_path(ENCODING_RANKS)
    ).encode_ordinary
    assert collect_sorted(corpus_pipeline.run(spark, folder)) == [
        (doc_id, text, "web", len(text), encode(text), len(encode(text)), True)
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(("number", "rows_kept"), list(enumerate([9, 11, 17, 17, 17])))
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, folder, number, rows_kept
):
    _, stage = corpus_pipeline.STAGES[number]
    colliding_columns = [
        "kept",
        "n_words",
        "fingerprint",
        "kept_text",
        "contaminated",
        "decoded",
        "document",
        "row",
        "a.b",
    ]
    extra_columns = {
        "n_chars": lit(None).cast("long"),
        **dict.fromkeys(colliding_columns, lit(7)),
    }
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS).withColumns(extra_columns)
    result = stage(spark, docs_df, folder)
    assert result.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert (
        len(result.columns) == len(docs_df.columns) or stage is corpus_pipeline.encode
    )
    assert [row[3 : len(docs_df.columns)] for row in collect_sorted(result)] == [
        (7,) * len(colliding_columns)
    ] * rows_kept
    assert stage(spark, docs_df.limit(0), folder).isEmpty()


def test_empty_corpus_returns_empty_result_with_all_columns(spark, folder):
    make_docs_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert (
        result.columns == ["doc_id", "text", "token_ids", "n_tokens", "round_trip"]
        and result.isEmpty()
    )


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, folder, output, monkeypatch, capsys
):
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            return docs.filter(
                raise_error("simulated stop").isNull()
                if calls == [1, 2]
                else f"doc_id != {doc_id}"
            )

        return stage

    def run_and_get_stage_counts() -> list[list[str]]:
        corpus_pipeline.main(["--input", folder, "--output", output])
        return [line.split()[:2] for line in capsys.readouterr().out.splitlines()]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    make_docs_df(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(Exception, match="simulated stop"):
        run_and_get_stage_counts()
    assert (
        run_and_get_stage_counts()
        == run_and_get_stage_counts()
        == [["first", "2"], ["second", "1"]]
    )
    assert calls == [1, 2, 2]

    make_docs_df(spark, [(4, "d")]).write.parquet(
        f"{folder}/documents.parquet", mode="append"
    )
    assert collect_sorted(corpus_pipeline.run(spark, folder, output)) == [
        (3, "c"),
        (4, "d"),
    ]
    assert calls == [1, 2, 2, 1, 2]
