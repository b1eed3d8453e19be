"""All texts in this module, including the low-quality ones, are synthetic test data."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from kelpline.llm.corpus import read_table
from kelpline.llm.piece_lattice import PieceModel
from kelpline.llm.pieces import decode
from kelpline.sources.scratch import materialize
from tests.llm.support import documents, generate_random_text
from tests.support import get_shared_data_dir


def clean(seed: int, n_words: int = 120) -> str:
    return (
        generate_random_text(seed, n_words).translate(
            str.maketrans("0123456789", "aeioulnrst")
        )
        + "."
    )


def run_pipeline_stages(spark, docs_df, data_dir: str) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            stage is corpus_pipeline.sentencepiece_encoding
            or docs_df.dtypes == input_df.dtypes
        )
        results.append(docs_df.orderBy("doc_id").collect())
    return results


def test_each_stage_drops_expected_documents(spark, generated):
    benchmark_text = read_table(spark, generated, "benchmark").first().text
    passage = clean(50, 60)
    long_text = clean(51, 30_000)
    rows = [
        (None, clean(0)),
        (1, clean(1)),
        (1, clean(1)),
        (2, f"{clean(2)}\n{passage}"),
        (3, long_text),
    ]
    rows += [
        (10, None),
        (11, ""),
        (12, clean(12, 20)),
        (13, clean(13).replace(" ", "### ")),
    ]
    rows += [(20, clean(1)), (21, long_text + " more")]
    rows += [
        (30, f"{passage}\n{clean(30)}"),
        (31, passage),
        (40, f"{clean(40)} {benchmark_text} {clean(41)}"),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))

    results = run_pipeline_stages(spark, docs_df, generated)
    assert [[row.doc_id for row in stage_rows] for stage_rows in results] == [
        [None, 1, 1, 2, 3, 20, 21, 30, 31, 40],
        [None, 1, 2, 3, 30, 31, 40],
        [None, 1, 2, 3, 30, 40],
        [None, 1, 2, 3, 30],
        [None, 1, 2, 3, 30],
    ]
    assert [row.text for row in results[-1]] == [
        clean(0),
        clean(1),
        f"{clean(2)}\n{passage}",
        long_text,
        clean(30),
    ]
    assert all(
        row.n_chars == len(row.text) and row.ids and row.kept == "mine"
        for row in results[-1]
    )


def test_every_stage_handles_empty_input(spark, generated):
    assert run_pipeline_stages(spark, documents(spark, []), generated) == [[]] * 5


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES).values(), (0, 1, 4, 4, 4)))
)
def test_every_stage_handles_null_and_empty_texts(spark, generated, stage, kept):
    docs_df = documents(spark, [(1, None), (1, None), (2, ""), (None, None)])
    assert len(stage(spark, docs_df, generated).collect()) == kept


def test_end_to_end_token_ids_decode_to_deduplicated_texts(spark):
    data_dir = get_shared_data_dir("sf0.001")
    result_df = corpus_pipeline.run_pipeline(spark, data_dir)
    rows = result_df.select(
        "text", decode("ids", PieceModel.load()).alias("decoded")
    ).collect()
    assert 0.6 < len(rows) / read_table(spark, data_dir, "documents").count() < 0.9
    assert all(row.text == row.decoded for row in rows)
    assert len({row.text for row in rows}) == len(rows)
