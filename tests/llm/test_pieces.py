import random
import struct
from collections import defaultdict
from itertools import islice

import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import every, size

from kelpline.llm.piece_lattice import (
    LatticeBuilder,
    PieceModel,
    find_best_path,
    iter_ranked_paths,
)
from kelpline.llm.pieces import decode, encode, explode_segmentations
from kelpline.llm.queries import piece_segmentations
from tests.llm.support import documents, generate_random_text, table
from tests.support import get_shared_data_dir

# Synthetic unigram vocabulary.
PIECE_SCORES = {
    "▁": -2.0,
    "a": -2.5,
    "b": -2.25,
    "▁a": -3.0,
    "▁b": -4.25,
    "ab": -4.75,
    "ba": -3.5,
    "aba": -5.5,
    "▁ab": -6.0,
}


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory) -> str:
    """Write ``PIECE_SCORES`` as a SentencePiece model protobuf that preserves repeated spaces and return its path."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    encoded_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*entry) for entry in PIECE_SCORES.items()),
    ]
    path.write_bytes(b"".join([*encoded_pieces, encode_field(3, b"\x20\0")]))
    return str(path)


def score_all_segmentations(text: str, scores: dict[str, float]) -> list[float]:
    prefixes = [
        piece
        for piece in (text[:end] for end in range(1, len(text) + 1))
        if piece in scores
    ]
    return (
        [
            scores[prefix] + suffix_score
            for prefix in prefixes
            for suffix_score in score_all_segmentations(text[len(prefix) :], scores)
        ]
        if text
        else [0.0]
    )


def collect_n_best_segmentations(
    spark, texts: list[str], model: PieceModel, n_best: int
) -> dict[int, list]:
    segmentations_df = explode_segmentations(
        encode(documents(spark, enumerate(texts)), model, n_best)
    )
    rows_by_doc_id = defaultdict(list)
    for row in (
        segmentations_df.withColumn("text", decode("ids", model))
        .orderBy("doc_id", "rank")
        .collect()
    ):
        rows_by_doc_id[row.doc_id].append(row)
    return rows_by_doc_id


def test_n_best_matches_sentencepiece_library(spark, unigram_file):
    rng = random.Random(0)
    processor = sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    texts = ["".join(rng.choices("aab ", k=rng.randint(1, 40))) for _ in range(100)]
    actual = collect_n_best_segmentations(
        spark, texts, PieceModel.load(unigram_file), 9
    )
    for doc_id, text in enumerate(texts):
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode(text, nbest_size=9)
        ]
        assert [row.score for row in actual[doc_id]] == expected
        assert [
            sum(map(processor.get_score, row.ids)) for row in actual[doc_id]
        ] == expected
        assert len({tuple(row.ids) for row in actual[doc_id]}) == len(expected)
        assert {row.text for row in actual[doc_id]} == {text}


def test_n_best_matches_brute_force(spark, model):
    scores = {
        model.surfaces[piece_id].decode(): score
        for piece_id, score in model.scores.items()
    }
    texts = ["the cat", "unseen, word", "a  b   c", "über 12", "x"]
    for doc_id, rows in collect_n_best_segmentations(spark, texts, model, 12).items():
        expected = sorted(
            score_all_segmentations(" " + texts[doc_id], scores), reverse=True
        )[:12]
        assert [row.score for row in rows] == pytest.approx(expected, abs=1e-4)


def test_tied_scores_do_not_cause_exponential_search():
    tied_model = PieceModel([b"", b"a", b"aa"], {1: -0.5, 2: -1.0}, {}, 0)
    lattice = LatticeBuilder(tied_model).forward(["a" * 2_000])
    paths = list(islice(iter_ranked_paths(lattice), 5))
    assert [loss for loss, _ in paths] == [0] * 5
    assert (
        [ids[0] for _, ids in paths[0][1]] == find_best_path(lattice)[0] == [1] * 2_000
    )


def test_all_segmentations_of_edge_case_texts_round_trip(spark, model):
    texts = [
        "",
        " ",
        "  lead and trail  ",
        "a▁b <s> <0x41>",
        "\0\r\n\t🦑 漢字 ﬁ",
        "x" * 30_000,
        generate_random_text(1, 50_000),
    ]
    actual = collect_n_best_segmentations(spark, texts, model, 3)
    assert [{row.text for row in actual[doc_id]} for doc_id in range(len(texts))] == [
        {text} for text in texts
    ]
    assert [(row.ids, row.score) for row in actual[0]] == [([], 0)]


def test_encode_handles_nulls_and_duplicates_and_preserves_columns(spark, model):
    rows = encode(
        documents(spark, [(1, None), (None, "the"), (2, "the"), (2, "the")]),
        model,
        n_best=1,
    ).collect()
    expected = {None: (None, None), "the": ([model.surfaces.index(b" the")], [])}
    assert len(rows) == 4
    assert all(
        (row.ids, row.alternatives) == expected[row.text] and row.row == "mine"
        for row in rows
    )
    assert encode(documents(spark, []), model).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    the_id = model.surfaces.index(b" the")
    id_sequences = [
        None,
        [],
        [1, the_id, the_id, 2],
        [the_id, -1, None, 10**6],
        [model.byte_ids[0xFF]],
    ]
    decoded_df = table(
        spark, enumerate(id_sequences), "number long, ids array<int>"
    ).select("number", decode("ids", model))
    assert [text for _, text in sorted(decoded_df.collect())] == [
        None,
        "",
        "the the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_query_round_trips_every_document(spark):
    result_df = piece_segmentations(spark, get_shared_data_dir("sf0.001"))
    assert result_df.agg(every("round_trip"), F.max(size("alternatives"))).first() == (
        True,
        3,
    )
