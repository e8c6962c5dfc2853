import itertools
import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.builders import create_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.piece_codec import decode_documents, encode_documents
from tillhouse.llm.piece_lattice import find_best_path_states
from tillhouse.llm.queries import read_table, sentencepiece_round_trip


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a minimal SentencePiece model with `<unk>`, the given pieces and default settings."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, corpus_dir, pieces):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    result = sentencepiece_round_trip(spark, corpus_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in result} == {
        doc_id: pieces.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in result
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("chunk_chars", [16, 23, 200])
def test_chunked_encoding_matches_whole_text_encoding(spark, pieces, chunk_chars):
    rng = random.Random(chunk_chars)
    random_texts = [
        "".join(rng.choices("ab-= \n.téthe漢🙂", k=rng.randint(1, 300)))
        for _ in range(60)
    ]
    char_runs = [character * length for character in "a -=." for length in (33, 257)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *char_runs,
        "".join(random_words(1, 300)),
        "internationalization" * 20,
    ]
    encoded = encode_documents(create_docs_df(spark, texts), chunk_chars=chunk_chars)
    assert collect_sorted(encoded) == [
        (doc_id, pieces.encode(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_unigram_encoding_finds_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(0)
    vocab = [
        "▁",
        "▁a",
        "▁ab",
        *map(
            "".join,
            itertools.chain(*(itertools.product("ab", repeat=n) for n in (1, 2, 3))),
        ),
    ]
    (tmp_path / "own.model").write_bytes(
        build_unigram_model({piece: -rng.randint(200, 999) / 256 for piece in vocab})
    )
    processor = SentencePieceProcessor(model_file=str(tmp_path / "own.model"))
    texts = [
        "".join(rng.choices(alphabet, k=150))
        for alphabet in ("ab", "aab ", "abxx", " ")
        for _ in range(10)
    ]
    for doc_id, ids in encode_documents(
        create_docs_df(spark, texts), str(tmp_path / "own.model"), chunk_chars=7
    ).collect():
        expected_ids = processor.encode(texts[doc_id])
        assert processor.decode([ids]) == processor.decode([expected_ids])
        assert sum(map(processor.get_score, ids)) == sum(
            map(processor.get_score, expected_ids)
        )


def test_round_trip_handles_edge_case_rows_and_conflicting_columns(spark, pieces):
    long_text = " ".join(random_words(2, 100_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, "twice"),
        (2, "twice"),
        (3, None),
        (4, " a\tb "),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "document", "chunk", "ids"
    )
    encoded = encode_documents(docs)
    assert encoded.columns == [name for name in docs.columns if name != "text"]
    expected = [
        (doc_id, pieces.encode(text or ""), text or "", "extra")
        for doc_id, text in rows
    ]
    assert collect_sorted(
        decode_documents(encoded), "doc_id", "ids", "text", "chunk"
    ) == sort_rows(expected)
    assert collect_sorted(
        decode_documents(create_df(spark, "ids array<int>", [(None,), ([],)])), "text"
    ) == [(None,), ("",)]
    assert decode_documents(encode_documents(docs.limit(0))).collect() == []


@pytest.mark.parametrize("n_chunks", [1, 2, 3, 5, 6])
def test_best_path_scan_matches_brute_force(n_chunks):
    rng = np.random.default_rng(n_chunks)
    sizes = rng.integers(1, 4, n_chunks + 1)
    matrices = [rng.random(shape) for shape in itertools.pairwise(sizes)]
    paths = itertools.product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[step] for matrix, step in zip(matrices, itertools.pairwise(path))
        ),
    )
    assert tuple(find_best_path_states(matrices)) == best_path
