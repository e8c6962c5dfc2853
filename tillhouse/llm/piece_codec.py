"""SentencePiece encoding and decoding, with long documents encoded in parallel across tasks.

A long text is split into fixed-size chunks, mid-word if necessary. Each chunk yields a max-plus transfer matrix,
a scan over a document's matrices resolves the piece at every chunk boundary, and each chunk is then encoded
independently between its resolved boundaries. The ids match the library's encoding of the whole text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.piece_lattice import PieceLattice, find_best_path_states
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.tasks import map_groups, map_partitions, map_rows, make_scalar_udf

_CHUNK_KEY_SCHEMA = "document string not null, chunk int not null"


def encode_documents(
    docs: DataFrame, model_path: str | None = None, chunk_chars: int = 16_384
) -> DataFrame:
    """Encode every row of `docs`, replacing `text` with token `ids`. No BOS or EOS tokens are added.

    Texts longer than `chunk_chars` characters are split into chunks. Shorter texts are encoded directly, without a
    shuffle. The chunk size never changes a BPE encoding, but ties between equally scored unigram segmentations may
    be broken either way. Null or empty text yields no ids, nothing is truncated, duplicate rows are preserved,
    and other columns pass through.
    """
    model = PieceModel.load(model_path)
    margin = max(map(len, model.scores))
    if chunk_chars < margin:
        raise ValueError(
            f"a chunk must hold the model's longest piece, which has {margin} characters"
        )
    text = text_or_empty()
    is_long = (octet_length(text) > chunk_chars) & (length(text) > chunk_chars)
    encode_udf = make_scalar_udf(
        lambda full_text: model.processor.encode_as_numpy(full_text), "array<int>"
    )
    short_docs = docs.filter(~is_long).select(
        struct("*").alias("row"), encode_udf(text).alias("ids")
    )

    document_key = concat_ws(":", "doc_id", sha2(text, 256)).alias("document")
    long_docs = docs.filter(is_long).select(document_key, struct("*").alias("row"))
    encoded = _encode_in_chunks(
        long_docs.select("document", "row.text"), model, chunk_chars, margin
    )
    rows = short_docs.unionByName(
        long_docs.withColumn("row", _row_with_null_text())
        .join(encoded, "document")
        .drop("document")
    )
    return rows.select(
        inline(array(col("row").withField("ids", col("ids")).dropFields("text")))
    )


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `ids` into a `text` column. Null ids yield null, and an empty array an empty string.

    The result is the original text after model normalisation. Even a model with identity normalisation treats U+2581
    as a space. An out-of-vocabulary id raises an error.
    """
    model = PieceModel.load(model_path)
    decode_udf = make_scalar_udf(
        lambda ids: None if ids is None else model.processor.decode([ids])[0], "string"
    )
    return encoded.withColumn("text", decode_udf("ids"))


def _row_with_null_text() -> Column:
    return col("row").withField("text", lit(None).cast("string"))


def _encode_in_chunks(
    texts: DataFrame, model: PieceModel, chunk_chars: int, margin: int
) -> DataFrame:
    split = partial(_split_into_chunks, model, chunk_chars, margin)
    chunks = map_rows(
        texts, split, f"{_CHUNK_KEY_SCHEMA}, text string, start int, stop int"
    )
    chunks = chunks.dropDuplicates(["document", "chunk"])
    transfers = map_partitions(
        chunks,
        partial(_compute_transfer_matrices, model),
        f"{_CHUNK_KEY_SCHEMA}, offsets array<int>, matrix array<double>",
    )
    offsets = map_groups(
        transfers,
        ["document"],
        ["chunk"],
        _resolve_boundary_offsets,
        f"{_CHUNK_KEY_SCHEMA}, start_offset int, stop_offset int",
    )
    aligned_chunks = chunks.join(offsets.hint("shuffle_hash"), ["document", "chunk"])
    encoded_chunks = map_rows(
        aligned_chunks,
        partial(_encode_aligned_chunk, model),
        f"{_CHUNK_KEY_SCHEMA}, ids array<int>",
    )
    ordered_ids = sort_array(collect_list(struct("chunk", "ids")))["ids"]
    return encoded_chunks.groupBy("document").agg(flatten(ordered_ids).alias("ids"))


def _split_into_chunks(
    model: PieceModel, chunk_chars: int, margin: int, document: str, text: str
) -> Iterator[tuple]:
    """Yield chunks of the normalised text with `margin` overlap on both sides, and their relative boundaries."""
    text = model.processor.normalize(text)
    for chunk, start in enumerate(range(0, max(len(text), 1), chunk_chars)):
        stop = min(start + chunk_chars, len(text))
        slice_start = max(start - margin, 0)
        yield document, chunk, text[
            slice_start : stop + margin
        ], start - slice_start, stop - slice_start


def _compute_transfer_matrices(
    model: PieceModel, chunks: Iterator[tuple]
) -> Iterator[tuple]:
    lattice = None
    for document, chunk, text, start, stop in chunks:
        lattice = lattice or PieceLattice(model)
        offsets = [offset for offset, _ in lattice.states(text, start)]
        yield document, chunk, offsets, lattice.transfer_matrix(
            text, start, stop
        ).ravel()


def _resolve_boundary_offsets(
    key: tuple, transfers: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the offsets that shift each chunk's two boundaries back to the start of a piece."""
    chunks, offsets, matrices = zip(*transfers)
    states = find_best_path_states(
        [
            np.reshape(matrix, (len(entries), -1))
            for entries, matrix in zip(offsets, matrices)
        ]
    )
    resolved_offsets = [entries[state] for entries, state in zip(offsets, states)] + [0]
    for chunk in chunks:
        yield *key, chunk, resolved_offsets[chunk], resolved_offsets[chunk + 1]


def _encode_aligned_chunk(
    model: PieceModel,
    document: str,
    chunk: int,
    text: str,
    start: int,
    stop: int,
    start_offset: int,
    stop_offset: int,
) -> Iterator[tuple]:
    """Encode a chunk between its resolved piece boundaries, where the library's own encoding is the best path."""
    start = start + start_offset
    stop = stop + stop_offset
    ids = model.verbatim.encode(text[start:stop])
    # Without byte fallback a run of unknown characters is one token, which belongs to the chunk where it begins.
    continues_unknown = (
        start > 0
        and ids[:1] == [model.verbatim.unk_id()]
        and text[start - 1] not in model.scores
    )
    yield document, chunk, np.array(ids[continues_unknown:], np.int32)
