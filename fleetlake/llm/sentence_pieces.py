"""SentencePiece encoding and decoding. Encoding uses a lookup table of the corpus's distinct words.

SentencePiece represents a space as a marker prefixed to the next word. If no piece in the model has a marker after a
non-marker character, pieces cannot cross word boundaries, so a text's token ids are the concatenated ids of its
marker-prefixed words. Distinct words are therefore hash-partitioned into buckets and encoded once for the whole
corpus, and their ids are joined back to every occurrence.
"""

import itertools
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetlake.functions.columns import ColumnOrName
from fleetlake.llm import ragged
from fleetlake.llm.blocks import CorpusQuery, run_corpus_query
from fleetlake.llm.corpus import select_document_texts
from fleetlake.llm.intermediates import intermediate_folder

MARKER = "▁"
BLOCK_BYTES = 16 << 20
WORDS_PER_CALL = 20_000

# In the protobuf wire format, later fields override earlier ones. When appended to a model, this normalizer_spec
# (field 3) clears precompiled_charsmap (2) and disables add_dummy_prefix (3) and remove_extra_whitespaces (4).
_NO_NORMALISATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


def _validate_piece_boundaries(model: bytes) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    for piece in processor.id_to_piece(list(range(processor.get_piece_size()))):
        if re.search(f"[^{MARKER}]{MARKER}", piece):
            raise ValueError(
                f"the piece {piece!r} crosses a word boundary, so words cannot be segmented one by one"
            )


def _pretokenize(texts: pa.Array, model: bytes) -> ragged.Chunks:
    """Apply the model's normalisation, replace markers with spaces, and split before each run of spaces."""
    processor = SentencePieceProcessor(model_proto=model)
    marker = MARKER.encode()
    normalised = (
        processor.normalize(text.as_py()).replace(marker, b" ")
        for text in texts.cast(pa.large_binary())
    )
    data, offsets = ragged.flat_bytes(
        pa.array(normalised, pa.large_binary(), size=len(texts))
    )
    is_marker = data == ord(" ")
    return ragged.Chunks(data, offsets, is_marker & ~np.roll(is_marker, 1))


def _pretokenize_batches(
    block: pa.RecordBatch, model: bytes
) -> Iterator[tuple[pa.Array, ragged.Chunks]]:
    """Yield a block's document ids and pretokenized words in small batches to limit memory use."""
    for batch in ragged.split_batches([block], "text"):
        yield batch["doc_id"], _pretokenize(batch["text"], model)


def _order_by_bucket(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort distinct words by hash bucket, along with the sorted bucket ids."""
    bucket_ids = (
        np.fromiter(map(zlib.crc32, ragged.as_objects(words)), np.int64, len(words))
        % n_buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order].astype(np.int32)


def _encode_words(words: pa.Array, model: bytes) -> Iterator[pa.Array]:
    """Yield each word's token ids as packed int32 bytes, in batches of up to `WORDS_PER_CALL` words."""
    processor = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = ragged.as_objects(words.slice(start, WORDS_PER_CALL).cast(pa.string()))
        encoded = processor.encode(batch.tolist(), num_threads=1)
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int32)
        yield ragged.binary_array(
            ids, ragged.lengths_to_offsets(list(map(len, encoded)))
        )


def _decode(ids: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    flat_ids = ids.flatten().to_numpy()
    bounds = itertools.pairwise(
        ragged.lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    )
    return pa.array(
        (processor.decode(flat_ids[start:end]) for start, end in bounds),
        pa.string(),
        size=len(ids),
    )


def encode_pieces(
    docs: DataFrame, model_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, exactly as the sentencepiece library encodes its `text`.

    No BOS or EOS token is added and sampling is disabled, so null or empty text has no ids. Text without spaces is
    treated as one word, regardless of length. Raises ValueError if the model has pieces that cross word boundaries.

    If `round_trip` is set, the same worker also decodes the ids into a `decoded` column, using half the extra memory
    of a separate `decode_pieces` call.
    """
    model = Path(model_file).read_bytes()
    _validate_piece_boundaries(model)

    def partition_words(
        block: pa.RecordBatch, n_buckets: int
    ) -> tuple[np.ndarray, pa.Array]:
        distinct = pc.unique(
            pa.chunked_array(
                [words.distinct for _, words in _pretokenize_batches(block, model)]
            )
        )
        order, bucket_ids = _order_by_bucket(distinct, n_buckets)
        return bucket_ids, distinct.take(order)

    def encode_bucket(requests: pa.RecordBatch) -> pa.Array:
        vocab = requests["word"].dictionary_encode()
        return pa.concat_arrays(_encode_words(vocab.dictionary, model)).take(
            vocab.indices
        )

    def join_by_position(
        block: pa.RecordBatch, n_buckets: int, word_token_ids: pa.Array
    ) -> pa.Table:
        batches = list(_pretokenize_batches(block, model))
        processor = SentencePieceProcessor(model_proto=model)
        vocab = pa.concat_arrays(
            [words.distinct for _, words in batches]
        ).dictionary_encode()
        request_indices = np.argsort(_order_by_bucket(vocab.dictionary, n_buckets)[0])[
            vocab.indices.to_numpy()
        ]
        bounds = itertools.pairwise(
            ragged.lengths_to_offsets([len(words.distinct) for _, words in batches])
        )
        encoded = []
        for (doc_ids, words), (start, end) in zip(batches, bounds, strict=True):
            data, offsets = words.substitute(
                word_token_ids.take(request_indices[start:end])
            )
            ids = ragged.list_array(data.view(np.int32), offsets // 4)
            decoded = {"decoded": _decode(ids, processor)} if round_trip else {}
            encoded.append(pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded}))
        return pa.Table.from_batches(encoded)

    folder = intermediate_folder(docs.sparkSession, "sentence-pieces")
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    steps = partition_words, encode_bucket, join_by_position
    query = CorpusQuery(pa.schema({"word": pa.binary()}), pa.binary(), schema, *steps)
    return run_corpus_query(select_document_texts(docs), folder, BLOCK_BYTES, query)


def decode_pieces(ids: ColumnOrName, model_file: str | Path) -> Column:
    """Decode an array of token ids with the sentencepiece library. A null or empty array gives an empty string."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode(batch, processor) for batch in batches)

    return decode(ids)
