"""Test encoding, token files and sequence packing against the tokenizer libraries run on whole texts."""

import io
import itertools
import json
import math
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlake.llm import queries, sentence_pieces, tokenizing
from fleetlake.llm.corpus import tokenizer_file
from fleetlake.llm.elias_fano import EliasFano
from fleetlake.llm.hilbert import hilbert_keys
from fleetlake.llm.packing import assemble_sequences, pack_along_curve
from fleetlake.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, assign_random_ids
from tests.support import assert_rows_equal, physical_plan, read_rows, sample_tables_dir

PIECE_MODEL = tokenizer_file("piece_bpe_32k.model")
BYTE_LEVEL = tokenizer_file("byte_bpe_50k.json")
WORD_LEVEL = tokenizer_file("word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [*" \n\t\r,.'!1asé▁  　\u0085́中😀", "'s", "the", "<|endoftext|>"]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(count)
    ]


def reference_token_ids(path, texts: dict, eos_id: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(str(path))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in texts.items()
    }


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sample_texts() -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_rows(sample_tables_dir("sf0.001"), "documents")
    }


def test_encode_pieces_matches_sentencepiece_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", 20_000)
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *generate_edge_case_texts(500),
            " ".join(prose(random.Random(0), 100_000)),
        ]
    )
    processor = SentencePieceProcessor(model_file=str(PIECE_MODEL))
    encoded_df = sentence_pieces.encode_pieces(documents(spark, texts), PIECE_MODEL)
    actual_df = encoded_df.withColumn(
        "text", sentence_pieces.decode_pieces("ids", PIECE_MODEL)
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, ids := processor.encode(text or ""), processor.decode(ids))
            for doc_id, text in texts.items()
        ],
    )


def test_only_distinct_words_and_their_ids_are_shuffled(spark):
    plan = physical_plan(
        sentence_pieces.encode_pieces(documents(spark, {1: "a b"}), PIECE_MODEL)
    )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert len(exchanges) == 2 and not any(
        "text#" in exchange for exchange in exchanges
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, tmp_path):
    # Append an extra piece to the model in protobuf wire format.
    piece = "of▁the".encode()
    (tmp_path / "model").write_bytes(
        PIECE_MODEL.read_bytes() + bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="of▁the"):
        sentence_pieces.encode_pieces(documents(spark, {1: "a"}), tmp_path / "model")


def test_sentencepiece_digests_match_reference_on_sample_corpus(spark):
    processor = SentencePieceProcessor(model_file=str(PIECE_MODEL))
    encoded = {
        doc_id: processor.encode(text) for doc_id, text in sample_texts().items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (",".join(map(str, ids)), processor.decode(ids))
            ),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_rows_equal(
        queries.sentencepiece_round_trip(spark, sample_tables_dir("sf0.001")), expected
    )


def with_prefix_space(definition: str) -> str:
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    return json.dumps(config)


def with_a_token_of_two_words(definition: str) -> str:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_tokens(["a a"])
    return tokenizer.to_str()


@pytest.mark.parametrize(
    ("path", "altered"),
    [
        (BYTE_LEVEL, str),
        (WORD_LEVEL, str),
        (BYTE_LEVEL, with_prefix_space),
        (BYTE_LEVEL, with_a_token_of_two_words),
    ],
)
def test_wordwise_encoding_matches_whole_text_encoding(monkeypatch, path, altered):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 300_000)
    definition = altered(path.read_text())
    encoder = tokenizing.WordwiseEncoder(definition, np.dtype("<u2"))
    reference = Tokenizer.from_str(definition)
    char_texts = [
        f"{char} {char} x{char}{char}\n{char}s" for char in map(chr, range(0x600))
    ]
    for texts in itertools.batched(
        [*EDGE_CASE_TEXTS[1:], *char_texts, *generate_edge_case_texts(5000)], 700
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 20), min_size=1))
def test_elias_fano_round_trip(values):
    values = np.array(sorted(values))
    encoded = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    assert encoded.select(np.arange(len(values))).tolist() == values.tolist()


def test_elias_fano_size_is_near_optimal():
    rng = np.random.default_rng(0)
    values = np.cumsum(
        rng.geometric(1 / 1000, 50_000) + (np.arange(50_000) == 777) * 5_000_000
    )
    encoded = EliasFano.encode(values)
    ranks = rng.permutation(len(values))
    assert (encoded.select(ranks) == values[ranks]).all()
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < np.log2(values[-1] / len(values)) + 2.2
    )
    with pytest.raises(IndexError):
        encoded[len(values)]
    with pytest.raises(ValueError, match="descend"):
        EliasFano.encode(values[::-1])


@pytest.mark.parametrize(("end_id", "width"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_store_all_tokens_in_doc_id_order(spark, tmp_path, end_id, width):
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *generate_edge_case_texts(100), "long text " * 300_000]
    )
    expected = dict(sorted(reference_token_ids(BYTE_LEVEL, texts, end_id).items()))
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, texts), str(output_dir), BYTE_LEVEL, end_id, shards=5
    )

    stored_ids = np.concatenate(
        [np.fromfile(path, width) for path in sorted(output_dir.glob("*.bin"))]
    )
    assert stored_ids.tolist() == list(itertools.chain.from_iterable(expected.values()))
    starts = itertools.accumulate(map(len, expected.values()), initial=0)
    rows = [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, ids), start in zip(expected.items(), starts, strict=False)
    ]
    assert_rows_equal(read_token_files(spark, str(output_dir)), rows)

    shard = TokenShard(output_dir.as_uri(), 3)
    assert shard.document(shard.doc_ids[7]).tolist() == expected[shard.doc_ids[7]]
    with pytest.raises(KeyError):
        shard.document(shard.doc_ids[7] + 1)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, texts), str(output_dir), BYTE_LEVEL, end_id)


def test_token_checksums_match_reference_on_sample_corpus(spark):
    expected, start = [], 0
    for doc_id, ids in sorted(
        reference_token_ids(BYTE_LEVEL, sample_texts(), 0).items()
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert_rows_equal(
        queries.token_file_round_trip(spark, sample_tables_dir("sf0.001")), expected
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def reference_curve_key(ids: list[int]) -> int:
    """Compute the Hilbert key of a single document. `hilbert_keys` itself is tested above."""
    counts = Counter(token * 0x9E3779B1 % 2**32 >> 22 for token in ids)
    projection = np.random.default_rng(42).standard_normal((1024, 4))
    point = sum(
        math.sqrt(count / len(ids)) * projection[feature]
        for feature, count in counts.items()
    )
    return hilbert_keys(
        np.array([[int(32767 / (1 + math.exp(-1.702 * coord))) for coord in point]]), 15
    )[0]


def test_packing_emits_each_token_once_and_fills_all_but_last_sequence(spark):
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *["the same text again"] * 60,
            *generate_edge_case_texts(100),
            "long text " * 2000,
        ]
    )
    expected = reference_token_ids(WORD_LEVEL, texts, 2)
    packed_df = pack_along_curve(
        documents(spark, texts), WORD_LEVEL, 2, sequence_length=64
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    reassembled, position = defaultdict(bytes), 0
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(
            position, 64
        ) and chunk.offset + chunk.length <= 64
        assert (4 * chunk.start, 4 * chunk.length) == (
            len(reassembled[chunk.doc_id]),
            len(chunk.ids),
        )
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        reassembled[chunk.doc_id] += chunk.ids
        position += chunk.length
    assert reassembled == {doc_id: as_bytes(ids) for doc_id, ids in expected.items()}
    curve_keys = {doc_id: reference_curve_key(ids) for doc_id, ids in expected.items()}
    assert chunks == sorted(
        chunks, key=lambda chunk: (curve_keys[chunk.doc_id], chunk.doc_id, chunk.start)
    )


@pytest.mark.parametrize(
    ("text", "n_tokens", "padding"), [("a b", 3, 5), ("a b c", 4, 0)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, text, n_tokens, padding
):
    packed_df = pack_along_curve(
        documents(spark, {5: text}), WORD_LEVEL, 2, sequence_length=8
    )
    ids = reference_token_ids(WORD_LEVEL, {5: text}, 2)[5] + [300] * padding
    assert_rows_equal(
        assemble_sequences(packed_df, 300, sequence_length=8),
        [(0, n_tokens, as_bytes(ids), [5], [0])],
    )


def test_hilbert_order_clusters_languages_better_than_random(spark, sample):
    docs = {row["doc_id"]: row for row in read_rows(sample, "documents")}
    chunks = (
        queries.packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    )
    languages = [docs[chunk.doc_id]["lang"] for chunk in chunks if chunk.start == 0]
    random_baseline = sum(
        (languages.count(language) / len(languages)) ** 2 for language in set(languages)
    )
    assert (
        np.mean([first == second for first, second in itertools.pairwise(languages)])
        > random_baseline + 0.2
    )

    ids = reference_token_ids(
        WORD_LEVEL,
        {chunk.doc_id: docs[chunk.doc_id]["text"] for chunk in chunks[::10]},
        2,
    )
    for chunk in chunks[::10]:
        assert chunk.ids_crc32 == zlib.crc32(
            as_bytes(ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        )
