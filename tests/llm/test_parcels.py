"""Test multi-hop parcel routing, and that the parcel count scales with corpus size rather than quadratically."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from fleetlake.llm import blocks, parcels, sentence_pieces
from fleetlake.llm.corpus import tokenizer_file
from fleetlake.llm.parcels import ButterflyNetwork
from fleetlake.llm.queries import PIECE_MODEL
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal


def test_multi_hop_routing_preserves_token_ids_and_bounds_shuffle_rows(
    spark, monkeypatch
):
    def pack_spy(items, destinations):
        packed = parcels.pack(items, destinations)
        parcel_count.add(len(packed))
        return packed

    parcel_count = spark.sparkContext.accumulator(0)
    rng = random.Random(0)
    model_path = tokenizer_file(PIECE_MODEL)
    monkeypatch.setattr(blocks, "pack", pack_spy)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(blocks, "TEXT_BYTES_PER_BUCKET", 12_000)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(" ".join(prose(rng, 950)) for _ in range(48))])
    )
    processor = SentencePieceProcessor(str(model_path))
    encoded = sentence_pieces.encode_pieces(documents(spark, texts), model_path)
    assert_rows_equal(
        encoded,
        [(doc_id, processor.encode(text or "")) for doc_id, text in texts.items()],
    )
    # About 54 blocks and 27 buckets. One parcel per (block, bucket) pair would total about 2,900 for the round trip.
    assert 300 < parcel_count.value <= 2 * 3 * (54 + 2 * 27)


@pytest.mark.parametrize("buckets", [1, 128, 129, 65_536, 6_000_000])
def test_butterfly_network_has_bounded_size_and_fan_out(buckets):
    network = ButterflyNetwork.with_at_least(buckets)
    assert buckets <= network.stations < 1.2 * buckets
    assert network.fan_out <= parcels.MAX_FAN_OUT and network.hops <= 4
