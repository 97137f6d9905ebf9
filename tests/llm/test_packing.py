"""Test that sequence packing matches a naive best-fit decreasing reference and preserves all tokens."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtally.llm import packing, queries
from logtally.llm.corpus import resolve_tokenizer_path
from tests.comparing import records, rows


def best_fit_bin_sizes(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, size in enumerate(bin_sizes) if size + length <= capacity
        ]
        if candidate_bins:
            bin_sizes[max(candidate_bins, key=bin_sizes.__getitem__)] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def contiguous_sequence_lengths(placements):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    return sorted(sum(spans[-1]) for spans in sequences.values())


def tokens(spark, lengths):
    data = [
        (doc_id, np.arange(length, dtype="<u4").tobytes())
        for doc_id, length in enumerate(lengths)
    ]
    return spark.createDataFrame(data, "doc_id long, ids binary")


@settings(max_examples=300, deadline=None)
@given(strategies.data(), strategies.integers(1, 33))
def test_plan_matches_best_fit_decreasing(data, capacity):
    histogram = data.draw(
        strategies.dictionaries(
            strategies.integers(1, capacity), strategies.integers(1, 20)
        )
    )
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in packing.plan_best_fit(histogram, capacity)
        for n in range(run.pieces)
    ]
    assert contiguous_sequence_lengths(placements) == best_fit_bin_sizes(
        Counter(histogram).elements(), capacity
    )


def test_plan_stays_compact_for_trillions_of_pieces():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 1024).tolist(), 1)
    )
    runs = packing.plan_best_fit(histogram, 1024)
    assert sum(run.pieces for run in runs) == sum(histogram.values())
    assert len(runs) < 10_000


def test_splits_only_oversized_documents_with_remainder_first(spark):
    pieces_df = packing.split_into_pieces(tokens(spark, [0, 3, 4, 5, 8]), 4).drop("ids")
    assert rows(pieces_df) == [
        (1, 0, 0, 3),
        (2, 0, 0, 4),
        (3, 0, 0, 1),
        (3, 1, 1, 4),
        (4, 0, 0, 4),
        (4, 1, 4, 4),
    ]


def test_packing_preserves_tokens_and_is_independent_of_partitioning(
    spark, as_if_large
):
    pieces_df = packing.split_into_pieces(
        tokens(spark, [5] * 40 + list(range(1, 45))), 16
    )
    packed_df = packing.pack(pieces_df, 16)
    assert rows(packed_df) == rows(packing.pack(pieces_df.repartition(5), 16))
    sequences = {
        row["sequence_id"]: row
        for row in records(packing.assemble_sequences(packed_df))
    }
    for piece in records(packed_df):
        sequence = sequences[piece["sequence_id"]]
        token_ids = np.frombuffer(sequence["ids"], "<u4")[piece["offset"] :][
            : piece["length"]
        ]
        assert token_ids.tolist() == list(
            range(piece["start"], piece["start"] + piece["length"])
        )
        assert (piece["doc_id"], piece["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )


def test_assigns_distinct_positions_to_duplicate_rows_and_preserves_extra_columns(
    spark,
):
    colliding_cols = {
        name: F.lit("mine")
        for name in ("rank", "shard", "tie", "count", "pieces", "sequence_id")
    }
    packed_df = packing.pack(
        spark.range(5).select(F.lit(2).alias("length")).withColumns(colliding_cols), 4
    )
    assert contiguous_sequence_lengths(
        rows(packed_df.select("sequence_id", "offset", "length"))
    ) == [2, 4, 4]
    assert set(rows(packed_df.select("rank", "shard", "tie", "count", "pieces"))) == {
        ("mine",) * 5
    }


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="length"):
        packing.plan_best_fit({length: 1}, 4)


def test_sample_packing_matches_best_fit_reference(spark, sample_dir, sample_docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    for doc in sample_docs:
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    packed_rows = rows(queries.packed_documents(spark, sample_dir))
    assert [row[:5] for row in packed_rows] == expected
    sequence_lengths = contiguous_sequence_lengths(
        (row[5], row[6], row[3]) for row in packed_rows
    )
    assert sequence_lengths == best_fit_bin_sizes([row[3] for row in packed_rows], 1024)
