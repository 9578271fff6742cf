import math
import os
import random
import struct
import zlib
from collections import Counter

from tokenizers import Tokenizer

from stockflow.llm import queries
from stockflow.llm.bpe import BytePairCodec
from stockflow.llm.packing import SumOfSquaresPacker, pack, tokenize_and_split
from tests.llm.support import DOCUMENT_SCHEMA, create_documents_df, read_table_rows


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(9)
    packer = SumOfSquaresPacker(20)
    gaps = {}
    for _ in range(400):
        length = rng.randint(1, 20)
        eligible_gaps = {
            seq_id: gap for seq_id, gap in gaps.items() if gap >= length
        } or {len(gaps): 20}
        candidate_states = [
            gaps | {seq_id: gap - length} for seq_id, gap in eligible_gaps.items()
        ]
        sequence_id, offset = packer.place(length)
        assert offset == 20 - gaps.get(sequence_id, 20)
        gaps[sequence_id] = 20 - offset - length
        assert gaps in candidate_states
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidate_states))


def test_sharded_packing_is_near_optimal(spark, distributed):
    rng = random.Random(10)
    pieces = [
        (doc_id, 0, min(math.ceil(rng.lognormvariate(3.5, 1)), 128))
        for doc_id in range(9000)
    ]
    rows = pack(
        spark.createDataFrame(pieces, "doc_id long, piece int, length long"),
        128,
        shard_pieces=2000,
    ).collect()
    assert sorted(row[:3] for row in rows) == pieces
    assert (
        validate_and_count_sequences(rows, 128)
        <= 1.005 * sum(row.length for row in rows) / 128
    )


def test_split_puts_remainder_in_first_piece_and_handles_edge_case_rows(spark):
    input_rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, " a" * 3),
        (3, " a" * 4),
        (4, " a" * 7),
        (5, " a" * 200_001),
    ]
    documents_df = spark.createDataFrame(input_rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'x' length", "'y' ids"
    )
    rows = tokenize_and_split(
        documents_df, BytePairCodec(queries.BYTE_VOCABULARY), capacity=4
    ).collect()
    assert [row[:4] for row in rows[:3]] == [
        (1, 0, 0, 1),
        (1, 0, 0, 1),
        (None, 0, 0, 1),
    ]
    assert [row[:4] for row in rows[3:8]] == [
        (2, 0, 0, 4),
        (3, 0, 0, 1),
        (3, 1, 1, 4),
        (4, 0, 0, 4),
        (4, 1, 4, 4),
    ]
    assert rows[-1] == (5, 50_000, 199_998, 4, struct.pack("<4I", 257, 257, 257, 0))


def test_handles_duplicate_pieces_invalid_lengths_and_column_name_collisions(spark):
    pieces = [(1, 0, 3), (1, 0, 3), (None, None, 1), (2, 0, None), (3, 0, 5), (4, 0, 0)]
    pieces_df = spark.createDataFrame(
        pieces, "doc_id long, piece int, length long"
    ).selectExpr("*", "9 shard", "8 offset")
    rows = pack(pieces_df, capacity=4).collect()
    assert {row.doc_id for row in rows if row.sequence_id is None} == {2, 3, 4}
    assert (
        validate_and_count_sequences(
            [row for row in rows if row.sequence_id is not None], 4
        )
        == 2
    )
    assert [row.shard for row in rows] == [9] * 6


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_and_split(
                create_documents_df(spark, []), BytePairCodec(queries.BYTE_VOCABULARY)
            )
        ).collect()
        == []
    )


def test_packed_sequences_query_matches_reference_tokenizer_on_sample(spark, sample):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_VOCABULARY)
    )
    expected = []
    for row in read_table_rows(sample, "documents"):
        token_ids = [
            *reference_tokenizer.encode(row["text"], add_special_tokens=False).ids,
            0,
        ]
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            chunk = token_ids[max(end - 2048, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (row["doc_id"], piece_index, end - len(chunk), len(chunk), checksum)
            )
    rows = queries.packed_sequences(spark, sample.folder).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )
