"""Test token chunking against the reference tokenizer, and sequence packing against bounds on the optimum."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyard.llm import jobs
from tallyard.llm.packing import assemble_sequences, pack_pieces
from tallyard.llm.packing_plan import plan_slots
from tallyard.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, records, collect_rows, table


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def count_sequences(placements, capacity):
    """Count the sequences used by `(sequence, offset, length)` placements, asserting no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence] <= capacity - length
        sequence_lengths[sequence] += length
    return len(sequence_lengths)


def count_planned_sequences(counts, capacity, n_groups=256, small_share=0.25):
    placements = [
        (
            slots.first_sequence + sequence,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(counts, capacity, n_groups, small_share)
        for sequence in range(slots.n_sequences)
        for slot_index in range(slots.per_sequence)
    ]
    assert Counter(placement[2] for placement in placements) == counts
    return count_sequences(placements, capacity)


@settings(max_examples=150, deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 10, 100, 5000]), st.sampled_from([1, 3, 256]))
def test_every_piece_gets_exactly_one_slot(data, capacity, n_groups):
    count_planned_sequences(
        data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 60))),
        capacity,
        n_groups,
    )


def test_configuration_packing_outperforms_best_fit():
    # Best fit pairs the 400s and wastes a fifth of those sequences; 400 + 300 + 300 wastes nothing.
    counts = {400: 600, 300: 1200}
    assert count_planned_sequences(counts, 1000, small_share=1) == 700
    assert count_planned_sequences(counts, 1000) <= 601


def test_varied_lengths_pack_within_half_percent_of_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 30_000).astype(int) % 1024 + 1
    )
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 1024)
        <= 1.005 * lengths.sum() / 1024
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_slots(
                {length: 10**8 + length**2 for length in range(1, 1025)},
                1024,
                256,
                0.25,
            )
        )
        < 10_000
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "a",
        "é",
        "ß",
        "'s",
        "7",
        "!",
        "中",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)),
    ]
    decoded = Tokenizer.from_file(get_tokenizer_path(name)).decode_batch(
        [[i] for i in range(49_000)]
    )
    texts += ["\n".join(decoded), "".join(rng.sample(decoded, 9000))]
    rows = [
        *enumerate(texts),
        (3, "x"),
        (None, "no id"),
        (-1, " a" * 63),
        (-2, " a" * 64),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(name), 64, end_id=2
    )
    assert_same_rows(pieces, reference_chunks(rows, get_tokenizer_path(name), 64))


def test_sequences_preserve_all_pieces_including_duplicates(spark):
    rows = (
        [(i, "word " * i) for i in range(40)] + [(5, "same")] * 30 + [(None, None)] * 2
    )
    pieces = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(), 16, end_id=2
    )
    packed = pack_pieces(
        pieces.withColumns({"rank": lit("theirs"), "offset": lit("theirs")}), 16
    )
    assert packed.select("rank").distinct().collect() == [("theirs",)]
    actual = [
        (doc_id, sequence["ids"][4 * start : stop and 4 * stop])
        for sequence in collect_rows(assemble_sequences(packed))
        for doc_id, start, stop in zip(
            sequence["doc_ids"], sequence["offsets"], [*sequence["offsets"][1:], None]
        )
    ]
    assert Counter(actual) == Counter(
        (piece[0], piece[-1])
        for piece in reference_chunks(rows, get_tokenizer_path(), 16)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert not jobs.build_packing_manifest(documents(spark, [])).collect()
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            table(
                spark, "doc_id long, piece int, length long", [(1, 0, 9), (2, 0, None)]
            ),
            8,
        )


def test_job_packs_sample_corpus_within_one_percent_of_lower_bound(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records(data_dir, "documents")]
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in reference_chunks(rows, get_tokenizer_path(), 1024)
    ]
    packed = jobs.packed_documents(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    n_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 1024
    )
    assert n_sequences <= 1.01 * sum(row.length for row in packed) / 1024
