"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, random_text, with_conflicting_columns, words
from tests.support import assert_rows_equal, connect_duckdb, get_final_plan
from tierforge.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tierforge.llm.hamming_index import HammingIndex, window_fingerprints
from tierforge.llm.queries import benchmark_leaks

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_leaks(
    docs: list[tuple], items: list[tuple]
) -> dict[tuple[int, int], float]:
    """Score every sliding window and return the similarity of each (document, item) pair scoring at least 0.8."""

    def build_shingles(text: str) -> list[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return list(zip(*(tokens[offset:] for offset in range(5))))

    items = {item_id: build_shingles(text) for item_id, text in items}
    item_freq = Counter(shingle for item in items.values() for shingle in set(item))

    def sum_weights(shingles: set) -> float:
        return sum(1 / (1 + math.log(item_freq[shingle])) for shingle in shingles)

    similarities = {}
    for doc_id, text in docs:
        doc_shingles = build_shingles(text)
        for item_id, item in (
            items.items() if not item_freq.keys().isdisjoint(doc_shingles) else ()
        ):
            if not set(item).isdisjoint(doc_shingles):
                windows = (
                    doc_shingles[start : start + len(item)]
                    for start in range(len(doc_shingles))
                )
                similarities[doc_id, item_id] = max(
                    sum_weights(set(item) & set(window)) for window in windows
                ) / sum_weights(set(item))
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8 - 1e-9
    }


def listed(leaks_df):
    return leaks_df.select("doc_id", F.inline("leaks"))


@pytest.mark.parametrize("length", [1, 12, 255, 300])
def test_sliding_window_fingerprints_match_brute_force(length):
    hashes = np.random.default_rng(0).integers(
        2**64, size=700, dtype=np.uint64
    ) | np.uint64(0xFF)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    majority_bits = [
        2 * bits[start : start + length].sum(axis=0) > length
        for start in range(701 - length)
    ]
    assert np.array_equal(
        dict(window_fingerprints(hashes, [length]))[length],
        np.packbits(majority_bits).view(np.uint64),
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(50)] * 2, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 11)))
        for _ in range(3000)
    ]
    probes = np.resize(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes))) == expected


def test_corpus_leaks_match_brute_force(spark, data_dir):
    conn = connect_duckdb(data_dir)
    docs, items = (
        conn.execute(query).fetchall()
        for query in ("SELECT doc_id, text FROM documents", "FROM benchmark")
    )
    expected = brute_force_leaks(docs, items)
    leaks_df = benchmark_leaks(spark, data_dir)
    assert expected and "Exchange" not in get_final_plan(leaks_df)
    assert_rows_equal(
        leaks_df.filter("contaminated").select("doc_id", "n_items"),
        Counter(doc_id for doc_id, _ in expected).items(),
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(ladder_step=1, words_per_pass=2000)]
)
def test_recall_is_perfect_for_exact_and_truncated_items_and_high_for_edited_items(
    frame, matching
):
    rng = random.Random(6)
    common_prefix = "which of the following statements is true".split()
    items = [
        common_prefix * (i % 4 == 0) + words(rng, rng.randint(12, 90))
        for i in range(59)
    ] + [words(rng, 400)]

    def apply_random_edits(item: list[str]) -> list[str]:
        edit_positions = rng.sample(range(len(item)), 1 + len(item) // 60)
        return [
            rng.choice(["zap", "", f"zap {word}"]) if pos in edit_positions else word
            for pos, word in enumerate(item)
        ]

    passages = [
        *items,
        *(item[: len(item) * 9 // 10] for item in items),
        *(item[: len(item) // 2] for item in items),
    ]
    num_unedited = len(passages)
    passages += map(apply_random_edits, items * 3)
    padded_passages = (
        [*words(rng, 200), *passage, *words(rng, doc_id % 3)]
        for doc_id, passage in enumerate(passages)
    )
    docs = list(enumerate(map(" ".join, padded_passages)))
    items = list(enumerate(map(" ".join, items)))
    expected = brute_force_leaks(docs, items)
    actual = {
        row[:2]: row[2]
        for row in listed(
            find_leaks(
                frame(DOCS_SCHEMA, docs), frame(BENCHMARK_SCHEMA, items), matching
            )
        ).collect()
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    false_negatives = expected.keys() - actual.keys()
    assert all(doc_id >= num_unedited for doc_id, _ in false_negatives)
    assert len(false_negatives) <= 0.05 * sum(
        doc_id >= num_unedited for doc_id, _ in expected
    )


def test_multi_pass_results_match_single_pass(frame):
    rng = random.Random(10)
    items = [random_text(rng, 30) for _ in range(6)]
    rows = [
        (1, " ".join(items)),
        *[(2, items[0])] * 2,
        (None, items[1]),
        (3, None),
        (4, ""),
        (5, random_text(rng, 99)),
    ]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, rows), "digest leak _match")
    benchmark_df = frame(BENCHMARK_SCHEMA, enumerate(items))
    single_pass_df, multi_pass_df = (
        find_leaks(docs_df, benchmark_df, MatchConfig(words_per_pass=size))
        for size in (180, 60)
    )
    assert_rows_equal(multi_pass_df, single_pass_df)
    assert_rows_equal(
        multi_pass_df.select(F.size("leaks")),
        [(count,) for count in (6, 1, 1, 1, 0, 0, 0)],
    )


def test_handles_edge_case_documents_and_items(frame):
    item = "What is the capital of Zembla, and why?"
    filler = random_text(random.Random(7), 300_000)
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        [
            (7, item),
            (3, item.upper()),
            (8, None),
            (9, "too short"),
            (None, "la la la la la la"),
        ],
    )
    reformatted_text = f"{filler} 🙂 what IS the\ncapital of -- zembla and why"
    contaminated_rows = [
        (1, reformatted_text),
        (None, item),
        (None, item),
        (2, "la " * 999),
    ]
    clean_rows = [
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, "What is the capital"),
        (7, "of Zembla, and why?"),
        (8, filler),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, contaminated_rows + clean_rows).coalesce(1),
        "leaks _leaks _found item_id",
    )
    leaks_df = listed(
        find_leaks(docs_df, with_conflicting_columns(benchmark_df, "words number"))
    )
    assert_rows_equal(
        leaks_df,
        [
            (1, 3, 1.0, len(filler) + 3, 40),
            *[(None, 3, 1.0, 0, 38)] * 2,
            (2, None, 1.0, 0, 17),
        ],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id >= 3")
    )
    assert drop_contaminated(docs_df, frame(BENCHMARK_SCHEMA, [])).count() == len(
        contaminated_rows + clean_rows
    )
    assert drop_contaminated(frame(DOCS_SCHEMA, []), benchmark_df).isEmpty()
