import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCS_SCHEMA,
    brute_force_components,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb, get_final_plan
from tierforge.llm.queries import simhash_groups
from tierforge.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    group_near_duplicates,
)
from tierforge.session import overridden


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_on_edge_case_texts(frame):
    texts = [
        None,
        "",
        " \t\v\r\n",
        "One",
        "ÉCOLE Two",
        "a b c\x1cd",
        "x x x x y",
        random_text(random.Random(0), 70_000),
    ]
    fingerprints = (
        frame(DOCS_SCHEMA, enumerate(texts))
        .select("doc_id", fingerprint(F.col("text")))
        .collect()
    )
    assert [value % 2**64 for _, value in sorted(fingerprints)] == list(
        map(slow_fingerprint, texts)
    )


def test_groups_match_brute_force_pairwise_comparison(spark, frame, data_dir, tmp_path):
    texts = (
        connect_duckdb(data_dir)
        .execute("SELECT doc_id, text FROM documents ORDER BY n_chars DESC")
        .fetchall()
    )
    # Add synthetic near-duplicates by removing increasingly long prefixes from the longest documents.
    texts += [
        (-1 - 50 * doc_id - step, text[12 * step :])
        for doc_id, text in texts[:5]
        for step in range(50)
    ]
    frame(DOCS_SCHEMA, texts).write.parquet(f"{tmp_path}/documents.parquet")
    hashes = {doc_id: slow_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    expected = [
        (doc, f"{hashes[doc]:016x}", root, doc == root)
        for doc, root in brute_force_components(hashes, edges).items()
    ]
    assert any(hashes[a] != hashes[b] for a, b in edges)
    assert_rows_equal(simhash_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("radius", "tile_rows", "zone_rows"),
    [(2, 1024, 8192), (2, 8, 8192), (2, 8, 50), (3, 16, 20)],
)
def test_zone_and_tile_sizes_do_not_affect_connected_components(
    frame, radius, tile_rows, zone_rows
):
    rng = random.Random(5)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(600):
        base_value = values[2] if rng.random() < 0.3 else rng.choice(values)
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    nodes = {value - 2**64 * (value >> 63) for value in values}
    expected_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    edges = find_hamming_edges(
        frame("node bigint", zip(nodes)), radius, tile_rows, zone_rows
    ).collect()
    assert brute_force_components(nodes, edges) == brute_force_components(
        nodes, expected_edges
    )


def test_dedup_keeps_one_row_per_group_with_nulls_and_duplicates(frame):
    text_a, text_b, text_c, text_d = (
        random_text(random.Random(seed), 50) for seed in range(4)
    )
    rows = [
        (3, text_a),
        (3, text_a),
        (9, f" {text_a}\n"),
        (None, text_a),
        (None, text_b),
        (3, text_c),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, [*rows, (9, text_d)]),
        "fingerprint node kept component_id _key _rank",
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows_equal(
        deduped.select("doc_id", "text"),
        [(3, text_a), (None, text_b), (3, text_c), (4, None), (9, text_d)],
    )
    expected = [
        (3, 3),
        (3, 3),
        (9, 3),
        (None, 3),
        (None, None),
        (3, 3),
        (4, 4),
        (5, 4),
        (9, 9),
    ]
    assert_rows_equal(
        group_near_duplicates(docs).select("doc_id", "component_id"), expected
    )
    assert drop_near_duplicates(frame(DOCS_SCHEMA, [])).isEmpty()


def test_dedup_shuffles_text_only_once(spark, data_dir):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            drop_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
        )
    plan_above_scan = plan.partition("FileScan parquet [doc_id")[0]
    assert plan_above_scan.count("Exchange") == 1
