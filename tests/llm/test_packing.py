import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, random_text, with_conflicting_columns
from tests.support import assert_rows_equal
from tierforge.llm.packing import (
    BINS_PER_SHARD,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tierforge.llm.queries import sequence_packing
from tierforge.llm.tokens import Tokenizer

SIZED_DOCS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster_id bigint"


def assert_valid_packing(chunks: list, capacity: int, max_per_source: int) -> float:
    """Assert that no bin has an overflow, overlap or source/cluster conflict, and return the bin utilization."""
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        assert chunk.bin_offset == sum(
            previous.n_tokens for previous in bins[chunk.bin_id]
        )
        assert chunk.bin_offset + chunk.n_tokens <= capacity
        bins[chunk.bin_id].append(chunk)
    for contents in bins.values():
        assert (
            max(Counter(chunk.source for chunk in contents).values()) <= max_per_source
        )
        assert len({chunk.cluster_id for chunk in contents}) == len(contents)
    return sum(chunk.n_tokens for chunk in chunks) / (len(bins) * capacity)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 10),
            st.sampled_from([None, "a", "b"]),
            st.none() | st.integers(0, 4),
        )
    ),
    st.sampled_from([None, 1, 2]),
)
def test_best_fit_assigns_each_chunk_to_fullest_compatible_bin(chunks, max_per_source):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in contents), bin_id)
            for bin_id, contents in enumerate([*bins, []])
            if sum(chunk[0] for chunk in contents) + size <= 10
            and (cluster is None or all(chunk[2] != cluster for chunk in contents))
            and (
                None in (source, max_per_source)
                or sum(chunk[1] == source for chunk in contents) < max_per_source
            )
        ]
        neg_offset, bin_id = min(candidates)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_offset))
    assert (
        list(
            pack_best_fit(
                *([chunk[field] for chunk in chunks] for field in range(3)),
                10,
                max_per_source,
            )
        )
        == expected
    )


def test_corpus_packing_has_high_utilization_and_no_conflicts(spark, data_dir):
    chunks = sequence_packing(spark, data_dir).collect()
    assert assert_valid_packing(chunks, 2048, 1) > 0.98
    assert (
        len({chunk.doc_id for chunk in chunks})
        == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    )
    assert len({chunk.cluster_id for chunk in chunks}) < len(
        {chunk.doc_id for chunk in chunks}
    )


def test_skewed_groups_are_spread_across_shards_regardless_of_partitioning(frame):
    rng = random.Random(8)
    rows = [
        (doc, rng.randint(1, 150), f"s{doc % 3 and doc % 17}", doc % 4 and doc)
        for doc in range(1500)
    ]
    first, second = (
        pack_documents(
            frame(SIZED_DOCS_SCHEMA, rows).repartition(n), 100, 2, shard_pieces=200
        )
        for n in (1, 5)
    )
    assert assert_valid_packing(first.collect(), 100, 2) > 0.9
    assert_rows_equal(first, second)
    assert_rows_equal(
        first.groupBy("doc_id").sum("n_tokens"), [row[:2] for row in rows]
    )


@pytest.mark.parametrize("doc_id", [0, None])
def test_duplicate_rows_are_spread_across_shards(frame, doc_id):
    rows = [(doc_id, 30, "hot", 0)] * 25_000 + [
        (doc, 70, "other", doc) for doc in range(1, 5001)
    ]
    chunks = pack_documents(
        frame(SIZED_DOCS_SCHEMA, rows), 100, shard_pieces=500
    ).collect()
    assert_valid_packing(chunks, 100, 1)
    assert Counter(chunk.doc_id for chunk in chunks) == Counter(row[0] for row in rows)
    assert (
        max(Counter(chunk.bin_id // BINS_PER_SHARD for chunk in chunks).values()) < 650
    )


def test_packing_preserves_edge_case_rows(frame):
    rows = [
        (1, None, "a", 1),
        (2, 0, "a", 1),
        (None, 3, None, None),
        (4, 3, None, None),
        (5, 20, "b", 5),
    ]
    docs = with_conflicting_columns(
        frame(SIZED_DOCS_SCHEMA, rows + [(6, 1, "c", 6)] * 2),
        "bin_id shard total token_start",
    )
    packed = pack_documents(docs, capacity=10).select(
        "doc_id", "token_start", "n_tokens", "bin_id", "bin_offset"
    )
    expected = [
        (1, 0, 0, None, None),
        (2, 0, 0, None, None),
        (5, 0, 10, 0, 0),
        (5, 10, 10, 1, 0),
        (4, 0, 3, 2, 0),
    ]
    assert_rows_equal(
        packed, [*expected, (None, 0, 3, 2, 3), (6, 0, 1, 2, 6), (6, 0, 1, 3, 0)]
    )
    assert pack_documents(frame(SIZED_DOCS_SCHEMA, [])).isEmpty()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


def test_assembled_sequences_decode_to_original_documents(frame, tokenizer):
    rng = random.Random(9)
    encoding = tokenizer.encoding()
    texts = [
        None,
        "",
        "<|endoftext|> 🙂",
        "a" * 50_000,
        " \n ".join(random_text(rng, 30) for _ in range(400)),
    ]
    texts += [random_text(rng, rng.randint(1, 200)) for _ in range(20)]
    docs = frame(DOCS_SCHEMA, enumerate(texts)).withColumn(
        "n_tokens", tokenizer.count(F.col("text"))
    )
    placements = pack_documents(docs, 512, source="doc_id", cluster="doc_id")
    sequences = dict(
        assemble_sequences(docs, placements, tokenizer)
        .select("bin_id", "token_ids")
        .collect()
    )
    tokens = defaultdict(list)
    for chunk in placements.dropna(subset="bin_id").orderBy("token_start").collect():
        tokens[chunk.doc_id] += sequences[chunk.bin_id][chunk.bin_offset :][
            : chunk.n_tokens
        ]
    assert {doc: encoding.decode(ids[:-1]) for doc, ids in tokens.items()} == dict(
        list(enumerate(texts))[2:]
    )
    assert all(ids.index(encoding.eot_token) == len(ids) - 1 for ids in tokens.values())
    assert tokens[4][:-1] == encoding.encode_ordinary(texts[4])
