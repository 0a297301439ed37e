import logging
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from tests.support import assert_rows_equal, at, connect_duckdb, message
from tierforge.assistant.conversations import get_pending_questions
from tierforge.queries.inputs import read
from tierforge.queries.search import (
    CHUNK_DOCUMENTS_SQL,
    SEARCH_VECTOR_TOPK_SQL,
    question_context_retrieval,
    search_vector_approx,
)
from tierforge.search.bm25 import search_chunks
from tierforge.search.chunks import chunk
from tierforge.search.term_index import refresh_term_index, term_statistics
from tierforge.search.vector_index import CELLS, build_index, search_index
from tierforge.search.vectors import find_nearest_documents
from tierforge.sources.schemas import MESSAGES_SCHEMA

DOCUMENTS_SCHEMA = "doc_id bigint, relative_path string, category string, body string, uploaded_at timestamp_ntz"


class BruteForceBm25:
    def __init__(self, texts: dict):
        self.counts = {key: Counter(self.terms(text)) for key, text in texts.items()}
        self.holders = Counter(
            term for counts in self.counts.values() for term in counts
        )
        self.mean_length = np.mean([counts.total() for counts in self.counts.values()])

    @staticmethod
    def terms(text: str | None) -> list[str]:
        return [term.lower() for term in regex.findall(r"[\p{L}\p{N}]+", text or "")]

    def scores(self, query: str | None) -> dict:
        query_terms, scores = set(self.terms(query)), {}
        for key, counts in self.counts.items():
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / self.mean_length)
            for term in query_terms & counts.keys():
                idf = math.log(
                    1
                    + (len(self.counts) - self.holders[term] + 0.5)
                    / (self.holders[term] + 0.5)
                )
                scores[key] = scores.get(key, 0) + idf * counts[term] * 2.2 / (
                    counts[term] + length_norm
                )
        return scores


@pytest.mark.parametrize(
    ("words", "sizes"),
    [
        (0, []),
        (1, [1]),
        (100, [100]),
        (101, [100, 21]),
        (180, [100, 100]),
        (181, [100, 100, 21]),
    ],
)
def test_chunking_skips_overlap_only_chunks(frame, words, sizes):
    body = " \t" + "\r\n".join(f"w {i}" for i in range(words))
    chunks = chunk(
        frame(
            DOCUMENTS_SCHEMA, [(1, "a", None, body, None), (2, "b", None, None, None)]
        )
    ).collect()
    assert [row.word_count for row in chunks] == sizes
    assert len({word for row in chunks for word in row.chunk.split(" ")}) == words


@pytest.mark.parametrize(("seed_depth", "tile_side"), [(1, 16), (8, 40), (8, 1_000)])
def test_pruned_search_matches_brute_force(frame, seed_depth, tile_side):
    rng = random.Random(3)
    vocabulary = [f"Té{i}" for i in range(40)]

    def generate_text(length: int) -> str:
        return ", ".join(
            rng.choices(vocabulary, [1 / (rank + 1) for rank in range(40)], k=length)
        )

    texts = {(doc_id, 0): generate_text(rng.randrange(15)) for doc_id in range(120)}
    texts |= {(doc_id, 1): texts[7, 0] for doc_id in range(60)}
    categories = {key: rng.choice(["a", "a", "b", None]) for key in texts}
    queries = [
        (i, generate_text(rng.randrange(8)), rng.choice([None, None, "b", "z"]))
        for i in range(60)
    ] + [(60, None, None)]

    bm25, expected = BruteForceBm25(texts), []
    for query_id, query, category in queries:
        scores = {
            key: score
            for key, score in bm25.scores(query).items()
            if category in (None, categories[key])
        }
        top_keys = sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:3]
        expected += [
            (query_id, rank, *key, scores[key])
            for rank, key in enumerate(top_keys, start=1)
        ]
    chunks_df = frame(
        "doc_id bigint, chunk_index int, category string, chunk string",
        [(*k, categories[k], texts[k]) for k in texts],
    )
    queries = frame("id int, query_text string, category string", queries)
    assert_rows_equal(
        search_chunks(
            chunks_df, queries, "id", seed_depth=seed_depth, tile_side=tile_side
        ),
        expected,
    )


def test_retrieved_context_scores_are_exact_and_within_tolerance_of_top_k(
    spark, data_dir
):
    bm25 = BruteForceBm25(
        {
            row[:2]: row[4]
            for row in connect_duckdb(data_dir).execute(CHUNK_DOCUMENTS_SQL).fetchall()
        }
    )
    hits_by_conv = defaultdict(list)
    for row in sorted(question_context_retrieval(spark, data_dir).collect()):
        hits_by_conv[row.conv_id].append(row)
    for conv_id, query in get_pending_questions(
        spark.read.parquet(f"{data_dir}/chat_messages.parquet")
    ).collect():
        scores, hits = bm25.scores(query), hits_by_conv.pop(conv_id, [])
        assert len({row[2:4] for row in hits}) == len(hits)
        for row, top_score in zip(
            hits, sorted(scores.values(), reverse=True)[:3], strict=True
        ):
            assert (
                row.score == pytest.approx(scores[row[2:4]])
                and row.score >= 0.8 * top_score
            )
    assert not hits_by_conv


def check_search_and_count_pairs(
    frame, caplog, texts: list[str], query: str, **options
) -> list[int]:
    """Assert that search results match brute force and return the number of pairs scored in each pass."""
    rows = [(doc_id, 0, None, text) for doc_id, text in enumerate(texts)]
    chunks_df = frame(
        "doc_id bigint, chunk_index int, category string, chunk string", rows
    )
    with caplog.at_level(logging.DEBUG, "tierforge.search.bm25"):
        hits_df = search_chunks(
            chunks_df, frame("id int, query_text string", [(1, query)]), "id", **options
        )
    scores = BruteForceBm25(dict(enumerate(texts))).scores(query)
    top_ids = sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id))[:3]
    assert_rows_equal(
        hits_df,
        [
            (1, rank, doc_id, 0, scores[doc_id])
            for rank, doc_id in enumerate(top_ids, start=1)
        ],
    )
    return [record.args[0] for record in caplog.records if "pairs" in record.msg]


def test_long_posting_lists_require_few_passes(frame, caplog):
    # Synthetic corpus with the highest-scoring chunks at the end of each term's posting list.
    texts = [
        f"{term} {term} page{i}" for term in ("kiln", "valve") for i in range(6_000)
    ]
    texts += [f"kiln valve page{i}" for i in range(3)]
    pairs_per_pass = check_search_and_count_pairs(
        frame, caplog, texts, "kiln valve", tolerance=0.8, seed_depth=1_000
    )
    assert len(pairs_per_pass) == 3


def test_long_query_does_not_rescore_chunks_for_each_term(frame, caplog):
    rng = random.Random(5)
    vocabulary = [f"term{i}" for i in range(80)]
    texts = [" ".join(rng.sample(vocabulary, 20)) for _ in range(400)]
    pairs_per_pass = check_search_and_count_pairs(
        frame, caplog, texts, " ".join(vocabulary), tolerance=0.8, seed_depth=2
    )
    assert sum(pairs_per_pass) < 2 * len(texts)


def test_out_of_order_index_refreshes_match_full_build(frame, layer):
    batches = [
        [
            (1, "a", None, "old OLD shared", at(1)),
            (2, "b", None, "gone", at(1)),
            (5, "c", None, "Shared, new new", at(9)),
        ],
        [
            (3, "a", None, "loser", at(2)),
            (4, "a", None, "shared Ünï", at(2)),
            (6, "b", None, None, at(2)),
            (7, "c", None, "late", at(3)),
        ],
    ]
    for batch_index in (0, 1, 1, 0):
        refresh_term_index(
            layer.table("index"), frame(DOCUMENTS_SCHEMA, batches[batch_index])
        )
    assert_rows_equal(
        term_statistics(layer.table("index")),
        [("shared", 2, 2, "a"), ("ünï", 1, 1, "a"), ("new", 1, 2, "c")],
    )


@pytest.fixture(scope="module")
def embedded(frame):
    """Return documents, searches and expected hits, with duplicate and invalid vectors in both inputs."""
    rng = np.random.default_rng(4)
    doc_vectors = rng.normal(size=(150, 4)).astype("float32")
    doc_vectors[100:] = doc_vectors[0] * 2
    query_vectors = np.vstack(
        [rng.normal(size=(20, 4)).astype("float32"), doc_vectors[0]]
    )
    categories = [["a", "b", None][i % 3] for i in range(149)] + ["rare"]
    category_filters = [
        None,
        "b",
        None,
        "rare",
        "none",
    ] * 4 + [None]
    invalid_vectors = [
        None,
        [0.0] * 4,
        [1.0] * 3,
        [1.0, None, 1.0, 1.0],
        [1.0, math.nan, 1.0, 1.0],
        [math.inf] * 4,
    ]

    unit_vectors = [
        x / np.linalg.norm(x, axis=1, keepdims=True)
        for x in (query_vectors.astype(float), doc_vectors.astype(float))
    ]
    expected = []
    for search_id, similarities in enumerate(
        (unit_vectors[0] @ unit_vectors[1].T).tolist()
    ):
        candidate_ids = [
            i
            for i, category in enumerate(categories)
            if category_filters[search_id] in (None, category)
        ]
        top_ids = sorted(
            candidate_ids, key=lambda doc_id: (-round(similarities[doc_id], 6), doc_id)
        )[:3]
        expected += [
            (search_id, rank, doc_id, similarities[doc_id])
            for rank, doc_id in enumerate(top_ids, start=1)
        ]

    def build_rows(vectors: np.ndarray, labels: list) -> list[tuple]:
        return [
            (i, *row)
            for i, row in enumerate(
                zip(
                    labels + [None] * len(invalid_vectors),
                    vectors.tolist() + invalid_vectors,
                )
            )
        ]

    documents_df = frame(
        "doc_id bigint, category string, embedding array<float>",
        build_rows(doc_vectors, categories),
    )
    searches_df = frame(
        "search_id bigint, category string, embedding array<float>",
        build_rows(query_vectors, category_filters),
    )
    return (
        documents_df.selectExpr("*", "'path' AS relative_path"),
        searches_df,
        expected,
    )


@pytest.mark.parametrize("tile_side", [8, 1_000])
def test_exact_vector_search_with_and_without_broadcast(embedded, tile_side):
    documents_df, searches_df, expected = embedded
    assert_rows_equal(
        find_nearest_documents(
            documents_df, searches_df, dimensions=4, tile_side=tile_side
        ).drop("relative_path"),
        expected,
    )


@pytest.mark.parametrize("tile_side", [8, 1_000])
def test_vector_index_is_exact_at_full_reach(embedded, layer, tile_side):
    documents_df, searches_df, expected = embedded
    build_index(documents_df, layer, dimensions=4)
    assert_rows_equal(
        search_index(layer, searches_df, reach=1.0, dimensions=4, tile_side=tile_side),
        expected,
    )


def test_index_cells_scale_with_corpus_and_are_independent_of_partitioning(
    spark, new_layer
):
    def build_cells(num_docs: int, num_partitions: int):
        embedding_expr = (
            "transform(array(1, 2, 3), axis -> float(sin(hash(id, axis)))) AS embedding"
        )
        ids_df = spark.range(num_docs, numPartitions=num_partitions)
        documents_df = ids_df.selectExpr(
            "id AS doc_id", "'a' AS category", embedding_expr
        )
        build_index(
            documents_df,
            index := new_layer(f"{num_docs} in {num_partitions}"),
            dimensions=3,
        )
        return index.read(CELLS).filter("category IS NULL")

    assert_rows_equal(small_index_df := build_cells(100, 1), build_cells(100, 3))
    assert (small_index_df.count(), build_cells(10_000, 2).count()) == (10, 100)


def test_vector_index_recall_is_at_least_90_percent(spark, data_dir):
    exact_stats = (
        connect_duckdb(data_dir)
        .execute(
            f"SELECT search_id, count(*), min(similarity) FROM ({SEARCH_VECTOR_TOPK_SQL}) GROUP BY 1"
        )
        .fetchall()
    )
    hits = search_vector_approx(spark, data_dir).collect()
    cutoffs = {search_id: cutoff for search_id, _, cutoff in exact_stats}
    assert Counter(row.search_id for row in hits) == {
        search_id: count for search_id, count, _ in exact_stats
    }
    assert (
        np.mean([row.similarity >= cutoffs[row.search_id] - 1e-6 for row in hits])
        >= 0.9
    )
