"""Tests for vocabulary sketches and exact and approximate nearest-neighbour search."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyforge.operators import matching, neighbours, search_shards
from tallyforge.operators.categories import (
    knn_categories,
    prediction_accuracy,
    tag_uncategorised_pages,
)
from tallyforge.operators.related import find_related_documents
from tallyforge.operators.term_matrix import TfIdfIndex
from tallyforge.operators.vocabulary import Vocabulary
from tallyforge.plans import corpus, corpus_sql, wiki, wiki_sql
from tallyforge.runtime import BROADCAST_ROWS_SETTING, ROWS_PER_KEY_SETTING, materialize
from tallyforge.sources.datasets import read_pages
from tallyforge.sources.local import create_local_df
from tallyforge.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("folder", "entries"), [("small_dir", 12_000), ("awkward_dir", 80)]
)
@pytest.mark.parametrize("name", ["cosine_knn_batch", "tag_uncategorised_pages"])
def test_sharded_search_is_exact(
    spark, request, configure, monkeypatch, name, folder, entries
):
    configure(BROADCAST_ROWS_SETTING, 0)
    monkeypatch.setattr(search_shards, "SHARD_ENTRIES", entries)
    data_dir = request.getfixturevalue(folder)
    result = getattr(wiki, name)(spark, data_dir)
    assert_matches_sql(result, getattr(wiki_sql, name.upper()), data_dir)


def test_sharded_search_prunes_unrelated_shards(
    spark, configure, monkeypatch, reported
):
    rng = random.Random(0)
    topics = [
        ["".join(rng.choices("abcdefgh", k=9)) for _ in range(12)] for _ in range(20)
    ]
    weights = [0.6**rank for rank in range(12)]
    texts = [
        " ".join(["the", *rng.choices(topics[n % 20], weights, k=40)])
        for n in range(2000)
    ]
    index = TfIdfIndex.fit(
        create_local_df(spark, enumerate(texts), "doc_id int, text string")
    )
    pages = index.document_vectors()
    queries = pages.filter("doc_id % 7 = 0").withColumnRenamed("doc_id", "query_id")
    expected = neighbours.cosine_knn(pages, queries, 5).collect()
    configure(BROADCAST_ROWS_SETTING, 0)
    monkeypatch.setattr(search_shards, "SHARD_ENTRIES", 1600)
    monkeypatch.setattr(search_shards, "SHARDS_PER_DIRECTORY", 15)
    assert_same_rows(neighbours.cosine_knn(pages, queries, 5).collect(), expected)
    required_probes, possible_probes = reported.records[-1].args
    assert required_probes < 0.15 * possible_probes


def test_unprunable_queries_are_not_replicated_per_shard(spark, configure, monkeypatch):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=14)) for _ in range(400)]
    index = TfIdfIndex.fit(
        create_local_df(spark, enumerate(texts), "doc_id int, text string")
    )
    pages = materialize(index.document_vectors())
    queries = pages.filter("doc_id % 4 = 0").withColumnRenamed("doc_id", "query_id")
    expected = neighbours.cosine_knn(pages, queries, 5).collect()
    original_repartition = type(pages).repartitionById
    shuffled_counts = []

    def repartition_spy(df, *args):
        shuffled_counts.append(df.count() if "vector" in df.columns else 0)
        return original_repartition(df, *args)

    configure(BROADCAST_ROWS_SETTING, 100)
    monkeypatch.setattr(search_shards, "SHARD_ENTRIES", 1600)
    monkeypatch.setattr(type(pages), "repartitionById", repartition_spy)
    assert_same_rows(neighbours.cosine_knn(pages, queries, 5).collect(), expected)
    assert sum(shuffled_counts) == 400 + 2 * 100


def test_category_accuracy_matches_related_page_votes(spark, small_dir):
    links = defaultdict(list)
    votes = defaultdict(Counter)
    hits_by_rank = defaultdict(list)
    for _, page, category in run_sql(
        wiki_sql.CATEGORY_LINKS_INGEST, small_dir
    ).fetchall():
        links[page].append(category)
    for page, neighbour, _, _ in wiki.approx_related_pages(spark, small_dir).collect():
        votes[page].update(links[neighbour] if links[page] else [])
    for page, counts in votes.items():
        for rank, category in enumerate(
            sorted(counts, key=lambda c: (-counts[c], c))[:10], start=1
        ):
            hits_by_rank[rank].append(category in links[page])
    expected = [
        (rank, len(hits), sum(hits), sum(hits) / len(hits))
        for rank, hits in hits_by_rank.items()
    ]
    assert_same_rows(
        wiki.approx_category_accuracy(spark, small_dir).collect(), expected
    )


def test_related_pages_meet_similarity_bound_on_medium_dataset(spark, medium_dir):
    index = TfIdfIndex.fit(read_pages(spark, table_path(medium_dir, "wiki_lines")))
    pages = index.document_vectors()
    queries = pages.withColumnRenamed("doc_id", "query_id")
    (exact_sum,) = (
        neighbours.cosine_knn(pages, queries, exclude_self=True)
        .agg(F.sum("cosine"))
        .first()
    )
    (approx_sum,) = find_related_documents(index).agg(F.sum("cosine")).first()
    assert 0.85 * exact_sum <= approx_sum <= exact_sum + 1e-6


def test_histogram_cutoff_produces_same_vocabulary(spark, configure, small_dir):
    pages = read_pages(spark, table_path(small_dir, "wiki_lines")).withColumnRenamed(
        "text", "body"
    )
    expected = Vocabulary.fit(pages, 3000, text="body").terms
    configure(BROADCAST_ROWS_SETTING, 0)
    assert Vocabulary.fit(pages, 3000, text="body").terms == expected


@pytest.mark.parametrize("rows_per_key", [50, 10**6], ids=["pruned", "listed"])
def test_knn_votes_are_exact_with_skewed_category_links(spark, configure, rows_per_key):
    configure(ROWS_PER_KEY_SETTING, rows_per_key)
    rng = random.Random(3)
    links = [
        (rng.choice([0, 0, 1, rng.randrange(30)]), rng.randrange(150))
        for _ in range(500)
    ]
    neighbours_by_query = {
        query: rng.sample(range(12), 3) + [99] for query in range(60)
    }
    expected = []
    for query, pages in neighbours_by_query.items():
        votes = Counter(category for page, category in links if page in pages)
        top_categories = sorted(votes.items(), key=lambda entry: (-entry[1], entry[0]))[
            :4
        ]
        expected += [
            (query, rank, *entry) for rank, entry in enumerate(top_categories, start=1)
        ]
    pairs = [
        (query, page) for query, pages in neighbours_by_query.items() for page in pages
    ]
    result = knn_categories(
        create_local_df(spark, pairs, "query_id int, doc_id int"),
        create_local_df(spark, links, "doc_id int, category int"),
        k=4,
    )
    assert collect_sorted_rows(result) == expected


def test_prediction_accuracy_matches_hand_computed_values(spark):
    links = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, "a")]
    pairs = [(1, 2), (2, 1), (3, 1), (4, 1)]
    scores = prediction_accuracy(
        create_local_df(spark, pairs, "query_id int, doc_id int"),
        create_local_df(spark, links, "doc_id int, category string"),
    )
    assert collect_sorted_rows(scores) == [(1, 3, 2, 2 / 3), (2, 2, 1, 1 / 2)]


def test_term_frequencies_are_exact_when_duplicate_ids_are_salted(
    spark, configure, awkward_dir
):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure(ROWS_PER_KEY_SETTING, 1)
    frequencies = corpus.term_frequencies(spark, awkward_dir)
    assert_matches_sql(frequencies, corpus_sql.TERM_FREQUENCIES, awkward_dir)


def test_empty_shards_and_groups_produce_no_matches(spark, configure, monkeypatch):
    configure(BROADCAST_ROWS_SETTING, 0)
    monkeypatch.setattr(search_shards, "SHARD_ENTRIES", 8)
    index = TfIdfIndex.fit(
        create_local_df(spark, [(1, "fox"), (2, "hen")], "doc_id int, text string")
    )
    queries = index.query_vectors(
        create_local_df(spark, [(7, "fox")], "query_id int, text string")
    )
    assert collect_sorted_rows(
        neighbours.cosine_knn(index.document_vectors(), queries)
    ) == [(7, 1, 1, 1.0)]


def test_untagged_duplicate_pages_share_one_search(spark):
    size = 150_000
    text = F.when(F.col("id") < size, "same old text").otherwise("something else")
    pages = spark.range(size + 1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    links = create_local_df(
        spark, [(0, "first"), (2, "third")], "doc_id long, category string"
    )
    tags = tag_uncategorised_pages(TfIdfIndex.fit(pages), links, k=2)
    assert collect_sorted_rows(tags.groupBy("category").count()) == [
        ("first", size - 2),
        ("third", 1),
    ]


def test_tie_breaking_is_consistent_across_tiles(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(matching, "TILE", 4)
    tags = wiki.tag_uncategorised_pages(spark, awkward_dir)
    assert_matches_sql(tags, wiki_sql.TAG_UNCATEGORISED_PAGES, awkward_dir)


@pytest.mark.parametrize(
    ("folder", "tile_size"),
    [("awkward_dir", 512), ("tiny_dir", 512), ("small_dir", 512), ("small_dir", 32)],
)
def test_related_pages_approximate_exact_knn(spark, request, folder, tile_size):
    data_dir = request.getfixturevalue(folder)
    index = TfIdfIndex.fit(read_pages(spark, table_path(data_dir, "wiki_lines")))
    rows = sorted(
        find_related_documents(index, tile_size=tile_size).collect(),
        key=lambda r: r.rank,
    )
    [(exact_sum,)] = (
        run_sql(wiki_sql.EXACT_RELATED_PAGES, data_dir).sum("cosine").fetchall()
    )
    assert 0.9 * exact_sum <= sum(row.cosine for row in rows) <= exact_sum + 1e-6

    weights, neighbours_by_page = {}, {}
    for doc_id, term, _, weight in run_sql(wiki_sql.TFIDF, data_dir).fetchall():
        weights.setdefault(doc_id, {})[term] = weight

    def dot(a, b):
        return sum(
            weights[a][term] * weights[b][term]
            for term in weights[a].keys() & weights[b]
        )

    norms = {doc_id: dot(doc_id, doc_id) ** 0.5 for doc_id in weights}
    for page, neighbour, rank, cosine in rows:
        assert page != neighbour
        assert cosine == pytest.approx(
            dot(page, neighbour) / norms[page] / norms[neighbour]
        )
        neighbours_by_page.setdefault(page, []).append((-round(cosine, 9), neighbour))
        assert rank == len(neighbours_by_page[page]) <= 10
    assert all(
        entries == sorted(set(entries)) for entries in neighbours_by_page.values()
    )


def test_large_duplicate_group_is_searched_in_tiles(spark):
    text = F.when(F.col("id") < 20_000, "same old text").otherwise("something else")
    docs = spark.range(20_003).select(F.col("id").alias("doc_id"), text.alias("text"))
    result = find_related_documents(TfIdfIndex.fit(docs), k=2, anchors=2, tile_size=64)
    row_count, min_cosine = result.agg(F.count("*"), F.min("cosine")).first()
    assert (row_count, min_cosine) == (2 * 20_003, pytest.approx(1.0))


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_frequent_word_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(run_sql(wiki_sql.WORD_COUNTS, data_dir).fetchall())
    total = sum(exact.values())
    estimates = wiki.approx_frequent_words(spark, data_dir).collect()
    assert {row.term for row in estimates} >= {
        term for term in exact if exact[term] >= total / 1000
    }
    for row in estimates:
        assert row.total == total
        assert exact[row.term] >= total / 2000
        assert abs(row.n_estimate - exact[row.term]) <= total / 4000
