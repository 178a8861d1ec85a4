"""Compare approximate jobs with exact SQL results on the sample tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from nearwise import Table
from nearwise.jobs import (
    JOBS,
    indexing,
    related,
    retrieval,
    searches_sql,
    serving,
    serving_sql,
)
from nearwise.jobs import sql_terms as t
from nearwise.kernels.arrays import normalize_rows
from tests.comparing import collect_rows, run_sql, same_value


def candidates(
    distance_sql=t.cosine("s.v", "a.v"),
    searches=t.SEARCHES,
    articles=t.ARTICLES,
    where="true",
) -> str:
    """Build SQL that computes the distance for every (search, article) pair matching the filter."""
    return f"SELECT s.search_id, a.article_id, {distance_sql} AS distance FROM {searches} s, {articles} a WHERE {where}"


def image_candidates_sql(distance_fn) -> str:
    subqueries = (
        t.vectors(table, "*", "image_embedding", 32, zeros=True)
        for table in ("saved_searches", "articles")
    )
    return candidates(distance_fn("s.v", "a.v"), *subqueries)


def by_column(
    column_name: str, valid_condition: str, distance_fn, where: str = "true"
) -> str:
    subqueries = (
        f"(SELECT *, {column_name} AS v FROM {table} WHERE {valid_condition})"
        for table in ("saved_searches", "articles")
    )
    return candidates(f"round({distance_fn('s.v', 'a.v')}, 9)", *subqueries, where)


def validate_and_compute_recall(
    data_dir: str,
    results,
    sql: str,
    page_size="10",
    offset="0",
    *,
    full_pages: bool = True,
) -> float:
    """Validate ``results(search, article, rank, distance)`` and return recall, counting distance ties as hits.

    Every result must be a valid candidate with the correct distance, and ranks must follow the exact
    order without gaps. With ``full_pages``, each page must have as many rows as the exact page.
    """
    ranked_sql = f"""
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY distance, article_id) AS place,
                rank() OVER (PARTITION BY search_id ORDER BY distance) <= {offset} + {page_size} AS is_near,
                place > {offset} AND place <= {offset} + {page_size} AS is_exact
            FROM ({sql})
        )
        SELECT search_id, place, is_exact, is_near, distance, reported, rank
        FROM ranked LEFT JOIN found f(search_id, article_id, rank, reported) USING (search_id, article_id)
        WHERE is_exact OR rank IS NOT NULL ORDER BY search_id, place"""
    expected_ranks = defaultdict(list)
    actual_ranks = defaultdict(list)
    num_hits = 0
    for (
        search_id,
        exact_rank,
        is_exact,
        is_hit,
        distance,
        reported_distance,
        rank,
    ) in collect_rows(run_sql(data_dir, ranked_sql, found=results)):
        if is_exact:
            expected_ranks[search_id].append(exact_rank)
        if rank:
            assert same_value(reported_distance, distance) and rank <= exact_rank
            actual_ranks[search_id].append(rank)
            num_hits += is_hit
    assert sum(map(len, actual_ranks.values())) == len(results)
    expected_prefixes = {
        search_id: expected_ranks[search_id][: len(ranks)]
        for search_id, ranks in actual_ranks.items()
    }
    assert actual_ranks == (expected_ranks if full_pages else expected_prefixes)
    return num_hits / sum(map(len, expected_ranks.values()))


@pytest.fixture(scope="module")
def embeddings(sample_dir) -> tuple[np.ndarray, np.ndarray]:
    keys, vectors = zip(
        *collect_rows(
            run_sql(sample_dir, f"SELECT article_id, v FROM {t.ARTICLES} ORDER BY 1")
        )
    )
    return np.array(keys), np.array(vectors)


FAST_COSINE = "round(list_cosine_distance(s.v, a.v), 9)"
ARTICLES_AS_SEARCHES = t.vectors("articles", "article_id AS search_id, tenant_id")

RECALL_CASES = {
    "ivf_search": (candidates(), 0.8),
    "ivf_filtered_search": (candidates(where="published AND lang = 'ja'"), 0.75),
    "ivf_half_l2_search": (image_candidates_sql(t.l2), 0.75),
    "ivf_inner_product_search": (candidates(t.negated_dot("s.v", "a.v")), 0.7),
    "ivf_hamming_search": (
        by_column("fingerprint", t.is_bits("fingerprint"), t.hamming),
        0.7,
    ),
    "hnsw_search": (candidates(), 0.9),
    "hnsw_index_update": (
        candidates(articles=t.vectors(t.ARTICLES_AFTER_CHANGES, "article_id")),
        0.9,
    ),
    "hnsw_filtered_search": (candidates(where="published AND lang = 'en'"), 0.9),
    "hnsw_half_l1_search": (image_candidates_sql(t.l1), 0.9),
    "hnsw_jaccard_search": (
        by_column("fingerprint", t.is_bits("fingerprint"), t.jaccard),
        0.9,
    ),
    "similar_to_all_approx": (
        candidates(FAST_COSINE, ARTICLES_AS_SEARCHES, where="search_id <> article_id"),
        0.9,
    ),
    "similar_in_tenant_approx": (
        candidates(
            FAST_COSINE,
            ARTICLES_AS_SEARCHES,
            where="search_id <> article_id AND s.tenant_id = a.tenant_id",
        ),
        0.9,
    ),
    "passage_neighbors_approx": (
        candidates(
            FAST_COSINE, t.vectors("passages", "DISTINCT passage_id AS search_id")
        ),
        0.9,
    ),
}


@pytest.mark.parametrize("name", RECALL_CASES)
def test_approximate_search_meets_recall_at_10_target(spark, sample_dir, name):
    sql, min_recall = RECALL_CASES[name]
    assert (
        validate_and_compute_recall(
            sample_dir, JOBS[name](spark, sample_dir).toArrow(), sql
        )
        >= min_recall
    )


def test_all_index_types_support_filtered_pagination(spark, sample_dir):
    result_df = indexing.indexed_search_options(spark, sample_dir).cache()
    dense_sql = candidates(where="published AND distance < 0.4")
    sparse_sql = by_column(
        "keywords",
        t.HAS_KEYWORDS,
        t.sparse_cosine,
        "published AND round(1 - distance, 9) >= 0.05",
    )
    for kind, sql in (
        ("lists", dense_sql),
        ("graph", dense_sql),
        ("sparse", sparse_sql),
    ):
        page_df = result_df.filter(f"index_kind = '{kind}'").select(
            "search_id", "article_id", "rank", "distance"
        )
        assert (
            validate_and_compute_recall(
                sample_dir, page_df.toArrow(), sql, "20", "5", full_pages=False
            )
            >= 0.8
        )
    titles = dict(
        collect_rows(run_sql(sample_dir, "SELECT article_id, title FROM articles"))
    )
    for row in result_df.collect():
        assert row.title == titles[row.article_id] and same_value(
            row.similarity, 1 - row.distance
        )
    result_df.unpersist()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_indexed_requests_return_full_pages_and_unindexed_requests_are_exact(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    result_df = serving.serve_indexed_requests(
        spark, data_dir, str(tmp_path / "out"), index_dir=str(tmp_path)
    )
    indexed_condition = " OR ".join(
        f"by_column = '{c.name}' AND metric = '{m}'"
        for c, m in serving.INDEXED_METRICS.items()
    )
    subqueries = (
        serving_sql.candidates(call, *serving_sql.COLUMNS)
        for call in ("nearest", "withinDistance")
    )
    request_logs = {
        "search_requests": (" UNION ALL ".join(subqueries), indexed_condition),
        "related_requests": (serving_sql.RECORD_CANDIDATES, "metric = 'cosine'"),
    }
    for log_name, (sql, has_index) in request_logs.items():
        for is_indexed, min_recall in ((True, 0.9), (False, 1)):
            page = result_df.filter(
                f"request_log = '{log_name}' AND indexed = {is_indexed}"
            )
            page = page.select("request_id", "article_id", "rank", "distance").toArrow()
            candidates_sql = f"SELECT *, request_id AS search_id FROM ({sql}) WHERE ({has_index}) = {is_indexed}"
            assert (
                validate_and_compute_recall(
                    data_dir, page, candidates_sql, "page_size", "skipped"
                )
                >= min_recall
            )
    assert {
        row.request_log
        for row in Table(spark, str(tmp_path / "out/rejected")).read().collect()
    } == request_logs.keys()
    assert Table(spark, str(tmp_path / "fingerprint/entries")).version == 1


def test_graph_build_links_every_article_to_near_neighbors_in_same_shard(
    spark, sample_dir, embeddings
):
    nodes = {
        node.article_id: node
        for node in indexing.hnsw_index_build(spark, sample_dir).collect()
    }
    unit_vectors = dict(zip(embeddings[0].tolist(), normalize_rows(embeddings[1])))
    edge_counts = Counter()
    assert nodes.keys() == unit_vectors.keys()
    for key, node in nodes.items():
        assert len(set(node.neighbor_ids) - {key}) == 16
        assert {nodes[neighbor_id].shard_id for neighbor_id in node.neighbor_ids} == {
            node.shard_id
        }
        edge_counts.update(
            unit_vectors[key] @ unit_vectors[neighbor_id] > 0.2
            for neighbor_id in node.neighbor_ids
        )
    assert edge_counts[True] > 0.9 * edge_counts.total()


def test_indexed_radius_search_has_high_recall_and_no_false_positives(
    spark, sample_dir
):
    expected = {
        row[:2]
        for row in collect_rows(run_sql(sample_dir, searches_sql.WITHIN_DISTANCE_JOIN))
    }
    actual = {
        row[:2] for row in collect_rows(indexing.ivf_within_distance(spark, sample_dir))
    }
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_ivf_centroids_are_nearly_converged(spark, sample_dir, embeddings):
    _, centroids, sizes, mean_distances = zip(
        *sorted(collect_rows(indexing.ivf_index_build(spark, sample_dir)))
    )
    unit_vectors = normalize_rows(embeddings[1])
    distances = 1 - unit_vectors @ np.array(centroids).T
    assignments = distances.argmin(axis=1)
    total_distance = distances.min(axis=1).sum()
    assert len(sizes) >= 90 and np.bincount(assignments).tolist() == list(sizes)
    assert np.dot(sizes, mean_distances) == pytest.approx(total_distance)
    new_centroids = normalize_rows(
        np.array(
            [unit_vectors[assignments == i].mean(axis=0) for i in range(len(sizes))]
        )
    )
    assert (1 - unit_vectors @ new_centroids.T).min(
        axis=1
    ).sum() >= 0.9 * total_distance


def test_recall_increases_with_probes_and_is_at_least_scan_fraction(spark, sample_dir):
    probes, _, recalls, scan_fractions = zip(
        *sorted(collect_rows(indexing.ivf_recall_curve(spark, sample_dir)))
    )
    assert (
        probes == (1, 2, 5, 10, 20, 50, 100) and recalls[-1] == scan_fractions[-1] == 1
    )
    assert list(recalls) == sorted(recalls) and list(scan_fractions) == sorted(
        scan_fractions
    )
    assert recalls[3] >= max(0.8, scan_fractions[3])


@pytest.mark.parametrize(
    ("job", "rows", "apart", "radius"),
    [
        (related.radius_pairs_approx, t.ARTICLES, "list_distance(a.v, b.v)", 0.35),
        (
            related.jaccard_pairs_approx,
            "(SELECT *, fingerprint::BIT AS v FROM articles)",
            t.jaccard("a.v", "b.v"),
            0.2,
        ),
    ],
    ids=["radius", "jaccard"],
)
def test_approximate_pairs_have_high_recall_and_no_false_positives(
    spark, sample_dir, job, rows, apart, radius
):
    sql = f"""
        SELECT a.article_id, b.article_id, round({apart}, 9) AS distance
        FROM {rows} a JOIN {rows} b ON a.article_id < b.article_id WHERE distance < {radius}"""
    expected = {row[:2]: row[2] for row in collect_rows(run_sql(sample_dir, sql))}
    actual = {row[:2]: row[2] for row in collect_rows(job(spark, sample_dir))}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=2e-9)
    missed_distances = [expected[pair] for pair in expected.keys() - actual.keys()]
    assert all(missed_distances) and len(missed_distances) <= 0.1 * np.count_nonzero(
        list(expected.values())
    )


def test_distance_quantiles(spark, sample_dir, embeddings):
    search_ids, vectors = zip(*collect_rows(run_sql(sample_dir, f"FROM {t.SEARCHES}")))
    distances = dict(
        zip(
            search_ids,
            1 - normalize_rows(np.array(vectors)) @ normalize_rows(embeddings[1]).T,
        )
    )
    actual = collect_rows(retrieval.distance_quantiles(spark, sample_dir))
    assert len(actual) == 5 * len(search_ids)
    for search_id, per_mille, count, estimate in actual:
        assert count == len(distances[search_id])
        expected = np.quantile(
            distances[search_id], per_mille / 1000, method="inverted_cdf"
        )
        assert estimate == pytest.approx(expected, abs=1e-6)
