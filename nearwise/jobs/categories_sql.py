"""DuckDB SQL equivalents of the jobs in ``nearwise.jobs.categories``."""

from nearwise.jobs import sql_terms as t

_CATEGORY_CENTROID_DISTANCES = f"""
    SELECT c.category, article_id, a.category AS article_category, {t.cosine("c.v", "a.v")} AS distance
    FROM {t.CATEGORY_MEANS} c, {t.ARTICLES} a WHERE {t.non_zero("c.v")}"""

CATEGORY_REPRESENTATIVES = f"""
    SELECT category, article_id, article_category, rank, distance
    FROM {t.top_n_per_group(_CATEGORY_CENTROID_DISTANCES, "category", "distance, article_id")}"""


def _assign_clusters(step: int) -> str:
    pairs_sql = f"SELECT article_id, c.category, a.v, {t.l2('a.v', 'c.v')} AS distance FROM points a, centroids_{step} c"
    return t.top_n_per_group(pairs_sql, "article_id", "distance, category", 1)


_LLOYD_STEPS = ", ".join(f"""centroids_{step + 1} AS MATERIALIZED (
        SELECT category, coalesce(moved.v, c.v) AS v
        FROM centroids_{step} c LEFT JOIN {t.aggregate_vectors(_assign_clusters(step), "category")} moved USING (category)
    )""" for step in range(10))

REFINE_CENTROIDS = f"""
    WITH points AS MATERIALIZED {t.vectors("articles", "article_id")},
    centroids_0 AS MATERIALIZED {t.CATEGORY_MEANS}, {_LLOYD_STEPS}
    SELECT article_id, category AS cluster_name, distance FROM {_assign_clusters(10)}"""

_NEIGHBOR_VOTES = f"""
    SELECT a.article_id, b.article_id AS voter_id, b.category, {t.cosine("a.v", "b.v")} AS distance
    FROM {t.ARTICLES} a JOIN {t.ARTICLES} b USING (tenant_id) WHERE a.category IS NULL AND b.category IS NOT NULL"""

NEIGHBOR_CATEGORY_VOTE = f"""
    WITH tallies AS (
        SELECT article_id, category AS choice, count(*) AS votes, min(rank) AS best_rank
        FROM {t.top_n_per_group(_NEIGHBOR_VOTES, "article_id", "distance, voter_id")} GROUP BY ALL
    )
    SELECT article_id, first(choice ORDER BY votes DESC, best_rank) AS predicted_category,
        coalesce(max(votes), 0)::INT AS n_votes, coalesce(sum(votes), 0)::INT AS n_voters
    FROM {t.ARTICLES} LEFT JOIN tallies USING (article_id) WHERE category IS NULL GROUP BY article_id"""

_TRAINING_FILTER = "updated_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'"

_TRAINING_VECTORS = f"(SELECT category, {t.unit('v')} AS v FROM {t.ARTICLES} WHERE category IS NOT NULL AND {_TRAINING_FILTER})"

_PREDICTION_CANDIDATES = f"""
    SELECT article_id, a.category, c.category AS predicted_category, {t.cosine("a.v", "c.v")} AS distance
    FROM {t.ARTICLES} a
    LEFT JOIN (SELECT * FROM {t.aggregate_vectors(_TRAINING_VECTORS, "category")} WHERE {t.non_zero("v")}) c ON true
    WHERE a.category IS NOT NULL AND NOT {_TRAINING_FILTER}"""

CENTROID_CLASSIFIER_REPORT = f"""
    SELECT category, predicted_category, count(*) AS n_articles,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
    FROM {t.top_n_per_group(_PREDICTION_CANDIDATES, "article_id", "distance, predicted_category", 1)} GROUP BY category, predicted_category"""
