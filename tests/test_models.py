"""Model tests: accuracy on held-out data, data leakage, and insufficient training data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from repotide.models import bots, forecast, outcomes, recommender, rhythms
from repotide.plans import learning
from repotide.plans.catalog import QUERIES
from repotide.plans.learning import FORECAST_ORIGIN, SPLIT_AT
from repotide.plans.sql import load_statement
from repotide.schemas import COMMITS, PULL_REQUESTS, REVIEWS
from repotide.sources.store import open_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NEW_YEAR,
    at,
    commit,
    open_duckdb,
    make_df,
    pr,
    review,
    rows,
    write_export,
)

MODEL_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == learning.__name__
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def sample(spark, data_dir):
    return open_tables(spark, f"{data_dir}/sf0.01")


def table(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    positives = int(labels.sum())
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_merge_probabilities_beat_historical_rate_baseline(spark, folder):
    predictions = table(learning.predict_merge(spark, folder))
    baseline_rate, holdout_count = (
        open_duckdb(folder)
        .sql(
            "SELECT avg((merged_at IS NOT NULL)::INT) FILTER (created_at < '2025-07-01'),"
            " count(*) FILTER (created_at >= '2025-07-01') FROM pull_requests"
        )
        .fetchall()[0]
    )
    assert len(predictions) == holdout_count
    assert predictions.probability.between(0, 1).all()
    assert roc_auc(predictions.merged, predictions.probability) >= 0.65
    brier_score = ((predictions.probability - predictions.merged) ** 2).mean()
    assert brier_score < ((baseline_rate - predictions.merged) ** 2).mean()


def test_lead_time_predictions_beat_historical_median_baseline(spark, folder):
    predictions = table(learning.predict_lead_time(spark, folder))
    baseline_median, holdout_count = (
        open_duckdb(folder)
        .sql(
            "SELECT median(epoch(merged_at) - epoch(created_at)) FILTER (merged_at < '2025-07-01'),"
            " count(*) FILTER (created_at >= '2025-07-01')"
            " FROM pull_requests WHERE merged_at >= created_at"
        )
        .fetchall()[0]
    )

    def log_mae(hours):
        return (np.log1p(hours) - np.log1p(predictions.actual_hours)).abs().mean()

    assert len(predictions) == holdout_count
    assert predictions.predicted_hours.between(0, math.inf, inclusive="left").all()
    assert log_mae(predictions.predicted_hours) <= 0.92 * log_mae(
        baseline_median / 3600
    )


def test_holdout_outcomes_do_not_leak_into_merge_model(sample, tmp_path):
    prs_df = sample.pull_requests
    is_holdout = F.col("created_at") >= F.lit(SPLIT_AT)
    masked_df = prs_df.withColumns(
        {"merged_at": F.when(~is_holdout, F.col("merged_at")), "review_count": F.lit(0)}
    )
    original_scores, masked_scores = (
        [
            row[-1]
            for row in rows(outcomes.predict_merge(df, f"{tmp_path}/{name}", SPLIT_AT))
        ]
        for name, df in (("seen", prs_df), ("blind", masked_df))
    )
    assert masked_scores == pytest.approx(original_scores, abs=1e-6)


def test_saved_model_scores_unseen_repos_and_authors(spark, sample, tmp_path):
    outcomes.predict_merge(sample.pull_requests, f"{tmp_path}/model", SPLIT_AT)
    unseen_df = make_df(
        spark, PULL_REQUESTS, [pr(1, title="docs: x"), pr(2, title="WIP x")]
    )
    model = outcomes.OutcomeModel(spark, f"{tmp_path}/model")
    (_, docs_score), (_, wip_score) = rows(
        model.predict(unseen_df.drop("merged_at", "review_count")).select(
            "number", "estimate"
        )
    )
    assert 0 < wip_score < docs_score < 1


@pytest.mark.parametrize(
    ("past", "probability", "hours"),
    [([], 0.5, 0.0), ([pr(9, created=at(days=-400), merged=at(days=-399))], 1.0, 24.0)],
)
def test_insufficient_history_predicts_constant(
    spark, tmp_path, past, probability, hours
):
    prs_df = make_df(spark, PULL_REQUESTS, [*past, pr(1, merged=at(hours=2))])
    assert rows(outcomes.predict_merge(prs_df, f"{tmp_path}/a", SPLIT_AT)) == [
        ("o/a", 1, True, probability)
    ]
    assert rows(outcomes.predict_lead_time(prs_df, f"{tmp_path}/b", SPLIT_AT)) == [
        ("o/a", 1, 2.0, pytest.approx(hours))
    ]


def test_recommended_reviewers_are_eligible_and_beat_popularity_baseline(spark, folder):
    db = open_duckdb(folder)
    db.sql(load_statement("qualified")).create("qualified")
    history = defaultdict(Counter)
    for repo, reviewer, pr_count in db.sql(
        "SELECT repo, reviewer, count(DISTINCT number) FROM qualified WHERE reviewer <> 'unknown'"
        " AND submitted_at < '2025-07-01' AND created_at < '2025-07-01' GROUP BY ALL"
    ).fetchall():
        history[repo][reviewer] = pr_count
    actual_reviews = set(
        db.sql("SELECT repo, number, reviewer FROM qualified").fetchall()
    )
    recommended = defaultdict(list)
    for repo, number, rank, reviewer in rows(
        learning.recommend_reviewers(spark, folder)
    ):
        recommended[repo, number].append(reviewer)
        assert rank == len(recommended[repo, number])

    hits = baseline_hits = 0
    holdout_sql = "SELECT repo, number, author FROM pull_requests WHERE created_at >= '2025-07-01'"
    for repo, number, author in db.sql(holdout_sql).fetchall():
        candidates, names = set(history[repo]) - {author}, recommended.pop(
            (repo, number), []
        )
        assert len(set(names) & candidates) == len(names) == min(3, len(candidates))
        if names:
            most_active = min((-history[repo][name], name) for name in candidates)[1]
            hits += (repo, number, names[0]) in actual_reviews
            baseline_hits += (repo, number, most_active) in actual_reviews
    assert not recommended
    assert hits >= 1.1 * baseline_hits


def test_authors_usual_reviewer_ranks_above_most_active_reviewer(spark):
    before_split = at(days=-10)
    authors = {1: "ann", 2: "ann", 3: "eve", 4: "eve", 5: "eve", 6: "eve"}
    prs = [
        pr(number, author=author, created=before_split)
        for number, author in authors.items()
    ]
    prs += [
        pr(7, author="ann"),
        pr(8, author="new"),
        pr(9, author="cy"),
        pr(1, repo="o/other"),
    ]
    reviews = [
        review(number, "bob" if number < 3 else "cy", before_split)
        for number in authors
    ]
    reviews += [
        review(1, "unknown", before_split),
        review(1, "late", at(days=1)),
        review(7, "early", before_split),
    ]
    result_df = recommender.recommend_reviewers(
        make_df(spark, PULL_REQUESTS, prs),
        make_df(spark, REVIEWS, reviews),
        split_at=NEW_YEAR,
    )
    assert rows(result_df.drop("repo")) == [
        (7, 1, "bob"),
        (7, 2, "cy"),
        (8, 1, "cy"),
        (8, 2, "bob"),
        (9, 1, "bob"),
    ]


def test_forecast_beats_naive_last_week_baseline(spark, folder):
    weekly = open_duckdb(folder).sql(
        "SELECT repo, floor((epoch(committed_at) - epoch(DATE '2025-11-03')) / 604800), count(*)"
        " FROM commits GROUP BY ALL"
    )
    counts = Counter({(repo, week): count for repo, week, count in weekly.fetchall()})
    result = table(learning.forecast_weekly_commits(spark, folder))
    weeks = [(start - FORECAST_ORIGIN.date()).days / 7 for start in result.week_start]
    repos_with_history = {repo for repo, week in counts if week < 0}
    assert sorted(zip(result.repo, weeks, result.actual)) == sorted(
        (repo, week, counts[repo, week])
        for repo in repos_with_history
        for week in range(4)
    )

    def rmsle(predictions):
        return math.sqrt(
            ((np.log1p(predictions) - np.log1p(result.actual)) ** 2).mean()
        )

    assert result.forecast.between(0, math.inf, inclusive="left").all()
    assert rmsle(result.forecast) <= 0.9 * rmsle(
        [counts[repo, -1] for repo in result.repo]
    )


def test_future_commits_do_not_leak_into_forecast(sample):
    history_df = sample.commits.where(F.col("committed_at") < F.lit(FORECAST_ORIGIN))
    with_future, without_future = (
        rows(
            forecast.forecast_weekly_commits(commits_df, FORECAST_ORIGIN).drop("actual")
        )
        for commits_df in (sample.commits, history_df)
    )
    assert with_future == without_future


def test_forecast_handles_any_history_length(spark):
    def run_forecast(*active_weeks):
        days = [7 * week + day for week in active_weeks for day in range(3)]
        commits = [commit(day, FORECAST_ORIGIN + timedelta(days=day)) for day in days]
        result_df = forecast.forecast_weekly_commits(
            make_df(spark, COMMITS, commits), FORECAST_ORIGIN
        )
        return [row.forecast for row in result_df.collect()]

    assert run_forecast(-1, -2) == pytest.approx([4 ** (2 / 13) - 1] * 4, abs=1e-6)
    assert run_forecast(*range(-300, 0)) == pytest.approx([3] * 4, rel=0.03)
    assert run_forecast(-200) == [0] * 4
    assert run_forecast(-1, -2, *range(-300, -200)) != run_forecast(-1, -2)


def test_clustering_warns_when_max_iterations_is_reached(sample, tmp_path):
    with pytest.warns(UserWarning, match="max_iterations"):
        rhythms.cluster_work_rhythms(sample.commits, f"{tmp_path}/c", max_iterations=1)


def test_rhythm_clusters_are_cohesive_and_saved(spark, folder, tmp_path):
    commits_df = open_tables(spark, folder).commits
    result = table(rhythms.cluster_work_rhythms(commits_df, f"{tmp_path}/c")).set_index(
        "author"
    )
    hours = (
        open_duckdb(folder)
        .sql("SELECT author, hour(committed_at) AS hour FROM commits")
        .df()
    )
    counts = pd.crosstab(hours.author, hours.hour).loc[lambda df: df.sum(axis=1) >= 20]
    assert sorted(result.index) == sorted(counts.index)
    result = result.loc[counts.index]
    assert (result.commit_count == counts.sum(axis=1)).all()
    assert (result.peak_hour == counts.idxmax(axis=1)).all()
    assert result.cluster.between(0, 5).all()

    profiles = counts.div(result.commit_count, axis=0)
    centroids = profiles.groupby(result.cluster).mean()
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(result)), centroids.index.get_indexer(result.cluster)
    ]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).values.sum()
    )

    saved_clusters = pd.read_parquet(tmp_path / "c").sort_values("cluster")
    assert list(saved_clusters["size"]) == list(
        result.cluster.value_counts().sort_index()
    )
    assert np.allclose(np.stack(saved_clusters.centre), centroids.values)


def test_identical_rhythms_form_single_cluster(spark, tmp_path):
    commits = [
        commit(f"{name}{i}", at(hours=9), name) for name in "ab" for i in range(20)
    ]
    result_df = rhythms.cluster_work_rhythms(
        make_df(spark, COMMITS, commits), f"{tmp_path}/c"
    )
    assert rows(result_df) == [("a", 20, 9, 0), ("b", 20, 9, 0)]


def test_bot_scores_separate_tagged_from_untagged_accounts(spark, folder):
    result_df = learning.detect_untagged_bots(spark, folder)
    expected = open_duckdb(folder).sql(
        "SELECT reviewer, count(*) AS n, contains(lower(reviewer), '[bot]')"
        " FROM (SELECT DISTINCT * RENAME (pr_number AS number) FROM reviews)"
        " SEMI JOIN pull_requests USING (repo, number)"
        " WHERE submitted_at IS NOT NULL GROUP BY reviewer HAVING n >= 5"
    )
    assert rows(result_df.drop("bot_score")) == sorted(expected.fetchall())
    predictions = table(result_df)
    assert predictions.bot_score.between(0, 1).all()
    assert roc_auc(predictions.tagged, predictions.bot_score) >= 0.9


def test_bot_score_is_unchanged_when_tag_is_removed(sample):
    def score_reviewers(reviews_df):
        return table(
            bots.detect_untagged_bots(sample.pull_requests, reviews_df)
        ).set_index("reviewer")

    before = score_reviewers(sample.reviews)
    busiest_bot = before[before.tagged].distinct_reviews.idxmax()
    after = score_reviewers(
        sample.reviews.replace(busiest_bot, "plain-name", "reviewer")
    )
    assert not after.tagged["plain-name"]
    assert after.bot_score["plain-name"] == pytest.approx(
        before.bot_score[busiest_bot], abs=1e-6
    )
    assert after.bot_score["plain-name"] > 0.5


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_models_handle_empty_small_and_edge_case_tables(
    spark, data_dir, tmp_path, name
):
    assert rows(QUERIES[name](spark, write_export(tmp_path / "empty"))) == []
    edge_case_dir = write_export(
        tmp_path / "awkward", **generate_edge_case_tables(seed=2)
    )
    for input_dir in (edge_case_dir, f"{data_dir}/sf0.001"):
        assert table(QUERIES[name](spark, input_dir)).notna().all(axis=None)
