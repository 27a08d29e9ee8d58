"""Tests that models outperform simple baselines on held-out data without data leakage."""

import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfpulse.plans import half_year, models
from shelfpulse.plans.models import recommendations
from shelfpulse.sources.workspace import materialize
from tests.building import at, download, oid, version, view
from tests.comparing import query_rows, assert_results_equal, sorted_rows

USER_DOWNLOADS_SQL = """
    SELECT user_id, cuid, min(day) < DATE '2024-12-01' FROM download_facts
    WHERE user_id IS NOT NULL AND cuid IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
SHARES = ["browse_share", "detail_share", "collection_share"]


def copy_data_before(data_dir, target_dir, cutoff):
    """Copy page views and downloads from before the cutoff and return the target directory."""
    for table_name, time_col in (("page_views", "ts"), ("downloads", "timestamp")):
        table = pq.read_table(
            Path(data_dir, f"{table_name}.parquet"), filters=pc.field(time_col) < cutoff
        )
        pq.write_table(table, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def checked_recommendations(spark, data_dir):
    """Validate recommendations and return each user's training, holdout and recommended objects."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    user_recs = defaultdict(list)
    for user, cuid, is_train in query_rows(USER_DOWNLOADS_SQL, data_dir):
        (train if is_train else holdout)[user].add(cuid)
    for user, cuid, score, rank in sorted_rows(
        half_year.recommend_objects(spark, data_dir)
    ):
        user_recs[user].append((-score, cuid, rank))
    known_items = set().union(*train.values())
    assert user_recs.keys() <= train.keys()
    for user, downloaded in train.items():
        expected_count = min(10, len(known_items) - len(downloaded))
        assert [rank for *_, rank in sorted(user_recs[user])] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {cuid for _, cuid, _ in user_recs[user] if cuid in known_items}
                - downloaded
            )
            == expected_count
        )
    return (
        train,
        holdout,
        {user: {cuid for _, cuid, _ in rows} for user, rows in user_recs.items()},
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_recommendations_outperform_popularity_baseline(spark, request, folder):
    train, holdout, recommended = checked_recommendations(
        spark, request.getfixturevalue(folder)
    )
    user_counts = Counter(cuid for downloaded in train.values() for cuid in downloaded)
    popular_items = sorted(user_counts, key=lambda cuid: (-user_counts[cuid], cuid))
    eval_users = train.keys() & holdout.keys()
    hits = sum(bool(recommended[user] & holdout[user]) for user in eval_users)
    baseline_hits = sum(
        not holdout[user].isdisjoint(
            [cuid for cuid in popular_items if cuid not in train[user]][:10]
        )
        for user in eval_users
    )
    assert hits > 1.3 * baseline_hits


def test_recommends_remaining_objects_when_user_downloaded_nearly_all(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(recommendations, "SHARED_PLACES", 50)
    items_by_user = {
        oid(1): range(200),
        oid(2): range(197),
        oid(3): range(150),
        oid(4): [199],
    }
    rows = [
        download(f"c{n:03}", user)
        for user, items in items_by_user.items()
        for n in items
    ]
    incomplete_rows = [
        download(None, oid(5)),
        download("c000", None),
        download("undated", oid(4), None),
    ]
    *_, recommended = checked_recommendations(
        spark, tables(downloads=rows + incomplete_rows)
    )
    assert recommended[oid(2)] == {"c197", "c198", "c199"}


def test_recommendations_use_single_user_cooccurrences(spark, tables):
    # Within each of the two clusters, every pair of objects shares exactly one user.
    pairs = [
        pair
        for cluster in "ab"
        for pair in combinations([f"{cluster}{n}" for n in range(25)], 2)
    ]
    rows = [
        download(cuid, oid(user)) for user, pair in enumerate(pairs) for cuid in pair
    ]
    recs = models.recommend_objects(
        spark, tables(downloads=rows), tastes=2, rounds=10
    ).collect()
    assert len(recs) == 10 * len(pairs)
    assert all(row.cuid[0] == pairs[int(row.user_id[8:], 16)][0][0] for row in recs)


def test_recommendations_do_not_materialize_dense_item_cluster_matrix(
    spark, tables, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    rows = [download(f"c{n:03}", oid(n // 2)) for n in range(400)]
    assert (
        models.recommend_objects(spark, tables(downloads=rows), rounds=0).count()
        == 2000
    )
    assert max(df.count() for df in materialized_dfs) <= 2 * len(rows)


def test_user_cluster_scores_are_aggregated_without_extra_shuffle(spark, capsys):
    interactions_df = materialize(
        spark.range(60).selectExpr("id % 7 AS basket", "id % 11 AS item")
    )
    user_ids_df = spark.range(7).selectExpr("id AS basket", "string(id) AS user_id")
    recommendations._fit_clusters(
        interactions_df, user_ids_df, tastes=2, rounds=1
    ).explain()
    post_join_plan, _ = capsys.readouterr().out.split("Join", 1)
    assert "HashAggregate" in post_join_plan and "Exchange" not in post_join_plan


def test_recommendations_ignore_downloads_after_cutoff(spark, sample_dir, tmp_path):
    truncated_dir = copy_data_before(sample_dir, tmp_path, at("2024-12-01"))
    full_df = half_year.recommend_objects(spark, sample_dir)
    assert_results_equal(half_year.recommend_objects(spark, truncated_dir), full_df)


@pytest.mark.parametrize(
    ("folder", "accuracy"), [("sample_dir", 0.5), ("large_sample_dir", 0.7)]
)
def test_suggested_topics_meet_accuracy_threshold(spark, request, folder, accuracy):
    labelled_pdf = (
        half_year.suggest_topics(spark, request.getfixturevalue(folder))
        .toPandas()
        .dropna()
    )
    assert (labelled_pdf.label == labelled_pdf.predicted).mean() >= accuracy
    assert labelled_pdf.label.value_counts(normalize=True).max() < accuracy


def test_topics_are_suggested_for_all_objects_outside_training_set(spark, awkward_dir):
    labels_sql = """
        SELECT cuid, list_filter(topics, lambda id: map_contains(topic_names, id))[1] AS label,
            (label IS NOT NULL AND created_on < DATE '2025-01-01') IS TRUE
        FROM current_objects LEFT JOIN id_times USING (_id), names"""
    objects = query_rows(labels_sql, awkward_dir)
    suggestions = sorted_rows(
        half_year.suggest_topics(spark, awkward_dir, train_before=date(2025, 1, 1))
    )
    assert [row[:2] for row in suggestions] == [
        row[:2] for row in objects if not row[2]
    ]
    train_labels = {label for _, label, is_train in objects if is_train}
    assert all(
        predicted in train_labels and 0 <= confidence <= 1
        for *_, predicted, confidence in suggestions
    )


def test_suggested_topic_defaults_to_majority_class_without_text(spark, tables):
    topics = [{"_id": name, "kind": "topic"} for name in "ab"]
    train_rows = [
        version(f"c{n}", _id=oid(n, at("2020-01-01")), topics=["gone", None, topic])
        for n, topic in enumerate("abb")
    ]
    data_dir = tables(learning_objects=[*train_rows, version("new")], lookups=topics)
    assert sorted_rows(
        half_year.suggest_topics(spark, data_dir).drop("confidence")
    ) == [("new", None, "b")]


def test_suggested_topics_use_rarest_term_in_large_vocabulary(spark, tables):
    common_text = " ".join(f"w{n}" for n in range(120_000))
    train_rows = [
        version(t, topics=[t], description=f"{common_text} only{t}") for t in "ab"
    ]
    test_rows = [version(f"new-{t}", name=f"only{t}") for t in "ab"]
    data_dir = tables(
        learning_objects=train_rows + test_rows,
        lookups=[{"_id": t, "kind": "topic"} for t in "ab"],
    )
    suggestions = sorted_rows(models.suggest_topics(spark, data_dir).drop("label"))
    assert suggestions == [(f"new-{t}", t, pytest.approx(2 / 3)) for t in "ab"]


def test_no_topic_is_suggested_without_training_data(spark, tables):
    data_dir = tables(learning_objects=[version("c1")])
    assert sorted_rows(half_year.suggest_topics(spark, data_dir)) == [
        ("c1", None, None, 0.0)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_download_propensity_meets_auc_threshold_and_is_calibrated(
    spark, request, folder
):
    scored_pdf = half_year.download_propensity(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    positives = scored_pdf.downloaded.sum()
    negatives = (~scored_pdf.downloaded).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.downloaded].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert roc_auc > 0.65
    assert abs(scored_pdf.probability.mean() - scored_pdf.downloaded.mean()) < 0.05


def test_download_propensity_scores_every_signed_in_holdout_view(spark, awkward_dir):
    holdout_sql = """
        SELECT event_id, cuid, EXISTS (
            FROM download_facts d WHERE d.user_id = v.user_id AND d.cuid = v.cuid
                AND timestamp BETWEEN ts AND ts + INTERVAL 30 MINUTE)
        FROM views v WHERE cuid IS NOT NULL AND user_id IS NOT NULL AND day >= DATE '2025-01-15'"""
    scored_rows = sorted_rows(half_year.download_propensity(spark, awkward_dir))
    assert [row[:3] for row in scored_rows] == query_rows(holdout_sql, awkward_dir)
    assert all(0 <= row[3] <= 1 for row in scored_rows)


def test_download_propensity_does_not_leak_future_data(spark, sample_dir, tmp_path):
    truncated_dir = copy_data_before(sample_dir, tmp_path, at("2025-02-04T15:00"))
    truncated_df = half_year.download_propensity(spark, truncated_dir)
    full_df = half_year.download_propensity(spark, sample_dir).join(
        truncated_df, "event_id", "left_semi"
    )
    assert_results_equal(
        truncated_df.select("event_id", "probability"),
        full_df.select("event_id", "probability"),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    visitors_pdf = (
        models.visitor_segments(spark, data_dir).toPandas().sort_values("visitor_id")
    )
    shares_sql = """
        SELECT visitor_id, avg((section = 'browse')::INT), avg((section = 'detail')::INT),
            avg((section = 'collection')::INT)
        FROM views WHERE visitor_id IS NOT NULL GROUP BY visitor_id"""
    np.testing.assert_allclose(
        visitors_pdf[["visitor_id", *SHARES]],
        query_rows(shares_sql, data_dir),
        rtol=1e-14,
    )
    features = visitors_pdf[SHARES]
    squared_errors = (
        features - features.groupby(visitors_pdf.segment).transform("mean")
    ) ** 2
    assert set(visitors_pdf.segment) == {0, 1, 2, 3}
    assert visitors_pdf.groupby(SHARES).segment.nunique().max() == 1
    assert (
        squared_errors.to_numpy().sum()
        <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 4])
def test_one_segment_per_visitor_profile_when_cardinality_is_low(spark, tables, kinds):
    urls = ["/browse"] * 500 + ["/details/a/b", "/c/net", None][: kinds - 1]
    data_dir = tables(
        page_views=[view(url, visitor_id=n) for n, url in enumerate(urls)]
    )
    assert (
        models.visitor_segments(spark, data_dir).select("segment").distinct().count()
        == kinds
    )


@pytest.mark.parametrize(
    ("folder", "error"), [("sample_dir", 0.95), ("large_sample_dir", 0.6)]
)
def test_forecast_outperforms_mean_baseline(spark, request, folder, error):
    data_dir = request.getfixturevalue(folder)
    daily_pdf = half_year.forecast_daily_views(spark, data_dir).toPandas()
    counts_sql = "SELECT section, count(*) FROM views WHERE day BETWEEN '{}' AND '{}' GROUP BY section"
    train_counts = dict(
        query_rows(counts_sql.format("2024-09-02", "2025-02-02"), data_dir)
    )
    holdout_counts = dict(
        query_rows(counts_sql.format("2025-02-03", "2025-03-02"), data_dir)
    )
    assert (
        len(daily_pdf) == 112
        and daily_pdf.groupby("section").actual.sum().to_dict() == holdout_counts
    )
    baseline_error = (
        (daily_pdf.actual - daily_pdf.section.map(train_counts) / 154).abs().sum()
    )
    assert (daily_pdf.actual - daily_pdf.forecast).abs().sum() <= error * baseline_error


def test_forecast_captures_weekly_seasonality_despite_anomalies(spark, tables):
    days = [at("2024-09-02") + timedelta(days=n) for n in range(182)]
    regular_views = [
        view("/browse", day)
        for day in days
        for _ in range(20 if day.weekday() < 5 else 5)
    ]
    spike_views = [view("/browse", at("2025-01-29")) for _ in range(2000)]
    dirty_views = [
        view("/browse", at("1970-01-01")),
        view(None, days[-1]),
        *regular_views[:500],
    ]
    forecast = sorted_rows(
        half_year.forecast_daily_views(
            spark, tables(page_views=regular_views + spike_views + dirty_views)
        )
    )
    assert sum(actual for _, _, actual, _ in forecast) == 4 * (5 * 20 + 2 * 5) + 1
    assert all(abs(actual - predicted) <= 1 for _, _, actual, predicted in forecast)


def test_forecast_does_not_leak_future_data(spark, sample_dir, tmp_path):
    truncated_df = half_year.forecast_daily_views(
        spark, copy_data_before(sample_dir, tmp_path, at("2025-02-03"))
    )
    full_df = half_year.forecast_daily_views(spark, sample_dir)
    assert_results_equal(truncated_df.drop("actual"), full_df.drop("actual"))


@pytest.mark.parametrize("name", models.__all__)
def test_models_run_on_empty_tables(spark, empty_dir, name):
    rows = sorted_rows(getattr(models, name)(spark, empty_dir))
    assert [row[2:] for row in rows] == (
        [(0, 0.0)] * 112 if name == "forecast_daily_views" else []
    )
