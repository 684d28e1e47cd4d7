"""Model tests: accuracy on holdout data and absence of data leakage."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, timestamp_seconds

from orderlake.models import queries
from orderlake.models.demand import forecast_demand
from orderlake.models.recommendations import recommend_products
from orderlake.models.repeat_purchase import predict_repeat_purchases
from orderlake.plain_sql import load_statements
from orderlake.sources.snapshot import Snapshot
from orderlake.storage.scratch import materialize
from tests.odd_shop import write_edge_case_snapshot
from tests.shop import (
    copy_snapshot_with_overrides,
    parse_utc,
    cost_row,
    gid,
    line,
    order,
    product,
    raw,
    read_rows,
    collect_sorted_rows,
    write_snapshot,
)
from tests.shuffles import capture_shuffle_metrics
from tests.sql_check import run_sql


@pytest.fixture(scope="module")
def ordinary(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


def replace_holdout_orders(source_dir, target_dir, holdout_days):
    """Copy a snapshot, replacing the last ``holdout_days`` of orders with one outlier order on the final day."""
    raw_orders = read_rows(source_dir, "raw_orders")
    timestamped_rows = [
        (parse_utc(json.loads(row["payload"])["processedAt"]), tuple(row.values()))
        for row in raw_orders
    ]
    max_ts = max(ts for ts, _ in timestamped_rows)
    training_rows = [
        row
        for ts, row in timestamped_rows
        if (max_ts.date() - ts.date()).days >= holdout_days
    ]
    outlier_order = order(
        "new", 2, [line(1, 3, quantity=9999)], time=max_ts.isoformat()
    )
    return copy_snapshot_with_overrides(
        source_dir, target_dir, raw_orders=[*training_rows, raw(outlier_order)]
    )


def assert_nearly_equal(actual, expected):
    assert actual and actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_segments_have_low_within_cluster_variance(spark, ordinary):
    customers = queries.customer_segments(spark, ordinary).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    distances = np.stack(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(points)), segments].sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("totals", [["5", "5"], ["5", "5", "-9"]])
def test_identical_customers_share_a_segment_in_small_datasets(spark, tmp_path, totals):
    snapshot_dir = write_snapshot(
        tmp_path,
        raw_orders=[raw(order(n, n, total=total)) for n, total in enumerate(totals)],
    )
    segments = collect_sorted_rows(
        queries.customer_segments(spark, snapshot_dir), "revenue", "segment"
    )
    assert len(segments) == len(totals)
    assert (
        len(set(segments))
        == len({segment for _, segment in segments})
        == len(set(totals))
    )


def auc_and_calibration_error(predictions_df):
    customers = predictions_df.toPandas()
    num_positives = customers.reordered.sum()
    num_negatives = (~customers.reordered).sum()
    auc = (
        customers.probability.rank()[customers.reordered].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    return auc, abs(customers.probability.mean() - customers.reordered.mean())


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, ordinary):
    auc, calibration_error = auc_and_calibration_error(
        queries.repeat_purchase_model(spark, ordinary)
    )
    assert auc >= 0.75 and calibration_error <= 0.1


def test_repeat_purchase_model_is_calibrated_with_short_history(spark, data_dir):
    """The AUC thresholds are lower because a short history gives less signal per customer."""
    orders_df = materialize(
        Snapshot(spark, data_dir / "sf0.1").orders("customer_gid", "processed_at")
    )
    for history_days, min_auc in {175: 0.68, 200: 0.69, 300: 0.74}.items():
        recent_df = orders_df.where(
            f"datediff(date '2026-03-31', processed_at) < {history_days}"
        )
        auc, calibration_error = auc_and_calibration_error(
            predict_repeat_purchases(recent_df)
        )
        assert auc >= min_auc and calibration_error <= 0.1, history_days


def test_repeat_purchase_model_has_no_holdout_leakage(spark, odd, tmp_path):
    order_dates = defaultdict(list)
    for row in run_sql(load_statements()["stg_orders"], odd).to_pylist():
        order_dates[row["customer_gid"]].append(row["processed_at"].date())
    cutoff = max(map(max, order_dates.values())) - timedelta(days=90)
    training_dates = {
        customer: [day for day in dates if day <= cutoff]
        for customer, dates in order_dates.items()
        if customer is not None
    }
    predictions_df = queries.repeat_purchase_model(spark, odd)
    assert collect_sorted_rows(predictions_df.drop("probability")) == sorted(
        (
            customer,
            len(dates),
            (cutoff - max(dates)).days,
            max(order_dates[customer]) > cutoff,
        )
        for customer, dates in training_dates.items()
        if dates
    )
    perturbed_df = queries.repeat_purchase_model(
        spark, replace_holdout_orders(odd, tmp_path, 90)
    )
    assert_nearly_equal(
        *(
            collect_sorted_rows(df, "customer_gid", "probability")
            for df in (predictions_df, perturbed_df)
        )
    )


def test_demand_forecast_beats_flat_baseline(spark, data_dir):
    snapshot = Snapshot(spark, data_dir / "sf0.1")
    lines_df = materialize(
        snapshot.lines("processed_at", "product_gid", "quantity", outer=True)
    )
    for end_date in ("2026-03-31", "2026-01-20", "2025-12-09"):
        history_df = lines_df.where(f"to_date(processed_at) <= '{end_date}'")
        forecast = forecast_demand(
            history_df, snapshot.products("product_gid", "product_type")
        ).toPandas()
        absolute_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
        assert (
            absolute_error
            <= 0.95 * (forecast.baseline_units - forecast.actual_units).abs().sum()
        ), end_date


def test_demand_forecast_has_no_holdout_leakage(spark, odd, tmp_path):
    cutoff = parse_utc("2026-03-29").date() - timedelta(days=28)
    units_by_type = defaultdict(Counter)
    for row in run_sql(load_statements()["sold_lines"], odd).to_pylist():
        if row["product_type"]:
            units_by_type[row["product_type"]][(row["order_day"] - cutoff).days] += (
                row["quantity"] or 0
            )
    forecast_df = queries.demand_forecast(spark, odd)
    assert collect_sorted_rows(forecast_df.drop("forecast_units")) == [
        (
            product_type,
            cutoff + timedelta(days=n),
            daily_units[n],
            sum(daily_units[-lag] for lag in range(28)) / 28,
        )
        for product_type, daily_units in sorted(units_by_type.items())
        if min(daily_units) <= 0
        for n in range(1, 29)
    ]
    perturbed_df = queries.demand_forecast(
        spark, replace_holdout_orders(odd, tmp_path, 28)
    )
    assert collect_sorted_rows(forecast_df.drop("actual_units")) == collect_sorted_rows(
        perturbed_df.drop("actual_units")
    )
    assert all(
        0 <= value < math.inf
        for value, in collect_sorted_rows(forecast_df, "forecast_units")
    )


def test_weekly_seasonality_is_robust_to_an_outlier_day(spark, tmp_path):
    def make_daily_order(day_offset):
        day = parse_utc("2026-01-05") + timedelta(days=day_offset)
        units = 50_000 if day_offset == 60 else 200 if day.weekday() >= 5 else 100
        return raw(
            order(
                day_offset,
                lines=[line(day_offset, quantity=units)],
                time=day.isoformat(),
            )
        )

    snapshot_dir = write_snapshot(
        tmp_path,
        raw_orders=map(make_daily_order, range(98)),
        raw_products=[raw(product(1))],
    )
    forecast = queries.demand_forecast(spark, snapshot_dir).toPandas()
    assert len(forecast) == 28 and forecast.forecast_units.tolist() == pytest.approx(
        forecast.actual_units.tolist()
    )


def test_unit_cost_model_beats_fixed_ratio_baseline(spark, ordinary):
    skus = (
        queries.unit_cost_model(spark, ordinary).toPandas().dropna(subset="known_cost")
    )
    known_costs = skus.known_cost.astype(float)
    assert (skus.predicted_cost - known_costs).abs().sum() <= 0.8 * (
        0.55 * skus.avg_price - known_costs
    ).abs().sum()


def test_known_cost_only_affects_predictions_for_other_skus(
    large_table_spark, odd, tmp_path
):
    snapshot_dir = copy_snapshot_with_overrides(
        odd, tmp_path, raw_erp_costs=[cost_row("SKU-1", "9.00", 1)]
    )
    prices = {
        row["sku"]: row["avg_price"]
        for row in run_sql(load_statements()["sku_cost_estimates"], odd).to_pylist()
    }
    predictions = {
        row.sku: row
        for row in queries.unit_cost_model(large_table_spark, snapshot_dir).collect()
    }
    assert {
        sku: pytest.approx(row.avg_price, abs=1e-6) for sku, row in predictions.items()
    } == {
        sku: float(price) for sku, price in prices.items() if sku and price is not None
    }
    assert predictions["SKU-1"].predicted_cost == 0.55 * predictions["SKU-1"].avg_price
    assert all(0 <= row.predicted_cost < math.inf for row in predictions.values())
    assert any(
        row.predicted_cost > 0.6 * row.avg_price > 0 for row in predictions.values()
    )


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, ordinary
):
    end_date = max(
        run_sql(load_statements()["fact_orders"], ordinary)["date_key"].to_pylist()
    )
    training_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for row in run_sql(load_statements()["sold_lines"], ordinary).to_pylist():
        if row["customer_gid"] is not None and row["product_key"]:
            (
                training_items
                if (end_date - row["order_day"]).days >= 90
                else holdout_items
            )[row["customer_gid"]].add(row["product_gid"])
    customer_counts = Counter(
        item for items in training_items.values() for item in items
    )
    by_popularity = sorted(
        customer_counts, key=lambda item: (-customer_counts[item], item)
    )
    recommendations = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(
        queries.product_recommendations(spark, ordinary)
    ):
        recommendations[customer].append(recommendation)

    hits = baseline_hits = 0
    assert recommendations.keys() == training_items.keys()
    for customer, items in training_items.items():
        eligible = [item for item in by_popularity if item not in items]
        ranks, products, scores = zip(*recommendations[customer])
        assert ranks == (1, 2, 3, 4, 5) and len(set(products) & set(eligible)) == 5
        assert list(scores) == sorted(scores, reverse=True)
        hits += bool(holdout_items[customer] & set(products))
        baseline_hits += bool(holdout_items[customer] & set(eligible[:5]))
    assert hits > 1.2 * baseline_hits


def test_recommendations_match_full_ranking_without_holdout_leakage(
    spark, odd, tmp_path
):
    snapshot = Snapshot(spark, replace_holdout_orders(odd, tmp_path, 90))
    lines_df = snapshot.lines("customer_gid", "processed_at", "product_gid", outer=True)
    full_ranking_df = recommend_products(
        lines_df, snapshot.products("product_gid"), count=100, held_out_days=90
    )
    assert (
        collect_sorted_rows(queries.product_recommendations(spark, odd))
        == collect_sorted_rows(full_ranking_df.where("rank_no <= 5"))
        != []
    )


def test_recommends_remaining_candidates_when_most_are_already_purchased(
    large_table_spark, tmp_path
):
    def make_order(customer_id, items, processed_at="2025-01-01T00:00:00Z"):
        return raw(
            order(
                f"{customer_id}-{processed_at}",
                customer_id,
                [line(f"{customer_id}-{item}", item) for item in items],
                time=processed_at,
            )
        )

    orders = [
        make_order(1, range(30)),
        make_order(2, [*range(28), 404]),
        make_order(None, [31]),
        make_order(2, [28, 32], "2026-01-01T00:00:00Z"),
    ]
    snapshot_dir = write_snapshot(
        tmp_path, raw_orders=orders, raw_products=[raw(product(n)) for n in range(40)]
    )
    assert collect_sorted_rows(
        queries.product_recommendations(large_table_spark, snapshot_dir),
        "customer_gid",
        "product_gid",
    ) == [
        (gid("Customer", 2), gid("Product", 28)),
        (gid("Customer", 2), gid("Product", 29)),
    ]


def test_candidate_shuffle_does_not_fan_out_by_purchased_products(large_table_spark):
    num_customers = 100
    items_per_customer = 40
    top_k = 40
    customer_id = floor(col("id") / items_per_customer)
    lines_df = large_table_spark.range(num_customers * items_per_customer).select(
        customer_id.cast("string").alias("customer_gid"),
        timestamp_seconds("id").alias("processed_at"),
        (customer_id % 2 * items_per_customer + col("id") % items_per_customer)
        .cast("string")
        .alias("product_gid"),
    )
    with capture_shuffle_metrics(large_table_spark) as shuffle_metrics:
        recommendations_df = recommend_products(
            lines_df, lines_df.select("product_gid").distinct(), top_k
        )
    assert (
        recommendations_df.join(
            lines_df, ["customer_gid", "product_gid"], "left_anti"
        ).count()
        == num_customers * top_k
    )
    assert 0 < shuffle_metrics.rows < 6 * num_customers * (items_per_customer + top_k)


@pytest.mark.parametrize(
    "model",
    [
        queries.customer_segments,
        queries.repeat_purchase_model,
        queries.demand_forecast,
        queries.unit_cost_model,
    ],
)
def test_empty_snapshot_produces_no_predictions(spark, tmp_path, model):
    assert model(spark, write_snapshot(tmp_path)).collect() == []
