"""Tests that models trained on weighted aggregates (cells) match models trained on row-level records."""

import random
from collections import Counter
from datetime import date
from statistics import fmean, pstdev

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import col, lit, spark_partition_id

from tests import brute_force as plain
from tests.builders import read_part_file_lines, make_profile, record, write_tables
from tests.compare import assert_same_rows
from tidebook import NothingToTrainOn, Period
from tidebook.defaults import (
    HORIZON,
    RECORD_TRAINING,
    TUNING_TRAINING,
    TUNING_VALIDATION,
)
from tidebook.functions.flows import FLOWS
from tidebook.models.cells import (
    roll_up_cells,
    record_rmse,
    aggregate_to_cells,
    build_training_cells,
)
from tidebook.models.encoding import ONE_HOT_FEATURES, PROFILE_FEATURES, FeatureSet
from tidebook.models.learners import TrainingSet
from tidebook.plans.basics import model_steps
from tidebook.plans.forecasts import comparison, forests, holdout, record_models
from tidebook.plans.quality import unusual
from tidebook.sources.records import StarSchema
from tidebook.sources.schemas import PROFILE_COLUMNS, TENOR_COLUMNS, YIELD_COLUMN

LABEL = FLOWS["purchase"]


def get_training_rows(data_dir, features, labels=(LABEL,), period=RECORD_TRAINING):
    return plain.complete(
        plain.filter_by_period(plain.fund(data_dir).joined, period),
        [*features.names, *labels],
    )


def filter_known_categories(rows, training_rows):
    known_values = {
        name: {row[name] for row in training_rows} for name in PROFILE_COLUMNS
    }
    return [
        row
        for row in rows
        if all(row[name] in known_values[name] for name in known_values)
    ]


@pytest.fixture
def forest_partitions(monkeypatch):
    """Target 300 records per partition and capture the input partition sizes of each random forest fit."""
    monkeypatch.setattr(
        "tidebook.models.learners._RECORDS_PER_PARTITION", 300, raising=False
    )
    partition_sizes = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        partition_sizes.append(
            [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return partition_sizes


def test_tree_trained_on_cells_matches_tree_trained_on_records(spark, tiny_dir):
    features = FeatureSet(
        numeric=("month", "weekday"), one_hot=("sex", "constellation")
    )
    star = StarSchema.read(spark, tiny_dir)
    training_set = TrainingSet.of_records(star, features, ["purchase"], RECORD_TRAINING)
    records_df = training_set.encode(
        star.records(RECORD_TRAINING).dropna(subset=[LABEL])
    )

    def fit_tree(df, **column_params):
        return DecisionTreeRegressor(maxDepth=3, **column_params).fit(df)

    cell_model = fit_tree(training_set.cells, labelCol="purchase", weightCol="n_rows")
    expected = (
        fit_tree(records_df, labelCol=LABEL)
        .transform(records_df)
        .select(LABEL, "prediction")
        .collect()
    )
    assert_same_rows(
        cell_model.transform(records_df).select(LABEL, "prediction"), expected
    )
    rmse = (
        cell_model.transform(training_set.cells).agg(record_rmse("purchase")).first()[0]
    )
    assert rmse == pytest.approx(
        plain.rmse(label - prediction for label, prediction in expected)
    )


def test_rolled_up_cells_match_direct_aggregation(spark, awkward_dir):
    star = StarSchema.read(spark, awkward_dir)
    fine_grained_df = aggregate_to_cells(
        star, star.profiled(PROFILE_COLUMNS), PROFILE_COLUMNS, list(FLOWS)
    )
    direct_df = build_training_cells(star, ONE_HOT_FEATURES, list(FLOWS), None)
    assert_same_rows(
        roll_up_cells(fine_grained_df, ONE_HOT_FEATURES).select(*direct_df.columns),
        direct_df.collect(),
        1e-6,
    )


def test_seeded_forest_is_deterministic_across_partitionings(spark, tiny_dir):
    star = StarSchema.read(spark, tiny_dir)
    shuffled = star._replace(ledger=star.ledger.repartition(5))
    first, second = (
        record_models.compute_feature_importance(s, RECORD_TRAINING, seed=1)
        for s in (star, shuffled)
    )
    assert_same_rows(first, second.collect())


def expected_linear_predictions(data_dir):
    rows = get_training_rows(data_dir, ONE_HOT_FEATURES)
    categories = sorted(
        {(name, row[name]) for row in rows for name in ONE_HOT_FEATURES.one_hot}
    )
    vectors = [
        [r[n] for n in ONE_HOT_FEATURES.numeric]
        + [r[n] == value for n, value in categories]
        for r in rows
    ]
    model = plain.least_squares(vectors, [row[LABEL] for row in rows])
    return [
        row | {"fit": plain.predict(model, vector)}
        for row, vector in zip(rows, vectors)
    ]


@pytest.fixture
def redundant_dir(tmp_path):
    """Write a rank-deficient dataset: identical tenor rates, one year, one sex, and fewer days than daily features."""
    days = [f"201408{day:02d}" for day in (4, 5, 6, 12)]
    return write_tables(
        tmp_path,
        ledger=[
            record(u, day, purchase=u * 31 % 7 * int(day[-2:]) ** 2)
            for u in range(6)
            for day in days
        ],
        user_profiles=[
            make_profile(user, 1, "0", ["", "leo", "aries"][user % 3])
            for user in range(6)
        ],
        fund_yields=[{"mfd_date": day, YIELD_COLUMN: 1.1} for day in days],
        bank_rates=[
            {"mfd_date": day, **dict.fromkeys(TENOR_COLUMNS, int(day) % 5 / 3)}
            for day in days
        ],
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir", "redundant_dir"])
def test_linear_baseline_matches_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (
            day,
            len(rows),
            sum(row[LABEL] for row in rows),
            sum(row["fit"] for row in rows),
            plain.rmse(row[LABEL] - row["fit"] for row in rows),
        )
        for day, rows in plain.group_rows(
            expected_linear_predictions(data_dir), lambda row: row["day"]
        ).items()
    ]
    assert_same_rows(
        record_models.run_row_linear_model(spark, data_dir), expected, 1e-7
    )


def test_linear_pipeline_round_trips_and_indexes_categories_by_record_frequency(
    spark, awkward_dir, tmp_path
):
    star = StarSchema.read(spark, awkward_dir)
    training_set = TrainingSet.of_records(
        star, ONE_HOT_FEATURES, ["purchase"], RECORD_TRAINING
    )
    training_set.fit_linear("purchase").save(f"{tmp_path}/unit")
    pipeline_model = PipelineModel.load(f"{tmp_path}/unit")
    expected = expected_linear_predictions(awkward_dir)
    scored_df = pipeline_model.transform(
        star.records(RECORD_TRAINING).dropna(subset=[LABEL])
    )
    expected_predictions = [
        (row["user_id"], row["day"], row["fit"]) for row in expected
    ]
    assert_same_rows(
        scored_df.select("user_id", "report_date", "prediction"),
        expected_predictions,
        1e-6,
    )

    indexers = [
        stage
        for stage in pipeline_model.stages
        if isinstance(stage, StringIndexerModel)
    ]
    for name, indexer in zip(ONE_HOT_FEATURES.one_hot, indexers, strict=True):
        counts = Counter(sorted(row[name] for row in expected))
        assert indexer.labels == [
            f"{name}={value}" for value, _ in counts.most_common()
        ]


def test_linear_predictions_by_profile_group_match_reference(spark, tiny_dir):
    groups = plain.group_rows(
        expected_linear_predictions(tiny_dir),
        lambda row: (row["sex"], row["constellation"]),
    )
    expected = [
        (*key, len(rows), fmean(row["fit"] for row in rows))
        for key, rows in groups.items()
    ]
    result_df = model_steps.run_fit_stages(spark, tiny_dir)
    assert_same_rows(result_df.drop("mean_purchase", "rmse"), expected, 1e-7)


def test_forest_fit_by_city_beats_mean_baseline(spark, tiny_dir):
    rows = get_training_rows(tiny_dir, PROFILE_FEATURES)
    cities = model_steps.run_fit_forest(spark, tiny_dir).collect()
    assert {city.city: city.n_rows for city in cities} == Counter(
        row["city"] for row in rows
    )
    assert (
        sum(c.n_rows * c.rmse**2 for c in cities)
        < len(rows) * pstdev(row[LABEL] for row in rows) ** 2
    )


@pytest.mark.parametrize(
    ("job", "features"),
    [
        (forests.run_forecast_forest, PROFILE_FEATURES),
        (forests.run_forecast_forest_encoded, ONE_HOT_FEATURES),
    ],
)
def test_forest_forecasts(spark, small_dir, tmp_path, job, features):
    rows = get_training_rows(small_dir, features, FLOWS.values())
    forecast = sorted(job(spark, small_dir, tmp_path).collect())
    assert [day.report_date for day in forecast] == plain.days_in_period(HORIZON)
    assert len({(day.report_date.weekday(), *day[1:]) for day in forecast}) == 7
    assert forecast[0].n_train == len(rows)
    assert forecast[0].label_sd == pytest.approx(
        pstdev(row[LABEL] for row in rows), rel=1e-9
    )
    assert forecast[0].train_rmse < forecast[0].label_sd
    for flow, amount_col in FLOWS.items():
        daily_mean = sum(row[amount_col] for row in rows) / len(
            {row["day"] for row in rows}
        )
        assert daily_mean / 2 < fmean(day[flow] for day in forecast) < daily_mean * 2

    (output_dir,) = tmp_path.iterdir()
    lines = [
        f"{day.report_date:%Y%m%d},{day.purchase},{day.redeem}" for day in forecast
    ]
    assert read_part_file_lines(output_dir) == [["report_date,purchase,redeem", *lines]]
    with pytest.raises(FileExistsError):
        job(spark, small_dir, tmp_path)
    with pytest.raises(NothingToTrainOn):
        job(spark, small_dir, training=Period.month(2001, 1))


def test_forest_forecast_does_not_leak_future_data(spark, awkward_dir):
    star = StarSchema.read(spark, awkward_dir)
    past_quotes = [df.filter("mfd_date < '201409'") for df in (star.yields, star.rates)]
    past_star = StarSchema(
        star.ledger.filter("report_date < '201409'"), star.profiles, *past_quotes
    )

    def run_forecast(tables):
        training_set = TrainingSet.of_records(
            tables, ONE_HOT_FEATURES, list(FLOWS), RECORD_TRAINING
        )
        return forests.forecast_with_forests(training_set, HORIZON, seed=1).collect()

    assert_same_rows(run_forecast(star), run_forecast(past_star))


def test_constant_labels_give_zero_importance_and_exact_forecast(spark, redundant_dir):
    star = StarSchema.read(spark, redundant_dir)
    constant_star = star._replace(ledger=star.ledger.withColumn(LABEL, lit(50)))
    importance_df = record_models.compute_feature_importance(
        constant_star, RECORD_TRAINING, seed=1
    )
    assert {row.importance for row in importance_df.collect()} == {0}
    training_set = TrainingSet.of_records(
        constant_star, PROFILE_FEATURES, list(FLOWS), RECORD_TRAINING
    )
    forecast_df = forests.forecast_with_forests(training_set, HORIZON, seed=1)
    assert {day[1:] for day in forecast_df.collect()} == {(300, 0, 24, 0, 0)}


def test_all_days_forest_has_lower_rmse_on_holdout_month(spark, small_dir):
    actual = {
        row["day"]: row
        for row in plain.filter_by_period(plain.fund(small_dir).series(), HORIZON)
    }

    def compute_rmse(job):
        days = [
            day for day in job(spark, small_dir).collect() if day.report_date in actual
        ]
        return plain.rmse(
            day[flow] - actual[day.report_date][flow] for day in days for flow in FLOWS
        )

    assert compute_rmse(forests.run_forecast_forest_all_days) < compute_rmse(
        forests.run_forecast_forest
    )


def test_forward_filled_quotes_retain_records_for_every_day(spark, awkward_dir):
    star = StarSchema.read(spark, awkward_dir).quoted_daily(date(2014, 12, 31))
    period = Period(date(2014, 1, 1), date(2014, 12, 31))
    complete_df = star.records(period).dropna(subset=[YIELD_COLUMN, *TENOR_COLUMNS])
    assert complete_df.count() == len(
        plain.filter_by_period(plain.fund(awkward_dir).profiled, period)
    )


def test_holdout_rmse_beats_mean_baseline_without_leakage(spark, small_dir, tmp_path):
    rows = plain.complete(
        plain.fund(small_dir).joined, [LABEL, *holdout.HOLDOUT_FEATURES]
    )
    result = holdout.run_forest_holdout(spark, small_dir, tmp_path).first()
    assert result.n_rows == result.n_train + result.n_test == len(rows)
    assert result.label_sd == pytest.approx(
        pstdev(row[LABEL] for row in rows), rel=1e-9
    )
    assert result.n_train / result.n_rows == pytest.approx(0.7, abs=0.02)
    assert result.baseline_rmse / 2 < result.rmse < result.baseline_rmse
    assert [
        len(file) for file in read_part_file_lines(tmp_path / "forecast_from_rates")
    ] == [31]


def test_holdout_forest_uses_exact_amounts_and_ignores_nulls_in_unused_features(
    spark, tmp_path
):
    rng = random.Random(1)
    days = [f"201408{day:02d}" for day in range(1, 31)]
    redemptions = [rng.randint(1_050_000, 1_240_000) for _ in range(20_000)]
    rows = [
        record(1, rng.choice(days), 0, int(rng.gauss(amount, 50_000)), amount)
        for amount in redemptions
    ]
    data_dir = write_tables(
        tmp_path,
        ledger=[*rows, record(1, "20140801", purchase=1_000_000, redeem=None)],
        user_profiles=[make_profile(1, 5)],
        fund_yields=[{"mfd_date": day, YIELD_COLUMN: rng.random()} for day in days],
        bank_rates=[
            {"mfd_date": day, **{tenor: rng.random() for tenor in TENOR_COLUMNS}}
            for day in days
        ],
    )
    result = holdout.run_forest_holdout(spark, data_dir).first()
    assert result.n_rows == 20_000 and result.rmse < 0.75 * result.baseline_rmse
    assert (
        holdout.run_forest_holdout(spark, data_dir, features=[YIELD_COLUMN])
        .first()
        .n_rows
        == 20_001
    )


def test_holdout_forest_fits_full_training_split_in_bounded_partitions(
    spark, tiny_dir, forest_partitions
):
    result = holdout.run_forest_holdout(spark, tiny_dir).first()
    partition_sizes = max(forest_partitions, key=sum)
    assert sum(partition_sizes) == result.n_train == result.n_rows - result.n_test
    assert max(partition_sizes) < 400


def test_unusual_purchase_forest_fits_all_records_in_bounded_partitions(
    spark, tiny_dir, forest_partitions
):
    first, second = (
        unusual.run_unusual_purchases(spark, tiny_dir).select("user_id", "forest_fit")
        for _ in range(2)
    )
    assert sum(forest_partitions[0]) == len(
        get_training_rows(tiny_dir, unusual.FEATURES)
    )
    assert max(forest_partitions[0]) < 400
    assert_same_rows(first, second.collect())


def test_purchase_is_unusual_when_both_model_residuals_exceed_threshold(
    spark, small_dir, tmp_path
):
    training_rows = get_training_rows(small_dir, unusual.FEATURES)
    categories = sorted(
        {
            (name, row[name])
            for row in training_rows
            for name in unusual.FEATURES.one_hot
        }
    )
    test_rows = get_training_rows(small_dir, unusual.FEATURES, period=HORIZON)
    test_rows = [
        row
        for row in test_rows
        if all((name, row[name]) in categories for name in unusual.FEATURES.one_hot)
    ]

    def vectorize(row):
        return [row[name] for name in unusual.FEATURES.numeric] + [
            row[name] == value for name, value in categories
        ]

    model = plain.least_squares(
        [vectorize(row) for row in training_rows], [row[LABEL] for row in training_rows]
    )
    rows = unusual.run_unusual_purchases(spark, small_dir, tmp_path).collect()
    output_cols = ("user_id", "day", *FLOWS.values())
    expected = [
        (*[row[name] for name in output_cols], plain.predict(model, vectorize(row)))
        for row in test_rows
    ]
    assert_same_rows([row[:5] for row in rows], expected, 1e-5)
    residuals = [
        row[LABEL] - plain.predict(model, vectorize(row)) for row in training_rows
    ]
    assert rows[0].linear_rmse == pytest.approx(plain.rmse(residuals))
    mean = fmean(row[LABEL] for row in training_rows)
    assert plain.rmse(row[LABEL] - row.forest_fit for row in rows) < plain.rmse(
        row[LABEL] - mean for row in rows
    )
    is_outlier = [
        all(
            abs(row[LABEL] - row[f"{m}_fit"]) > 3 * row[f"{m}_rmse"]
            for m in unusual.MODELS
        )
        for row in rows
    ]
    assert [row.unusual for row in rows] == is_outlier and any(is_outlier)
    with pytest.raises(NothingToTrainOn):
        unusual.run_unusual_purchases(spark, small_dir, training=Period.month(2001, 1))


def test_rejects_label_as_feature(spark, tiny_dir):
    with pytest.raises(ValueError, match="must not be one of the features"):
        holdout.run_forest_holdout(spark, tiny_dir, features=[LABEL, YIELD_COLUMN])


def test_saved_forest_beats_mean_baseline_on_later_records(spark, small_dir, tmp_path):
    labels = [row[LABEL] for row in get_training_rows(small_dir, PROFILE_FEATURES)]
    result_df = record_models.run_forest_batch_scoring(spark, small_dir, tmp_path)
    scored_rows = (
        result_df.filter("scored").dropna().select(LABEL, "prediction").collect()
    )
    assert all(
        min(labels) <= prediction <= max(labels) for _, prediction in scored_rows
    )
    mean = fmean(labels)
    assert plain.rmse(y - p for y, p in scored_rows) < plain.rmse(
        y - mean for y, _ in scored_rows
    )

    star = StarSchema.read(spark, small_dir)
    unseen_city_star = star._replace(profiles=star.profiles.withColumn("city", lit(-1)))
    unseen_df = record_models.score_records(
        unseen_city_star, tmp_path / "purchase_forest", HORIZON
    )
    assert unseen_df.groupBy("scored", "prediction").count().collect() == [
        (False, None, result_df.count())
    ]


def test_batch_scoring_retains_unscorable_records(spark, awkward_dir):
    rows = plain.filter_by_period(plain.fund(awkward_dir).joined, HORIZON)
    training_rows = get_training_rows(awkward_dir, PROFILE_FEATURES)
    scorable_rows = filter_known_categories(
        plain.complete(rows, PROFILE_FEATURES.names), training_rows
    )
    result_df = record_models.run_forest_batch_scoring(spark, awkward_dir)
    expected = [
        (
            row["user_id"],
            row["day"],
            row[LABEL],
            row in scorable_rows,
            row in scorable_rows,
        )
        for row in rows
    ]
    assert 0 < len(scorable_rows) < len(rows)
    assert_same_rows(
        result_df.withColumn("prediction", col("prediction").isNotNull()), expected
    )


def test_city_is_among_the_most_important_features(spark, small_dir):
    rows = record_models.run_forest_feature_importance(spark, small_dir).collect()
    importances = {row.feature: row.importance for row in rows}
    assert tuple(importances) == PROFILE_FEATURES.names
    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) >= 0
    )
    assert "city" in sorted(importances, key=importances.get)[-3:]
    assert rows[0].n_train == len(get_training_rows(small_dir, PROFILE_FEATURES))


def test_tuning_selects_lowest_validation_rmse(spark, small_dir):
    training_rows = get_training_rows(
        small_dir, PROFILE_FEATURES, period=TUNING_TRAINING
    )
    unfiltered_rows = get_training_rows(
        small_dir, PROFILE_FEATURES, period=TUNING_VALIDATION
    )
    validation_rows = filter_known_categories(unfiltered_rows, training_rows)
    mean = fmean(row[LABEL] for row in training_rows)
    best, *others = (
        record_models.run_forest_tuning(spark, small_dir).orderBy("rmse").collect()
    )
    assert best.chosen and [other.chosen for other in others] == [False] * 5
    assert (best.n_train, best.n_valid) == (len(training_rows), len(validation_rows))
    assert (
        best.rmse
        < best.baseline_rmse
        == pytest.approx(plain.rmse(r[LABEL] - mean for r in validation_rows))
    )


def test_model_comparison_publishes_best_forecast(spark, tiny_dir, tmp_path):
    result_df = comparison.run_forecast_model_comparison(spark, tiny_dir, tmp_path)
    scores = result_df.orderBy("relative_error").collect()
    assert {score.model for score in scores} == {
        "linear",
        "weekday",
        "forest",
        "forest_encoded",
    }
    assert [score.chosen for score in scores] == [True, False, False, False]
    published = [
        line.split(",")
        for line in (tmp_path / "forecast_best.csv").read_text().splitlines()
    ]
    purchases = {
        plain.parse_date_or_none(day): int(purchase) for day, purchase, _ in published
    }
    actual = plain.filter_by_period(plain.fund(tiny_dir).series(), HORIZON)
    assert list(purchases) == plain.days_in_period(HORIZON)
    errors = [purchases[day["day"]] - day["purchase"] for day in actual]
    assert scores[0].purchase_rmse == pytest.approx(plain.rmse(errors))
