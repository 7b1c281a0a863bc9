"""Churn prediction for monthly active users."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    last_day,
    lit,
    log1p,
    year,
    zeroifnull,
)

from tidebook import defaults
from tidebook.errors import NothingToTrainOn
from tidebook.functions.flows import FLOWS, sum_flows
from tidebook.periods import Period
from tidebook.plans.analysis.grains import user_months
from tidebook.sources.readers import read_ledger
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive


def build_churn_features(
    ledger: DataFrame, last_month: Period, min_days: int
) -> DataFrame:
    """Build features (``signals``) and a churn label (``lapsed``) per active user-month through ``last_month``.

    The features use no future data. They cover active days (current month, previous month and
    monthly average), tenure, recency, and purchase and redemption amounts.
    """
    next_month_start = last_month.end + timedelta(1)
    activity_date_aggs = [
        F.min("report_date").alias("first_seen"),
        F.max("report_date").alias("last_seen"),
    ]
    period = Period.through(
        Period.month(next_month_start.year, next_month_start.month).end
    )
    user_window = Window.partitionBy("user_id").orderBy(
        year("month_start") * 12 + F.month("month_start")
    )

    def sum_active_days(start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum("active_days").over(
                user_window.rangeBetween(start_offset, end_offset)
            )
        )

    month_end = last_day("month_start")
    tenure_days = datediff(month_end, F.min("first_seen").over(user_window)) + 1
    feature_cols = [
        col("active_days"),
        sum_active_days(-1, -1),
        30 * sum_active_days(Window.unboundedPreceding, 0) / tenure_days,
        tenure_days,
        datediff(month_end, "last_seen"),
        *[greatest(flow, lit(0)) for flow in FLOWS],
    ]
    return (
        user_months(ledger, *sum_flows(), *activity_date_aggs, period=period)
        .select(
            "user_id",
            "month_start",
            "active_days",
            array(*map(log1p, feature_cols)).alias("signals"),
            (sum_active_days(1, 1) < min_days).alias("lapsed"),
        )
        .filter(
            (col("active_days") >= min_days) & (col("month_start") <= last_month.start)
        )
    )


def predict_churn_risk(ledger: DataFrame, month: Period, min_days: int) -> DataFrame:
    """Predict churn probability for users active in ``month`` with logistic regression fitted on earlier months."""
    month.require_month()
    require_positive(min_days=min_days)
    examples = materialize(build_churn_features(ledger, month, min_days)).withColumns(
        {"features": array_to_vector("signals"), "label": col("lapsed").cast("double")}
    )
    train_df = examples.filter(col("month_start") < month.start)
    if train_df.isEmpty():
        raise NothingToTrainOn(f"no user was active in a month before {month}")
    model = LogisticRegression(family="binomial", regParam=0.001).fit(train_df)
    return model.transform(examples.filter(col("month_start") == month.start)).select(
        "user_id",
        "active_days",
        vector_to_array("probability")[1].alias("lapse_chance"),
        "lapsed",
    )


def run_user_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    month: Period = defaults.REPORT_MONTH,
    min_days: int = defaults.MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Predict the probability that each user active in ``month`` churns in the following month."""
    return predict_churn_risk(read_ledger(spark, data_dir), month, min_days)
