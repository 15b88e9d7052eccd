"""Forecasts and detectors learned from the stock history.

All features are computed with windows partitioned by the variant key (range
frames over calendar days), so no pairwise joins are formed; models are Spark
ML estimators trained on the whole feature table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators import series
from shelfwatch.schemas import KEY, STAMP
from shelfwatch.session import stored

# ---------------------------------------------------------------- demand


def daily_sales_table(history: DataFrame) -> DataFrame:
    collapsed = series.by_variant(series.collapse_snapshot(history))
    return series.daily_sales(series.daily_close(collapsed)).select(
        *KEY, "close_date", "Variant_Qty", "qty_change", "qty_sold"
    )


FORECAST_METHODS = ("mean", "median", "lower_quartile", "zero")


def _fit(sales: DataFrame, end: Column, lookback: int) -> DataFrame:
    """Per variant, every candidate forecast from the ``lookback`` dates ending at ``end``."""
    window = sales.where((F.col("close_date") > F.date_sub(end, lookback)) & (F.col("close_date") <= end))
    q = F.percentile_approx(F.col("qty_sold").cast("double"), [0.25, 0.5], 10_000)
    return window.groupBy(*KEY).agg(
        F.avg(F.col("qty_sold").cast("double")).alias("mean"),
        q.alias("_q"),
    ).select(
        *KEY,
        "mean",
        F.col("_q")[1].alias("median"),
        F.col("_q")[0].alias("lower_quartile"),
        F.lit(0.0).alias("zero"),
    )


def _choose_method(sales: DataFrame, last_date: Column, horizon: int, lookback: int) -> str:
    """The candidate with the lowest mean absolute error on the latest ``horizon`` dates.

    Only one row of errors (one per candidate) reaches the driver.
    """
    cut = F.date_sub(last_date, horizon)
    fitted = _fit(sales.where(F.col("close_date") <= cut), cut, lookback)
    actual = sales.where(F.col("close_date") > cut).select(*KEY, "qty_sold")
    scored = actual.join(fitted, list(KEY), "inner")
    errors = scored.agg(
        *[F.avg(F.abs(F.col("qty_sold") - F.col(m))).alias(m) for m in FORECAST_METHODS]
    ).first()
    if errors is None or all(errors[m] is None for m in FORECAST_METHODS):
        return "median"
    return min(FORECAST_METHODS, key=lambda m: float("inf") if errors[m] is None else errors[m])


def demand_forecast(
    history: DataFrame, horizon: int = 14, lookback: int = 28, method: str | None = None
) -> DataFrame:
    """Units sold per day for the ``horizon`` dates after the history ends.

    Candidates are per-variant statistics of the last ``lookback`` dates of
    daily sales (mean, median, lower quartile, zero).  The one with the
    lowest mean absolute error when the latest ``horizon`` dates are held out
    is refitted on the full history.  Output: every variant observed in the
    last ``lookback`` dates, one row per forecast date.
    """
    sales = daily_sales_table(history)
    last_date = history.agg(F.max(F.to_date(STAMP))).scalar()
    chosen = method or _choose_method(sales, last_date, horizon, lookback)
    fitted = _fit(sales, last_date, lookback)
    dates = F.explode(F.sequence(F.date_add(last_date, 1), F.date_add(last_date, horizon)))
    return fitted.select(
        *KEY,
        dates.alias("forecast_date"),
        F.greatest(F.col(chosen).cast("double"), F.lit(0.0)).alias("forecast_units"),
    )


# ---------------------------------------------------------------- restocks

RESTOCK_FEATURES = (
    "days_since_restock",
    "restocks_28d",
    "restocks_90d",
    "sold_28d",
    "log_qty",
    "out_of_stock",
    "days_observed_28d",
)


def restock_features(history: DataFrame, horizon: int = 7) -> DataFrame:
    """Per variant and observed day: restock history features and the label
    "stock rises within the next ``horizon`` days"."""
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    moves = series.stock_movements(collapsed)
    daily = moves.groupBy(*KEY, F.to_date(STAMP).alias("day")).agg(
        F.max(F.col("units_added") > 0).alias("restocked"),
        F.sum("units_sold").alias("sold"),
        F.max_by("Variant_Qty", STAMP).alias("qty"),
    )
    day_num = F.datediff(F.col("day"), F.lit("1970-01-01"))
    w = Window.partitionBy(*KEY).orderBy(day_num)

    def past(days: int) -> Window:
        return w.rangeBetween(-days + 1, 0)

    last_restock = F.max(F.when(F.col("restocked"), day_num)).over(w.rangeBetween(Window.unboundedPreceding, 0))
    first_day = F.min(day_num).over(w.rangeBetween(Window.unboundedPreceding, 0))
    future = F.max(F.col("restocked").cast("int")).over(w.rangeBetween(1, horizon))
    return daily.select(
        *KEY,
        "day",
        (day_num - F.coalesce(last_restock, first_day)).cast("double").alias("days_since_restock"),
        F.sum(F.col("restocked").cast("int")).over(past(28)).cast("double").alias("restocks_28d"),
        F.sum(F.col("restocked").cast("int")).over(past(90)).cast("double").alias("restocks_90d"),
        F.sum("sold").over(past(28)).cast("double").alias("sold_28d"),
        F.log1p(F.greatest(F.col("qty"), F.lit(0)).cast("double")).alias("log_qty"),
        (F.col("qty") <= 0).cast("double").alias("out_of_stock"),
        F.count(F.lit(1)).over(past(28)).cast("double").alias("days_observed_28d"),
        F.coalesce(future, F.lit(0)).cast("double").alias("label"),
    )


def restock_prediction(history: DataFrame, horizon: int = 7, active_days: int = 28):
    """Probability that each active variant's stock rises within ``horizon`` days
    after the history ends, from a logistic regression on past restocks.

    Training rows are all variant-days whose next ``horizon`` days lie inside
    the history; the model is Spark ML's distributed logistic regression.
    Each of its iterations reads the training rows, so the features are stored first.
    Returns the predictions and the fitted pipeline.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = stored(restock_features(history, horizon), "restock-features")
    last_date = history.agg(F.max(F.to_date(STAMP))).scalar()
    train = feats.where(F.col("day") <= F.date_sub(last_date, horizon))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(RESTOCK_FEATURES), outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    latest = feats.withColumn("_last", F.max("day").over(Window.partitionBy(*KEY))).where(
        (F.col("day") == F.col("_last")) & (F.col("day") > F.date_sub(last_date, active_days))
    )
    scored = model.transform(latest)
    from pyspark.ml.functions import vector_to_array

    out = scored.select(
        *KEY,
        F.col("day").alias("as_of"),
        F.lit(horizon).alias("horizon_days"),
        vector_to_array("probability")[1].alias("restock_probability"),
        *RESTOCK_FEATURES,
    )
    return out, model


# ---------------------------------------------------------------- anomalies


def stock_anomalies(history: DataFrame, quantile: float = 0.995, revert_tolerance: float = 0.2) -> DataFrame:
    """Score every stock change between consecutive snapshots as a likely feed error.

    A feed error shows up as a large jump that is undone at the next
    snapshot (stock drops to zero and comes back, or spikes and falls back).
    For each change: ``robust_z`` is its size over the variant's median
    absolute change (plus one); ``reverted`` says the next change undoes it
    within ``revert_tolerance`` of its size.  The flagging threshold is learned
    from the history as the ``quantile`` of ``robust_z`` over all changes.
    """
    collapsed = series.by_variant(series.collapse_snapshot(history, attributes=()))
    moves = series.stock_movements(collapsed)
    w = series.variant_window()
    with_next = moves.withColumn("next_change", F.lead("qty_change").over(w)).withColumn(
        "next_qty", F.lead("Variant_Qty").over(w)
    )
    changes = with_next.where(F.col("qty_change").isNotNull())
    scale = changes.groupBy(*KEY).agg(
        F.percentile_approx(F.abs("qty_change").cast("double"), 0.5, 10_000).alias("typical_change")
    )
    scored = changes.join(scale, list(KEY), "inner").withColumn(
        "robust_z", F.abs(F.col("qty_change")).cast("double") / (F.col("typical_change") + F.lit(1.0))
    )
    threshold = scored.agg(F.percentile_approx("robust_z", quantile, 10_000)).scalar()
    size = F.abs(F.col("qty_change")).cast("double")
    reverted = (
        F.col("next_change").isNotNull()
        & (F.signum("next_change") == -F.signum("qty_change"))
        & (F.abs(F.col("qty_change") + F.col("next_change")).cast("double") <= F.lit(revert_tolerance) * size)
    )
    return scored.select(
        *KEY,
        STAMP,
        "prev_timestamp",
        "prev_qty",
        "Variant_Qty",
        "next_qty",
        "qty_change",
        "robust_z",
        F.coalesce(reverted, F.lit(False)).alias("reverted"),
        ((F.col("robust_z") > threshold) & F.coalesce(reverted, F.lit(False))).alias("is_anomaly"),
    )
