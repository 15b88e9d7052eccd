"""Learned jobs checked on held-out data."""

from pyspark.sql import functions as F

from shelfwatch.operators import learning
from shelfwatch.sources.tables import read_history


def test_forecast_beats_mean_on_holdout(spark, sf001):
    hist = read_history(spark, sf001)
    last = hist.agg(F.max(F.to_date("Snapshot_Timestamp"))).first()[0]
    cut = F.date_sub(F.lit(last), 14)
    train = hist.where(F.to_date("Snapshot_Timestamp") <= cut)
    fc = learning.demand_forecast(train)
    sales = learning.daily_sales_table(hist)
    actual = sales.where(F.col("close_date") > cut).select("Product_ID", "Variant_Title", F.col("close_date").alias("forecast_date"), "qty_sold")
    model_mae = fc.join(actual, ["Product_ID", "Variant_Title", "forecast_date"]).agg(
        F.avg(F.abs(F.col("qty_sold") - F.col("forecast_units")))
    ).first()[0]
    window = sales.where((F.col("close_date") <= cut) & (F.col("close_date") > F.date_sub(cut, 28)))
    mean = window.groupBy("Product_ID", "Variant_Title").agg(F.avg("qty_sold").alias("m"))
    base_mae = actual.join(mean, ["Product_ID", "Variant_Title"]).agg(F.avg(F.abs(F.col("qty_sold") - F.col("m")))).first()[0]
    assert model_mae is not None and model_mae <= base_mae
    assert fc.where("forecast_units < 0").count() == 0
    assert fc.groupBy("Product_ID", "Variant_Title").count().where("count != 14").count() == 0


def test_restock_model_ranks_better_than_chance(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    hist = read_history(spark, sf001)
    last = hist.agg(F.max(F.to_date("Snapshot_Timestamp"))).first()[0]
    train_hist = hist.where(F.to_date("Snapshot_Timestamp") <= F.date_sub(F.lit(last), 60))
    _, model = learning.restock_prediction(train_hist)
    feats = learning.restock_features(hist).where(
        (F.col("day") > F.date_sub(F.lit(last), 53)) & (F.col("day") <= F.date_sub(F.lit(last), 7))
    )
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(feats))
    assert auc > 0.55


def test_anomaly_detector_finds_injected_spike(spark, sf001):
    hist = read_history(spark, sf001)
    one = hist.where("Product_ID is not null and Variant_Title is not null and Variant_Title != ''").select(
        "Product_ID", "Variant_Title"
    ).first()
    stamps = [r[0] for r in hist.select("Snapshot_Timestamp").distinct().orderBy("Snapshot_Timestamp").collect()]
    target = stamps[len(stamps) // 2]
    # A made-up feed error: the variant's stock reads 50,000 for one run only.
    key = (F.col("Product_ID") == one.Product_ID) & (F.col("Variant_Title") == one.Variant_Title)
    spiked = hist.withColumn(
        "Variant_Qty",
        F.when(key & (F.col("Snapshot_Timestamp") == F.lit(target)), F.lit(50_000).cast("long")).otherwise(F.col("Variant_Qty")),
    )
    flagged = learning.stock_anomalies(spiked).where("is_anomaly")
    hit = flagged.where(key & (F.col("Snapshot_Timestamp") == F.lit(target))).count()
    assert hit == 1


def test_restock_features_are_computed_once(spark, sf001):
    predictions, _ = learning.restock_prediction(read_history(spark, sf001))
    files = predictions.inputFiles()
    assert files and any("restock-features" in file for file in files)
