"""Planning estimates: demand per voyage for the coming quarter and the risk
that open reservations are cancelled.

Both are fitted with grouped aggregations over the whole history, so the
work is spread over the cluster: the demand model is a per-voyage mean and
damped trend of monthly ticket counts (closed form from sums), and the
cancellation model is a logistic regression from Spark ML over
smoothed historical cancellation rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.operators.joins import join_splitting_hot_keys
from aerobook.plans.common import flights
from aerobook.session import shared_root
from aerobook.tables import Tables


def monthly_ticket_counts(t: Tables) -> DataFrame:
    """(voyage_id, month_index, tickets): distinct tickets per voyage and departure month,
    zero-filled between the voyage's first month and the last month of the data."""
    tickets = t.rows("ticket", "ticket_id", "flight_id", by="flight_id")
    per_flight = tickets.groupBy("flight_id").agg(F.count("*").alias("n"))
    month_index = F.year("departure_datetime") * 12 + F.month("departure_datetime") - 1
    per_month = (per_flight.join(flights(t, "voyage_id", "departure_datetime"), "flight_id")
                 .groupBy("voyage_id", month_index.alias("month_index"))
                 .agg(F.sum("n").alias("tickets")))
    last = per_month.agg(F.max("month_index")).scalar()
    span = (per_month.groupBy("voyage_id").agg(F.min("month_index").alias("first"))
            .select("voyage_id", F.explode(F.sequence("first", last)).alias("month_index")))
    return (span.join(per_month, ["voyage_id", "month_index"], "left")
            .select("voyage_id", "month_index", F.coalesce("tickets", F.lit(0)).cast("double").alias("tickets")))


def forecast_from_history(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Each voyage's mean over its whole history plus a damped trend, for ``horizon`` months.

    The first of them begins the quarter after that of the last month in the history.

    ``history`` has (voyage_id, month_index, tickets). The slope of the least-squares line is
    multiplied by the share of variance that the line explains, so a steady trend goes on and noise
    does not. All comes from per-voyage sums. Forecasts are clipped at zero.
    """
    end = history.agg(F.max("month_index")).scalar()
    x, y = F.col("month_index") - F.lit(end), F.col("tickets")
    fit = history.groupBy("voyage_id").agg(
        F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"), F.covar_pop(x, y).alias("xy"),
        F.var_pop(x).alias("xx"), F.var_pop(y).alias("yy"))
    explained = F.col("xy") * F.col("xy") / (F.col("xx") * F.col("yy"))
    trend = F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.col("xx") * explained).otherwise(0.0)
    first = 3 - F.lit(end) % 3
    ahead = fit.select("voyage_id", "mean_x", "mean_y", trend.alias("monthly_trend"),
                       F.explode(F.sequence(first, first + horizon - 1)).alias("step"))
    month = F.lit(end) + F.col("step")
    return ahead.select(
        "voyage_id",
        F.make_date((month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.col("mean_y") + F.col("monthly_trend") * (F.col("step") - F.col("mean_x"))).alias("forecast_tickets"),
        "monthly_trend")


def voyage_demand_forecast(spark, source, horizon: int = 3) -> DataFrame:
    """Forecast tickets per voyage for each month of the next quarter.

    History is the monthly count of tickets (returned ones included) by
    departure month. Columns: voyage_id, forecast_month (first day),
    forecast_tickets, monthly_trend.
    """
    return forecast_from_history(monthly_ticket_counts(Tables.of(spark, source)), horizon)


def reservation_features(t: Tables) -> DataFrame:
    """Per reservation: its label, the smoothed cancellation rates of its customer, flight and voyage,
    and how many past reservations its customer has.

    Only past reservations count in a rate. They fall into two halves, and a past reservation takes
    its rates from the other half, so a rate never holds the answer it predicts.
    """
    res = t.rows("reservation", "reservation_id", "customer_id", "flight_id", "is_cancelled", "state", by="flight_id")
    rows = (res.join(flights(t, "voyage_id"), "flight_id", "left")
            .withColumn("label", F.col("is_cancelled").cast("double"))
            .withColumn("half", F.when(~is_open(), F.pmod(F.xxhash64("reservation_id"), F.lit(2)))))
    prior = res.where(~is_open()).agg(F.avg(F.col("is_cancelled").cast("double"))).first()[0] or 0.0
    for key in ("customer_id", "flight_id", "voyage_id"):
        stats = (rows.where(F.col(key).isNotNull() & F.col("half").isNotNull()).groupBy(key)
                 .agg(*[F.sum(F.when(F.col("half") == i, F.col("label"))).alias(f"_c{i}") for i in (0, 1)],
                      *[F.count_if(F.col("half") == i).alias(f"_n{i}") for i in (0, 1)]))
        rows = join_splitting_hot_keys(rows, stats, key, "left", counted=res if key in res.columns else None)
        known = lambda c: F.coalesce(F.col(c), F.lit(0.0))
        other = lambda c: sum(F.when(F.col("half") == i, 0.0).otherwise(known(f"{c}{i}")) for i in (0, 1))
        rows = (rows.withColumn(f"{key}_rate", (other("_c") + F.lit(prior * 10.0)) / (other("_n") + F.lit(10.0)))
                .withColumn(f"{key}_volume", F.log1p(known("_n0") + known("_n1"))).drop("_c0", "_c1", "_n0", "_n1"))
    return rows


FEATURES = ["customer_id_rate", "flight_id_rate", "voyage_id_rate", "customer_id_volume"]


def is_open(state="state", cancelled="is_cancelled"):
    """A reservation still open: not cancelled and not yet paid or expired."""
    return ~F.col(cancelled) & (F.col(state) == "not_redeemed")


def cancellation_risk_scores(spark, source, max_iter: int = 25) -> DataFrame:
    """Probability that each open reservation will be cancelled.

    Closed reservations (cancelled, paid or expired) are the training
    history, labelled by their cancellation flag. Features are smoothed
    cancellation rates of the reservation's customer, flight
    and voyage and the customer's booking volume; a logistic regression
    fitted with Spark ML scores every open reservation.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    t = Tables.of(spark, source)
    shared_root(spark)
    # The fit reads its rows several times and the scores once more; the features are worked out once.
    rates = reservation_features(t).select("reservation_id", "customer_id", "flight_id", "state", "is_cancelled", "label", *FEATURES)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rates.checkpoint())
    train = data.where(~is_open())
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01).fit(train)
    scored = model.transform(data.where(is_open()))
    return scored.select("reservation_id", "customer_id", "flight_id",
                         vector_to_array("probability")[1].alias("cancel_probability"))
