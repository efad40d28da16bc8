"""Models learned from history: account segments, churn risk, detractor comments, demand.

Training and scoring run on Spark (``pyspark.ml`` estimators and DataFrame
aggregations); only model parameters - k centroids, tree ensembles,
coefficients - ever sit on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.calendar import month_start
from reamwise.functions.text import normalised_words
from reamwise.model import PAPER_TYPES, Model
from reamwise.plans.accounts import account_rfm

HOLDOUT_MODULUS = 5


def held_out(id_col: str) -> F.Column:
    """Rows kept out of training: ids divisible by 5."""
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


# ---------------------------------------------------------------- k-means segments

SEGMENT_FEATURES = ("f_recency", "f_orders", "f_revenue")


def segment_features(m: Model) -> DataFrame:
    """Standardised recency, log orders and log revenue of every buying account."""
    rfm = account_rfm(m).select(
        "account_id", F.col("recency_days").cast("double").alias("r"),
        F.log1p(F.col("n_orders").cast("double")).alias("f"),
        F.log1p(F.col("revenue_usd").cast("double")).alias("v"))
    stats = rfm.agg(*[F.avg(c).alias(f"m_{c}") for c in "rfv"], *[F.stddev_pop(c).alias(f"s_{c}") for c in "rfv"]).first()

    def z(c: str) -> F.Column:
        sd = stats[f"s_{c}"] or 0.0
        return ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd)) if sd > 0 else F.lit(0.0)

    return rfm.select("account_id", *[z(c).alias(name) for c, name in zip("rfv", SEGMENT_FEATURES)])


def _assign(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Nearest centroid (lowest index on ties) and its squared distance, as JVM expressions."""
    d2 = [sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(SEGMENT_FEATURES)) for c in centroids]
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(j).alias("j")) for j, d in enumerate(d2)]))
    return df.withColumn("_best", best).withColumn("segment", F.col("_best.j")).withColumn("_d2", F.col("_best.d")) \
        .drop("_best")


def account_segments_kmeans(m: Model, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means segments of buying accounts on standardised recency, frequency and revenue.

    Spark ML's k-means|| gives the starting centroids; Lloyd rounds then run
    as DataFrame aggregations until no account changes its segment, so the result
    is a fixed point: every centroid is the mean of its accounts and every
    account sits with a nearest centroid.  Segments are numbered by their
    centroid's revenue feature, ascending.
    """
    feats = segment_features(m).checkpoint()
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features").transform(feats)
    n = feats.count()
    k_eff = max(1, min(k, n))
    start = KMeans(k=k_eff, seed=seed, maxIter=50, featuresCol="features").fit(vec)
    centroids = [list(map(float, c)) for c in start.clusterCenters()]
    seen: set[tuple] = set()
    while True:
        assigned = _assign(feats, centroids)
        # The same assignment again means that no account has moved since.
        state = tuple(assigned.agg(F.bit_xor(F.xxhash64("account_id", "segment")),
                                   F.sum(F.hash("account_id", "segment").cast("long"))).first())
        if state in seen:
            break
        seen.add(state)
        means = {r["segment"]: [r[f] for f in SEGMENT_FEATURES]
                 for r in assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in SEGMENT_FEATURES]).collect()}
        new = []
        for j, c in enumerate(centroids):
            if j in means:
                new.append([float(x) for x in means[j]])
            else:
                far = assigned.orderBy(F.col("_d2").desc(), F.col("account_id")).first()
                new.append([float(far[f]) for f in SEGMENT_FEATURES])
        centroids = new
    order = sorted(range(len(centroids)), key=lambda j: (centroids[j][2], j))
    relabel = F.create_map(*[x for new_id, old in enumerate(order) for x in (F.lit(old), F.lit(new_id))])
    return (_assign(feats, centroids)
            .select("account_id", F.element_at(relabel, F.col("segment")).cast("int").alias("segment"),
                    F.sqrt("_d2").alias("distance")))


# ---------------------------------------------------------------- churn risk

CHURN_HORIZON_DAYS = 90


def churn_features(m: Model, horizon: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Features as of T = as_of - horizon for accounts that ordered by T, with the churn label.

    Only rows dated on or before T feed the features; the label is 1 when
    the account has no live order in (T, as_of].
    """
    as_of = m.as_of
    cut = F.date_sub(as_of, horizon)
    live = m.live_orders.select("account_id", "order_date", "amount_usd")
    hist = live.filter(F.col("order_date") <= cut)

    def recent(days: int) -> F.Column:
        return F.col("order_date") > F.date_sub(cut, days)

    orders = hist.groupBy("account_id").agg(
        F.datediff(cut, F.max("order_date")).alias("recency_days"),
        F.datediff(cut, F.min("order_date")).alias("tenure_days"),
        F.count("*").alias("n_orders"), F.log1p(F.sum("amount_usd").cast("double")).alias("log_revenue"),
        F.count_if(recent(90)).alias("n_90"), F.count_if(recent(180)).alias("n_180"),
        F.count_if(recent(365)).alias("n_365"),
        F.log1p(F.coalesce(F.sum(F.when(recent(365), F.col("amount_usd"))).cast("double"), F.lit(0.0))).alias("log_rev_365"))
    future = (live.filter((F.col("order_date") > cut) & (F.col("order_date") <= as_of))
              .select("account_id").distinct().withColumn("returned", F.lit(1)))
    tickets = (m.clean_tickets.filter(F.col("opened_at").cast("date") <= cut).groupBy("account_id")
               .agg(F.count("*").alias("n_tickets"),
                    F.count_if(F.col("opened_at").cast("date") > F.date_sub(cut, 180)).alias("n_tickets_180")))
    surveys = (m.valid_responses.filter(F.col("submitted_at").cast("date") <= cut).groupBy("account_id")
               .agg(F.avg("nps_score").alias("avg_nps"), F.count("nps_score").alias("n_scored")))
    visits = (m.clean_visits.filter((F.col("visit_date") <= cut) & (F.col("visit_date") > F.date_sub(cut, 90)))
              .groupBy("account_id").agg(F.count("*").alias("n_visits_90")))
    pop = orders.join(m.raw("accounts").select("account_id"), "account_id", "left_semi")
    rows = (pop.join(future, "account_id", "left").join(tickets, "account_id", "left")
            .join(surveys, "account_id", "left").join(visits, "account_id", "left"))
    filled = rows.select(
        "account_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
                        ("recency_days", "tenure_days", "n_orders", "log_revenue", "n_90", "n_180", "n_365",
                         "log_rev_365", "n_tickets", "n_tickets_180", "n_scored", "n_visits_90")],
        F.coalesce(F.col("avg_nps").cast("double"), F.lit(-1.0)).alias("avg_nps"),
        F.when(F.col("returned").isNull(), 1.0).otherwise(0.0).alias("label"))
    return filled


CHURN_INPUTS = ("recency_days", "tenure_days", "n_orders", "log_revenue", "n_90", "n_180", "n_365", "log_rev_365",
                "n_tickets", "n_tickets_180", "n_scored", "n_visits_90", "avg_nps")


def churn_risk_model(m: Model, horizon: int = CHURN_HORIZON_DAYS, seed: int = 7) -> DataFrame:
    """Risk that a buying account places no order in the next ``horizon`` days, in [0, 1].

    A gradient-boosted tree ensemble learns from features as of
    ``as_of - horizon`` on accounts whose id is not divisible by 5 and scores
    every account of the population.
    """
    data = churn_features(m, horizon).checkpoint()
    assembler = VectorAssembler(inputCols=list(CHURN_INPUTS), outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(data.filter(~held_out("account_id")))
    scored = model.transform(data)
    return scored.select("account_id", vector_to_array("probability")[1].alias("churn_score"))


# ---------------------------------------------------------------- detractor comments

def detractor_comment_classifier(m: Model, features: int = 1 << 18, seed: int = 7) -> DataFrame:
    """Probability that a respondent is a detractor (score 0-6), from the comment text alone.

    Words are NFC-normalised and lower-cased, hashed into term frequencies,
    weighted by IDF and fed to a logistic regression trained on responses
    whose id is not divisible by 5; every response with a comment is scored.
    """
    r = (m.valid_responses.filter(F.col("comment").isNotNull() & F.col("nps_score").isNotNull())
         .select("response_id", normalised_words(F.col("comment")).alias("words"),
                 F.when(F.col("nps_score") <= 6, 1.0).otherwise(0.0).alias("label"))).checkpoint()
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.02,
                            elasticNetParam=0.0)
    model = Pipeline(stages=[tf, idf, lr]).fit(r.filter(~held_out("response_id")))
    return model.transform(r).select("response_id", vector_to_array("probability")[1].alias("p_detractor"))


# ---------------------------------------------------------------- demand forecast

HOLDOUT_MONTHS = 3
FORECAST_MONTHS = 3


def monthly_quantity(m: Model) -> DataFrame:
    """Quantity per paper type and month, empty months 0, an incomplete last month dropped.

    The month scaffold is the data's own first to last month; the table has
    one row per paper type and month, bounded by the calendar.
    """
    lines = m.order_lines
    per = lines.groupBy("paper_type", month_start(F.col("order_date")).alias("month")).agg(F.sum("qty").alias("qty"))
    last = lines.agg(F.max("order_date")).scalar()
    span = lines.agg(month_start(F.min("order_date")).alias("lo"), month_start(F.max("order_date")).alias("hi"))
    months = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    types = lines.select("paper_type").distinct()
    full = (months.select("month", F.explode(F.array(*[F.lit(t) for t in PAPER_TYPES])).alias("paper_type"))
            .join(types, "paper_type", "left_semi")
            .join(per, ["paper_type", "month"], "left")
            .withColumn("qty", F.coalesce(F.col("qty"), F.lit(0)).cast("double")))
    complete = (F.col("month") < month_start(last)) | (last == F.last_day(last))
    return full.filter(complete)


def _seasonal_forecast(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Seasonal naive forecast scaled by year-over-year growth of the last 12 months.

    forecast(month) = qty(month - 12 months) x growth, where growth is the
    last 12 months of history over the 12 months before them (1 when that is
    0), and a target more than 12 months past the history uses the same
    month of the last history year.  With less than two years of history,
    growth compares only the months that have one a year before them; a target
    without such a month gets the average of the history.
    """
    idx = F.year("month") * 12 + F.month("month")
    h = history.withColumn("i", idx)
    span = h.groupBy("paper_type").agg(F.min("i").alias("begin"), F.max("i").alias("end"))
    compared = (F.col("i") > F.col("end") - 12) & (F.col("i") - 12 >= F.col("begin"))
    g = (h.join(span, "paper_type")
         .groupBy("paper_type")
         .agg(F.sum(F.when(compared, F.col("qty"))).alias("last12"),
              F.sum(F.when((F.col("i") <= F.col("end") - 12) & (F.col("i") > F.col("end") - 24), F.col("qty")))
              .alias("prev12"), F.first("end").alias("end"), F.avg("qty").alias("average")))
    growth = F.when(F.col("prev12") > 0, F.col("last12") / F.col("prev12")).otherwise(F.lit(1.0))
    t = (targets.withColumn("i", idx).join(g, "paper_type")
         .withColumn("growth", growth)
         .withColumn("base_i", F.col("i") - 12 * F.ceil((F.col("i") - F.col("end")) / 12.0)))
    base = h.select("paper_type", F.col("i").alias("base_i"), F.col("qty").alias("base_qty"))
    years_ahead = F.ceil((F.col("i") - F.col("end")) / 12.0)
    return (t.join(base, ["paper_type", "base_i"], "left")
            .select("paper_type", "month",
                    F.greatest(F.lit(0.0), F.coalesce(F.col("base_qty") * F.pow(F.col("growth"), years_ahead),
                                                      F.col("average"))).alias("forecast_qty")))


def demand_forecast(m: Model, holdout: int = HOLDOUT_MONTHS, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Monthly quantity forecasts per paper type for the held-out months and the months after.

    Held-out months are forecast from earlier months only; the months after
    the series are forecast from the whole series.
    """
    s = monthly_quantity(m).withColumn("_rank", F.dense_rank().over(Window.orderBy(F.col("month").desc())))
    train = s.filter(F.col("_rank") > holdout).drop("_rank")
    test_months = s.filter(F.col("_rank") <= holdout).select("paper_type", "month")
    held = _seasonal_forecast(train, test_months).withColumn("is_holdout", F.lit(True))
    last = s.agg(F.max("month")).scalar()
    future_months = (s.select("paper_type").distinct()
                     .withColumn("month", F.explode(F.sequence(F.add_months(last, 1), F.add_months(last, horizon),
                                                               F.expr("INTERVAL 1 MONTH")))))
    ahead = _seasonal_forecast(s.drop("_rank"), future_months).withColumn("is_holdout", F.lit(False))
    return held.unionByName(ahead).select("paper_type", "month", "forecast_qty", "is_holdout")


# ---------------------------------------------------------------- revenue per account

#: Revenue at the overall rate that is mixed into each group's rate, so that small groups do not go astray.
PRIOR_USD = 20_000


def account_revenue_forecast(m: Model, days: int = 180) -> DataFrame:
    """What each buying account will spend in the next ``days`` days, from as_of and, as a check, from ``days`` earlier.

    Accounts are grouped by how many orders they placed in the last year and how long
    ago the latest was.  An account is expected to spend its own last year's revenue
    times its group's rate; accounts without any get their group's average.  Rates
    and averages are those of the same season a year before the forecast's start, so
    nothing after the start is used.  Without such history, revenue goes on evenly.
    """
    orders = (m.live_orders.join(m.raw("accounts").select("account_id"), "account_id", "left_semi")
              .select("account_id", F.datediff(m.as_of, "order_date").alias("age"), F.col("amount_usd").cast("double").alias("usd")))
    age = F.col("age")
    # Every start counts for itself and, a year earlier, as the season it learns from.
    views = [(start, learns, start + 365 * learns) for start in (0, days) for learns in (0, 1)]

    def view(start: int, learns: int, at: int):
        year = (age >= at) & (age < at + 365)
        return F.struct(F.lit(start).alias("start"), F.lit(learns == 1).alias("learns"),
                        (F.min(F.when(age >= at, age)) - at).alias("recency"), F.count_if(year).alias("n"),
                        F.coalesce(F.sum(F.when(year, F.col("usd"))), F.lit(0.0)).alias("year_usd"),
                        F.coalesce(F.sum(F.when((age < at) & (age >= at - days), F.col("usd"))), F.lit(0.0)).alias("next_usd"))

    per = (orders.groupBy("account_id").agg(F.array(*[view(*v) for v in views]).alias("views"))
           .select("account_id", F.explode("views").alias("v")).select("account_id", "v.*").filter("recency is not null")
           .withColumn("often", F.floor(F.log2(F.col("n") + 1))).withColumn("lately", F.floor(F.log2(F.col("recency") / 30 + 1))))
    sums = [F.sum("year_usd").alias("before"), F.sum("next_usd").alias("after"), F.count("*").alias("accounts")]
    groups = per.filter("learns").groupBy("start", "often", "lately").agg(*sums)
    overall = groups.groupBy("start").agg((F.sum("after") / F.nullif(F.sum("before"), F.lit(0.0))).alias("overall"))
    common = F.coalesce("overall", F.lit(days / 365))
    rate = (F.coalesce("after", F.lit(0.0)) + common * PRIOR_USD) / (F.coalesce("before", F.lit(0.0)) + PRIOR_USD)
    forecast = F.when(F.col("n") > 0, F.col("year_usd") * rate).otherwise(F.coalesce(F.col("after") / F.col("accounts"), F.lit(0.0)))
    return (per.filter("not learns").join(groups, ["start", "often", "lately"], "left").join(overall, "start", "left")
            .select("account_id", F.date_sub(m.as_of, F.col("start")).alias("start_date"), (F.col("start") > 0).alias("is_holdout"),
                    F.greatest(forecast, F.lit(0.0)).alias("forecast_usd")))
