"""Analyses of the published observations: vintages, real prices, unusual moves, lead and lag, inflation.

Published observations hold one value per series and date, so a series has at most
one row per calendar day. Windows over one series, and arrays of its months, are
therefore bounded by the calendar and not by how much was landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EXCHANGE_RATE = "dolar_ptax_venda"  # reais per dollar
INFLATION = "ipca_mensal"  # percent per month
LONGEST_LAG = 12  # months
LEAST_MONTHS = 12  # for a correlation


def month_of(day: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")


def month_number(day: Column) -> Column:
    """Months counted without gaps."""
    return F.year(day) * 12 + F.month(day)


def monthly_vintages(placed: DataFrame) -> DataFrame:
    """For each month end, the value of every observation as it was known then.

    ``placed`` holds rows with ``series_id``, ``data_ref``, ``valor`` and
    ``data_ingestao``. A value holds from the month it was landed in until the month
    before the next landing of that observation; rows whose stamp names no calendar
    month are left out. Within an observation, stamps of later months are greater
    texts, so each month's last row is the last one known.
    """
    dated = placed.where(F.col("data_ingestao").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])"))
    landed = F.to_date(F.concat(F.substring("data_ingestao", 1, 7), F.lit("-01")))
    monthly = (
        dated.groupBy("series_id", "data_ref", landed.alias("since"))
        .agg(F.max(F.struct("data_ingestao", "valor")).alias("latest"))
        .select("series_id", "data_ref", "since", F.col("latest.valor").alias("valor"))
    )
    last = monthly.agg(F.max("since")).first()[0]
    following = F.lead("since").over(Window.partitionBy("series_id", "data_ref").orderBy("since"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last).cast("date"))
    months = F.sequence(F.col("since"), F.col("until"), F.expr("interval 1 month"))
    return monthly.withColumn("until", until).select(
        F.explode(F.transform(months, F.last_day)).alias("cutoff"), "series_id", "data_ref", "valor"
    )


def _compounded(percent: str, span: Window, months: Column) -> Column:
    """Growth factor over a span of monthly percentages; null unless all of its months have a value."""
    factors = F.collect_list(F.col(percent)).over(span)
    product = F.aggregate(factors, F.lit(1.0), lambda total, p: total * (1 + p / 100))
    return F.when(F.count(percent).over(span) == months, product)


def _series(observations: DataFrame, indicador: str) -> DataFrame:
    """Date and value of one series by its name; of several series with that name, the lowest id."""
    return (
        observations.where(F.col("indicador") == indicador)
        .groupBy("data_ref")
        .agg(F.min_by("valor", "series_id").alias("valor"))
    )


def daily_rates(rates: DataFrame, until: DataFrame) -> DataFrame:
    """The latest rate on each calendar day up to the last one wanted: ``data_ref``, ``rate_date`` and ``rate``.

    Rates carried over weekends and gaps make "the last rate on or before a date" an
    equality join. ``until`` has one row with the last day, ``last``.
    """
    following = F.lead("data_ref").over(Window.partitionBy(F.lit(1)).orderBy("data_ref"))  # one series
    end = F.coalesce(F.date_sub(following, 1), F.greatest("data_ref", F.lit(until.first()["last"]).cast("date")))
    return rates.withColumn("end", end).select(
        F.explode(F.sequence("data_ref", "end")).alias("data_ref"),
        F.col("data_ref").alias("rate_date"),
        F.col("valor").alias("rate"),
    )


def months_to_latest_prices(inflation: DataFrame, first: DataFrame) -> DataFrame:
    """For each month, the factor that brings its prices to those of the last month with an inflation value.

    Null where a month in between has no value. ``first`` has one row with the
    first day wanted, ``first``.
    """
    monthly = inflation.groupBy(month_of(F.col("data_ref")).alias("month")).agg(F.max_by("valor", "data_ref").alias("percent"))
    bounds = monthly.agg(F.min("month").alias("low"), F.max("month").alias("high"))
    low = F.least("low", month_of(F.lit(first.first()["first"]).cast("date")))
    spine = bounds.where("high is not null").select(
        F.explode(F.sequence(F.least(low, F.col("high")), F.col("high"), F.expr("interval 1 month"))).alias("month"), "high"
    )
    later = Window.partitionBy("high").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    months = month_number(F.col("high")) - month_number(F.col("month"))
    return spine.join(monthly, "month", "left").select("month", _compounded("percent", later, months).alias("factor"))


def real_oil_prices(observations: DataFrame) -> DataFrame:
    """Dollar quotes in reais, at the day's rate and in prices of the latest month with an inflation value.

    Quotes are the series whose unit is dollars per something. A quote before the
    first rate has no price in reais; one with a gap in the inflation months after
    it, or after the latest such month, has none in constant prices. All quotes stay.
    """
    quotes = observations.where(F.col("unit").startswith("USD/")).select("series_id", "data_ref", F.col("valor").alias("valor_usd"))
    span = quotes.agg(F.min("data_ref").alias("first"), F.max("data_ref").alias("last"))
    # One row per day and one per month: both sides are bounded by the calendar.
    rates = daily_rates(_series(observations, EXCHANGE_RATE), span)
    factors = months_to_latest_prices(_series(observations, INFLATION), span)
    priced = quotes.join(F.broadcast(rates), "data_ref", "left").withColumn("month", month_of(F.col("data_ref")))
    priced = priced.join(F.broadcast(factors), "month", "left").withColumn("valor_brl", F.col("valor_usd") * F.col("rate"))
    real = (F.col("valor_brl") * F.col("factor")).alias("valor_real")
    return priced.select("series_id", "data_ref", "valor_usd", "rate_date", "valor_brl", real)


def unusual_moves(observations: DataFrame) -> DataFrame:
    """Every change from a series' previous observation, scored by its distance from the series' median move.

    The unit is the median of those distances, so a few wild values don't hide each
    other. Null where that median is zero.
    """
    before = Window.partitionBy("series_id").orderBy("data_ref")
    moves = observations.select(
        "series_id",
        "data_ref",
        F.lag("data_ref").over(before).alias("previous_date"),
        (F.col("valor") - F.lag("valor").over(before)).alias("move"),
    ).where("previous_date is not null")
    middle = moves.groupBy("series_id").agg(F.median("move").alias("m"))
    off = moves.join(middle, "series_id").withColumn("distance", F.abs(F.col("move") - F.col("m")))
    unit = off.groupBy("series_id").agg(F.median("distance").alias("s"))
    score = F.when(F.col("s") != 0, F.round(F.col("distance") / F.col("s"), 6))
    return off.join(unit, "series_id").select("series_id", "data_ref", "previous_date", "move", score.alias("score"))


def monthly_changes(observations: DataFrame) -> DataFrame:
    """Each series' relative change of its monthly mean; for a series in percent, the mean itself.

    Missing when the calendar month before has no value or a mean of zero.
    """
    month = month_number(F.col("data_ref")).alias("month")
    # The mean of equal values is that value, without the rounding that would make a steady series vary.
    mean = F.when(F.min("valor") == F.max("valor"), F.min("valor")).otherwise(F.avg("valor"))
    levels = observations.groupBy("series_id", "unit", month).agg(mean.alias("level"))
    before = Window.partitionBy("series_id").orderBy("month")
    adjacent = F.lag("month").over(before) == F.col("month") - 1
    previous = F.when(adjacent, F.nullif(F.lag("level").over(before), F.lit(0.0)))
    change = F.when(F.col("unit").eqNullSafe("%"), F.col("level")).otherwise(F.col("level") / previous - 1)
    return levels.select("series_id", "month", change.alias("change")).where("change is not null")


def lead_lag_correlations(observations: DataFrame) -> DataFrame:
    """Correlation of every ordered pair of series' monthly changes, the follower's up to a year later.

    Months are put in order before they are added up, so both orders of a pair give
    the same figure at lag 0. Null below twelve months and for a side that never varies.
    """
    changes = monthly_changes(observations)
    lags = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_LAG))).alias("lag_months")
    leaders = changes.select(F.col("series_id").alias("leader_id"), "month", F.col("change").alias("x"), lags)
    leaders = leaders.withColumn("month", F.col("month") + F.col("lag_months"))
    followers = changes.select(F.col("series_id").alias("follower_id"), "month", F.col("change").alias("y"))
    pairs = leaders.join(followers, "month").where("leader_id <> follower_id")
    found = pairs.groupBy("leader_id", "follower_id", "lag_months").agg(
        F.array_sort(F.collect_list(F.struct("month", "x", "y"))).alias("months"),  # bounded by the calendar
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    total = lambda of: F.aggregate("months", F.lit(0.0), lambda s, m: s + of(m))
    size = F.size("months")
    means = found.withColumns({"mx": total(lambda m: m["x"]) / size, "my": total(lambda m: m["y"]) / size})
    x, y = lambda m: m["x"] - F.col("mx"), lambda m: m["y"] - F.col("my")
    together = total(lambda m: x(m) * y(m))
    alone = F.sqrt(total(lambda m: x(m) * x(m)) * total(lambda m: y(m) * y(m)))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together / F.nullif(alone, F.lit(0.0))))
    return means.select(
        "leader_id",
        "follower_id",
        "lag_months",
        size.cast("long").alias("n_months"),
        F.when((size >= LEAST_MONTHS) & F.col("varies"), bounded).alias("correlation"),
    )


def accumulated_inflation(observations: DataFrame) -> DataFrame:
    """Monthly percentages compounded over the year so far and over twelve months.

    Takes monthly series in percent. A span with a missing month has no figure. If a
    month has several dates, each row stands for its month's last one in the spans.
    """
    monthly = observations.where((F.col("frequency") == "M") & (F.col("unit") == "%"))
    month = month_number(F.col("data_ref"))
    values = monthly.groupBy("series_id", month.alias("month")).agg(
        F.max_by("valor", "data_ref").alias("percent"), F.year(F.max("data_ref")).alias("ano"), F.month(F.max("data_ref")).alias("mes")
    )
    year = Window.partitionBy("series_id", "ano").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    twelve = Window.partitionBy("series_id").orderBy("month").rangeBetween(-11, 0)
    gained = lambda factor: 100 * (factor - 1)
    spans = values.select(
        "series_id",
        "month",
        F.when(F.col("mes") == 1, F.col("percent")).otherwise(gained(_compounded("percent", year, F.col("mes")))).alias("acum_ano"),
        gained(_compounded("percent", twelve, F.lit(12))).alias("acum_12m"),
    )
    return (
        monthly.withColumn("month", month)
        .join(spans, ["series_id", "month"])
        .select("series_id", "indicador", "data_ref", "valor", "acum_ano", "acum_12m")
    )
