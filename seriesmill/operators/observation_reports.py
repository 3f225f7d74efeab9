"""Reports over the unified observation table and the bronze row history.

All of them are grouped aggregations, so Spark combines map-side before the
shuffle and a hot series never arrives at one task whole. Grouping keys keep
nulls as values of their own, and text compares exactly (case and spaces
matter). The series catalog is a small configuration table (one row per
configured series); it is the only side ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

OBS_KEY = ["fonte", "indicador", "data_ref"]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def observation_duplicates(unified: DataFrame) -> DataFrame:
    """Dated observations that appear more than once, with how many distinct values they took."""
    return (
        unified.where(F.col("data_ref").isNotNull())
        .groupBy(*OBS_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("valor").alias("n_values"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
        )
        .where(F.col("n_rows") > 1)
        .select(*OBS_KEY, "n_rows", "n_values", "min_valor", "max_valor")
    )


def silver_partition_counts(unified: DataFrame) -> DataFrame:
    """Rows per (ano, mes) partition, the undated rows forming one group."""
    return unified.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("valor").isNull()).alias("n_null_valor"),
        F.countDistinct("indicador").alias("n_indicators"),
    )


def observation_quality_report(unified: DataFrame) -> DataFrame:
    """Per (fonte, indicador): rows, undated and valueless rows, distinct dates and the dated span."""
    return unified.groupBy("fonte", "indicador").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("data_ref").isNull()).alias("n_null_date"),
        _count_if(F.col("valor").isNull()).alias("n_null_valor"),
        F.countDistinct("data_ref").alias("n_dates"),
        F.min("data_ref").alias("first_date"),
        F.max("data_ref").alias("last_date"),
    )


def value_quantiles_approx(unified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (fonte, indicador): exact count, min and max, and approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy) and merges sketches across partitions, so it runs in one
    pass over the full history whatever the group sizes.
    """
    q = F.percentile_approx("valor", [0.05, 0.5, 0.95], accuracy)
    return (
        unified.where(F.col("valor").isNotNull())
        .groupBy("fonte", "indicador")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
            q.alias("q"),
        )
        .select(
            "fonte",
            "indicador",
            "n",
            "min_valor",
            "max_valor",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )


def distinct_observations_approx(unified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (fonte, ano, mes): exact rows and a HyperLogLog++ estimate of distinct (indicador, data_ref)."""
    pair = F.struct("indicador", "data_ref")
    return unified.groupBy("fonte", "ano", "mes").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("approx_distinct"),
    )


def catalog_unmatched_indicators(unified: DataFrame, catalog: DataFrame) -> DataFrame:
    """(fonte, indicador) groups of observations that match no configured series."""
    groups = unified.groupBy("fonte", "indicador").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = catalog.select("fonte", "indicador")
    cond = (groups["fonte"] == keys["fonte"]) & (groups["indicador"] == keys["indicador"])
    return groups.join(F.broadcast(keys), cond, "left_anti").select("fonte", "indicador", "n_rows")


def _match_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of ``df`` tagged with the ``series_id`` whose fonte and indicador equal theirs."""
    keys = catalog.select("series_id", "fonte", "indicador")
    return df.join(F.broadcast(keys), ["fonte", "indicador"], "inner")


def expected_dates(start: Column, end: Column, frequency: Column) -> Column:
    """Calendar dates a series should have between two dates, by frequency.

    ``D``: Monday to Friday; ``W``: Fridays; ``M``: first days of months.
    No holiday calendar applies.
    """
    days = F.sequence(start, end)
    dow = lambda d: F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    return (
        F.when(frequency == "D", F.filter(days, lambda d: dow(d).between(2, 6)))
        .when(frequency == "W", F.filter(days, lambda d: dow(d) == 6))
        .when(frequency == "M", F.filter(days, lambda d: F.dayofmonth(d) == 1))
        .otherwise(F.array().cast("array<date>"))
    )


def series_coverage_gaps(unified: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected observation dates missing inside each series' landed span."""
    dated = _match_catalog(unified.where(F.col("data_ref").isNotNull()), catalog)
    present = dated.select("series_id", "data_ref").distinct()
    spans = dated.groupBy("series_id").agg(F.min("data_ref").alias("first"), F.max("data_ref").alias("last"))
    freq = catalog.select("series_id", "frequency")
    expected = spans.join(F.broadcast(freq), "series_id").select(
        "series_id", F.explode(expected_dates(F.col("first"), F.col("last"), F.col("frequency"))).alias("missing_date")
    )
    cond = (expected["series_id"] == present["series_id"]) & (expected["missing_date"] == present["data_ref"])
    return expected.join(present, cond, "left_anti").select("series_id", "missing_date")


def series_freshness(
    catalog: DataFrame, unified: DataFrame, versions: DataFrame, accepted_responses: DataFrame
) -> DataFrame:
    """Per configured series: landed rows, latest date and ingestion stamp, last accepted fetch.

    ``accepted_responses`` holds (series_id, requested_at) of responses whose
    payload was accepted.
    """
    keys = catalog.select("series_id", "fonte", "indicador")
    landed = (
        unified.groupBy("fonte", "indicador")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("data_ref").alias("last_data_ref"))
    )
    stamps = versions.groupBy("fonte", "indicador").agg(F.max("data_ingestao").alias("last_ingestao"))
    fetched = accepted_responses.groupBy("series_id").agg(F.max("requested_at").alias("last_success_at"))
    return (
        keys.join(landed, ["fonte", "indicador"], "left")
        .join(stamps, ["fonte", "indicador"], "left")
        .join(fetched, "series_id", "left")
        .select(
            "series_id",
            "indicador",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            "last_data_ref",
            "last_ingestao",
            "last_success_at",
        )
    )


def _dated_versions(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("data_ref").isNotNull() & F.col("data_ingestao").isNotNull())


def observation_first_seen(versions: DataFrame) -> DataFrame:
    """Per observation: first ingestion stamp, publication lag in days, and number of landings."""
    first = _dated_versions(versions).groupBy(*OBS_KEY).agg(
        F.min("data_ingestao").alias("first_ingestao"), F.count(F.lit(1)).alias("n_landings")
    )
    first_day = F.try_to_date(F.substring("first_ingestao", 1, 10), "yyyy-MM-dd")
    return first.select(
        *OBS_KEY, "first_ingestao", F.datediff(first_day, F.col("data_ref")).alias("lag_days"), "n_landings"
    )


def latest_observations(versions: DataFrame) -> DataFrame:
    """The most recently ingested value of each dated observation; undated rows pass through.

    Per (fonte, indicador, data_ref) the winner has the greatest
    ``data_ingestao`` text, ties going to the greatest ``valor`` (null lowest).
    ``max`` over a struct picks it in a partial-then-final aggregation, so no
    observation's rows are ever gathered in one place.
    """
    cols = ["fonte", "indicador", "data_ref", "valor", "data_ingestao"]
    dated = (
        versions.where(F.col("data_ref").isNotNull())
        .groupBy(*OBS_KEY)
        .agg(F.max(F.struct("data_ingestao", "valor")).alias("w"))
        .select(*OBS_KEY, F.col("w.valor").alias("valor"), F.col("w.data_ingestao").alias("data_ingestao"))
    )
    undated = versions.where(F.col("data_ref").isNull()).select(*cols)
    return (
        dated.select(*cols)
        .unionByName(undated)
        .withColumn("ano", F.year("data_ref"))
        .withColumn("mes", F.month("data_ref"))
    )


def fold_versions(versions: DataFrame) -> DataFrame:
    """Dated, stamped bronze rows folded to (fonte, indicador, data_ref, data_ingestao, valor, n)."""
    return _dated_versions(versions).groupBy(*OBS_KEY, "data_ingestao", "valor").agg(
        F.count(F.lit(1)).alias("n")
    )


def _runs(rows: DataFrame, keys: list[str], carried: str, breaks: Column | None = None) -> DataFrame:
    """Rows that are next to each other and hold the same value, as one row: the first, with ``n`` summed.

    Rows are ordered by ``data_ingestao`` and ``valor`` (null first) within ``keys``. A row
    for which ``breaks`` holds starts a run in any case. ``is_first`` marks the first run
    of its keys; ``next_<carried>`` is the next run's value of that column, null for the last.
    """
    ordered = Window.partitionBy(*keys).orderBy(F.col("data_ingestao").asc(), F.col("valor").asc_nulls_first())
    is_first = F.row_number().over(ordered) == 1
    is_start = is_first | ~F.col("valor").eqNullSafe(F.lag("valor").over(ordered))
    before = F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    starts = rows.select(
        "*",
        is_first.alias("is_first"),
        (is_start if breaks is None else is_start | breaks).alias("is_start"),
        F.coalesce(before, F.lit(0)).alias("before"),
        total.alias("total"),
    ).where("is_start")
    return starts.select(
        *[c for c in rows.columns if c != "n"],
        "is_first",
        (F.coalesce(F.lead("before").over(ordered), F.col("total")) - F.col("before")).alias("n"),
        F.lead(carried).over(ordered).alias(f"next_{carried}"),
    )


def value_versions(folded: DataFrame) -> DataFrame:
    """Value versions with validity intervals from folded rows (see :func:`fold_versions`).

    Rows of one observation are ordered by ``data_ingestao``, ties by
    ``valor`` (null first); a version starts at the first row and wherever
    the value changes (null equals null). Folded rows may repeat a (stamp,
    value) pair, as they do when merged in batches; the repeat simply
    continues its version.

    The ordered scan runs in two levels so that no task has to walk one
    observation's whole history. First, each landing day's rows shrink to runs
    of one value. Only a day's first and last run can belong to a version that
    reaches into other days; these are scanned in order for the whole
    observation, at most two rows for each calendar day. The runs between them
    are versions as they stand and stay apart by day.
    """
    day = F.substring("data_ingestao", 1, 10).alias("day")
    by_day = _runs(folded.select(*OBS_KEY, "data_ingestao", "valor", "n", day), [*OBS_KEY, "day"], "data_ingestao")
    ends_in_day = F.col("next_data_ingestao")  # null for a day's last run
    runs = by_day.select(
        *OBS_KEY, "data_ingestao", "valor", "n",
        (~F.col("is_first")).alias("within_day"),
        ends_in_day.alias("day_end"),
        F.when(~F.col("is_first") & ends_in_day.isNotNull(), F.col("day")).alias("inner_day"),
    )
    across = [*OBS_KEY, "inner_day"]
    # When the run before this one ended, should this one start a version.
    ordered = Window.partitionBy(*across).orderBy(F.col("data_ingestao").asc(), F.col("valor").asc_nulls_first())
    runs = runs.withColumn("ended", F.coalesce(F.lag("day_end").over(ordered), F.col("data_ingestao")))
    return _runs(runs, across, "ended", breaks=F.col("within_day")).select(
        *OBS_KEY,
        "valor",
        F.col("data_ingestao").alias("valid_from"),
        F.coalesce("next_ended", "day_end").alias("valid_to"),
        F.col("n").cast("bigint").alias("n_rows"),
    )


def observation_value_history(versions: DataFrame) -> DataFrame:
    """Value versions of each observation with validity intervals.

    Repeats of one (stamp, value) are first folded into counted rows by an
    aggregation, so the ordered window only sees one row per distinct landing
    of a value.
    """
    return value_versions(fold_versions(versions))


def monthly_indicator_summary(latest: DataFrame) -> DataFrame:
    """Every series on one monthly grain, from the latest value of each observation.

    Per (fonte, indicador, ano, mes) of dated rows with a value: number of
    observations, mean, least and greatest value, and the month's last
    observation (greatest date) with its value. Daily and weekly series are
    thereby comparable with monthly ones. Partial aggregation keeps a hot
    series from landing in one task.
    """
    last = F.max(F.struct("data_ref", "valor"))
    return (
        latest.where(F.col("data_ref").isNotNull() & F.col("valor").isNotNull())
        .groupBy("fonte", "indicador", "ano", "mes")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.avg("valor").alias("avg_valor"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
            last.alias("last"),
        )
        .select(
            "fonte", "indicador", "ano", "mes", "n_obs", "avg_valor", "min_valor", "max_valor",
            F.col("last.data_ref").alias("last_data_ref"), F.col("last.valor").alias("last_valor"),
        )
    )
