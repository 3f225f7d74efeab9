"""Fetched provider payloads: classification, flattening and audit views.

The fetch log has one row per HTTP response. A response belongs to the
provider its series is configured under in the catalog. Copies of one
response (same ``response_id``) are identical, so the log is reduced to one
row per response first; that shuffle on ``response_id`` also spreads the
payload parsing evenly over the cluster.

Payload shapes:

* ``bcb``: a JSON array of ``{"data": "dd/MM/yyyy", "valor": "<text>"}``.
* ``ibge``: an array (or one object) whose first item holds
  ``resultados[0].series[0].serie``, a map from ``yyyyMM`` to value text.
* ``eia``: an object with ``response.data[]`` of ``{"period", "value"}``.

Flattening for landing uses native JSON functions; the source and reject
reports, which must show values exactly as sent, use the Arrow-batched scans
of ``seriesmill.operators.jsonscan``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.jsontext import (
    FIRST_IF_ARRAY,
    dedup_last,
    element_maps,
    is_valid_json,
    json_kind_native,
    map_has,
    map_last,
    numbers_as_sent,
    with_valid_array,
)
from seriesmill.functions.parsing import (
    month_start_date,
    parse_decimal_comma,
    parse_dmy_date,
    parse_int_prefix,
    parse_iso_date,
    parse_plain_decimal,
)
from seriesmill.functions.timefmt import ingestion_stamp
from seriesmill.operators import jsonscan

IBGE_SERIE_PATH = (FIRST_IF_ARRAY, "resultados", 0, "series", 0, "serie")
EIA_DATA_PATH = ("response", "data")


def distinct_responses(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per ``response_id``, tagged with the catalog's ``cat_fonte`` and ``cat_indicador``.

    Few responses are in the log more than once. Their ids are found first,
    without reading bodies. All other responses are then only sent on, spread by
    ``response_id`` for the payload parsing that follows: no task sorts or keeps
    their bodies. Copies are dropped before the shuffle, so even a response
    copied into a third of the log reaches a task as at most one row from each
    other task. The catalog is a fixed, small configuration table and is
    broadcast.
    """
    keys = catalog.select(
        "series_id", F.col("fonte").alias("cat_fonte"), F.col("indicador").alias("cat_indicador")
    )
    copied = (
        responses.groupBy(F.col("response_id").alias("copied_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("copied_id")
    )
    same_id = F.col("response_id").eqNullSafe(F.col("copied_id"))
    # A hash join keeps the few ids in memory; a merge join would sort the bodies.
    single = responses.join(copied.hint("shuffle_hash"), same_id, "left_anti")
    repeated = responses.join(copied, same_id, "left_semi").dropDuplicates(["response_id"])
    return single.unionByName(repeated).join(F.broadcast(keys), "series_id", "left")


def _starts(text: Column, ch: str) -> Column:
    return F.regexp_extract(text, r"^\s*(.)", 1) == F.lit(ch)


def ibge_serie_text(body: Column) -> Column:
    """Native: text of ``resultados[0].series[0].serie`` in the body or its first item."""
    kind = json_kind_native(body)
    return F.when(kind == "array", F.get_json_object(body, "$[0].resultados[0].series[0].serie")).when(
        kind == "object", F.get_json_object(body, "$.resultados[0].series[0].serie")
    )


def eia_data_text(body: Column) -> Column:
    """Native: text of ``response.data`` when the body is an object."""
    return F.when(json_kind_native(body) == "object", F.get_json_object(body, "$.response.data"))


def fetch_ok(df: DataFrame) -> Column:
    return F.coalesce(F.col("http_status") == 200, F.lit(False))


def with_validity(df: DataFrame) -> DataFrame:
    """Adds ``body_is_json``, for tables that are staged and then checked several times."""
    return df.withColumn("body_is_json", body_valid(df))


def body_valid(df: DataFrame) -> Column:
    if "body_is_json" in df.columns:
        return F.col("body_is_json")
    return F.col("body").isNotNull() & F.coalesce(is_valid_json(F.col("body")), F.lit(False))


def shape_ok(fonte: Column, body: Column) -> Column:
    """Whether a valid body has the envelope its provider must send."""
    kind = json_kind_native(body)
    return (
        F.when(fonte == "bcb", kind == "array")
        .when(fonte == "ibge", F.coalesce(_starts(ibge_serie_text(body), "{"), F.lit(False)))
        .when(fonte == "eia", F.coalesce(_starts(eia_data_text(body), "["), F.lit(False)))
        .otherwise(F.lit(False))
    )


def envelope_outcomes(distinct: DataFrame) -> DataFrame:
    """Each response's outcome: fetch_error, invalid_json, rejected or accepted (first that applies)."""
    outcome = (
        F.when(~fetch_ok(distinct), "fetch_error")
        .when(~body_valid(distinct), "invalid_json")
        .when(~shape_ok(F.col("cat_fonte"), F.col("body")), "rejected")
        .otherwise("accepted")
    )
    return distinct.withColumn("outcome", outcome)


def run_failures(distinct: DataFrame, fonte: str) -> DataFrame:
    """Per run with responses of ``fonte``: whether any of them failed to fetch or was not valid JSON."""
    failed = ~fetch_ok(distinct) | ~body_valid(distinct)
    return (
        distinct.where(F.col("cat_fonte") == fonte)
        .groupBy("run_id")
        .agg(F.max(failed.cast("int")).cast("boolean").alias("failed"), F.count(F.lit(1)).alias("n_responses"))
    )


def _landable(distinct: DataFrame, fonte: str, run_gate: bool = True) -> DataFrame:
    """Responses of ``fonte`` that may land.

    With ``run_gate`` (batch landing) a run lands all-or-nothing: only runs
    with no failed response qualify. Without it (landing response by
    response) each fetched, valid response qualifies on its own.
    """
    mine = distinct.where(F.col("cat_fonte") == fonte)
    if not run_gate:
        return mine.where(fetch_ok(mine) & body_valid(mine))
    ok_runs = run_failures(distinct, fonte).where(~F.col("failed")).select("run_id")
    return mine.join(ok_runs, "run_id", "left_semi")


def _with_stamp(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds each run's ingestion stamp, before responses are spread into records; ``runs`` may also be given as (run_id, data_ingestao) already."""
    if "data_ingestao" in runs.columns:
        stamps = runs.select("run_id", "data_ingestao")
    else:
        stamps = runs.select("run_id", ingestion_stamp("started_at").alias("data_ingestao"))
    return df.join(stamps, "run_id", "left")


def _object_elements(array_text: Column) -> Column:
    """Object elements of a JSON array text, each as a map (non-objects dropped).

    One parse straight into maps serves arrays of objects; only an array that
    also holds non-objects (which makes that parse null) is parsed element by
    element. ``array_text`` should be a column, not an expression, so it is
    not evaluated twice.
    """
    direct = F.from_json(array_text, "array<map<string,string>>")
    return F.filter(F.coalesce(direct, element_maps(array_text)), lambda m: m.isNotNull())


# Keys the landing step sets on every record, replacing what a payload sent.
TAG_KEYS = ("indicador", "fonte", "data_ingestao")

# Finds in a bcb body a key other than data and valor, a number, or an escape (which could hide a key).
NOT_ONLY_TEXTS = r'\\|"(?=\s*:)(?<!"data")(?<!"valor")|:\s*[-0-9]'


def flatten_bcb(
    distinct: DataFrame, runs: DataFrame, run_gate: bool = True, carry: tuple = (), keep_extras: bool = False
) -> DataFrame:
    """Records of every landable bcb run: one per object element of each array body.

    With ``keep_extras`` an ``extras`` map holds the element's other keys
    (neither data, valor nor a tag key), so a landed snapshot keeps them.
    """
    ok = _with_stamp(_landable(distinct, "bcb", run_gate).where(json_kind_native(F.col("body")) == "array"), runs)
    skip = ["data", "valor", *TAG_KEYS]
    numbers_kept = numbers_as_sent(F.col("body"), "data", "valor")
    by_key = F.transform(
        F.transform(_object_elements(numbers_kept), dedup_last),
        lambda m: F.struct(
            map_last(m, "data").alias("data"), map_last(m, "valor").alias("valor"),
            F.map_filter(m, lambda k, v: ~k.isin(*skip)).alias("extras"),
        ),
    )
    # Most bodies hold nothing but texts under the two keys; those need no maps.
    plain = F.from_json("body", "array<struct<data:string,valor:string,extras:map<string,string>>>")
    elements = F.when(F.col("body").rlike(NOT_ONLY_TEXTS), by_key).otherwise(F.coalesce(plain, by_key))
    # Without "outer", Spark would look for empty arrays first and parse every body twice.
    rows = ok.select("run_id", *carry, "cat_indicador", "data_ingestao", F.explode_outer(elements).alias("e"))
    no_extras = F.create_map().cast("map<string,string>")
    return rows.where(F.col("e").isNotNull()).select(
        "run_id",
        *carry,
        F.col("cat_indicador").alias("indicador"),
        F.col("e.data").alias("data"),
        F.col("e.valor").alias("valor"),
        F.lit("bcb").alias("fonte"),
        "data_ingestao",
        *([F.coalesce("e.extras", no_extras).alias("extras")] if keep_extras else []),
    )


def _last_entries(m: Column) -> Column:
    """Entries of a map, a repeated key counting by its last entry."""
    return F.map_entries(dedup_last(m))


def flatten_ibge(distinct: DataFrame, runs: DataFrame, run_gate: bool = True, carry: tuple = ()) -> DataFrame:
    """Monthly records of every landable ibge run; unparseable periods and values are dropped."""
    ok = _with_stamp(_landable(distinct, "ibge", run_gate), runs)
    # Parse the serie map into a column first: the repeated-key check reads it
    # several times, and a column is parsed once where an inline expression
    # would be re-evaluated at every reference.
    parsed = ok.select(
        "run_id", *carry, "cat_indicador", "data_ingestao",
        F.from_json(ibge_serie_text(F.col("body")), "map<string,string>").alias("serie"),
    )
    rows = parsed.select("run_id", *carry, "cat_indicador", "data_ingestao", F.explode_outer(_last_entries(F.col("serie"))).alias("e"))
    key, value = F.col("e.key"), F.col("e.value")
    return rows.select(
        "run_id",
        *carry,
        parse_int_prefix(key, 1, 4).cast("int").alias("ano"),
        parse_int_prefix(key, 5, 2).cast("int").alias("mes"),
        key.alias("periodo"),
        parse_decimal_comma(value).alias("valor"),
        F.col("cat_indicador").alias("indicador"),
        F.lit("ibge").alias("fonte"),
        "data_ingestao",
    ).where(F.col("ano").isNotNull() & F.col("mes").isNotNull() & F.col("valor").isNotNull())


def flatten_eia(distinct: DataFrame, runs: DataFrame, run_gate: bool = True, carry: tuple = ()) -> DataFrame:
    """Records of every landable eia run; elements without a period key or a usable value are dropped."""
    ok = _with_stamp(_landable(distinct, "eia", run_gate), runs)
    data = ok.select("run_id", *carry, "cat_indicador", "data_ingestao", eia_data_text(F.col("body")).alias("data"))
    rows = data.select("run_id", *carry, "cat_indicador", "data_ingestao", F.explode_outer(_object_elements(F.col("data"))).alias("m"))
    rows = rows.withColumn("m", dedup_last(F.col("m")))
    m = F.col("m")
    out = rows.select(
        "run_id",
        *carry,
        map_has(m, "period").alias("has_period"),
        map_last(m, "period").alias("data_ref"),
        parse_plain_decimal(map_last(m, "value")).alias("valor"),
        F.col("cat_indicador").alias("indicador"),
        F.lit("eia").alias("fonte"),
        "data_ingestao",
    ).where(F.col("has_period") & F.col("valor").isNotNull())
    return out.drop("has_period")


# -- exact-text views of the payloads ----------------------------------------------------


def _fetched(distinct: DataFrame, fonte: str) -> DataFrame:
    return distinct.where((F.col("cat_fonte") == fonte) & fetch_ok(distinct))


def bcb_elements(distinct: DataFrame) -> DataFrame:
    """One row per object element of each bcb array body, texts exactly as sent."""
    el = jsonscan.array_elements(
        _fetched(distinct, "bcb"), "body", (), ("data", "valor"), carry=("response_id", "series_id", "requested_at")
    )
    return el.where(F.col("element_kind") == "object").select(
        "response_id",
        "series_id",
        "requested_at",
        "item_index",
        F.col("data_text").alias("data"),
        F.col("valor_text").alias("valor"),
        "n_keys",
    )


def response_order(requested_at: Column, response_id: Column) -> Column:
    """One number that orders responses by time and then id, nulls first.

    Unlike a struct of the two, it has a fixed width. Spark can then keep the least or
    greatest of each group in a hash table and needn't sort the rows.
    """
    time = F.coalesce(F.unix_micros(requested_at).cast("decimal(19,0)"), F.lit(Decimal(-(10**18))))
    number = F.coalesce(response_id.cast("decimal(19,0)"), F.lit(Decimal(-(2**63) - 1)))
    return (time * F.lit(Decimal(2**65)) + number).cast("decimal(38,0)")


def bcb_readings(distinct: DataFrame) -> DataFrame:
    """bcb elements that read as a day-first date (``data_ref``) and a plain number (``v``), one row per series and text.

    ``first_order`` and ``last_order`` say when a text was first and last sent (see
    :func:`response_order`). Where a response holds a date more than once, only its first
    reading counts for the one and only its last for the other.
    """
    ok = _fetched(distinct, "bcb").select(
        "series_id", "cat_indicador", "body", response_order(F.col("requested_at"), F.col("response_id")).alias("order")
    )
    ok = with_valid_array(ok, "body", "data string, valor string", "elements")
    # An array that also holds other things than objects is parsed element by element.
    is_array = is_valid_json(F.col("body")) & (json_kind_native(F.col("body")) == "array")
    one_by_one = F.transform(F.from_json("body", "array<string>"), lambda e: F.from_json(e, "data string, valor string"))
    ok = ok.withColumn("elements", F.coalesce("elements", F.when(is_array, one_by_one)))
    dates = F.col("elements.data")
    readable = F.transform("elements", lambda e: F.when(parse_plain_decimal(e["valor"]).isNotNull(), e["data"]))
    repeated = F.when(F.size(F.array_distinct(dates)) < F.size(dates), readable)
    # Without "outer", Spark would look for empty arrays first and parse every body twice.
    el = ok.select("series_id", "cat_indicador", "order", "elements", repeated.alias("dates")).select(
        "series_id", "cat_indicador", "order", "dates", F.posexplode_outer("elements").alias("i", "e")
    )
    once, data = F.col("dates").isNull(), F.col("e.data")
    is_first = once | (F.array_position("dates", data) == F.col("i") + 1)
    is_last = once | (F.array_position(F.reverse("dates"), data) == F.size("dates") - F.col("i"))
    texts = el.groupBy("series_id", F.col("cat_indicador").alias("indicador"), data.alias("data"), F.col("e.valor").alias("valor")).agg(
        F.min(F.when(is_first, F.col("order"))).alias("first_order"),
        F.max(F.when(is_last, F.col("order"))).alias("last_order"),
        F.count(F.lit(1)).alias("n"),
    )
    data_ref, v = parse_dmy_date(F.col("data")), parse_plain_decimal(F.col("valor"))
    # The count keeps this filter behind the grouping, so that each text is read once and not wherever it was sent.
    return texts.where(F.when(data_ref.isNotNull() & v.isNotNull(), F.col("n")) > 0).select(
        "series_id", "indicador", data_ref.alias("data_ref"), v.alias("v"), "first_order", "last_order"
    )


def ibge_entries(distinct: DataFrame) -> DataFrame:
    """One row per key of the first result's first series of each ibge body (last entry of a repeated key)."""
    m = jsonscan.object_members(_fetched(distinct, "ibge"), "body", IBGE_SERIE_PATH, carry=("response_id", "series_id"))
    return m.select(
        "response_id",
        "series_id",
        F.col("key").alias("periodo"),
        F.col("text").alias("value_text"),
        F.col("kind").alias("value_kind"),
    )


def eia_elements(distinct: DataFrame) -> DataFrame:
    """One row per element of ``response.data`` of each eia object body."""
    el = jsonscan.array_elements(
        _fetched(distinct, "eia"), "body", EIA_DATA_PATH, ("period", "value"), carry=("response_id", "series_id")
    )
    return el.select(
        "response_id",
        "series_id",
        "item_index",
        F.col("period_present").alias("has_period"),
        F.col("period_text").alias("period"),
        F.col("value_text").alias("value_text"),
        F.col("value_kind").alias("value_kind"),
    )


def ibge_rejects(entries: DataFrame) -> DataFrame:
    """Entries flattening drops, with the reason: bad_period, else bad_value."""
    bad_period = parse_int_prefix(F.col("periodo"), 1, 4).isNull() | parse_int_prefix(F.col("periodo"), 5, 2).isNull()
    readable = F.when(F.col("value_kind") == "number", F.lit(True)).when(
        F.col("value_kind") == "string", parse_decimal_comma(F.col("value_text")).isNotNull()
    ).otherwise(F.lit(False))
    reason = F.when(bad_period, "bad_period").when(~readable, "bad_value")
    return entries.select("response_id", "periodo", "value_text", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def eia_rejects(elements: DataFrame) -> DataFrame:
    """Elements flattening drops, with the reason: no_period, else bad_value."""
    readable = F.when(F.col("value_kind") == "number", F.lit(True)).when(
        F.col("value_kind") == "string", parse_plain_decimal(F.col("value_text")).isNotNull()
    ).otherwise(F.lit(False))
    reason = F.when(~F.col("has_period"), "no_period").when(~readable, "bad_value")
    return elements.select("response_id", "item_index", "value_text", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Each provider's flattening, by provider name.
FLATTEN = {"bcb": flatten_bcb, "ibge": flatten_ibge, "eia": flatten_eia}


def long_form(rows: DataFrame, fonte: str, carry: tuple = (), keep_extras: bool = False) -> DataFrame:
    """One provider's flattened rows in the shared long form.

    ``data_text`` is bcb's "data", ibge's periodo or eia's period text;
    ``valor_text`` is bcb's value text (null otherwise); ``valor`` is the
    number for ibge and eia (null for bcb). With ``keep_extras``, ``extras``
    holds a bcb element's other keys (null for the other providers).
    """
    extras = []
    if keep_extras:
        extras = [F.col("extras") if fonte == "bcb" else F.lit(None).cast("map<string,string>").alias("extras")]
    if fonte == "bcb":
        return rows.select(
            "run_id", *carry, "fonte", "indicador", F.col("data").alias("data_text"), F.col("valor").alias("valor_text"),
            F.lit(None).cast("double").alias("valor"), "data_ingestao", *extras,
        )
    data = "periodo" if fonte == "ibge" else "data_ref"
    return rows.select(
        "run_id", *carry, "fonte", "indicador", F.col(data).alias("data_text"),
        F.lit(None).cast("string").alias("valor_text"), "valor", "data_ingestao", *extras,
    )


def flatten_all(
    distinct: DataFrame,
    runs: DataFrame,
    run_gate: bool = True,
    carry: tuple = (),
    keep_extras: bool = False,
    providers: tuple[str, ...] = ("bcb", "ibge", "eia"),
) -> DataFrame:
    """Every provider's flattened rows in long form, each by its own rules."""
    parts = []
    for f in providers:
        if f == "bcb":
            rows = flatten_bcb(distinct, runs, run_gate, carry, keep_extras=keep_extras)
        else:
            rows = FLATTEN[f](distinct, runs, run_gate, carry)
        parts.append(long_form(rows, f, carry, keep_extras))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def observation_of_long_form() -> tuple:
    """(data_ref, valor) columns typed from long-form rows, by each provider's rules."""
    f = F.col("fonte")
    text = F.col("data_text")
    data_ref = (
        F.when(f == "bcb", parse_dmy_date(text))
        .when(f == "ibge", month_start_date(parse_int_prefix(text, 1, 4), parse_int_prefix(text, 5, 2)))
        .when(f == "eia", parse_iso_date(text))
    )
    valor = F.when(f == "bcb", parse_plain_decimal(F.col("valor_text"))).otherwise(F.col("valor"))
    return data_ref.alias("data_ref"), valor.alias("valor")
