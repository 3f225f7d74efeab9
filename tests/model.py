"""Brute-force, single-process model of the jobs, used only to check them.

Everything here is written straight from the behaviour each job documents,
with Python's json module and plain loops, so it shares no code with the
Spark implementation.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq

PLAIN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
FOLDERS = {"bcb": "bcb/cambio", "ibge": "ibge/ipca", "eia": "eia/petroleo"}
DEFAULT_IND = {"bcb": None, "ibge": "ipca_mensal", "eia": "brent_spot_usd_bbl"}


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def plain_decimal(text):
    if text is None:
        return None
    t = text.strip()
    if not PLAIN.fullmatch(t):
        return None
    return float(t)


def comma_decimal(text):
    return None if text is None else plain_decimal(text.replace(",", "."))


def dmy(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", text):
        return None
    try:
        return datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def iso(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def as_number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return plain_decimal(v)


def discovery(landings: list[dict]) -> list[dict]:
    best: dict = {}
    for r in landings:
        fn = r["file_name"]
        if not fn.endswith(".json") or "/" in fn:
            continue
        k = (r["folder"], fn)
        cur = best.get(k)
        if cur is None or (r["written_at"], r["snapshot_id"]) > (cur["written_at"], cur["snapshot_id"]):
            best[k] = r
    return list(best.values())


def counted(landings: list[dict]) -> list[dict]:
    """Every landing a stream counts: .json names directly in a provider folder (replaced ones too)."""
    return [
        r for r in landings
        if r["file_name"].endswith(".json") and "/" not in r["file_name"] and r["folder"] in FOLDERS.values()
    ]


def records(landings: list[dict], listed: bool = True):
    """(landing, item_index, record) for every record of every listed (or every given) file."""
    out = []
    for r in discovery(landings) if listed else landings:
        if r["content"] == "":
            continue
        try:
            arr = json.loads(r["content"])
        except ValueError:
            if listed:
                raise
            continue
        for i, rec in enumerate(arr):
            if rec is not None:
                out.append((r, i, rec))
    return out


def _prov(rec, key, fonte):
    if key == "fonte":
        return rec.get("fonte", fonte)
    d = DEFAULT_IND[fonte]
    if d is None:
        return rec.get("indicador")
    return rec.get("indicador", d)


def bronze(landings: list[dict], fonte: str, listed: bool = True) -> list[tuple]:
    out = []
    for land, _, rec in records(landings, listed):
        if land["folder"] != FOLDERS[fonte]:
            continue
        if fonte == "bcb":
            valor = as_text(rec.get("valor"))
            out.append(
                (valor, _prov(rec, "indicador", fonte), _prov(rec, "fonte", fonte), rec.get("data_ingestao"),
                 dmy(rec.get("data")), plain_decimal(valor))
            )
        elif fonte == "ibge":
            ano, mes = rec.get("ano"), rec.get("mes")
            ok = isinstance(ano, int) and isinstance(mes, int) and 1 <= ano <= 9999 and 1 <= mes <= 12
            out.append(
                (ano, mes, rec.get("periodo"), as_number(rec.get("valor")), _prov(rec, "indicador", fonte),
                 _prov(rec, "fonte", fonte), rec.get("data_ingestao"), date(ano, mes, 1) if ok else None)
            )
        else:
            out.append(
                (iso(rec.get("data_ref")), as_number(rec.get("valor")), _prov(rec, "indicador", fonte),
                 _prov(rec, "fonte", fonte), rec.get("data_ingestao"))
            )
    return out


def unified(landings: list[dict], listed: bool = True) -> list[tuple]:
    out = []
    for v, ind, f, _, d, num in bronze(landings, "bcb", listed):
        out.append((d, num, ind, f))
    for _, _, _, val, ind, f, _, d in bronze(landings, "ibge", listed):
        out.append((d, val, ind, f))
    for d, val, ind, f, _ in bronze(landings, "eia", listed):
        out.append((d, val, ind, f))
    return [(d, v, i, f, d.year if d else None, d.month if d else None) for d, v, i, f in out]


def versions(landings: list[dict], listed: bool = True) -> list[tuple]:
    """(fonte, indicador, data_ref, valor, data_ingestao) of every bronze row."""
    out = []
    for v, ind, f, ing, d, num in bronze(landings, "bcb", listed):
        out.append((f, ind, d, num, ing))
    for _, _, _, val, ind, f, ing, d in bronze(landings, "ibge", listed):
        out.append((f, ind, d, val, ing))
    for d, val, ind, f, ing in bronze(landings, "eia", listed):
        out.append((f, ind, d, val, ing))
    return out


def utc_iso(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_rows(df) -> Counter:
    return multiset(tuple(r) for r in df.collect())


__all__ = [
    "Counter",
    "defaultdict",
    "timedelta",
]


# -- reports over the unified rows and bronze history ---------------------------------


def _nn(vals):
    return [v for v in vals if v is not None]


def observation_duplicates(u):
    g = defaultdict(list)
    for d, v, i, f, _, _ in u:
        if d is not None:
            g[(f, i, d)].append(v)
    out = []
    for (f, i, d), vs in g.items():
        if len(vs) > 1:
            nn = _nn(vs)
            out.append((f, i, d, len(vs), len(set(nn)), min(nn) if nn else None, max(nn) if nn else None))
    return out


def silver_partition_counts(u):
    g = defaultdict(list)
    for d, v, i, f, a, m in u:
        g[(a, m)].append((v, i))
    return [(a, m, len(r), sum(1 for v, _ in r if v is None), len(set(_nn(i for _, i in r))))
            for (a, m), r in g.items()]


def observation_quality_report(u):
    g = defaultdict(list)
    for d, v, i, f, _, _ in u:
        g[(f, i)].append((d, v))
    out = []
    for (f, i), r in g.items():
        ds = _nn(d for d, _ in r)
        out.append((f, i, len(r), sum(1 for d, _ in r if d is None), sum(1 for _, v in r if v is None),
                    len(set(ds)), min(ds) if ds else None, max(ds) if ds else None))
    return out


def catalog_unmatched(u, catalog):
    keys = {(c["fonte"], c["indicador"]) for c in catalog}
    c = Counter((f, i) for _, _, i, f, _, _ in u if f is None or i is None or (f, i) not in keys)
    return [(f, i, n) for (f, i), n in c.items()]


def coverage_gaps(u, catalog):
    out = []
    for c in catalog:
        ds = {d for d, _, i, f, _, _ in u if d is not None and f == c["fonte"] and i == c["indicador"]}
        if not ds:
            continue
        day = min(ds)
        while day <= max(ds):
            wd = day.weekday()
            want = {"D": wd < 5, "W": wd == 4, "M": day.day == 1}.get(c["frequency"], False)
            if want and day not in ds:
                out.append((c["series_id"], day))
            day += timedelta(days=1)
    return out


def first_seen(vers):
    g = defaultdict(list)
    for f, i, d, v, ing in vers:
        if d is not None and ing is not None:
            g[(f, i, d)].append(ing)
    out = []
    for (f, i, d), ings in g.items():
        first = min(ings)
        lag = (date.fromisoformat(first[:10]) - d).days
        out.append((f, i, d, first, lag, len(ings)))
    return out


def _vkey(v):
    return (v is not None, v if v is not None else 0.0)


def latest(vers):
    best = {}
    out = []
    for f, i, d, v, ing in vers:
        if d is None:
            out.append((f, i, d, v, ing, None, None))
            continue
        k = (f, i, d)
        cand = ((ing is not None, ing or ""), _vkey(v), v, ing)
        if k not in best or cand[:2] > best[k][:2]:
            best[k] = cand
    for (f, i, d), (_, _, v, ing) in best.items():
        out.append((f, i, d, v, ing, d.year, d.month))
    return out


def value_history(vers):
    g = defaultdict(list)
    for f, i, d, v, ing in vers:
        if d is not None and ing is not None:
            g[(f, i, d)].append((ing, v))
    out = []
    for (f, i, d), rows in g.items():
        rows.sort(key=lambda r: (r[0], _vkey(r[1])))
        vs = []
        for ing, v in rows:
            if vs and vs[-1][0] == v:
                vs[-1][2] += 1
            else:
                vs.append([v, ing, 1])
        for n, (v, start, cnt) in enumerate(vs):
            nxt = vs[n + 1][1] if n + 1 < len(vs) else None
            out.append((f, i, d, v, start, nxt, cnt))
    return out


def monthly_summary(latest_rows):
    g = defaultdict(list)
    for f, i, d, v, _, a, m in latest_rows:
        if d is not None and v is not None:
            g[(f, i, a, m)].append((d, v))
    out = []
    for (f, i, a, m), rows in g.items():
        vals = [v for _, v in rows]
        last = max(rows, key=lambda r: (r[0], r[1]))
        out.append((f, i, a, m, len(rows), sum(vals) / len(vals), min(vals), max(vals), last[0], last[1]))
    return out
