"""Brute-force model of the fetch-log and raw-audit jobs, used only to check them.

Plain Python and the json module, written from each job's documented
behaviour; numbers are kept as the text they were sent as.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import model


class Num(str):
    """A JSON number, kept as the text it was written as."""


def _reject(name):
    raise ValueError(name)


def loads(s):
    return json.loads(s, parse_float=Num, parse_int=Num, parse_constant=_reject)


def valid(s):
    if s is None:
        return False
    try:
        loads(s)
        return True
    except ValueError:
        return False


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, Num):
        return "number"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def distinct(folder):
    cat = {c["series_id"]: c for c in model.table(folder, "series_catalog")}
    seen = {}
    for r in model.table(folder, "api_responses"):
        seen.setdefault(r["response_id"], r)
    out = []
    for r in seen.values():
        c = cat.get(r["series_id"])
        out.append({**r, "cat_fonte": c["fonte"] if c else None, "cat_indicador": c["indicador"] if c else None})
    return out


def ibge_serie(v):
    item = v if isinstance(v, dict) else (v[0] if isinstance(v, list) and v else None)
    try:
        s = item["resultados"][0]["series"][0]["serie"]
    except (TypeError, KeyError, IndexError):
        return None
    return s if isinstance(s, dict) else None


def eia_data(v):
    if not isinstance(v, dict) or not isinstance(v.get("response"), dict):
        return None
    d = v["response"].get("data")
    return d if isinstance(d, list) else None


def outcome(r):
    if r["http_status"] != 200:
        return "fetch_error"
    if not valid(r["body"]):
        return "invalid_json"
    v = loads(r["body"])
    ok = {
        "bcb": isinstance(v, list),
        "ibge": ibge_serie(v) is not None,
        "eia": eia_data(v) is not None,
    }.get(r["cat_fonte"], False)
    return "accepted" if ok else "rejected"


def envelope(folder):
    return [(r["response_id"], r["cat_fonte"], outcome(r)) for r in distinct(folder)]


def _stamps(folder):
    return {r["run_id"]: model.utc_iso(r["started_at"]) for r in model.table(folder, "ingest_runs")}


def _ok_runs(rows, fonte):
    runs = defaultdict(list)
    for r in rows:
        if r["cat_fonte"] == fonte:
            runs[r["run_id"]].append(r)
    return {
        run: rs for run, rs in runs.items() if all(r["http_status"] == 200 and valid(r["body"]) for r in rs)
    }


INT = re.compile(r"\s*[+-]?\d+\s*")


def _int(s):
    return int(s) if INT.fullmatch(s) else None


def ingest(folder, fonte):
    rows = distinct(folder)
    stamps = _stamps(folder)
    out = []
    for run, rs in _ok_runs(rows, fonte).items():
        for r in rs:
            v = loads(r["body"])
            ind = r["cat_indicador"]
            if fonte == "bcb":
                if not isinstance(v, list):
                    continue
                for e in v:
                    if isinstance(e, dict):
                        out.append((run, ind, text(e.get("data")), text(e.get("valor")), "bcb", stamps.get(run)))
            elif fonte == "ibge":
                serie = ibge_serie(v)
                for k, val in (serie or {}).items():
                    ano, mes = _int(k[0:4]), _int(k[4:6])
                    if ano is None or mes is None:
                        continue
                    if isinstance(val, Num):
                        num = float(val)
                    elif isinstance(val, str) and not isinstance(val, bool):
                        num = model.comma_decimal(val)
                    else:
                        num = None
                    if num is None:
                        continue
                    out.append((run, ano, mes, k, num, ind, "ibge", stamps.get(run)))
            else:
                for e in eia_data(v) or []:
                    if not isinstance(e, dict) or "period" not in e:
                        continue
                    val = e.get("value")
                    num = float(val) if isinstance(val, Num) else model.plain_decimal(val) if isinstance(val, str) else None
                    if num is None:
                        continue
                    out.append((run, text(e["period"]), num, ind, "eia", stamps.get(run)))
    return out


def bcb_source(folder):
    out = []
    for r in distinct(folder):
        if r["cat_fonte"] != "bcb" or r["http_status"] != 200 or not valid(r["body"]):
            continue
        v = loads(r["body"])
        if not isinstance(v, list):
            continue
        for i, e in enumerate(v):
            if isinstance(e, dict):
                out.append((r["response_id"], r["series_id"], i, text(e.get("data")), text(e.get("valor")), len(e)))
    return out


def ibge_source(folder):
    out = []
    for r in distinct(folder):
        if r["cat_fonte"] != "ibge" or r["http_status"] != 200 or not valid(r["body"]):
            continue
        for k, val in (ibge_serie(loads(r["body"])) or {}).items():
            out.append((r["response_id"], r["series_id"], k, text(val), isinstance(val, Num)))
    return out


def eia_source(folder):
    out = []
    for r in distinct(folder):
        if r["cat_fonte"] != "eia" or r["http_status"] != 200 or not valid(r["body"]):
            continue
        for i, e in enumerate(eia_data(loads(r["body"])) or []):
            has = isinstance(e, dict) and "period" in e
            per = text(e.get("period")) if isinstance(e, dict) else None
            val = text(e.get("value")) if isinstance(e, dict) else None
            out.append((r["response_id"], r["series_id"], i, has, per, val))
    return out


def ibge_rejects(folder):
    accepted = {rid for rid, f, o in envelope(folder) if o == "accepted" and f == "ibge"}
    out = []
    for r in distinct(folder):
        if r["response_id"] not in accepted:
            continue
        for k, val in ibge_serie(loads(r["body"])).items():
            if _int(k[0:4]) is None or _int(k[4:6]) is None:
                out.append((r["response_id"], k, text(val), "bad_period"))
            elif not isinstance(val, Num) and (not isinstance(val, str) or model.comma_decimal(val) is None):
                out.append((r["response_id"], k, text(val), "bad_value"))
    return out


def eia_rejects(folder):
    accepted = {rid for rid, f, o in envelope(folder) if o == "accepted" and f == "eia"}
    out = []
    for r in distinct(folder):
        if r["response_id"] not in accepted:
            continue
        for i, e in enumerate(eia_data(loads(r["body"]))):
            e = e if isinstance(e, dict) else {}
            val = e.get("value")
            if "period" not in e:
                out.append((r["response_id"], i, text(val), "no_period"))
            elif not isinstance(val, Num) and (not isinstance(val, str) or model.plain_decimal(val) is None):
                out.append((r["response_id"], i, text(val), "bad_value"))
    return out


def readable_bcb(folder):
    req = {r["response_id"]: r["requested_at"] for r in distinct(folder)}
    out = []
    for rid, sid, i, data, valor, _ in bcb_source(folder):
        d, v = model.dmy(data), model.plain_decimal(valor)
        if d is not None and v is not None:
            out.append((sid, d, v, (req[rid], rid, i)))
    return out


def revisions(folder):
    g = defaultdict(list)
    for sid, d, v, order in readable_bcb(folder):
        g[(sid, d)].append((order, v))
    out = []
    for (sid, d), vs in g.items():
        n = len({v for _, v in vs})
        if n > 1:
            vs.sort()
            out.append((sid, d, n, vs[0][1], vs[-1][1]))
    return out


def value_text_parsing(folder):
    c = Counter(valor for *_, valor, _ in bcb_source(folder) if valor is not None)
    rows = model.table(folder, "raw_snapshots")
    c.update(v for v, *_ in model.bronze(rows, "bcb") if v is not None)
    return [(t, model.plain_decimal(t), model.comma_decimal(t), n) for t, n in c.items()]


def fetched_vs_landed(folder):
    cat = {c["series_id"]: c["indicador"] for c in model.table(folder, "series_catalog")}
    fetched = {}
    for sid, d, v, order in readable_bcb(folder):
        k = (cat.get(sid), d)
        if k not in fetched or order > fetched[k][0]:
            fetched[k] = (order, v)
    landed = {}
    for f, i, d, v, _, _, _ in model.latest(model.versions(model.table(folder, "raw_snapshots"))):
        if f == "bcb" and i is not None and d is not None and v is not None:
            landed[(i, d)] = v
    out = []
    for k in set(fetched) | set(landed):
        a = fetched[k][1] if k in fetched else None
        b = landed.get(k)
        if a is None or b is None or a != b:
            out.append((k[0], k[1], a, b))
    return out


def run_outcomes(folder):
    rows = distinct(folder)
    o = {r["response_id"]: outcome(r) for r in rows}
    per = defaultdict(list)
    for r in rows:
        per[r["run_id"]].append(o[r["response_id"]])
    landed_rows = Counter()
    for fonte in ("bcb", "ibge", "eia"):
        for row in ingest(folder, fonte):
            landed_rows[(row[0], fonte)] += 1
    out = []
    for run in model.table(folder, "ingest_runs"):
        outs = per.get(run["run_id"], [])
        failed = sum(1 for x in outs if x in ("fetch_error", "invalid_json"))
        landed = len(outs) > 0 and failed == 0
        n = landed_rows[(run["run_id"], run["fonte"])] if landed else 0
        out.append((run["run_id"], run["fonte"], run["status"], len(outs), failed, landed, n))
    return out


def fetch_failures(folder):
    g = defaultdict(list)
    for r in distinct(folder):
        day = r["requested_at"].astimezone(timezone.utc).date()
        g[(r["cat_fonte"], day)].append(r)
    out = []
    for (f, day), rs in g.items():
        outs = Counter(outcome(r) for r in rs)
        late = sum(1 for r in rs if r["logged_at"] - r["requested_at"] > timedelta(hours=1))
        out.append((f, day, len(rs), outs["fetch_error"], outs["invalid_json"], outs["rejected"], outs["accepted"], late))
    return out


def series_freshness(folder):
    rows = model.table(folder, "raw_snapshots")
    u = model.unified(rows)
    vers = model.versions(rows)
    acc = {rid for rid, _, o in envelope(folder) if o == "accepted"}
    out = []
    for c in model.table(folder, "series_catalog"):
        key = (c["fonte"], c["indicador"])
        m = [d for d, _, i, f, _, _ in u if (f, i) == key]
        ds = [d for d in m if d is not None]
        ing = [g for f, i, _, _, g in vers if (f, i) == key and g is not None]
        req = [r["requested_at"] for r in distinct(folder) if r["series_id"] == c["series_id"] and r["response_id"] in acc]
        out.append((c["series_id"], c["indicador"], len(m), max(ds) if ds else None, max(ing) if ing else None,
                    max(req) if req else None))
    return out


# -- raw audits ---------------------------------------------------------------------------


def raw_file_integrity(folder):
    rows = model.table(folder, "raw_snapshots")
    listed = {r["snapshot_id"] for r in model.discovery(rows)}
    out = []
    for r in rows:
        fn = r["file_name"]
        n = nd = None
        if not fn.endswith(".json") or "/" in fn:
            o = "ignored_name"
        elif r["snapshot_id"] not in listed:
            o = "replaced"
        elif r["content"] == "":
            o = "empty"
        else:
            try:
                v = loads(r["content"])
                o = "ok" if isinstance(v, list) else "invalid_json"
            except ValueError:
                o = "invalid_json"
            if o == "ok":
                n = len(v)
                nd = len({json.dumps(x, sort_keys=True) for x in json.loads(r["content"])})
        out.append((r["snapshot_id"], r["folder"], fn, o, n, nd))
    return out


def absent_key_defaults(folder):
    rows = model.table(folder, "raw_snapshots")
    folders = {r["folder"] for r in model.discovery(rows)}
    c = {f: [0, 0, 0, 0, 0] for f in folders}
    for land, _, rec in model.records(rows):
        x = c[land["folder"]]
        x[0] += 1
        x[1] += "fonte" not in rec
        x[2] += "fonte" in rec and rec["fonte"] is None
        x[3] += "indicador" not in rec
        x[4] += "indicador" in rec and rec["indicador"] is None
    return [(f, *v) for f, v in c.items()]


def late_snapshots(folder, threshold=3600):
    from datetime import datetime

    out = []
    for r in model.discovery(model.table(folder, "raw_snapshots")):
        ds = r["folder"].split("/")[-1]
        m = re.fullmatch(re.escape(ds) + r"_(\d{14})\.json", r["file_name"])
        if not m:
            continue
        try:
            t = datetime.strptime(m.group(1), "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
        except ValueError:
            continue
        lag = (r["written_at"] - t) // timedelta(seconds=1)
        if lag > threshold:
            out.append((r["snapshot_id"], r["folder"], r["file_name"], t, r["written_at"], lag))
    return out


def raw_key_profile(folder):
    rows = model.table(folder, "raw_snapshots")
    totals = Counter()
    per = defaultdict(lambda: [0, 0, 0, 0])
    for r in model.discovery(rows):
        if r["content"] == "":
            continue
        for rec in loads(r["content"]):
            totals[r["folder"]] += 1
            if isinstance(rec, dict):
                for k, v in rec.items():
                    x = per[(r["folder"], k)]
                    x[0] += 1
                    x[1] += kind(v) == "null"
                    x[2] += kind(v) == "string"
                    x[3] += kind(v) == "number"
    return [(f, k, totals[f], *v) for (f, k), v in per.items()]


def compaction(folder):
    out = []
    for r in model.discovery(model.table(folder, "raw_snapshots")):
        if r["content"] == "":
            continue
        for i, rec in enumerate(loads(r["content"])):
            rec = rec if isinstance(rec, dict) else {}
            m = tuple(sorted((k, text(v)) for k, v in rec.items()))
            out.append((r["snapshot_id"], r["folder"], r["file_name"], r["written_at"], i, m))
    return out
