"""Plain-Python restatement of the ingest rules, used as a brute-force check.

It reads landing rows one by one with the ``json`` module and applies the
documented rules directly: newest landing per admissible file, first
failing reason, numeric-only statistics, document-order players and the
three derived metrics.
"""

from __future__ import annotations

import json
import math

TEAM_REQUIRED = ["tot_sFieldGoalsAttempted", "tot_sFreeThrowsAttempted", "tot_sReboundsOffensive", "tot_sTurnovers", "tot_sPoints"]
PLAYER_REQUIRED = ["sFieldGoalsAttempted", "sFreeThrowsAttempted", "sReboundsOffensive", "sTurnovers", "sPoints", "sPlusMinusPoints", "sReboundsTotal", "sAssists"]


def is_num(v):
    return isinstance(v, (bool, int, float)) and not (isinstance(v, float) and math.isnan(v))


def num_stats(obj, prefix):
    return {k: float(v) for k, v in obj.items() if k.startswith(prefix) and is_num(v)}


def current(landings):
    """landings: iterable of (source_file, folder, landed_at, body)."""
    best = {}
    for sf, folder, ts, body in landings:
        if folder != "raw" or not sf.endswith(".json"):
            continue
        if sf not in best or ts > best[sf][0]:
            best[sf] = (ts, body)
    return best


def reason(body):
    try:
        doc = json.loads(body)
    except Exception:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    tm = doc.get("tm")
    if not isinstance(tm, dict) or "1" not in tm:
        return "no_team", None
    t = tm["1"]
    pl = t.get("pl") if isinstance(t, dict) else None
    if not isinstance(pl, dict) or not pl:
        return "no_players", None
    if any(not isinstance(p, dict) or "name" not in p for p in pl.values()):
        return "no_name", None
    ts = num_stats(t, "tot_s")
    if any(k not in ts for k in TEAM_REQUIRED):
        return "missing_stat", None
    keys = set()
    for p in pl.values():
        keys |= set(num_stats(p, "s"))
    if any(k not in keys for k in PLAYER_REQUIRED):
        return "missing_stat", None
    return None, doc


def shirt(p):
    if "shirtNumber" not in p:
        return "N/A"
    v = p["shirtNumber"]
    if v is None:
        return None
    if is_num(v):
        return str(int(v))
    return str(v)


def match_id(sf):
    stem = sf[:-5] if sf.endswith(".json") else sf
    return stem.split("_")[-1]


def metrics(stats):
    g = stats.get
    if g("tot_sFieldGoalsAttempted") is not None:
        ops = [g("tot_sFieldGoalsAttempted"), g("tot_sFreeThrowsAttempted"), g("tot_sReboundsOffensive"), g("tot_sTurnovers")]
    else:
        ops = [g("sFieldGoalsAttempted"), g("sFreeThrowsAttempted"), g("sReboundsOffensive"), g("sTurnovers")]
    poss = None if any(o is None for o in ops) else ((ops[0] + 0.44 * ops[1]) - ops[2]) + ops[3]
    pts = g("tot_sPoints") if g("tot_sPoints") is not None else g("sPoints")
    eff = None if (pts is None or poss is None or poss == 0) else pts / poss + 0.0
    if g("sPoints") is None:
        imp = None
    else:
        def z(k):
            return g(k) if g(k) is not None else 0.0

        imp = (((z("sPlusMinusPoints") + 0.5 * g("sPoints")) + z("sReboundsTotal")) + z("sAssists")) - z("sTurnovers")
    return poss, eff, imp


def ingest(landings, all_teams=False):
    """Returns (rows, rejects): rows as dicts keyed like the box-score table."""
    rows, rej = [], {}
    for sf, (ts, body) in sorted(current(landings).items()):
        r, doc = reason(body)
        if r:
            rej[sf] = r
            continue
        tm = doc["tm"]
        keys = sorted(tm) if all_teams else ["1"]
        for k in keys:
            t = tm[k]
            if k != "1" and not (isinstance(t, dict) and "name" in t and isinstance(t.get("pl"), dict)):
                continue
            base = dict(source_file=sf, match_id=match_id(sf), team_key=k)
            st = num_stats(t, "tot_s")
            name = t.get("name")
            rows.append(dict(base, row_kind="team", row_ord=-1, team=name if isinstance(name, str) else None, name=None, shirt=None, stats=st))
            for i, p in enumerate(t["pl"].values()):
                n = p.get("name")
                rows.append(dict(base, row_kind="player", row_ord=i, team=None, name=n, shirt=shirt(p), stats=num_stats(p, "s")))
    for r in rows:
        r["possessions"], r["off_efficiency"], r["player_impact"] = metrics(r["stats"])
    return rows, rej
