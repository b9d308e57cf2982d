"""A row-by-row Python model of the load rule, used only to check the Spark jobs.

It applies each file in date order to a list of version dicts exactly as the rule is written,
with no attempt at efficiency, and records the per-load events.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def differs(a, b, null_safe: bool) -> bool:
    if null_safe:
        return a != b
    return a is not None and b is not None and a != b


def last_lines(rows):
    """Per key, the line with the largest line_num."""
    best = {}
    for r in rows:
        k = r["id"]
        if k not in best or r["line_num"] > best[k]["line_num"]:
            best[k] = r
    return best


def catch_up(history, snapshot_rows, payload, tracked, null_safe=False):
    """Returns (versions, events) after applying the snapshot rows file by file.

    ``history`` holds version dicts with payload, version_no and bookkeeping columns.
    ``events`` maps (file_date, id) to a set of event names and, for changes, the old and new
    rows.
    """
    versions = [dict(v) for v in history]
    by_key = defaultdict(list)
    for v in versions:
        by_key[v["id"]].append(v)
    files = defaultdict(list)
    for r in snapshot_rows:
        files[r["file_date"]].append(r)
    events = {}
    missing_prev = {k for k, vs in by_key.items() if vs and all(v["deleted_flag"] for v in vs)}
    non_key = [c for c in payload if c != "id"]
    for d in sorted(files):
        at = midnight(d)
        lines = last_lines(files[d])
        missing_now = set()
        for k, r in lines.items():
            ev = events.setdefault((d, k), {"events": set()})
            if k in missing_prev:
                ev["events"].add("returned")
            vs = by_key.get(k)
            if not vs:
                ev["events"].add("new")
                v = {c: r[c] for c in payload}
                v.update(version_no=1, start_date=at, end_date=None, current_flag=True,
                         deleted_flag=False, deleted_on=None, dup_ver=1,
                         source_filename=r["source_filename"])
                versions.append(v)
                by_key[k] = [v]
                continue
            opens = [v for v in vs if v["current_flag"]]
            if not opens:
                continue
            cur = max(opens, key=lambda v: v["start_date"])
            if any(differs(cur[c], r[c], null_safe) for c in tracked):
                ev["events"].add("changed")
                ev["old"], ev["new"] = dict(cur), dict(r)
                cur["end_date"], cur["current_flag"] = at, False
                v = {c: r[c] for c in payload}
                v.update(version_no=max(x["version_no"] for x in vs) + 1, start_date=at,
                         end_date=None, current_flag=True, deleted_flag=False, deleted_on=None,
                         dup_ver=None, source_filename=None)
                versions.append(v)
                vs.append(v)
            else:
                carried = [c for c in non_key if c not in tracked and cur[c] != r[c]]
                if carried:
                    ev["carried"] = carried
        for k, vs in by_key.items():
            if vs and k not in lines:
                missing_now.add(k)
                events.setdefault((d, k), {"events": set()})["events"].add("missing")
                for v in vs:
                    v["deleted_flag"], v["deleted_on"] = True, at
        missing_prev = missing_now
    return versions, {k: v for k, v in events.items() if v["events"] or v.get("carried")}


def track_deletions(history, snapshot_rows, payload, tracked, most_missing=0.05):
    """(versions, refused dates) when files that lack too many live keys are refused, ``deleted_on``
    is the first day of absence, flags end with the key's return, and each version names its file."""
    versions = [dict(v) for v in history]
    by_key, files, refused = defaultdict(list), defaultdict(list), []
    for v in versions:
        by_key[v["id"]].append(v)
    for r in snapshot_rows:
        files[r["file_date"]].append(r)
    for day in sorted(files):
        lines, at = last_lines(files[day]), midnight(day)
        live = {v["id"] for v in versions if v["current_flag"] and not v["deleted_flag"]}
        if len(live - set(lines)) > most_missing * len(live):
            refused.append(day)
            continue
        for key in set(by_key) - set(lines):
            for v in by_key[key]:
                if not v["deleted_flag"]:
                    v["deleted_flag"], v["deleted_on"] = True, at
        for key, r in lines.items():
            own = by_key[key]
            last = max((v for v in own if v["current_flag"]), key=lambda v: v["version_no"], default=None)
            if not own or (last and any(differs(last[c], r[c], False) for c in tracked)):
                if last:
                    last["end_date"], last["current_flag"] = at, False
                new = {c: r[c] for c in payload} | {
                    "version_no": len(own) + 1, "start_date": at, "end_date": None, "current_flag": True,
                    "dup_ver": 1, "source_filename": r["source_filename"],
                }
                own.append(new)
                versions.append(new)
            for v in own:
                v["deleted_flag"], v["deleted_on"] = False, None
    return versions, refused
