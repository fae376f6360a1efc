"""Plain-Python versions of the feed computations, row by row, for checking the Spark jobs."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from reference_ingest import ingest, kind_of

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def parse_time(s):
    if not isinstance(s, str) or len(s) < 5 or s[:3] not in WEEKDAYS or s[3] != " ":
        return None
    try:
        t = datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def events(rows):
    """(line_id, batch_id, received_at, value) rows → accepted share events, one per line_id."""
    out = {}
    for line_id, batch_id, received_at, value in rows:
        p = ingest(value)
        if p is None or line_id in out:
            continue
        env = json.loads(value)
        kind = kind_of(value)[0]
        user = env.get("user") if isinstance(env.get("user"), dict) else {}
        sharer = user.get("screen_name") if isinstance(user.get("screen_name"), str) else None
        f = user.get("followers_count")
        followers = int(f) if isinstance(f, (int, float)) and not isinstance(f, bool) else None
        out[line_id] = dict(line_id=line_id, batch_id=batch_id, received_at=received_at,
                            event_at=parse_time(env.get("created_at")), kind=kind, sharer=sharer,
                            original_id=p[0], followers=followers, hashtags=p[3], author=p[2], likes=p[4])
    return list(out.values())


def sessions(evts, gap=timedelta(minutes=30)):
    per = defaultdict(list)
    for e in evts:
        if e["sharer"] is not None and e["event_at"] is not None:
            per[e["sharer"]].append(e)
    out = []
    for sharer, es in per.items():
        es.sort(key=lambda e: (e["event_at"], e["line_id"]))
        cur = []
        for e in es:
            if cur and e["event_at"] - cur[-1]["event_at"] > gap:
                out.append(_session(sharer, cur))
                cur = []
            cur.append(e)
        out.append(_session(sharer, cur))
    return sorted(out)


def _session(sharer, es):
    return (sharer, es[0]["event_at"], es[-1]["event_at"], len(es), len({e["original_id"] for e in es}),
            sum(e["kind"] == "retweet" for e in es))


def hourly_watermarked(rows, delay=timedelta(hours=24)):
    taken, high, counts = set(), None, defaultdict(lambda: [0, 0])
    for line_id, batch_id, received_at, value in sorted(rows, key=lambda r: (r[2], r[0])):
        if line_id in taken:
            continue
        taken.add(line_id)
        if ingest(value) is None:
            continue
        t = parse_time(json.loads(value).get("created_at"))
        if t is None:
            continue
        late = high is not None and t < high - delay
        high = t if high is None else max(high, t)
        if late:
            continue
        h = t.replace(minute=0, second=0, microsecond=0)
        counts[h][0 if kind_of(value)[0] == "retweet" else 1] += 1
    return sorted((h, a, b) for h, (a, b) in counts.items())


def runs(rows):
    """rows: (key, ts, tiebreak, value) → (key, version, value, valid_from, valid_to, polls)."""
    per = defaultdict(list)
    for k, ts, tb, v in rows:
        per[k].append((ts, tb, v))
    out = []
    for k, rs in per.items():
        rs.sort(key=lambda r: (r[0], r[1]))
        vs = []
        for ts, tb, v in rs:
            if vs and vs[-1][1] == v:
                vs[-1][2] += 1
            else:
                vs.append([ts, v, 1])
        for i, (ts, v, n) in enumerate(vs):
            out.append((k, i + 1, v, ts, vs[i + 1][0] if i + 1 < len(vs) else None, n))
    return sorted(out, key=repr)
