"""A plain-Python statement of the ingest rules, used to check the Spark ingest row by row."""

import json
import math

INT_MAX, INT_MIN = 2147483647, -2147483648
COUNTERS = ["followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count"]


def _reject_constant(name):
    raise ValueError(name)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _to_int(v):
    v = float(v)
    if math.isnan(v):
        return None
    return int(max(min(v, INT_MAX), INT_MIN))


def kind_of(value):
    try:
        env = json.loads(value, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return "invalid", None
    if not isinstance(env, dict):
        return "invalid", None
    if "retweeted_status" in env:
        return "retweet", env["retweeted_status"]
    if "quoted_status" in env:
        return "quote", env["quoted_status"]
    return "plain", None


def ingest(value):
    """The accepted post of a line as a tuple, or None."""
    kind, p = kind_of(value)
    if kind not in ("retweet", "quote") or not isinstance(p, dict):
        return None
    ents, user = p.get("entities"), p.get("user")
    if not (isinstance(p.get("id_str"), str) and isinstance(p.get("text"), str) and _is_num(p.get("favorite_count"))
            and isinstance(ents, dict) and isinstance(ents.get("hashtags"), list) and isinstance(user, dict)):
        return None
    tags = ents["hashtags"]
    if not all(isinstance(t, dict) and isinstance(t.get("text"), str) for t in tags):
        return None
    if not (isinstance(user.get("screen_name"), str) and all(_is_num(user.get(c)) for c in COUNTERS)
            and isinstance(user.get("verified"), bool)):
        return None
    author = (user["screen_name"], *[_to_int(user[c]) for c in COUNTERS], user["verified"])
    return (p["id_str"], p["text"], author, [t["text"] for t in tags], _to_int(p["favorite_count"]))


def reject_reason(value):
    """The first ingest rule a line breaks, or None when the line is accepted."""
    kind, p = kind_of(value)
    if kind == "invalid":
        return "not_one_json_object"
    if kind == "plain":
        return "no_original"
    if not isinstance(p, dict):
        return "original"
    ents = p.get("entities") if isinstance(p.get("entities"), dict) else {}
    user = p.get("user") if isinstance(p.get("user"), dict) else {}
    tags = ents.get("hashtags")
    checks = [
        ("id_str", isinstance(p.get("id_str"), str)),
        ("text", isinstance(p.get("text"), str)),
        ("favorite_count", _is_num(p.get("favorite_count"))),
        ("hashtags", isinstance(tags, list)),
        ("hashtag_text", isinstance(tags, list)
         and all(isinstance(t, dict) and isinstance(t.get("text"), str) for t in tags)),
        ("screen_name", isinstance(user.get("screen_name"), str)),
        *[(c, _is_num(user.get(c))) for c in COUNTERS],
        ("verified", isinstance(user.get("verified"), bool)),
    ]
    return next((name for name, ok in checks if not ok), None)
