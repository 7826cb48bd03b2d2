"""Plain-Python, one-row-at-a-time versions of the feed rules, used as references.

They replay events in order with dictionaries, the obvious way, so that the
Spark plans (aggregates and windows over keys) can be checked against them.
"""

from __future__ import annotations

import json
import math
import re
from datetime import date, datetime, timedelta

ISO = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})Z$")
NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v) -> bool:
    return (isinstance(v, (int, float)) and not isinstance(v, bool)) or v is None


def status(collection: str, body: str | None) -> str:
    if body is None or body.strip() == "":
        return "empty"
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    required = {"transactions": ["account_id"], "accounts": ["account_id"],
                "customers": ["username", "name"]}[collection]
    if any(k not in doc for k in required):
        return "bad_shape"
    checks = {
        "transactions": {
            "account_id": _is_int,
            "transaction_count": _is_int,
            "transactions": lambda v: isinstance(v, list) and all(isinstance(x, dict) for x in v),
        },
        "accounts": {
            "account_id": _is_int,
            "limit": _is_num,
            "products": lambda v: isinstance(v, list) and all(isinstance(x, str) for x in v),
        },
        "customers": {
            "username": lambda v: isinstance(v, str),
            "name": lambda v: isinstance(v, str),
            "accounts": lambda v: isinstance(v, list) and all(_is_int(x) for x in v),
            "tier_and_details": lambda v: isinstance(v, dict),
        },
    }[collection]
    for key, ok in checks.items():
        if key in doc and not ok(doc[key]):
            return "bad_shape"
    return "ok"


def first_deliveries(rows: list[dict], collection: str) -> list[dict]:
    """Ok rows of a collection, one per (op, body), earliest (received_at, feed_seq)."""
    best: dict = {}
    for r in rows:
        if r["collection"] != collection or status(collection, r["body"]) != "ok":
            continue
        key = (r["op"], r["body"])
        order = (r["received_at"], r["feed_seq"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return sorted((v[1] for v in best.values()), key=lambda r: (r["received_at"], r["feed_seq"]))


def parse_date(raw: str | None) -> datetime | None:
    if raw is None:
        return None
    try:
        doc = json.loads(raw)
    except ValueError:
        return None
    if not isinstance(doc, dict) or "$date" not in doc:
        return None
    value = doc["$date"]
    if isinstance(value, dict):
        ms = value.get("$numberLong")
        if isinstance(ms, bool) or ms is None:
            return None
        text = str(ms).strip()
        if not re.fullmatch(r"[+-]?\d+", text):
            return None
        n = int(text)
        if not -62135596800000 <= n <= 253402300799999:
            return None
        return datetime(1970, 1, 1) + timedelta(milliseconds=n)
    if isinstance(value, str):
        m = ISO.match(value)
        if not m:
            return None
        y, mo, d, h, mi, s, f = m.groups()
        try:
            return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(f.ljust(6, "0")))
        except ValueError:
            return None
    return None


def tier_and_benefits(tiers: dict | None):
    active = [e for e in (tiers or {}).values() if e and e.get("active") is True]
    tier = active[-1].get("tier") if active else None
    benefits = sorted({b for e in active for b in (e.get("benefits") or []) if b is not None})
    return tier, (benefits or None)


def customer_doc(doc: dict) -> dict:
    tier, benefits = tier_and_benefits(doc.get("tier_and_details"))
    ts = parse_date(json.dumps(doc["birthdate"]) if "birthdate" in doc else None)
    return {
        "username": doc["username"],
        "name_customer": doc["name"],
        "birthdate": ts.date() if ts else None,
        "tier": tier,
        "benefits": benefits,
    }


def valid_identity(doc: dict) -> bool:
    u, n = doc.get("username"), doc.get("name")
    return isinstance(u, str) and u != "" and isinstance(n, str) and n != ""


def customer_upsert(base: dict[str, dict], feed_rows: list[dict]) -> dict[str, dict]:
    state = dict(base)
    for r in first_deliveries(feed_rows, "customers"):
        doc = json.loads(r["body"])
        if not valid_identity(doc):
            continue
        key = f"{doc['username']}_{doc['name']}"
        if r["op"] == "insert" and key not in state:
            state[key] = customer_doc(doc)
        elif r["op"] == "replace":
            state[key] = customer_doc(doc)
        elif r["op"] == "delete":
            state.pop(key, None)
    return state


def tier_history(base: dict[str, dict], feed_rows: list[dict]) -> list[tuple]:
    present = {k: v["tier"] for k, v in base.items()}
    versions: dict[str, list[list]] = {k: [[1, t, None, None]] for k, t in present.items()}
    for r in first_deliveries(feed_rows, "customers"):
        doc = json.loads(r["body"])
        if not valid_identity(doc):
            continue
        key = f"{doc['username']}_{doc['name']}"
        at = r["received_at"]
        history = versions.setdefault(key, [])
        if r["op"] == "delete":
            if key in present:
                history[-1][3] = at
                del present[key]
            continue
        if r["op"] == "insert" and key in present:
            continue
        tier = customer_doc(doc)["tier"]
        if key in present:
            if present[key] == tier:
                continue
            history[-1][3] = at
        history.append([len(history) + 1, tier, at, None])
        present[key] = tier
    return sorted(
        (k, v, t, f, to, to is None) for k, vs in versions.items() for v, t, f, to in vs
    )


def limit_value(doc: dict):
    if "limit" not in doc:
        return 0.0
    v = doc["limit"]
    if v is None:
        return None
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return float(v)
    return None


def account_upsert(base: list[dict], feed_rows: list[dict]) -> list[tuple]:
    docs = [dict(d) for d in base]
    for r in first_deliveries(feed_rows, "accounts"):
        doc = json.loads(r["body"])
        aid = doc["account_id"]
        if r["op"] in ("replace", "delete"):
            docs = [d for d in docs if d["account_id"] != aid]
        if r["op"] in ("insert", "replace"):
            products = doc.get("products") or None
            docs.append({"origin": "feed", "origin_seq": r["feed_seq"], "account_id": aid,
                         "limit_budget": limit_value(doc), "products": products})
    return sorted((d["origin"], d["origin_seq"], d["account_id"], d["limit_budget"],
                   tuple(d["products"]) if d["products"] else None) for d in docs)


def components(nodes: set[str], links: list[tuple[str, int]]) -> dict[str, tuple[str, int]]:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group: dict[int, list[str]] = {}
    for node, group in links:
        by_group.setdefault(group, []).append(node)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps: dict[str, list[str]] = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def within(value: float, target: float, rel: float) -> bool:
    return math.isclose(value, target, rel_tol=rel, abs_tol=1e-9)


def as_date(v) -> date | None:
    return v.date() if isinstance(v, datetime) else v
