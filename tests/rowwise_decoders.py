"""Row-at-a-time decoders, written from the acceptance rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and NUMERIC.match(v):
        x = float(v.strip())
    else:
        return None
    return x if math.isfinite(x) else None


def instant(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        t = t - sign * timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def decode_quote(value: bytes | None):
    """(reason, fields) for one quote record value."""
    if value is None:
        return "null_value", None
    try:
        doc = json.loads(bytes(value).decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError()))
    except (UnicodeDecodeError, ValueError):
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    keys = ("ts", "minute_ts", "symbol", "price")
    if any(k not in doc for k in keys):
        return "missing_key", None
    if any(doc[k] is None for k in keys):
        return "null_field", None
    if not isinstance(doc["symbol"], str):
        return "bad_symbol", None
    price = number(doc["price"])
    if price is None:
        return "bad_price", None
    ts, minute_ts = instant(doc["ts"]), instant(doc["minute_ts"])
    if ts is None or minute_ts is None:
        return "bad_time", None
    return None, (ts, minute_ts, doc["symbol"], price)


def truthy(v) -> bool:
    if v is None or v is False:
        return False
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return v != 0
    if isinstance(v, str):
        return len(v) > 0
    return True


def body_price(doc: dict):
    price = None
    for k in ("close", "price"):
        if k in doc and truthy(doc[k]):
            x = number(doc[k])
            if x is not None:
                price = x
    return price


def body_time(doc: dict, fetched_at: datetime) -> str:
    for k in ("datetime", "timestamp"):
        v = doc.get(k)
        if truthy(v):
            return v if isinstance(v, str) else json.dumps(v)
    return fetched_at.strftime("%Y-%m-%dT%H:%M:%S.%f")


def parse_body(body):
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError()))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def classify_response(status, body, provider_symbol, lookup: dict):
    if status is None or status < 200 or status > 399:
        return "http_error", None
    doc = parse_body(body)
    if doc is None:
        return "bad_body", None
    if truthy(doc.get("code")):
        return "provider_error", None
    price = body_price(doc)
    if price is None:
        return "no_price", None
    if provider_symbol not in lookup:
        return "unknown_symbol", None
    return None, (lookup[provider_symbol], price)


def utc_naive(ts) -> datetime:
    """A timestamp read back from Spark or DuckDB as a naive UTC datetime."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts
