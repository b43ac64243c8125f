"""Plain-Python versions of the wire and text rules, used as brute-force
models; they read the Parquet files with pyarrow, independently of Spark."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import regex

WORD = r"[\p{L}\p{N}_]"
ISO = regex.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def scan(value):
    """Left-to-right record scanner: (records, leftover text)."""
    recs, left, i, n = [], [], 0, len(value)
    while i < n:
        if value[i] != "{":
            left.append(value[i])
            i += 1
            continue
        depth, in_str, esc, j = 0, False, False, i
        while j < n:
            ch = value[j]
            if in_str:
                if esc:
                    esc = False
                elif ch == "\\":
                    esc = True
                elif ch == '"':
                    in_str = False
            elif ch == '"':
                in_str = True
            elif ch == "{":
                depth += 1
            elif ch == "}":
                depth -= 1
                if depth == 0:
                    break
            j += 1
        if j >= n:
            left.append(value[i:])
            break
        recs.append(value[i : j + 1])
        i = j + 1
    return recs, "".join(left)


def _no_constants(name):
    raise ValueError(name)


def load_object(record):
    try:
        obj = json.loads(record, parse_constant=_no_constants)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def wire_rows(tables_dir):
    """(line_id, received_at, position, object) for every parsed record with a
    tweet_id, plus reject counts by reason."""
    rows, rejects = [], {"leftover_text": [], "invalid_json": [], "missing_tweet_id": []}
    for line in table(tables_dir, "wire_lines"):
        recs, left = scan(line["value"] or "")
        if left.strip():
            rejects["leftover_text"].append(line["line_id"])
        for pos, rec in enumerate(recs):
            obj = load_object(rec)
            if obj is None:
                rejects["invalid_json"].append(line["line_id"])
            elif obj.get("tweet_id") is None:
                rejects["missing_tweet_id"].append(line["line_id"])
            else:
                rows.append((line["line_id"], line["received_at"], pos, obj))
    return rows, rejects


def instant(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    base = base + dt.timedelta(microseconds=micros)
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base = base - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def tweet_type(text):
    t = (text or "").lower()
    return "Job Alert" if ("hiring" in t or "job alert" in t or "job_alert" in t) else "Other"


def work_location(text):
    t = (text or "").lower()
    if "remote" in t:
        return "Remote"
    if "work from home" in t:
        return "Work From Home"
    if "premise" in t or "office" in t:
        return "On Office"
    return "Other"


def counter(metrics_text, key):
    try:
        obj = json.loads(metrics_text, parse_constant=_no_constants) if metrics_text is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None
    v = obj.get(key)
    if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
        return v
    return None


def marked(text, marker):
    found = regex.findall(rf"(?<!{WORD}){marker}({WORD}+)", text or "")
    return sorted({f.lower() for f in found})


def close(a, b, rel=1e-6):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
