"""Plain-Python statements of the export parsing rules, used as brute-force checks."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

MAX_ID = 2147483647
BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


def strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def files_of(rows):
    files = defaultdict(dict)
    for path, line_no, line in rows:
        files[path][line_no] = line
    return files


def data_lines(rows):
    for path, lines in files_of(rows).items():
        if 1 not in lines:
            continue
        header = strip_cr(lines[1])
        for n, line in lines.items():
            text = strip_cr(line)
            if n <= 1 or BLANK.fullmatch(text) or text == header:
                continue
            yield path, n, text, header


def digits(s, low, high):
    if s is None or not re.fullmatch(r"[0-9]+", s):
        return None
    v = int(s)
    return v if low <= v <= high else None


def rating(s):
    if s is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", s):
        return None
    try:
        v = Decimal(s)
    except InvalidOperation:
        return None
    if Decimal("0.5") <= v <= 5 and (v * 2) % 1 == 0:
        return float(v)
    return None


def day_of(path):
    m = re.search(r"day=([0-9]{4}-[0-9]{2}-[0-9]{2})", path)
    return m.group(1) if m else None


def parse_ratings(rows):
    valid, bad = [], []
    for path, n, text, header in data_lines(rows):
        names = [x.strip(" ") for x in header.split(",")]
        fields = [x.strip(" ") for x in text.split(",")]

        def get(name):
            if name not in names:
                return None
            i = names.index(name)
            return fields[i] if i < len(fields) else None

        u = digits(get("userId"), 1, MAX_ID)
        m = digits(get("movieId"), 1, MAX_ID)
        r = rating(get("rating"))
        has_ts = "timestamp" in names
        ts = digits(get("timestamp"), 0, MAX_ID) if has_ts else None
        if len(fields) != len(names):
            reason = "field_count"
        elif u is None:
            reason = "user_id"
        elif m is None:
            reason = "movie_id"
        elif r is None:
            reason = "rating"
        elif has_ts and ts is None:
            reason = "ts"
        else:
            reason = None
        if reason:
            bad.append((path, n, text, reason))
        else:
            src = get("source")
            valid.append((u, m, r, ts, src if src else None, day_of(path), path, n))
    return valid, bad


def split_csv(t):
    """Fields of a CSV line, or None when a quoted field is left open."""
    fields, i, n = [], 0, len(t)
    while True:
        if i < n and t[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if t[j] == '"':
                    if j + 1 < n and t[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(t[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if t[j] != ",":
                return None
            i = j + 1
        else:
            j = t.find(",", i)
            if j < 0:
                fields.append(t[i:])
                return fields
            fields.append(t[i:j])
            i = j + 1


def parse_movies(rows):
    valid, bad = [], []
    for path, n, text, _ in data_lines(rows):
        f = split_csv(text)
        if f is None or len(f) != 3:
            bad.append((path, n, text, "field_count"))
            continue
        mid = digits(f[0].strip(" "), 1, MAX_ID)
        if mid is None:
            bad.append((path, n, text, "movie_id"))
            continue
        if f[1].strip(" ") == "":
            bad.append((path, n, text, "title"))
            continue
        g = f[2].strip(" ")
        valid.append((mid, f[1], g if g else None, path, n))
    return valid, bad


def parse_movies_unquoted(rows):
    out = []
    for path, n, text, _ in data_lines(rows):
        f = text.split(",")
        if len(f) < 3 or not re.fullmatch(r" *[+-]?[0-9]+", f[0]):
            continue
        out.append((int(f[0].strip(" ")), f[1], f[2], path, n))
    return out


def external_rows(rows):
    """Positional reading of raw ratings files: header line skipped, blank lines dropped."""
    def as_int(s):
        s = s.strip(" ")
        if re.fullmatch(r"-?[0-9]+", s) and -2**31 <= int(s) < 2**31:
            return int(s)
        return None

    def as_float(s):
        s = s.strip(" ")
        return float(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) else None

    out = []
    for path, lines in files_of(rows).items():
        for n, line in lines.items():
            text = strip_cr(line)
            if n == 1 or text.strip() == "":
                continue
            f = text.split(",") + [None] * 4
            conv = [as_int(f[0]) if f[0] is not None else None,
                    as_int(f[1]) if f[1] is not None else None,
                    as_float(f[2]) if f[2] is not None else None,
                    as_int(f[3]) if f[3] is not None else None]
            out.append(tuple(conv))
    return out


def merged_layouts(rows, columns):
    out = []
    for path, n, text, header in data_lines(rows):
        names = [x.strip(" ") for x in header.split(",")]
        fields = [x.strip(" ") for x in text.split(",")]
        vals = []
        for c in columns:
            v = None
            if c in names:
                i = names.index(c)
                v = fields[i] if i < len(fields) else None
            vals.append(v if v else None)
        out.append(tuple(vals) + (day_of(path), path, n))
    return out
