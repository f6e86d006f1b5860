"""A plain-Python, line-at-a-time statement of the load rules, used to check
the Spark loader on whole tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from landfall import tables as tb

INT_RANGES = {"int": (-2**31, 2**31 - 1), "smallint": (-2**15, 2**15 - 1)}
TRUE = {"true", "t", "yes", "y", "1"}
FALSE = {"false", "f", "no", "n", "0"}


def split_fields(line: str, delim: str):
    """Fields of a line by a quote-aware state machine; None for odd quotes."""
    if line.count('"') % 2:
        return None
    fields, cur, quoted, inq, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if inq:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq = quoted = True
        elif ch == delim:
            fields.append(None if (not cur and not quoted) else "".join(cur))
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append(None if (not cur and not quoted) else "".join(cur))
    return fields


def parse(text, col: tb.ColumnSpec, time_format: str):
    """(ok, value) for a non-NULL text."""
    k = col.kind
    if k in ("int", "smallint"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False, None
        v = int(text)
        lo, hi = INT_RANGES[k]
        return (lo <= v <= hi), v
    if k == tb.DECIMAL:
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
            return False, None
        try:
            v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return False, None
        return abs(v) <= Decimal("999999.99"), v
    if k == tb.BOOLEAN:
        low = text.lower()
        if low in TRUE:
            return True, True
        if low in FALSE:
            return True, False
        return False, None
    if k == tb.DATE:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False, None
        try:
            return True, dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
        except ValueError:
            return False, None
    if k == tb.TIMESTAMP:
        if time_format == "iso":
            m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", text)
            order = (1, 2, 3)
        else:
            m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text)
            order = (3, 1, 2)
        if not m:
            return False, None
        g = [int(x) for x in m.groups()]
        y, mo, d = (g[order[0] - 1], g[order[1] - 1], g[order[2] - 1])
        try:
            return True, dt.datetime(y, mo, d, g[3], g[4], g[5])
        except ValueError:
            return False, None
    return True, text


def check_line(line: str, spec: tb.TableSpec, options: tb.LoadOptions):
    """(err_code, colname, values) for one data line (already without CR)."""
    fields = split_fields(line, options.delimiter)
    names = spec.column_names
    k = len(names)
    if fields is None:
        return 1, None, None
    if len(fields) > k:
        return 2, None, None
    if len(fields) < k and not options.fill_record:
        return 3, names[len(fields)], None
    fields = fields + [None] * (k - len(fields))
    values = []
    for text, col in zip(fields, spec.columns):
        if text is None:
            if col.required:
                return 4, col.name, None
            values.append(None)
            continue
        ok, v = parse(text, col, options.time_format)
        if not ok:
            return 5, col.name, None
        if col.is_text and len(text) > col.width:
            return 6, col.name, None
        if col.kind == tb.CHAR and len(v) < col.width:
            v = v + " " * (col.width - len(v))
        values.append(v)
    return None, None, values


def load_rows(rows, spec: tb.TableSpec):
    """(appended, rejects) from (file_name, line_number, line, landed_at) rows."""
    options = spec.options
    rejects, accepted, per_file = [], [], {}
    for file_name, line_number, line, _ in rows:
        text = line[:-1] if line.endswith("\r") else line
        if line_number <= options.skip_header or text == "":
            continue
        code, colname, values = check_line(text, spec, options)
        per_file.setdefault(file_name, 0)
        if code is None:
            accepted.append((file_name, line_number, values))
        else:
            per_file[file_name] += 1
            rejects.append((file_name, line_number, code, colname))
    failed = {f for f, n in per_file.items() if n > options.max_errors}
    appended = [a for a in accepted if a[0] not in failed]
    return appended, rejects
