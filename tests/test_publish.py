"""History upsert against a pandas brute force, the hand-worked upsert, and storage."""

import math

import pandas as pd
import pytest

from gridmart import config, jobs
from gridmart.pipeline import Pipeline

TEXT = set(config.PUBLISHED_TEXT_COLUMNS)


def brute_coerce(pdf, fresh):
    out = pd.DataFrame(index=pdf.index)
    for c in pdf.columns:
        if c in TEXT:
            if fresh and c == "settlement_date":
                out[c] = pdf[c].map(lambda d: "None" if d is None else d.isoformat())
            else:
                out[c] = pdf[c].map(lambda v: "None" if v is None else str(v))
        else:
            out[c] = pd.to_numeric(pdf[c], errors="coerce").astype("float64")
    return out


def brute_merge(existing, fresh, keys, fresh_tie=None):
    """The upsert as a dictionary: stored rows in order, then fresh ones over them."""
    columns, merged = list(fresh.columns), {}
    stored = [{name: row.get(name, math.nan) for name in columns} for row in existing.to_dict("records")]
    new = sorted(fresh.to_dict("records"), key=lambda row: row[fresh_tie] if fresh_tie else 0)
    for row in stored + new:
        merged[tuple(str(row[key]) for key in keys)] = row
    return pd.DataFrame(list(merged.values()), columns=columns)


def as_rows(pdf):
    rows = []
    for r in pdf.itertuples(index=False):
        rows.append(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def close(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)


def test_key_status_counts(spark, tiny_root):
    status = jobs.history_key_status(spark, tiny_root)
    merged = jobs.publish_summary(spark, tiny_root).where("tab = 'operator_daily'").first()
    assert status.count() == merged["merged_rows"]
    assert set(r["status"] for r in status.collect()) <= {"added", "replaced", "kept"}
