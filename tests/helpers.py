"""Row builders and comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

from complaintlake.sources.schemas import RAW_COLUMNS, RAW_SCHEMA

BASE = {
    "complaint_id": "X1", "customer_id": "C1", "complaint_date": dt.datetime(2024, 1, 1, 9, 0, 0),
    "product": "Credit Card", "sub_product": "Rewards Card", "issue": "Fee Dispute", "sub_issue": "Late fee",
    "complaint_channel": "Mobile App", "customer_age": 40, "customer_segment": "Mass Market",
    "geography": "West", "account_tenure_months": 20, "transaction_frequency": 10, "monthly_spend": 1000.0,
    "complaint_text": "Card locked.", "response_date": None, "resolution_date": None,
    "resolution_status": "Closed with Explanation", "resolution_type": "Terms Explained",
    "escalation_flag": 0, "satisfaction_score": 3.0, "agent_team": "Tier 1 Support",
}


def raw_rows(spark, rows: list[dict]):
    """A current-complaints frame from partial rows filled with ``BASE`` values."""
    data = [tuple({**BASE, **r}[c] for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sorted_rows(rows):
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
