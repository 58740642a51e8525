"""Builds raw-log rows from event descriptions. All names, ids and times are made up
for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from partnerlake.sources.schemas import RAW_LOG

DOMAIN = "partnernet"


def event(offset: int, event_id: str, entity: str, action: str, time: str, data: dict,
          partition: int = 0, key: str | None = None, loaded_at: str | None = None,
          metadata_extra: dict | None = None) -> dict:
    content = {
        "id": event_id,
        "detail-type": f"{DOMAIN}.{entity}.{action}.v1",
        "time": time,
        "source": f"{DOMAIN}.platform",
        "detail": {"metadata": {"eventType": action, "domain": DOMAIN, **(metadata_extra or {})}, "data": data},
    }
    meta = {"CreateTime": 1780000000000 + offset, "key": key or data.get("proBusinessId") or data.get("proContactId"),
            "offset": offset, "partition": partition, "topic": "partner_network_cdc"}
    return {"record_metadata": json.dumps(meta), "record_content": json.dumps(content),
            "event_time": _ts(time), "_loaded_at": _ts(loaded_at or time), "_file_name": None}


def _ts(text: str | None):
    if text is None:
        return None
    text = text.replace("Z", "")
    for fmt in ("%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def header_row() -> dict:
    return {"record_metadata": "RECORD_METADATA", "record_content": "RECORD_CONTENT", "event_time": None,
            "_loaded_at": datetime(2026, 6, 1), "_file_name": None}


def raw_frame(spark, rows: list[dict]):
    tuples = [(r["record_metadata"], r["record_content"], r["event_time"], r["_loaded_at"], r["_file_name"])
              for r in rows]
    return spark.createDataFrame(tuples, RAW_LOG)
