"""What dealers agreed to, and the personal data of contacts that asked to be deleted."""

from __future__ import annotations

import json
from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import strip
from partnerlake.operators.asof import newest_first_key
from partnerlake.sources.parse import HEADER_METADATA
from partnerlake.sources.store import TableStore

MAILING_COLUMNS = [
    "pro_business_id", "business_name", "business_status", "primary_business_type", "business_segment",
    "contact_first_name", "contact_last_name", "shipping_street_1", "shipping_street_2", "shipping_city",
    "shipping_state", "shipping_zip", "shipping_country",
]


def dealer_mailing_list(businesses: DataFrame) -> DataFrame:
    """One row per email address of which a business agreed to marketing mail and none refused.
    Name, segment and address come from the newest business that agreed."""
    agreed = F.coalesce(F.col("marketing_consent"), F.lit(False))
    newest = newest_first_key(["event_ts", "kafka_offset", "kafka_partition", "event_id"])
    rows = businesses.withColumn("email", F.lower(strip(F.col("primary_business_email")))).filter(F.col("email") != "")
    return (rows.groupBy("email").agg(
        F.count(F.lit(1)).alias("businesses"), F.bool_or("marketing_consent").alias("_any"),
        F.bool_and("marketing_consent").alias("_all"),
        F.max_by(F.struct(*MAILING_COLUMNS), F.when(agreed, newest)).alias("_of"))
        .filter("_any AND _all").select("email", "businesses", "_of.*"))


# --- deleted contacts ---------------------------------------------------------------------------

PERSONAL = {"firstName", "lastName", "email", "phoneNumber", "username"}


class Number(str):
    """A JSON number as written, so that rewriting never changes its digits."""


class Members(list):
    """The members of a JSON object in order, repeated names included."""


def read_json(text: str | None) -> Members | None:
    """A JSON object with its numbers as written, or None if the text is anything else."""
    try:
        value = json.loads(text or "", strict=False, object_pairs_hook=Members, parse_int=Number, parse_float=Number,
                           parse_constant=Number)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, Members) else None


def write_json(value) -> str:
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, Members):
        return "{" + ",".join(f"{json.dumps(name)}:{write_json(v)}" for name, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(write_json, value)) + "]"
    return json.dumps(value)


def _objects(value):
    """All objects within a JSON value."""
    todo = [value]
    while todo:
        value = todo.pop()
        if isinstance(value, Members):
            yield value
            todo += [v for _, v in value]
        elif isinstance(value, list):
            todo += value


def erase_members(content: Members, contacts: Collection[str]) -> int:
    """Set the personal members of these contacts to null, wherever they stand; how many had a value."""
    erased = 0
    for found in _objects(content):
        if any(name == "proContactId" and type(v) is str and v in contacts for name, v in found):
            for i, (name, v) in enumerate(found):
                if name in PERSONAL and v is not None:
                    found[i], erased = (name, None), erased + 1
    return erased


def named_contacts(text: Column) -> Column:
    """The contact ids anywhere in a JSON object; NULL if the text is no object."""
    @F.pandas_udf("array<string>")
    def ids(texts: pd.Series) -> pd.Series:
        objects = map(read_json, texts)
        return pd.Series([None if o is None else list({v for m in _objects(o) for name, v in m
                                                       if name == "proContactId" and type(v) is str}) for o in objects], dtype=object)
    return ids(text)


def _erased(text: Column, contacts: Column) -> Column:
    @F.pandas_udf("content string, erased long")
    def erase(texts: pd.Series, contacts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ids in zip(texts, contacts):
            content = None if ids is None else read_json(text)
            erased = 0 if content is None else erase_members(content, set(ids))
            rows.append((write_json(content) if erased else text, erased))
        return pd.DataFrame(rows, columns=["content", "erased"])
    return erase(text, contacts)


def erase_deleted_contacts(raw: DataFrame, events: DataFrame) -> DataFrame:
    """The raw log without the personal data of deleted contacts, and the number of erased values.

    Rows that name no deleted contact keep their text. Contents that are no JSON object can't be
    searched and become NULL. Which deleted contacts a row names is found by joins, so their
    number may grow; equal contents are looked up once."""
    deleted = (events.filter(F.col("action") == "deleted").select(F.col("data.proContactId").alias("contact"))
               .filter(F.col("contact").isNotNull()).distinct())
    header = F.coalesce(F.col("record_metadata") == HEADER_METADATA, F.lit(False))
    key = F.sha2("record_content", 256)
    named = (raw.select(key.alias("_key"), named_contacts(F.col("record_content")).alias("_ids")).dropDuplicates(["_key"]))
    gone = (named.select("_key", F.explode("_ids").alias("contact")).join(deleted, "contact")
            .groupBy("_key").agg(F.collect_set("contact").alias("_gone")))
    unread = named.filter(F.col("_ids").isNull()).select("_key", F.lit(None).cast("array<string>").alias("_gone"))
    found = gone.withColumn("_bad", F.lit(False)).unionByName(unread.withColumn("_bad", F.lit(True)))
    rows = raw.withColumn("_of", key).join(found, F.col("_of") == F.col("_key"), "left").select(
        *raw.columns, "_bad", header.alias("_header"), _erased(F.col("record_content"), F.col("_gone")).alias("_new"))
    unreadable = (F.coalesce(F.col("_bad"), F.lit(False)) | F.col("record_content").isNull()) & ~F.col("_header")
    new = {"record_content": F.when(F.col("_header"), F.col("record_content")).when(~unreadable, F.col("_new.content"))}
    return rows.select(*(new[c].alias(c) if c in new else c for c in raw.columns),
                       F.when(F.col("_header"), F.lit(0).cast("long")).when(~unreadable, F.col("_new.erased")).alias("erased_values"))


def write_cleaned_log(cleaned: DataFrame, folder: str) -> DataFrame:
    """Store the cleaned log as the current version of a log; readers move to it once it is complete."""
    change = TableStore(cleaned.sparkSession, folder).change()
    change.replace("cdc_log", cleaned, F.lit("all"), ["all"])
    change.commit()
    return change.read("cdc_log")
