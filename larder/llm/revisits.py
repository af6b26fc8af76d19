"""Resolving not-modified revisits in a web archive.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
It stands for the latest earlier full response for the same canonical url,
provided that its validators (ETag, Last-Modified) agree. The resolved record
takes that response's headers, updated by those that a 304 may carry.

The as-of join goes in two steps so that one much-visited url does not end up in
one task: within a url's ``HOURS``-hour slots first, then for what has no full
response in its slot, over one row for each slot of a url.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24

#: Headers that a 304 response updates in the stored one.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Query parameters that only track visitors.
TRACKING = r"(?i)^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """A url with lower-case scheme and host and sorted query, without fragment, default port, tracking or final slash."""
    bare = F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"#.*$", "")
    origin = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(bare, F.char_length(origin) + 1, F.lit(1 << 30))
    origin = F.regexp_replace(origin, r"^(http://[^/]*):80$|^(https://[^/]*):443$", "$1$2")
    path = F.regexp_replace(F.regexp_extract(rest, r"^([^?]*)", 1), r"/+$", "")
    fields = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda f: (f != "") & ~f.rlike(TRACKING))
    query = F.array_join(F.array_sort(fields), "&")
    return F.concat(origin, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lowered(headers: str) -> Column:
    """A header map with lower-case names; of names that differ only in case one stays."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda m, e: F.when(F.map_contains_key(m, e["key"]), m).otherwise(F.map_concat(m, F.create_map(e["key"], e["value"]))))


def _agree(name: str) -> Column:
    """Whether a validator is the same in both responses, or missing in one. Weak ETags compare as strong ones."""
    a, b = (F.regexp_replace(F.try_element_at(F.col(h), F.lit(name)), r"^W/", "") for h in ("headers", "full.headers"))
    return F.coalesce(a == b, F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit record with the full response that it stands for.

    ``captures`` has record_id, url, captured_at, status (200 or 304) and
    headers. Returns record_id, url_key, captured_at, full_id, headers and
    outcome: "resolved"; "changed" where the validators disagree, with no
    full_id; "missing" where no earlier full response exists. A response of the
    same time is not earlier; of several latest ones, the largest record_id
    counts. Records without a url or a time are missing.
    """
    nowhere = captures.where("url is null and status = 304").select("record_id", F.lit("").alias("url_key"), "captured_at", F.lit(None).cast(captures.schema["record_id"].dataType).alias("full_id"), _lowered("headers").alias("headers"), F.lit("missing").alias("outcome"))
    rows = captures.where("url is not null").where(F.col("status").isin(200, 304)).select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", (F.col("status") == 200).alias("is_full"), _lowered("headers").alias("headers"))
    rows = rows.withColumn("slot", F.floor(F.unix_seconds("captured_at") / (3600 * HOURS)))
    full = F.when(F.col("is_full") & F.col("captured_at").isNotNull(), F.struct("captured_at", "record_id", "headers"))
    at = F.unix_micros("captured_at")
    rows = rows.withColumn("at", at).withColumn("this", full)
    earlier = Window.partitionBy("url_key", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("this", F.when(F.col("is_full"), F.struct("captured_at", "record_id")))
    slots = rows.where("is_full and slot is not null").groupBy("url_key", "slot").agg(latest.alias("last"))
    wanted = rows.where("not is_full").select("url_key", "slot").distinct().join(slots, ["url_key", "slot"], "full")
    before = Window.partitionBy("url_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = wanted.select("url_key", "slot", F.last("last", ignorenulls=True).over(before).alias("carried"))
    near = rows.withColumn("near", latest.over(earlier)).where("not is_full").drop("this", "is_full", "at")
    found = near.join(carried, ["url_key", "slot"], "left").withColumn("full", F.coalesce("near", "carried"))
    same = _agree("etag") & _agree("last-modified")
    outcome = F.when(F.col("full").isNull(), "missing").when(same, "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda k, _: k.isin(*PERMITTED))
    kept = F.map_filter("full.headers", lambda k, _: ~F.map_contains_key(updates, k))
    merged = F.when(F.col("outcome") == "resolved", F.map_concat(kept, updates)).otherwise(F.col("headers"))
    found = found.withColumn("outcome", outcome)
    found = found.select("record_id", "url_key", "captured_at", F.when(F.col("outcome") == "resolved", F.col("full.record_id")).alias("full_id"), merged.alias("headers"), "outcome")
    return found.unionByName(nowhere)
