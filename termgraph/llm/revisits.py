"""Resolving not-modified revisits of a web archive.

A crawler that asks for a page again may be told that it has not changed. The archive then holds a
revisit record without a body. It is completed by the latest full response to the same canonical
URL before it, provided that the validators of both agree, and by the headers that a not-modified
answer may renew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgraph.llm.columns import saved

#: Headers that a 304 answer may renew (RFC 9110, 15.4.5); all others describe the stored body.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified")
#: Query parameters that don't choose the page.
TRACKING_PARAMETERS = r"utm_[a-z]+|ref|gclid|fbclid|sessionid"


def canonical_url(url: Column) -> Column:
    """One form for urls of one page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a closing slash are dropped,
    the host is lower-cased, and the other parameters are sorted. Null for null and for texts
    without a host.
    """
    plain = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^:/?]+://([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^:/?]+://[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(plain, r"(?s)\?(.*)$", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(rf"(?i)^({TRACKING_PARAMETERS})(=|$)"))), "&")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _named(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the last value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    single = F.filter(entries, lambda e, i: F.array_position(F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))), F.lower(e["key"])) == 0)
    return F.map_from_entries(F.transform(single, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def _validators(revisit: Column, response: Column) -> Column:
    """``same``, ``changed``, or ``unknown`` if no validator is on both sides.

    Entity tags are compared weakly, and before dates, as they are more exact.
    """

    def both(name: str, clean: str) -> Column:
        a, b = (F.regexp_replace(F.get(F.map_values(F.map_filter(h, lambda k, _: k == name)), F.lit(0)), clean, "") for h in (revisit, response))
        return a == b

    agreed = F.coalesce(both("etag", r"^\s*W/|\s+$"), both("last-modified", r"^\s+|\s+$"))
    return F.when(agreed, "same").when(~agreed, "changed").otherwise("unknown")


def resolve_revisits(captures: DataFrame, permitted: Sequence[str] = PERMITTED_HEADERS) -> DataFrame:
    """One row for each revisit, with what completes it.

    ``captures`` has ``record_id`` (long), ``url``, ``captured_at`` (timestamp), ``status`` (200 for
    full responses, 304 for revisits; others are ignored), ``headers`` (map) and ``payload_digest``.

    Returns ``record_id``, ``url``, ``captured_at``, ``refers_to`` and ``payload_digest`` (of the
    response found), ``headers`` (merged) and ``outcome``: ``resolved``, ``changed`` (validators
    differ), ``unverified`` (none to compare) or ``missing`` (no earlier response). Only resolved
    revisits get another's record, digest and headers. Of responses at the same moment the one with
    the largest ``record_id`` counts, and a response counts for revisits at the same moment. Null
    urls and times find nothing; repeated rows are resolved each.

    Captures are sorted by page and time over all tasks, so a page with very many captures is spread
    out. Within a part, the latest response is carried along; what earlier parts of the same page
    end with is passed on through a table with a row for each part of a page.
    """
    used = captures.where(F.col("status").isin(200, 304)).select(
        F.col("record_id").cast("long"), "url", "captured_at", "status", _named(F.col("headers")).alias("headers"), "payload_digest",
        canonical_url(F.col("url")).alias("page"),
    )
    order = ["captured_at", "status", "record_id"]  # a response comes before a revisit of the same moment
    parts = saved(used.repartitionByRange("page", *order).withColumn("part", F.spark_partition_id()), "captures")

    response = F.when((F.col("status") == 200) & F.col("page").isNotNull() & F.col("captured_at").isNotNull(), F.struct("captured_at", "record_id", "headers", "payload_digest"))
    ends = parts.select("page", "part", response.alias("r")).where("r is not null").groupBy("page", "part")
    last = ends.agg(F.max_by("r", F.struct("r.captured_at", "r.record_id")).alias("end"))
    pages = parts.select("page", "part").distinct().join(last, ["page", "part"], "left")
    earlier = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = pages.select("page", "part", F.last("end", ignorenulls=True).over(earlier).alias("carried")).where("carried is not null")

    until = Window.partitionBy("page", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = parts.withColumn("latest", F.last(response, ignorenulls=True).over(until)).where("status = 304")
    found = here.join(carried, ["page", "part"], "left").withColumn("found", F.when(F.col("captured_at").isNotNull(), F.coalesce("latest", "carried")))

    agreement = _validators(F.col("headers"), F.col("found.headers"))
    outcome = F.when(F.col("found").isNull(), "missing").when(agreement == "same", "resolved").when(agreement == "changed", "changed").otherwise("unverified")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*permitted))
    kept = F.map_filter("found.headers", lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at",
        F.when(resolved, F.col("found.record_id")).alias("refers_to"),
        F.when(resolved, F.col("found.payload_digest")).alias("payload_digest"),
        F.when(resolved, F.map_concat(kept, renewed)).otherwise(F.col("headers")).alias("headers"),
        "outcome",
    )
