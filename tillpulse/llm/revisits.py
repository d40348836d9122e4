"""Resolve not-modified captures of a web archive to the full response they refer to.

A revisit record says that a page had not changed and stores no body. It is
joined as of its date to the latest earlier full response for the same
canonical address. If their validators agree, the revisit takes over that
response's body and headers, updated by the headers that a not-modified
answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpulse.operators.joins import asof_join
from tillpulse.session import cut_lineage

#: Headers that a 304 answer may update (RFC 9110, 15.4.5); all others stay as stored.
UPDATABLE = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port, fragment and trailing slash, host in lower case,
    query parameters sorted."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)),
                            r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last in the map stays."""
    names = F.transform(F.map_keys(headers), lambda k: F.lower(k))
    entries = F.zip_with(names, F.map_values(headers), lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))), lambda k: k == e["k"]))
    return F.coalesce(F.map_from_entries(last), F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Full responses for all revisit records.

    ``records`` has a unique ``record_id`` (long), ``kind`` (``response`` or
    ``revisit``), ``url``, ``captured_at`` (timestamp), ``status`` (int),
    ``headers`` (map of strings) and ``body``; other columns are ignored. Full
    responses are those of kind ``response`` with status 200. Returns one row
    per revisit: ``record_id``, ``url``, ``captured_at``, ``outcome``,
    ``response_id``, ``headers`` and ``body``. ``outcome`` is ``resolved``;
    ``changed`` if both records carry an ETag, or else a Last-Modified, and
    these differ (no body then); or ``missing`` if no earlier full response
    exists or the address or date is null. Without a common validator the
    latest response counts. Weak and strong ETags of equal value agree. Of
    responses at the same instant the largest record_id counts; a response at
    the revisit's own instant counts as earlier.
    """
    records = records.where("record_id is not null")
    slim = cut_lineage(records.select(
        F.col("record_id").cast("long").alias("record_id"), "kind", "url", "captured_at", "status",
        canonical_url(F.col("url")).alias("page"), _lowered(F.col("headers")).alias("headers")))
    full = slim.where("kind = 'response' and status = 200 and captured_at is not null").select(
        "page", "captured_at", "record_id", F.col("record_id").alias("response_id"), F.col("headers").alias("stored"))
    # Revisits without a date come before every response.
    revisits = slim.where("kind = 'revisit'").select(
        "record_id", "url", "captured_at", "page", "headers",
        F.coalesce("captured_at", F.lit("0001-01-02").cast("timestamp")).alias("as_of"))
    found = asof_join(revisits, full, by="page", left_ts="as_of", right_ts="captured_at",
                      right_tiebreak="record_id", right_cols=["response_id", "stored"])

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.trim(F.col(headers)["etag"]), "^W/", "")

    agree = F.coalesce(tag("headers") == tag("stored"),
                       F.col("headers")["last-modified"] == F.col("stored")["last-modified"], F.lit(True))
    judged = found.withColumn("outcome", F.when(F.col("response_id").isNull(), "missing")
                              .when(agree, "resolved").otherwise("changed"))
    permitted = F.map_filter("headers", lambda k, _: k.isin(UPDATABLE))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(permitted), k)), permitted)
    judged = judged.select(
        "record_id", "url", "captured_at", "outcome", "response_id",
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("response_id")).alias("body_id"))
    bodies = records.where("kind = 'response' and status = 200").select(F.col("record_id").cast("long").alias("body_id"), "body")
    return judged.join(bodies, "body_id", "left").drop("body_id")
