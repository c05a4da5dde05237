"""Web archive records that only say "not modified", filled in from earlier captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.config import ensure_checkpoint_dir

#: Headers of a "not modified" answer that describe that answer or its connection, not the stored page.
KEPT_FROM_RESPONSE = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                      "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
                      "transfer-encoding", "upgrade")
#: Captures of one address are searched in stretches of time this long, so that no address is one task's work.
STRETCH = "day"


def canonical_url(url: Column) -> Column:
    """The address without fragment and default port, with scheme and host in lower case and a path."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(plain, F.length(host) + 1)
    host = F.regexp_replace(F.regexp_replace(host, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _header(headers: Column, name: str) -> Column:
    return F.element_at(headers, name)


def _validated(revisit: Column, response: Column) -> Column:
    """Whether the answer's validators name the stored response: its entity tag, else its date of change."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(_header(headers, "etag"), "^W/", "")
    changed = "last-modified"
    by_date = _header(revisit, changed).isNull() | _header(revisit, changed).eqNullSafe(_header(response, changed))
    return F.when(tag(revisit).isNotNull(), tag(revisit).eqNullSafe(tag(response))).otherwise(by_date)


def _lower_keys(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    # Of names that differ in case only, the last value counts.
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every "not modified" record with the page that it stands for.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``status``, ``headers`` (a map) and
    ``body``; 200 is a full response, 304 a revisit.  Each revisit takes the latest
    strictly earlier full response of the same canonical address (ties: the larger
    record id).  ``outcome`` is ``resolved``, ``changed`` if the validators disagree, or
    ``missing`` if there is no earlier response; only resolved rows have a body, and
    their headers are those of the response updated by the revisit's.  Records without
    id, address or time are left out as responses and missing as revisits.
    """
    ensure_checkpoint_dir(records.sparkSession)
    known = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("address"), "fetched_at", "status")
    known = known.withColumn("stretch", F.date_trunc(STRETCH, "fetched_at"))
    full = F.when(F.col("status") == 200, F.struct("fetched_at", "record_id"))
    usable = known.where("record_id is not null and address is not null and fetched_at is not null")

    # The last response of each stretch, carried on to the following ones.
    lasts = usable.groupBy("address", "stretch").agg(F.max(full).alias("last"))
    earlier = Window.partitionBy("address").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("address", "stretch", F.max("last").over(earlier).alias("carried"))
    # In a stretch, only responses of an earlier moment count.
    before = Window.partitionBy("address", "stretch").orderBy("fetched_at")
    moments = usable.groupBy("address", "stretch", "fetched_at").agg(F.max(full).alias("here"))
    moments = moments.withColumn("within", F.max("here").over(before.rowsBetween(Window.unboundedPreceding, -1)))
    matched = (usable.where("status = 304").join(moments, ["address", "stretch", "fetched_at"])
               .join(carried, ["address", "stretch"])
               .select("record_id", F.coalesce("within", "carried")["record_id"].alias("response_id")).checkpoint())

    revisits = records.where("status = 304").select("record_id", "url", "fetched_at", _lower_keys(F.col("headers")).alias("news"))
    responses = records.where("status = 200").select(
        F.col("record_id").alias("response_id"), _lower_keys(F.col("headers")).alias("stored"), "body")
    joined = revisits.join(matched, "record_id", "left").join(responses, "response_id", "left")
    outcome = (F.when(F.col("response_id").isNull(), "missing")
               .when(_validated(F.col("news"), F.col("stored")), "resolved").otherwise("changed"))
    allowed = F.map_filter("news", lambda k, v: ~k.isin(*KEPT_FROM_RESPONSE))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.map_contains_key(allowed, k)), allowed)
    done = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "response_id", "outcome",
        F.when(done, merged).alias("headers"), F.when(done, F.col("body")).alias("body"))
