"""Web captures answered "not modified", completed from the latest earlier full response of the same address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Response headers that describe the stored body; a "not modified" answer cannot change them.
BODY_HEADERS = ["content-encoding", "content-length", "content-md5", "content-range", "content-type", "transfer-encoding"]
#: Query parameters that only track where a visitor came from.
TRACKING = "utm_[a-z]+|gclid|fbclid"


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without fragment, default port, tracking parameters and empty path."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    site = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    rest = F.substr(url, F.length(site) + 1)
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_replace(F.regexp_replace(rest, rf"([?&])(?:(?:{TRACKING})=[^&]*(?:&|$))+", "$1"), r"[?&]$", "")
    return F.concat(site, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def resolve_revisits(captures: DataFrame, stretch: int = 3600) -> DataFrame:
    """Every revisit of ``captures``, with the full response it stands for.

    ``captures`` has record_id, url, time (timestamp), status, etag, last_modified,
    headers (map of names to values) and payload. Rows with status 304 are revisits,
    rows with status 200 full responses; others are ignored. The result has record_id,
    url (canonical), time, response_id, outcome, headers and payload:

    * ``resolved``: the latest full response before the revisit has the same entity tag
      (weak or strong), or, where one side has none, the same modification time;
    * ``changed``: that response's validators differ, or there is nothing to compare;
    * ``missing``: there is no earlier full response.

    Only resolved rows get a payload, and the response's headers with those of the
    revisit in their place, except headers that describe the body. Of responses at the
    same time the largest record_id counts. Captures without an address or a time match
    nothing. Repeated revisit rows stay repeated; a response row that comes twice counts once.

    The latest response is first sought within ``stretch`` seconds, then among the last
    ones of earlier stretches, so no task gets all captures of a much visited address.
    Bodies are joined last, to resolved rows only.
    """
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "status", canonical_url(F.col("url")).alias("url"), "time", ((F.col("status") == 200) & F.col("time").isNotNull() & F.col("url").isNotNull()).alias("full"), "etag", "last_modified",
        F.unix_micros("time").alias("at")).withColumn("stretch", F.floor(F.col("at") / (stretch * 1_000_000)))
    own = F.struct("at", "record_id", "etag", "last_modified")
    before = W.partitionBy("url", "stretch").orderBy("at").rangeBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("near", F.max(F.when(F.col("full"), own)).over(before))
    lasts = rows.where("full").groupBy("url", "stretch").agg(F.max(own).alias("last"))
    # Stretches without a full response need the last one of an earlier stretch too.
    spans = rows.where("status = 304 and near is null").select("url", "stretch").distinct().join(lasts, ["url", "stretch"], "full")
    carried = spans.withColumn("far", F.max("last").over(W.partitionBy("url").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)))
    revisits = rows.where("status = 304").join(carried.select("url", "stretch", "far"), ["url", "stretch"], "left")
    revisits = revisits.withColumn("response", F.coalesce("near", "far"))

    def tag(c):
        return F.regexp_replace(F.trim(c), "^W/", "")

    same = F.coalesce(tag(F.col("etag")) == tag(F.col("response.etag")), F.col("last_modified") == F.col("response.last_modified"), F.lit(False))
    revisits = revisits.withColumn("outcome", F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed"))
    revisits = revisits.select("record_id", "url", "time", F.col("response.record_id").alias("response_id"), "outcome")
    answers = captures.where("status = 304").select(F.col("record_id").alias("answer_id"), F.col("headers").alias("fresh")).dropDuplicates(["answer_id"])
    bodies = captures.where("status = 200").select(F.col("record_id").alias("body_id"), F.col("headers").alias("stored"), "payload").dropDuplicates(["body_id"])
    joined = revisits.join(answers, revisits.record_id == answers.answer_id, "left").join(
        bodies, (revisits.response_id == bodies.body_id) & (revisits.outcome == "resolved"), "left")
    return joined.select("record_id", "url", "time", "response_id", "outcome", F.when(
        F.col("outcome") == "resolved", merged_headers(F.col("stored"), F.col("fresh"))).alias("headers"), "payload")


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Header names in lower case; fresh values replace stored ones unless they describe the body."""
    empty = F.expr("cast(map() as map<string,string>)")

    def lowered(headers):
        pairs = F.transform(F.map_entries(F.coalesce(headers, empty)), lambda e: F.struct(F.lower(e.key).alias("key"), e.value.alias("value")))
        names = F.array_distinct(F.transform(pairs, lambda e: e.key))
        return F.map_from_entries(F.transform(names, lambda n: F.struct(n, F.element_at(F.filter(pairs, lambda e: e.key == n), -1).value)))

    fresh = F.map_filter(lowered(fresh), lambda k, v: ~k.isin(BODY_HEADERS))
    return F.map_concat(F.map_filter(lowered(stored), lambda k, v: ~F.array_contains(F.map_keys(fresh), k)), fresh)
