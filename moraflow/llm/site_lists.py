"""Judge captured URLs by dated site lists, as the lists stood when the page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _address(url: Column) -> Column:
    """Host and path in lower-case host form, without scheme, login, port, query or fragment."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.regexp_extract(bare, r"^(?:[^/@]*@)?(\[[^\]/]*\]|[^/:]*)", 1)
    path = F.regexp_extract(bare, r"^[^/]*(/.*)$", 1)
    return F.struct(F.lower(F.regexp_replace(host, r"\.+$", "")).alias("host"), path.alias("path"))


def _scopes(address: Column) -> Column:
    """Everything a list entry may name to cover an address, from the widest to the narrowest.

    For ``a.example.org/x/y``: ``org``, ``example.org``, ``a.example.org``,
    ``a.example.org/x`` and ``a.example.org/x/y``.
    """
    labels = F.split(address["host"], r"\.")
    hosts = F.transform(F.sequence(F.size(labels), F.lit(1), F.lit(-1)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(address["path"], "/"), lambda step: step != "")
    count = F.size(steps)
    paths = F.transform(
        F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(address["host"], F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")),
    )
    return F.concat(hosts, paths)


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals: ``scope``, ``blocked``, ``since`` and ``until``.

    An entry (``scope``, ``blocked``, ``dated``) holds from its day until the
    day of the next entry for the same scope.  Of entries for one scope and day
    a blocking one counts.  An entry whose ``blocked`` is null withdraws the
    scope from the list.  Entries without a scope or day are left out.
    """
    address = _address(F.col("scope"))
    steps = F.array_join(F.filter(F.split(address["path"], "/"), lambda step: step != ""), "/")
    scope = F.when(steps != "", F.concat(address["host"], F.lit("/"), steps)).otherwise(address["host"])
    entries = entries.select(scope.alias("scope"), "blocked", F.col("dated").cast("date").alias("since")).where("scope != '' and since is not null")
    entries = entries.groupBy("scope", "since").agg(F.max("blocked").alias("blocked"))
    following = F.lead("since").over(Window.partitionBy("scope").orderBy("since"))
    return entries.select("scope", "blocked", "since", following.alias("until")).where("blocked is not null")


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture's URL was blocked on the day it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched``; for ``entries`` see
    :func:`validity`.  An entry for a host covers its subdomains and paths, one
    for a path covers what lies below it, and the narrowest entry in force decides.

    Captures repeat their sites, so only the distinct pairs of scope and day
    are held against the intervals, and the verdicts are joined back.  Returns one row per
    capture: ``page_id``, ``url``, ``fetched``, ``blocked``, and the deciding
    ``scope`` and ``since``, null where no entry was in force.  A null URL or
    fetch time, or a URL without a host, is not blocked.
    """
    intervals = validity(entries)
    captures = captures.select("page_id", "url", "fetched")
    asked = captures.distinct().where("url is not null and fetched is not null").select(
        "page_id", "url", "fetched", F.to_date("fetched").alias("day"), F.posexplode(_scopes(_address(F.col("url")))).alias("depth", "scope")
    ).where("scope != ''")
    verdicts = (
        asked.select("scope", "day").distinct()
        .join(intervals, "scope")
        .where((F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
        .select("scope", "day", "blocked", "since")
    )
    key = ["page_id", "url", "fetched"]
    told = asked.join(verdicts, ["scope", "day"]).groupBy(*key).agg(F.max(F.struct("depth", "blocked", "scope", "since")).alias("entry"))
    told = told.toDF(*[f"judged_{c}" for c in key], "entry")
    same = [F.col(c).eqNullSafe(F.col(f"judged_{c}")) for c in key]
    return captures.join(told, same, "left").select(
        *key, F.coalesce("entry.blocked", F.lit(False)).alias("blocked"), "entry.scope", "entry.since"
    )
