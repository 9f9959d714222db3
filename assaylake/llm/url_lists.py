"""Judging web captures by dated URL lists, in DataFrame operations only.

A list changes over time: entries are added, change category and are taken off. Its dated
changes become validity intervals, and every capture is held against the entries that were
active when it was fetched, not against today's list.

An entry is a domain (``example.org`` covers its subdomains), a host, or a host with leading
path segments (``example.org/forum``; hosts ignore case, paths don't). Of several active entries the most specific decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scheme, user, host, port, path of a URL; only host and path are captured.
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#\s]+)(?::[0-9]*)?([^?#]*)"
BLOCK, ALLOW, REMOVE = "block", "allow", "remove"


def list_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of list entries.

    ``changes`` has ``entry``, ``changed_at``, ``action`` (``block``, ``allow`` or ``remove``)
    and ``category``. Returns ``entry``, ``action``, ``category``, ``valid_from`` and
    ``valid_to`` (exclusive; null while the entry is active). Of several changes of an entry
    at one time, removal counts before blocking and blocking before allowing. Rows without
    entry, time or action are ignored.
    """
    given = F.rtrim(F.trim("entry"), F.lit("/"))
    host = F.substring_index(given, "/", 1)
    clean = changes.select(
        F.concat(F.lower(host), F.substring(given, F.length(host) + 1, F.length(given))).alias("entry"), "changed_at", F.lower(F.trim("action")).alias("action"), "category"
    ).where(F.col("changed_at").isNotNull() & (F.col("entry") != "") & F.col("action").isin(BLOCK, ALLOW, REMOVE))
    # The action names are in alphabetical order of precedence.
    single = clean.groupBy("entry", "changed_at").agg(F.max(F.struct("action", "category")).alias("change"))
    history = Window.partitionBy("entry").orderBy("changed_at")
    return (
        single.withColumn("valid_to", F.lead("changed_at").over(history))
        .select("entry", "change.action", "change.category", F.col("changed_at").alias("valid_from"), "valid_to")
        .where(F.col("action") != REMOVE)
    )


def entry_candidates(url: Column, path_depth: int) -> Column:
    """All entries that would cover ``url``: its domains and its host with up to ``path_depth`` segments."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    if not path_depth:
        return domains
    path = F.trim(F.regexp_extract(url, _URL, 2), F.lit("/"))
    segments = F.slice(F.split(path, "/+", path_depth + 1), 1, path_depth)
    paths = F.transform(
        F.sequence(F.lit(1), F.size(segments)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, 1, i), "/"))
    )
    return F.array_distinct(F.concat(domains, F.when(path != "", paths).otherwise(F.array().cast("array<string>"))))


def judge_captures(
    captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """Every capture with the list entry that decided about it when it was fetched.

    Returns ``page_id``, ``url``, ``fetched_at``, ``blocked``, and ``entry``, ``category`` and
    ``valid_from`` of the deciding entry (null when no entry was active). A capture without
    a readable URL or a time meets no entry and is not blocked. Repeated rows come back as
    given. Other columns of ``captures`` are ignored.
    """
    intervals = list_intervals(changes)
    deepest = intervals.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    rows = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    # Captures of the same URL at the same time are judged once.
    seen = rows.where(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).select("url", "fetched_at").distinct()
    keyed = seen.select("url", "fetched_at", F.explode(entry_candidates(F.col("url"), deepest)).alias("entry"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    specific = F.struct(F.size(F.split("entry", "/")), F.length("entry"), "entry", "action", "category", "valid_from")
    decided = (
        keyed.join(intervals, "entry")
        .where(active)
        .groupBy("url", "fetched_at")
        .agg(F.max(specific).alias("by"))
    )
    return rows.join(decided, ["url", "fetched_at"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.coalesce(F.col("by.action") == BLOCK, F.lit(False)).alias("blocked"),
        F.col("by.entry").alias("entry"),
        F.col("by.category").alias("category"),
        F.col("by.valid_from").alias("valid_from"),
    )
