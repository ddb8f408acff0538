"""Device inventory changes: create, update and delete requests applied in request order.

Requests apply one at a time in (requested_at, request_id) order, and whether one is
accepted can depend on earlier ones: a hostname freed by a rename, an id deleted before.
But a request only depends on others that concern its device or the hostname it claims. So
devices and hostnames that a request ties together form groups (connected components),
different groups are replayed side by side, and each group is replayed once, in order,
as a stream of narrow rows; memory holds the names in use in one group.

Only requests that can change who exists or who has which hostname are replayed: valid creates
and renames, and deletes of devices that nothing refers to. All others leave that state as it
is. They are decided after the replay, by what it says about their device at their time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.timecols import MICROS_PER_DAY
from driftwatch.operators.components import component_roots
from driftwatch.operators.sequence import totals_before

ACTIONS = ("create", "update", "delete")
VENDORS = ("cisco", "juniper")
FIELDS = ("hostname", "ip", "vendor", "platform", "port")
REQUIRED = ("hostname", "ip", "vendor")
DEFAULT_PORT = 22
ACCEPTED = ("inserted", "updated", "deleted")

_MIN_TS = "0001-01-01 00:00:00"


_MIN_ID = -(1 << 63)


def prepare(requests: DataFrame) -> DataFrame:
    """One row per request id, with its static (state-independent) outcome, if any."""
    req = requests.dropDuplicates(["request_id"])
    sup = F.coalesce(F.col("supplied"), F.array().cast("array<string>"))
    supplied_null = F.lit(False)
    for f in REQUIRED:
        supplied_null = supplied_null | (F.array_contains(sup, f) & F.col(f).isNull())
    missing = F.col("hostname").isNull() | F.col("ip").isNull() | F.col("vendor").isNull()
    bad_vendor = ~F.coalesce(F.col("vendor").isin(*VENDORS), F.lit(False))
    action = F.col("action")
    static = (F.when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), F.lit("bad_action"))
              .when((action == "create") & missing, F.lit("missing_field"))
              .when((action == "create") & bad_vendor, F.lit("bad_vendor")))
    return req.select("*", sup.alias("_sup"), static.alias("_static"),
                      ((action == "update") & supplied_null).alias("_null_required"),
                      ((action == "update") & F.array_contains(sup, "vendor") & bad_vendor).alias("_bad_vendor_upd"),
                      ((action == "update") & F.array_contains(sup, "hostname")).alias("_renames"))


def _initial(devices: DataFrame) -> DataFrame:
    """The inventory as events before all requests."""
    return devices.select(F.lit("create").alias("action"), F.col("id").alias("device_id"), "hostname",
                          F.to_timestamp(F.lit(_MIN_TS)).alias("t"), F.lit(_MIN_ID).cast("long").alias("rid"))


def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide requests that arrive group by group, in order, each group after the devices it starts with.

    A create or rename fails if another device has the hostname, and anything but a create if
    its device is not there.
    """
    group, name_of, holders = None, {}, {}
    for b in batches:
        outcomes, before = [], []
        for at, action, device, hostname in zip(b["grp"], b["action"], b["device_id"], b["hostname"], strict=True):
            if at != group:
                group, name_of, holders = at, {}, {}
            old = name_of.get(device)
            before.append(old)
            if action != "create" and device not in name_of:
                outcomes.append("unknown_id")
            elif action == "delete":
                outcomes.append("deleted")
                holders[name_of.pop(device)].discard(device)
            elif holders.get(hostname, set()) - {device}:
                outcomes.append("duplicate_hostname" if action == "create" else "hostname_taken")
            else:
                outcomes.append("inserted" if action == "create" else "updated")
                holders.get(old, set()).discard(device)
                holders.setdefault(hostname, set()).add(device)
                name_of[device] = hostname
        decided = pd.DataFrame({"request_id": b["rid"], "outcome": outcomes, "_host_before": before})
        yield decided[b["rid"] != _MIN_ID]


def _replayed(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """request_id, outcome and the device's hostname before, of requests that may change names or existence."""
    asked = requests.select("action", F.col("target_id").alias("device_id"),
                            F.when(F.col("action") != "delete", F.col("hostname")).alias("hostname"),
                            F.col("requested_at").alias("t"), F.col("request_id").alias("rid"))
    # Devices that no request names and whose hostname none claims play no part.
    initial = _initial(devices)
    concerned = initial.join(asked.select("device_id").distinct(), "device_id", "left_semi").unionByName(
        initial.join(asked.select("hostname").distinct(), "hostname", "left_semi")).distinct()
    events = concerned.unionByName(asked).checkpoint(eager=True)
    # Hashes name the nodes; should two clash, their groups are replayed as one, with the same outcomes.
    device, name = F.xxhash64(F.lit("device"), "device_id"), F.xxhash64(F.lit("hostname"), "hostname")
    roots = component_roots(events.filter("hostname is not null").select(device.alias("u"), name.alias("v")))
    grouped = (events.withColumn("id", device).join(roots, "id", "left")
               .select(F.coalesce("root", "id").alias("grp"), "action", "device_id", "hostname", "t", "rid"))
    return (grouped.repartition("grp").sortWithinPartitions("grp", "t", "rid").drop("t")
            .mapInPandas(replay, "request_id long, outcome string, _host_before string"))


def apply_requests(devices: DataFrame, requests: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Decide every request. Returns the prepared requests with ``outcome``, ``target_id``
    (the new id for creates) and ``_host_before`` (target hostname before the request)."""
    max_id = devices.agg(F.max("id")).first()[0] or 0
    prepared = prepare(requests)
    prepared = prepared.withColumn(
        "target_id", F.when(F.col("action") == "create", F.lit(max_id) + F.col("request_id"))
        .otherwise(F.col("device_id")))
    refs = referenced_ids.select(F.col("device_id").alias("target_id")).filter(F.col("target_id").isNotNull()).distinct()
    prepared = (prepared.join(refs.withColumn("_referenced", F.lit(True)), "target_id", "left")
                .withColumn("_referenced", F.coalesce("_referenced", F.lit(False))))
    action = F.col("action")
    changes = F.col("_static").isNull() & F.col("target_id").isNotNull() & (
        (action == "create") | ((action == "delete") & ~F.col("_referenced"))
        | (F.col("_renames") & ~F.col("_null_required") & ~F.col("_bad_vendor_upd")))
    prepared = prepared.withColumn("_changes", changes).checkpoint(eager=True)

    asked = prepared.filter("_changes")
    replayed = asked.join(_replayed(devices, asked), "request_id").checkpoint(eager=True)
    done = replayed.filter(F.col("outcome").isin(*ACCEPTED)).select(
        "action", F.col("target_id").alias("device_id"), "hostname", F.col("requested_at").alias("t"),
        F.col("request_id").alias("rid"))
    others = prepared.filter("not _changes")
    state = _initial(devices).unionByName(done).select(
        "device_id", "t", "rid", F.struct("t", "rid", F.when(F.col("action") != "delete", F.col("hostname")).alias("name")).alias("state"))
    # Each device's latest state before a request. Both logs are small next to snapshots, so a day
    # of requests is one bucket and nothing is written in between.
    found = totals_before(
        others.filter("_static is null").select(F.col("target_id").alias("device_id"), F.col("requested_at").alias("t"),
                                                F.col("request_id").alias("rid")),
        state, ["device_id"], "t", "rid", {"_last": ("state", "max")}, materialize=False,
        bucket=F.floor(F.unix_micros("t") / F.lit(MICROS_PER_DAY)),
    ).select(F.col("rid").alias("request_id"), F.col("_last.name").alias("_host_before"))
    outcome = (F.when(F.col("_static").isNotNull(), F.col("_static"))
               .when(F.col("_host_before").isNull(), F.lit("unknown_id"))
               .when(action == "delete", F.lit("referenced"))
               .when(F.col("_null_required"), F.lit("null_required"))
               .when(F.col("_bad_vendor_upd"), F.lit("bad_vendor"))
               .otherwise(F.lit("updated")))
    others = others.join(found, "request_id", "left").withColumn("outcome", outcome)
    return replayed.unionByName(others).drop("_changes").checkpoint(eager=True)


def final_inventory(devices: DataFrame, decided: DataFrame) -> DataFrame:
    """The inventory after all accepted requests: one row per live device."""
    acc = decided.filter(F.col("outcome").isin(*ACCEPTED))
    base = devices.select("id", *FIELDS).unionByName(
        acc.filter(F.col("action") == "create").select(
            F.col("target_id").alias("id"), "hostname", "ip", "vendor", "platform",
            F.coalesce("port", F.lit(DEFAULT_PORT)).alias("port")))
    deleted = acc.filter(F.col("action") == "delete").select(F.col("target_id").alias("id"))
    upd = acc.filter(F.col("action") == "update")
    latest = [F.max(F.when(F.array_contains("_sup", f), F.struct("requested_at", "request_id", F.col(f).alias("v"))))
              .alias(f"_u_{f}") for f in FIELDS]
    changes = upd.groupBy(F.col("target_id").alias("id")).agg(*latest)
    out = base.join(deleted, "id", "left_anti").join(changes, "id", "left")
    cols = [F.when(F.col(f"_u_{f}").isNull(), F.col(f)).otherwise(F.col(f"_u_{f}.v")).alias(f) for f in FIELDS]
    return out.select("id", *cols)


def audit_rows(decided: DataFrame) -> DataFrame:
    """One audit row per applied request: who did what to which device, and when."""
    acc = decided.filter(F.col("outcome").isin(*ACCEPTED))
    created = F.to_json(F.struct("hostname", "ip", "vendor", "platform",
                                 F.coalesce("port", F.lit(DEFAULT_PORT)).alias("port")))
    values = F.transform("_sup", lambda f: (
        F.when(f == "hostname", F.col("hostname")).when(f == "ip", F.col("ip"))
        .when(f == "vendor", F.col("vendor")).when(f == "platform", F.col("platform"))
        .when(f == "port", F.col("port").cast("string"))))
    updated = F.to_json(F.map_from_arrays("_sup", values))
    detail = (F.when(F.col("action") == "create", created)
              .when(F.col("action") == "update", updated).otherwise(F.lit("{}")))
    return acc.select("request_id", F.col("target_id").alias("device_id"), "action", "actor",
                      detail.alias("detail"), F.col("requested_at").alias("created_at"))


def referenced_devices(*tables: DataFrame) -> DataFrame:
    """Device ids that any of the given tables (with a ``device_id`` column) refers to."""
    out = None
    for t in tables:
        ids = t.select("device_id").filter(F.col("device_id").isNotNull()).distinct()
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()

