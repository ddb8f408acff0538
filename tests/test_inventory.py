"""Inventory requests: groups replayed side by side against one plain replay of the whole log."""

import datetime as dt

import pytest

from driftwatch.operators import inventory as INV
from driftwatch.plans import queries as q
from driftwatch.sources import tables as TB

REQUIRED = ("hostname", "ip", "vendor")


def replay(devices, requests, referenced):
    """Apply requests one by one, in (requested_at, request_id) order."""
    inv = {d["id"]: {f: d[f] for f in INV.FIELDS} for d in devices}
    max_id = max(inv) if inv else 0
    once = {}
    for r in requests:
        once.setdefault(r["request_id"], r)
    outcomes = {}
    for r in sorted(once.values(), key=lambda r: (r["requested_at"], r["request_id"])):
        a, rid, sup = r["action"], r["request_id"], list(r["supplied"] or [])
        if a not in INV.ACTIONS:
            outcomes[rid] = "bad_action"
        elif a == "create":
            if any(r[f] is None for f in REQUIRED):
                outcomes[rid] = "missing_field"
            elif r["vendor"] not in INV.VENDORS:
                outcomes[rid] = "bad_vendor"
            elif any(d["hostname"] == r["hostname"] for d in inv.values()):
                outcomes[rid] = "duplicate_hostname"
            else:
                outcomes[rid] = "inserted"
                inv[max_id + rid] = {f: r[f] for f in INV.FIELDS}
                inv[max_id + rid]["port"] = r["port"] if r["port"] is not None else 22
        elif a == "update":
            did = r["device_id"]
            if did not in inv:
                outcomes[rid] = "unknown_id"
            elif any(f in sup and r[f] is None for f in REQUIRED):
                outcomes[rid] = "null_required"
            elif "vendor" in sup and r["vendor"] not in INV.VENDORS:
                outcomes[rid] = "bad_vendor"
            elif "hostname" in sup and any(k != did and d["hostname"] == r["hostname"] for k, d in inv.items()):
                outcomes[rid] = "hostname_taken"
            else:
                outcomes[rid] = "updated"
                for f in sup:
                    inv[did][f] = r[f]
        else:
            did = r["device_id"]
            if did not in inv:
                outcomes[rid] = "unknown_id"
            elif did in referenced:
                outcomes[rid] = "referenced"
            else:
                outcomes[rid] = "deleted"
                del inv[did]
    return outcomes, inv


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_engine_matches_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    devices = TB.devices(spark, folder)
    requests = TB.device_requests(spark, folder)
    refs = q._referenced(spark, folder)
    want_out, want_inv = replay(_rows(devices), _rows(requests), {r["device_id"] for r in _rows(refs)})
    decided = INV.apply_requests(devices, requests, refs)
    got_out = {r["request_id"]: r["outcome"] for r in decided.select("request_id", "outcome").collect()}
    assert got_out == want_out
    got_inv = {r["id"]: {f: r[f] for f in INV.FIELDS} for r in INV.final_inventory(devices, decided).collect()}
    assert got_inv == want_inv


def _req(spark, rows):
    return spark.createDataFrame(rows, TB.DEVICE_REQUESTS)


def test_rename_chain_and_reuse(spark):
    """A hostname freed by a rename or delete can be claimed by a later request only."""
    def t(hour):
        return dt.datetime(2025, 2, 1, hour, tzinfo=dt.timezone.utc)

    devices = spark.createDataFrame(
        [(1, "a", "10.0.0.1", "cisco", "ios", 22, None, t(0)),
         (2, "b", "10.0.0.2", "juniper", "junos", 22, None, t(0))], TB.DEVICES)
    rows = [
        (1, "update", 2, "a", None, None, None, None, ["hostname"], "ops", t(1)),   # a is held by 1
        (2, "update", 1, "c", None, None, None, None, ["hostname"], "ops", t(2)),   # frees a
        (3, "update", 2, "a", None, None, None, None, ["hostname"], "ops", t(3)),   # now free
        (4, "create", None, "b", "10.0.0.9", "cisco", None, None, ["hostname"], "ops", t(4)),  # b freed by 3
        (5, "create", None, "b", "10.0.0.8", "cisco", None, None, ["hostname"], "ops", t(5)),  # taken by 4
        (6, "delete", 1, None, None, None, None, None, [], "ops", t(6)),
        (7, "update", 1, None, "1.1.1.1", None, None, None, ["ip"], "ops", t(7)),   # deleted before
        (7, "update", 1, None, "1.1.1.1", None, None, None, ["ip"], "ops", t(7)),   # retry copy
        (8, "Update", 2, None, None, None, None, None, [], "ops", t(8)),
        (9, "update", 2, None, None, None, None, 830, ["platform", "port"], "ops", t(9)),
    ]
    decided = INV.apply_requests(devices, _req(spark, rows), spark.createDataFrame([], "device_id bigint"))
    got = {r["request_id"]: r["outcome"] for r in decided.collect()}
    assert got == {1: "hostname_taken", 2: "updated", 3: "updated", 4: "inserted", 5: "duplicate_hostname",
                   6: "deleted", 7: "unknown_id", 8: "bad_action", 9: "updated"}
    inv = {r["id"]: r.asDict() for r in INV.final_inventory(devices, decided).collect()}
    assert sorted(inv) == [2, 6]
    assert inv[2]["hostname"] == "a" and inv[2]["platform"] is None and inv[2]["port"] == 830
    assert inv[6]["hostname"] == "b" and inv[6]["port"] == 22


def test_long_chain_of_renames(spark):
    """Each of 150 devices takes the hostname that the one before it has just left, and each new name is claimed twice."""
    start = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    devices = spark.createDataFrame(
        [(i, f"h{i}", "10.0.0.1", "cisco", None, 22, None, start) for i in range(150)], TB.DEVICES)
    rows = []
    for i in range(150):
        for j, device in enumerate((i, (i + 75) % 150)):
            rows.append((2 * i + j, "update", device, f"h{i - 1}" if i else "free", None, None, None, None, ["hostname"],
                         "ops", start + dt.timedelta(minutes=i)))
    want, inventory = replay(_rows(devices), [dict(zip(TB.DEVICE_REQUESTS.names, r, strict=True)) for r in rows], set())
    decided = INV.apply_requests(devices, _req(spark, rows), spark.createDataFrame([], "device_id bigint"))
    assert {r["request_id"]: r["outcome"] for r in decided.collect()} == want
    assert sum(o == "updated" for o in want.values()) == 150
    assert {r["id"]: r["hostname"] for r in INV.final_inventory(devices, decided).collect()} == {
        i: d["hostname"] for i, d in inventory.items()}
