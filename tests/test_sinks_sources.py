"""The store writer, broker source options and launch checks."""

import json
import os
import uuid

from tallystream.operators.launches import check_launches, resolve_subscriptions
from tallystream.sinks.store import StoreWriter, write_cells_to_store
from tallystream.sources import broker_source_options, parse_topic_list


class FileClient:
    """A stand-in store client that appends every put to a file (made up for the test)."""

    def __init__(self, folder):
        self.path = os.path.join(folder, uuid.uuid4().hex + ".jsonl")
        self.closed = False

    def put(self, table, row_key, cells):
        with open(self.path, "a") as f:
            f.write(json.dumps([table, row_key.hex(), {k.hex(): v.hex() for k, v in cells.items()}]) + "\n")

    def close(self):
        self.closed = True


class FileClientFactory:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return FileClient(self.folder)


def read_puts(folder):
    puts = []
    for f in os.listdir(folder):
        with open(os.path.join(folder, f)) as fh:
            puts += [json.loads(x) for x in fh]
    return puts


def test_writer_sends_golden_bytes(spark, scratch):
    cells = spark.createDataFrame(
        [("1560335060000 ms", "word_counts", q, b"\x00\x00\x00\x01") for q in ["", "=new=====_", "OK", "xmf"]],
        "row_key string, family string, qualifier string, value binary",
    ).repartition(2)
    write_cells_to_store(cells, FileClientFactory(scratch), chunk_cells=3)
    puts = read_puts(scratch)
    assert {p[0] for p in puts} == {"test_counts"}
    got = {}
    for _, rk, c in puts:
        got.update({(bytes.fromhex(rk).decode(), bytes.fromhex(k).decode()): v for k, v in c.items()})
    assert got == {
        ("1560335060000 ms", "word_counts:" + q): "00000001" for q in ["", "=new=====_", "OK", "xmf"]
    }


def test_writer_does_not_connect_for_empty_partitions(scratch):
    made = []

    def factory():
        made.append(1)
        return FileClient(scratch)

    StoreWriter(factory)(iter([]))
    assert made == []


def test_writer_closes_on_failure(scratch):
    clients = []

    class Failing(FileClient):
        def put(self, table, row_key, cells):
            raise IOError("store unavailable")

    def factory():
        clients.append(Failing(scratch))
        return clients[-1]

    row = {"row_key": "1 ms", "family": "word_counts", "qualifier": "a", "value": b"\x00\x00\x00\x01"}
    try:
        StoreWriter(factory)(iter([row]))
    except IOError:
        pass
    else:
        raise AssertionError("a failed put must fail the task")
    assert clients[0].closed


def test_topic_list_parsing():
    assert parse_topic_list("feed.alpha,chat.in,feed.alpha") == ["chat.in", "feed.alpha"]
    assert parse_topic_list("a,,b,,") == ["", "a", "b"]
    assert parse_topic_list("") == [""]
    assert parse_topic_list(" notes,notes") == [" notes", "notes"]


def test_broker_options():
    opts = broker_source_options("b1:9092,b2:9092", "t1,t2,t1", "SASL_PLAINTEXT", "g1", 1000)
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "t1,t2"
    assert opts["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert opts["kafka.sasl.kerberos.service.name"] == "kafka"
    assert opts["kafka.group.id"] == "g1"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_launch_checks(spark):
    # Argument lists made up for the test.
    launches = spark.createDataFrame(
        [
            (1, ["b:9092", "t1,t2,t1,", "SASL_SSL", "g"]),
            (2, ["b:9092", ",a,,b", "sasl_ssl", "g", "/etc/site.xml"]),
            (3, ["b:9092", "t1", "SASL_SSL"]),
            (4, ["", "", "", "", "", "x"]),
        ],
        "launch_id bigint, args array<string>",
    )
    got = {r["launch_id"]: r for r in check_launches(launches).collect()}
    assert got[1]["topic_set"] == ["t1", "t2"] and got[1]["site_file"] is None
    assert got[2]["topic_set"] == ["", "a", "b"] and got[2]["site_file"] == "/etc/site.xml"
    assert got[3]["accepted"] is False and got[3]["brokers"] is None
    assert got[4]["topic_set"] == [""] and got[4]["site_file"] is None
    topics = spark.createDataFrame([("t1", 3), ("a", 1)], "topic string, partitions int")
    subs = {(r["launch_id"], r["topic"]): (r["known"], r["partitions"]) for r in resolve_subscriptions(launches, topics).collect()}
    assert subs[(1, "t1")] == (True, 3) and subs[(1, "t2")] == (False, None)
    assert (3, "t1") not in subs


def test_writer_sends_chunks_to_batch_clients(scratch):
    calls = []

    class BatchClient(FileClient):
        def put_rows(self, table, rows):
            calls.append((table, {k: dict(v) for k, v in rows.items()}))

    rows = [
        {"row_key": f"{i} ms", "family": "word_counts", "qualifier": q, "value": b"\x00\x00\x00\x01"}
        for i in range(3)
        for q in ("a", "b")
    ]
    StoreWriter(lambda: BatchClient(scratch), chunk_cells=4)(iter(rows))
    assert [len(c[1]) for c in calls] == [2, 1]
    sent = {(rk, col) for _, chunk in calls for rk, cells in chunk.items() for col in cells}
    assert len(sent) == 6
