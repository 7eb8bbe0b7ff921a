"""Identity groups against a plain union-find over the same messages."""

import json

from pyspark.sql import functions as F

from shopstream.operators import identity
from shopstream.plans import reports


def grouped(pairs):
    """Group of every identifier, by its smallest member."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def texts(message, *fields):
    try:
        found = json.loads(message)
    except (TypeError, ValueError):
        return [None] * len(fields)
    return [v if isinstance(v, str) and v else None for v in (found.get(f) if isinstance(found, dict) else None for f in fields)]


def test_groups_equal_union_find(spark, odd_dir):
    pairs = []
    for line in spark.read.parquet(f"{odd_dir}/app_log_lines.parquet").collect():
        device, account = texts(line.body, "mid", "uid")
        pairs.append((device and f"device:{device}", account and f"account:{account}"))
    for line in spark.read.parquet(f"{odd_dir}/order_messages.parquet").collect():
        account, phone = texts(line.payload, "userId", "consigneeTel")
        digits = "".join(c for c in phone or "" if c in "0123456789")
        pairs.append((account and f"account:{account}", f"phone:{digits}" if len(digits) == 11 else None))
    want = grouped((a or b, b or a) for a, b in pairs if a or b)
    sizes = {g: list(want.values()).count(g) for g in set(want.values())}
    got = reports.identity_groups_job(spark, odd_dir).collect()
    assert {f"{r.kind}:{r.id}": (r.group_id, r.group_size) for r in got} == {x: (g, sizes[g]) for x, g in want.items()}
    assert len(got) == len(want)


def test_long_chains_and_busy_nodes_form_one_group(spark):
    chain = spark.range(300).selectExpr("format_string('n%03d', id) as a", "format_string('n%03d', id + 1) as b")
    hub = spark.range(500).selectExpr("'n300' as a", "format_string('x%03d', id) as b")
    alone = spark.createDataFrame([("z", "z")], "a string, b string")
    roots = identity.linked_groups(chain.union(hub).union(alone)).groupBy("root").agg(F.count("*").alias("n"))
    assert {r.root: r.n for r in roots.collect()} == {"n000": 801, "z": 1}


def test_only_texts_count_as_identifiers(spark):
    # made-up messages: numbers, empty texts, broken JSON, short phones and ids with colons
    logs = [('{"mid":"d:1","uid":7}',), ('{"mid":"","uid":"7"}',), ('{"mid":"x","uid":"y"',), ('["mid"]',), (None,), ('{"mid":null,"uid":["7"]}',)]
    orders = [('{"userId":"7","consigneeTel":"+1 (003) 919-66"}',), ('{"userId":"8","consigneeTel":"100-3919-6621"}',)]
    links = identity.identity_links(spark.createDataFrame(logs, "body string"), spark.createDataFrame(orders, "payload string"))
    rows = identity.identity_map(identity.linked_groups(links)).collect()
    assert {tuple(r) for r in rows} == {
        ("device", "d:1", "device:d:1", 1), ("account", "7", "account:7", 1), ("account", "8", "account:8", 2), ("phone", "10039196621", "account:8", 2),
    }


def test_no_messages_give_no_groups(spark):
    links = spark.createDataFrame([], "a string, b string")
    assert identity.identity_map(identity.linked_groups(links)).count() == 0
