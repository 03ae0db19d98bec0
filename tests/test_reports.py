"""Reports without exact SQL: checked against brute force or error bounds."""

import unicodedata

from helpers import duck
from lendlake.jobs import analytics


def test_identity_clusters_equal_union_find(spark, small_dir):
    got = {r["CustomerID"]: (r["cluster_id"], r["cluster_size"])
           for r in analytics.customer_identity_clusters(spark, small_dir).collect()}
    con = duck(small_dir)
    from lendlake.jobs.lake_sql import SILVER_CUSTOMER_SQL
    customers = con.execute(f"SELECT CustomerID, SSN, PhoneNumber, Email FROM ({SILVER_CUSTOMER_SQL})").fetchall()
    parent = {c[0]: c[0] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, ssn, phone, email in customers:
        keys = []
        if ssn is not None:
            s = ssn.replace(" ", "").replace("-", "")
            if s:
                keys.append("s" + s)
        if phone is not None:
            d = "".join(ch for ch in phone if ch.isdigit())
            d = "0" + d[2:] if d.startswith("84") else d
            if len(d) >= 9:
                keys.append("p" + d)
        if email is not None and email.strip():
            keys.append("e" + email.strip().lower())
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    expected = {cid: (min(members), len(members)) for members in groups.values() for cid in members}
    assert got == expected


def test_approx_distinct_within_bound(spark, small_dir):
    got = {r["city"]: r["approx_customers"]
           for r in analytics.approx_distinct_customers_by_city(spark, small_dir).collect()}
    rows = duck(small_dir).execute("SELECT city, customer_id FROM account_rows").fetchall()
    exact = {}
    for city, cid in rows:
        key = unicodedata.normalize("NFC", city).strip(" ") if city is not None else None
        exact.setdefault(key, set()).add(cid)
    assert set(got) == set(exact)
    for city, ids in exact.items():
        n = len(ids)
        assert abs(got[city] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_error(spark, small_dir):
    from lendlake.jobs.lake_sql import SILVER_TRANSACTION_PAYMENT_SQL
    rows = duck(small_dir).execute(
        f"SELECT o.option_set_value, t.Amount FROM ({SILVER_TRANSACTION_PAYMENT_SQL}) t "
        f"LEFT JOIN option_codes o ON t.TransactionTypeID = o.option_set_id WHERE t.Amount IS NOT NULL").fetchall()
    groups = {}
    for label, amount in rows:
        groups.setdefault(label, []).append(amount)
    result = {r["transaction_type"]: r for r in analytics.payment_amount_quantiles(spark, small_dir).collect()}
    assert set(result) == set(groups)
    for label, values in groups.items():
        values.sort()
        n = len(values)
        assert result[label]["payment_count"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = result[label][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} is not an amount of the group"
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_components_of_a_long_chain(spark):
    from pyspark.sql import functions as F
    from lendlake.operators.identity import min_label_components
    n = 300
    # A chain 0-1-2-...-299 through shared attributes, plus an isolated node.
    nodes = spark.range(n + 1).select(F.format_string("n%04d", "id").alias("node"))
    left = spark.range(n - 1).select(F.format_string("n%04d", "id").alias("node"),
                                     F.concat(F.lit("a"), F.col("id").cast("string")).alias("attr"))
    right = spark.range(n - 1).select(F.format_string("n%04d", F.col("id") + 1).alias("node"),
                                      F.concat(F.lit("a"), F.col("id").cast("string")).alias("attr"))
    labels = {r["node"]: r["label"] for r in min_label_components(nodes, left.unionByName(right)).collect()}
    assert all(labels[f"n{i:04d}"] == "n0000" for i in range(n))
    assert labels[f"n{n:04d}"] == f"n{n:04d}"
