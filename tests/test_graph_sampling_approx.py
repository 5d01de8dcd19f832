import random

from pyspark.sql import functions as F

from ledgerlake.operators import approx, graph, sampling
from tests.ledger_rows import ledger, row


def brute_force_groups(pairs):
    """Union-find over codes linked by shared descriptions."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_description = {}
    for code, description in pairs:
        parent.setdefault(code, code)
        by_description.setdefault(description, []).append(code)
    for codes in by_description.values():
        for other in codes[1:]:
            a, b = find(codes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for code in parent:
        groups.setdefault(find(code), set()).add(code)
    out = {}
    for members in groups.values():
        descriptions = {d for c, d in pairs if c in members}
        for code in members:
            out[code] = (min(members), len(members), len(descriptions))
    return out


def test_code_description_groups_match_brute_force(spark):
    rng = random.Random(7)
    pairs = [(f"{rng.randint(0, 60):03d}", f"D{rng.randint(0, 45)}") for _ in range(90)]
    # A long chain: c100 - c101 - ... linked one description at a time.
    pairs += [(f"c{100 + i}", f"chain{i}") for i in range(12)] + [(f"c{101 + i}", f"chain{i}") for i in range(12)]
    df = spark.createDataFrame(pairs + [(None, "x"), ("zz", None)], "ACCOUNT string, ACCTDESCR string")
    got = {r.ACCOUNT: (r.group_id, r.group_size, r.description_count)
           for r in graph.code_description_groups(df, "ACCOUNT", "ACCTDESCR").collect()}
    assert got == brute_force_groups(pairs)


def test_sample_is_exact_reproducible_and_keeps_repeats(spark):
    rows = [row(ROWID=str(i % 50)) for i in range(120)]
    df = ledger(spark, rows)
    first = sampling.sample_rows(df, 30, 42).collect()
    assert len(first) == 30
    assert first == sampling.sample_rows(df.repartition(5), 30, 42).collect()
    assert sampling.sample_rows(df, 30, 43).collect() != first
    assert len(sampling.sample_rows(df, 500, 42).collect()) == 120


def test_preview_order(spark):
    df = ledger(spark, [row(ROWID=None, source="b"), row(ROWID="2", source="a"), row(ROWID=None, source="a"), row(ROWID="1", source="a")])
    got = [(r.source_file, r.ROWID) for r in sampling.preview(df, 3).collect()]
    assert got == [("a", "1"), ("a", "2"), ("a", None)]


def test_approximate_statistics_stay_within_their_bounds(spark):
    rng = random.Random(3)
    rows = [row(agency=str(rng.randint(0, 400)), amount=float(rng.randint(-1000, 100000)) / 100,
                ACCOUNT=("HOT" if i % 5 == 0 else ("WARM" if i % 50 == 1 else f"A{rng.randint(0, 3000)}")))
            for i in range(6000)]
    df = ledger(spark, rows)
    distinct = {r.column_name: r.approx_distinct for r in approx.approx_distinct_codes(df).collect()}
    exact = len({r["AGENCYNBR"] for r in rows})
    assert abs(distinct["AGENCYNBR"] - exact) <= 0.05 * exact
    hitters = {r.ACCOUNT: r.approx_rows for r in approx.heavy_hitters(df, "ACCOUNT", 0.01).collect()}
    assert set(hitters) == {"HOT", "WARM"} and hitters["HOT"] == 1200
    q = approx.approx_amount_quantiles(df.withColumn("FISCAL_YEAR", F.lit(2024))).collect()[0]
    amounts = sorted(r["POSTED_TOTAL_AMT"] for r in rows)
    for p, value in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        rank = amounts.index(value)
        assert abs(rank - p * len(amounts)) <= 0.01 * len(amounts)


def test_long_chains_are_one_group(spark):
    """The smallest code sits at the far end of a chain of 300."""
    chain = [f"{(i * 7 + 1) % 300 + 100}" for i in range(299)] + ["000"]
    pairs = [(code, f"D{i + side}") for i, code in enumerate(chain) for side in (0, 1)]
    links = spark.createDataFrame(pairs, "node string, hub string")
    assert {r.component for r in graph.connected_components(links).collect()} == {"000"}


def test_a_sample_holds_the_rows_with_the_smallest_keys(spark):
    rows = spark.range(30_000).select((F.col("id") % 20_000).alias("a"), F.lit(None).cast("string").alias("b"))
    key = F.xxhash64(F.lit(9), "a", "b")
    for n in (0, 1, 700, 29_999, 40_000):
        expected = [r.a for r in rows.orderBy(key, "a").limit(n).collect()]
        assert [r.a for r in sampling.sample_rows(rows, n, 9).collect()] == expected
    same = spark.range(500).select(F.lit(1).alias("a"))
    assert sampling.sample_rows(same, 20, 9).count() == 20
