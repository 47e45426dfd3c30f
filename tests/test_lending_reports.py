"""Reports on lending over time, pledges and lenders, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from conftest import tables_dir
from oracle import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from loanlab.operators import components, joins, sampling, survival
from loanlab.plans import pledges, reach, reports, trends, updates
from loanlab.sources.tables import TableStore

SCALES = ["sf0.001", "sf0.01", "odd"]
IN_SQL = [
    (trends.funding_time_curves, trends.FUNDING_TIME_CURVES_SQL),
    (trends.monthly_lending_trends, trends.MONTHLY_LENDING_TRENDS_SQL),
    (pledges.pledge_status_job, pledges.PLEDGE_STATUS_SQL),
    (reports.stratified_train_test_split, reports.STRATIFIED_TRAIN_TEST_SPLIT_SQL),
    (updates.funded_within_week_stream, updates.FUNDED_WITHIN_WEEK_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(("report", "sql"), IN_SQL, ids=lambda x: getattr(x, "__name__", "sql"))
def test_reports_equal_their_sql(spark, report, sql, scale):
    assert_same_rows(report(spark, tables_dir(scale)), tables_dir(scale), sql)


def test_curve_by_hand(spark):
    rows = [("a", 0, True), ("a", 1, False), ("a", 1, True), ("a", 3, True), ("a", 4, False), ("b", 2, False), ("c", 5, True)]
    curve = survival.product_limit(spark.createDataFrame(rows, "g string, day long, hit boolean"), "g", "day", "hit")
    got = {(r.g, r.day): (r.at_risk, r.events, round(r.remaining, 9)) for r in curve.collect()}
    assert got == {("a", 0): (5, 1, 0.8), ("a", 1): (4, 1, 0.6), ("a", 3): (2, 1, 0.3), ("c", 5): (1, 1, 0.0)}


def test_holding_periods_by_nested_loops(spark):
    draw, start = random.Random(1), dt.datetime(2015, 1, 1)
    periods = []
    for key in range(40):
        times = sorted({start + dt.timedelta(hours=draw.randrange(20_000)) for _ in range(draw.choice((0, 1, 3, 60)))})
        ends = [*times[1:], None if key % 2 else times[-1] + dt.timedelta(days=1)] if times else []
        periods += [(key, a, b, f"{key}-{k}") for k, (a, b) in enumerate(zip(times, ends))]
    points = [(draw.choice((None, *range(45), *[7] * 50)), start + dt.timedelta(hours=draw.randrange(-500, 22_000))) for _ in range(3000)]
    points += [(k, a) for k, a, _, _ in periods] + [(k, b) for k, _, b, _ in periods if b]
    want = Counter((k, t, next((v for p, a, b, v in periods if p == k and a <= t and (b is None or t < b)), None)) for k, t in points)
    found = joins.join_holding_period(
        spark.createDataFrame(points, "id long, at timestamp"), spark.createDataFrame(periods, "id long, a timestamp, b timestamp, v string"), "id", "at", "a", "b"
    )
    assert found.columns == ["id", "at", "a", "b", "v"]
    assert Counter((r.id, r.at, r.v) for r in found.collect()) == want


def test_quotas_are_exact_and_repeatable(spark):
    keys = spark.range(20_000).select("id", (F.col("id") % 7).alias("s"), F.when(F.col("id") % 3 > 0, "x").alias("t"))
    split = sampling.quota_split(keys, "id", ["s", "t"], 0.7, 5)
    for r in split.groupBy("s", "t").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "train").alias("train")).collect():
        assert abs(r.train - 0.7 * r.n) < 1
    again = sampling.quota_split(keys.repartition(5, "t"), "id", ["s", "t"], 0.7, 5)
    assert split.exceptAll(again).isEmpty() and again.count() == 20_000


def test_components(spark, scratch_dir):
    draw = random.Random(6)
    edges = [(k, k + 1) for k in range(0, 200)] + [(draw.randrange(300, 900), draw.randrange(300, 900)) for _ in range(350)]
    edges += [(1000, k) for k in range(1001, 1400)] + [(5000, 5000)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        root[max(find(a), find(b))] = min(find(a), find(b))
    found = components.component_of(spark.createDataFrame(edges, "a long, b long"), f"{scratch_dir}/c").collect()
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert {r.node: r.component for r in found} == {x: find(x) for x in linked} and len(found) == len(linked)
    assert components.component_of(spark.createDataFrame([], "a long, b long"), f"{scratch_dir}/none").count() == 0


def loans_of_lenders(rows) -> dict[int, set[int]]:
    found = defaultdict(set)
    for r in rows:
        found[r.lender_id].add(r.loan_id)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_lender_sets_and_communities(spark, scale):
    folder = tables_dir(scale)
    loans = loans_of_lenders(spark.read.parquet(f"{folder}/loan_pledges.parquet").collect())
    common = Counter(pair for held in invert(loans).values() for pair in combinations(sorted(held), 2))
    sets, size = {p: n for p, n in common.items() if n >= 10}, 2
    found = dict(sets)
    while sets:
        size += 1
        larger = {tuple(sorted({*a, *b})) for a, b in combinations(sets, 2) if a[:-1] == b[:-1]}
        sets = {s: n for s in larger if (n := len(set.intersection(*(loans[x] for x in s)))) >= 10}
        found |= sets
    assert {tuple(r.lenders): r.loans for r in pledges.lenders_funding_together(spark, folder).collect()} == found

    links = {p for p, n in common.items() if n >= 5 and all(4 * n >= len(loans[x]) for x in p)}
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    want = {}
    for lender in near:
        group, front = {lender}, [lender]
        while front:
            front = [x for f in front for x in near[f] if x not in group and not group.add(x)]
        want[lender] = (min(group), len(group), len(near[lender]))
    assert {r.lender_id: tuple(r)[1:] for r in pledges.lender_communities_job(spark, folder).collect()} == want


def test_sets_of_lenders_of_a_very_popular_loan(spark, scratch_dir):
    """Thousands of lenders share one loan; each also has ten of its own, which the next lenders share in part."""
    rows = [(k, 0) for k in range(5000)] + [(k, j) for k in range(100, 105) for j in range(10)] + [(k, 1000 + k + j) for k in range(3000) for j in range(10)]
    table = spark.createDataFrame(rows, "lender_id long, loan_id long")
    found = {tuple(r.lenders): r.loans for r in pledges.lender_sets(table, f"{scratch_dir}/sets").collect()}
    assert {s: n for s, n in found.items() if len(s) == 5} == {(100, 101, 102, 103, 104): 16}
    assert {s for s in found if len(s) == 3} >= set(combinations(range(100, 105), 3))


def invert(loans: dict[int, set[int]]) -> dict[int, set[int]]:
    found = defaultdict(set)
    for lender, own in loans.items():
        for loan in own:
            found[loan].add(lender)
    return found


def assert_close_reach(rows, folder: str) -> None:
    _, exact = duckdb_rows(folder, reach.EXACT_LENDER_REACH_SQL)
    want = {tuple(r[:3]): r[3] for r in exact}
    got = {tuple(r)[:3]: r.lenders for r in rows}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in want.items())


@pytest.mark.parametrize("scale", SCALES)
def test_lender_reach(spark, scale):
    assert_close_reach(reach.lender_reach_job(spark, tables_dir(scale)).collect(), tables_dir(scale))


def test_reach_takes_in_further_rows(spark, scratch_dir):
    """The tables grow twice; what is new is merged into what is stored."""
    folder = tables_dir("sf0.01")
    loans, lenders = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("loans", "loan_lenders"))
    store = TableStore(spark, f"{scratch_dir}/store")
    for tag, (a, b) in {"one": (5, 3), "two": (6, 9), "three": (10, 10)}.items():
        part = [t.where(F.pmod(F.xxhash64("loan_id"), F.lit(10)) < n) for t, n in ((loans, a), (lenders, b))]
        reach.update_reach(store, *part, tag)
    merged = store.read(reach.MONTHS).select("country_code", "month", F.hll_sketch_estimate("sketch").alias("lenders"))
    once = reach.update_reach(TableStore(spark, f"{scratch_dir}/once"), loans, lenders, "all")
    want = {(r.country_code, r.month): r.n for r in once.withColumn("n", F.hll_sketch_estimate("sketch")).collect()}
    got = {(r.country_code, r.month): r.lenders for r in merged.collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= max(1, 0.03 * n) for k, n in want.items())


def test_reach_forgets_withdrawn_rows(spark, scratch_dir):
    """A listing moves to another country and a list loses a name; neither leaves a trace."""
    store = TableStore(spark, f"{scratch_dir}/store")
    day = dt.datetime(2015, 3, 4)
    counts = []
    for tag, country, names in (("one", "KE", "ann, bob"), ("two", "PE", "ann, bob"), ("three", "PE", "bob")):
        loans = spark.createDataFrame([(1, country, day), (2, "NA", day)], "loan_id long, country_code string, posted_time timestamp")
        lists = spark.createDataFrame([(1, names), (2, "cy")], "loan_id long, lenders string")
        found = reach.update_reach(store, loans, lists, tag).withColumn("n", F.hll_sketch_estimate("sketch"))
        counts.append({r.country_code: r.n for r in found.collect()})
    assert counts == [{"KE": 2, "NA": 1}, {"PE": 2, "NA": 1}, {"PE": 1, "NA": 1}]


def test_a_lender_of_nearly_all_loans(spark, scratch_dir):
    """One lender funds everything; the others are compared with them by their own few loans."""
    rows = [(0, j) for j in range(60_000)] + [(k, 12 * k + j) for k in range(1, 4000) for j in range(12)]
    table = spark.createDataFrame(rows, "lender_id long, loan_id long")
    found = {tuple(r.lenders): r.loans for r in pledges.lender_sets(table, f"{scratch_dir}/busy").collect()}
    assert found == {(0, k): 12 for k in range(1, 4000)}
    assert pledges.lender_links(table).isEmpty()


def test_outcomes_are_appended_once(spark, scratch_dir):
    """The feed arrives in two parts, the second with redelivered rows; nothing is lost or repeated."""
    from loanlab.streaming import outcomes
    from loanlab.streaming import updates as su

    folder = tables_dir("sf0.001")
    feed, loans = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("loan_updates", "loans"))
    outputs = su.StreamOutputs(TableStore(spark, f"{scratch_dir}/store"))
    half = feed.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    counts = []
    for part, listed in ((feed.where(F.col("ingest_time") <= half), loans.where("loan_id % 2 = 0")), (feed, loans)):
        part.write.mode("append").parquet(f"{scratch_dir}/feed")
        listed.write.mode("append").parquet(f"{scratch_dir}/loans")
        for _ in range(2):
            listings = su.read_update_feed(spark, f"{scratch_dir}/loans", "*.parquet", schema=outcomes.LISTING_SCHEMA)
            found = outcomes.run_week_outcomes(listings, su.read_update_feed(spark, f"{scratch_dir}/feed", "*.parquet"), outputs)
            counts.append(found.count())
    assert 0 < counts[0] == counts[1] < counts[2] == counts[3]
    assert len(outputs.store.committed_versions(outcomes.OUTCOMES)) == 2
    assert_same_rows(found, folder, updates.FUNDED_WITHIN_WEEK_SQL)
