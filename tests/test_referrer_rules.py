"""Rules of the people, period, name and live-ranking operators on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from referlens.operators import changes, filters, latest, names, people, periods, ranking
from referlens.schema import LANDED_SCHEMA, ReferralFilter
from referlens.streaming import alerts, landing, live_ranking

from tests.helpers import bag

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """Landed rows from dicts; columns not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in LANDED_SCHEMA.names) for r in rows], LANDED_SCHEMA)


def test_people_linked_by_chains_and_a_common_code(spark):
    rows = [{"referral_id": i, "referral_code": " Hot "} for i in range(100, 1100)]
    rows += [{"referral_id": 1, "phone": "5"}, {"referral_id": 2, "phone": "5", "email_referido": "A@b"},
             {"referral_id": 3, "email_referido": "a@B ", "referral_code": "5"}, {"referral_id": 4, "referral_code": "x"},
             {"referral_id": 4, "phone": "7"}, {"referral_id": 4, "phone": "7"}, {"referral_id": 9}, {"phone": "5"}]
    got = {r[0]: tuple(r)[1:] for r in people.resolve_people(landed(spark, rows)).collect()}
    assert all(got.pop(i) == (100, 1000, 0, 0, 1) for i in range(100, 1100))
    assert got == {1: (1, 3, 1, 1, 1), 2: (1, 3, 1, 1, 1), 3: (1, 3, 1, 1, 1), 4: (4, 1, 1, 0, 1), 9: (9, 1, 0, 0, 0)}
    assert people.resolve_people(landed(spark, [])).count() == 0


def test_blocks_cover_each_day_once(spark):
    rng = random.Random(2)
    ranges = [(a, a + rng.choice([0, 1, 2, 7, 100, 3000])) for a in (rng.randrange(-3000, 30000) for _ in range(300))]
    cut = spark.createDataFrame(ranges, "a int, b int").select(
        "a", "b", periods.blocks_of_range(F.col("a"), F.col("b")).alias("blocks"))
    for a, b, blocks in cut.collect():
        days = [d for level, block in blocks for d in range(block << level, (block + 1) << level)]
        assert sorted(days) == list(range(a, b))
        assert len(blocks) <= 2 * len(periods.LEVELS) + (b - a) // (1 << periods.LEVELS[-1])


def edits(a, b):
    """Whether one edit (a neighbouring swap included) turns ``a`` into ``b``."""
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_close_names_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    keys = sorted({"".join(rng.choices("aáb \U0001F600", k=rng.randint(0, 6))) for _ in range(400)} | {"x" * 3000, "x" * 2999 + "y"})
    count = {k: rng.randrange(5) for k in keys}
    want = []
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if edits(a, b):
                likely, misspelt = sorted((a, b), key=lambda k: (-count[k], k))
                want.append((misspelt, likely, count[misspelt], count[likely]))
    table = spark.createDataFrame([(k, k, n) for k, n in count.items()], "key string, name string, count long")
    assert bag(names.close_names(table).collect()) == bag(want)


def test_changes_count_repeated_rows(spark):
    old, new = {"exported_at": DAY, "source_file": "a"}, {"exported_at": DAY + dt.timedelta(9), "source_file": "b"}
    rows = [old | {"referral_id": 1, "ciudad": "x"}] * 2 + [new | {"referral_id": 1, "ciudad": "x"}] * 3
    rows += [old | {"referral_id": 2}, new | {"referral_id": 2}, old | {"referral_id": 3}, new | {"referral_id": 4}]
    found = changes.table_changes(landed(spark, rows), DAY + dt.timedelta(1))
    assert bag(found.select("referral_id", "ciudad", "n_before", "n_after").collect()) == bag([(1, "x", 2, 3), (4, None, 0, 1)])


VIEW = ReferralFilter(start=dt.date(2023, 1, 1), end=dt.date(2023, 12, 31), status_in=("active", None))


@pytest.mark.parametrize("seed", [1, 2])
def test_live_ranking_takes_back_old_counts_in_any_order(spark, out_dir, seed):
    rng = random.Random(seed)
    rows = [[{"referral_id": rng.randrange(20), "source_file": f"f{k * 3 % 8}", "exported_at": DAY + dt.timedelta(k // 2),
              "created_at": dt.datetime(2023, 12, 30) + dt.timedelta(rng.randrange(3)),
              "subscription_status": rng.choice(["active", "paused", None]), "referrer_name": rng.choice(["Ana", "Beto", None])}
             for _ in range(8)] for k in range(8)]
    rows = [list({r["referral_id"]: r for r in export}.values()) for export in rows]  # one row per referral and export
    rng.shuffle(rows)
    for k, export in enumerate(rows):
        landing.write_batch_once(landed(spark, export + export[:2]), f"{out_dir}/landed", k)
        if k % 3 == 2 or k == len(rows) - 1:
            query = live_ranking.start_live_leaderboard(
                spark, f"{out_dir}/landed", f"{out_dir}/states", f"{out_dir}/ranking", f"{out_dir}/checkpoint", VIEW)
            assert not query.lastProgress["stateOperators"]  # no work referral by referral
    current = latest.latest_rows(landed(spark, [r for export in rows for r in export]))
    want = ranking.leaderboard(ranking.referrer_counts(filters.filter_referrals(current, VIEW)))
    assert bag(live_ranking.current_leaderboard(spark, f"{out_dir}/ranking").collect()) == bag(want.collect())


def test_an_alert_is_given_once(spark, out_dir):
    views = spark.createDataFrame(
        [(1, None, None, ["active"], None, None), (2, dt.date(2023, 5, 1), dt.date(2023, 5, 2), None, [], None)],
        "view_id long, start_date date, end_date date, status_in array<string>, valid_in array<string>, site_in array<string>")
    states = [(0, "paused"), (1, "active"), (2, "paused"), (3, "active")]
    for k, status in states:
        row = {"referral_id": 7, "source_file": f"f{k}", "exported_at": DAY + dt.timedelta(k),
               "created_at": dt.datetime(2023, 5, 2), "subscription_status": status}
        late = row | {"referral_id": 8, "created_at": dt.datetime(2023, 5, 2, 1)}
        landing.write_batch_once(landed(spark, [row, row, late]), f"{out_dir}/landed", k)
        if k != 1:
            alerts.start_view_alerts(spark, f"{out_dir}/landed", views, f"{out_dir}/alerts", f"{out_dir}/checkpoint")
    found = alerts.read_alerts(spark, f"{out_dir}/alerts").select("view_id", "referral_id", "source_file")
    assert bag(found.collect()) == bag([(1, 7, "f1"), (2, 7, "f0"), (1, 8, "f1")])
