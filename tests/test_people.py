import datetime as dt
import re

from railspark.operators import identity
from railspark.plans import people as plans
from railspark.schema import FEEDS, TABLES
from tests.compare import assert_same_rows, duck


def test_duplicate_passengers(spark, root, con):
    assert_same_rows(plans.duplicate_passengers(spark, root), con, plans.DUPLICATE_PASSENGERS_SQL)


def test_duplicate_passengers_made_up(spark):
    # made-up records: 1-3 are one person written three ways, 4 differs in birth date
    d = dt.date(1990, 5, 1)
    df = spark.createDataFrame(
        [(1, "Иван  Петров", d), (2, " иван петров ", d), (3, "ИВАН\tПЕТРОВ", d),
         (4, "Иван Петров", dt.date(1991, 5, 1)), (5, None, d), (6, "x", None)],
        "passenger_id long, full_name string, date_of_birth date")
    got = {tuple(r) for r in identity.duplicate_passengers(df).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}


def test_import_passengers(spark, root, con):
    assert assert_same_rows(plans.import_passengers(spark, root), con, plans.IMPORT_PASSENGERS_SQL) > 0


def test_import_passengers_odd_rows(spark, odd_root):
    assert_same_rows(plans.import_passengers(spark, odd_root), duck(odd_root), plans.IMPORT_PASSENGERS_SQL)


def test_second_import_adds_nobody(spark, tmp_path):
    # made-up records: 7 is stored, 1 and 3 are one new person, 4 and 5 cannot be used
    born = dt.date(1990, 5, 1)
    stored, path = str(tmp_path / "passengers"), str(tmp_path)
    spark.createDataFrame([(7, "Анна  Ким", born, "f", "1", 1)], TABLES["passengers"]).write.parquet(stored)
    imports = spark.createDataFrame(
        [(1, "Max Lee", born, "m", "first", 1), (2, " анна ким", born, "f", "2", 1), (3, "MAX  LEE", born, "m", "second", 1),
         (4, " ", born, None, None, None), (5, "Max Lee", None, None, None, None)], FEEDS["passengerimports"])
    first = {tuple(r) for r in plans.store_imports(imports, stored, f"{path}/first").collect()}
    assert first == {(1, 8, "new"), (2, 7, "existing"), (3, 8, "new"), (4, None, "rejected"), (5, None, "rejected")}
    again = {tuple(r) for r in plans.store_imports(imports, stored, f"{path}/again").collect()}
    assert again == {(i, p, o.replace("new", "existing")) for i, p, o in first}
    rows = spark.read.parquet(stored)
    assert {(r.passenger_id, r.document_number) for r in rows.collect()} == {(7, "1"), (8, "first")} and rows.count() == 2
    assert spark.read.parquet(f"{path}/first/rejected").count() == 2


def test_stations_within_changes(spark, root, con):
    assert assert_same_rows(plans.stations_within_changes(spark, root), con,
                            plans.STATIONS_WITHIN_CHANGES_SQL) > 0


def _email(e):
    if e is None:
        return None
    e = e.strip(" ").lower()
    return e or None


def _phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if len(d) == 11 and d.startswith("8"):
        d = "7" + d[1:]
    return d or None


def test_contact_clusters_brute_force(spark, root):
    assert check_contact_clusters(spark, root)


def test_contact_clusters_brute_force_odd_rows(spark, odd_root):
    check_contact_clusters(spark, odd_root)


def check_contact_clusters(spark, root):
    rows = [r for r in spark.read.parquet(f"{root}/accounts.parquet").collect()
            if r.passenger_id is not None]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        find(r.passenger_id)
        for k in (("e", _email(r.email)), ("p", _phone(r.phone))):
            if k[1] is None:
                continue
            if k in owner:
                a, b = find(owner[k]), find(r.passenger_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.passenger_id
    comps = {}
    for p in list(parent):
        comps.setdefault(find(p), []).append(p)
    exp = {(p, min(m), len(m)) for m in comps.values() if len(m) >= 2 for p in m}
    got = [tuple(r) for r in plans.contact_clusters(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == exp
    return exp


def test_register_accounts_brute_force(spark, root):
    exp = check_register_accounts(spark, root)
    assert any(v[1] == "contact_taken" for v in exp.values())


def test_register_accounts_brute_force_odd_rows(spark, odd_root):
    check_register_accounts(spark, odd_root)


def check_register_accounts(spark, root):
    rows = sorted(spark.read.parquet(f"{root}/accounts.parquet").collect(),
                  key=lambda r: r.account_id)
    taken, exp = set(), {}
    for r in rows:
        keys = {k for k in (("e", _email(r.email)), ("p", _phone(r.phone))) if k[1] is not None}
        if r.password_hash is None:
            exp[r.account_id] = (False, "no_password")
        elif not keys:
            exp[r.account_id] = (False, "no_contact")
        elif keys & taken:
            exp[r.account_id] = (False, "contact_taken")
        else:
            taken |= keys
            exp[r.account_id] = (True, None)
    out = plans.register_accounts(spark, root).collect()
    got = {r.account_id: (r.accepted, r.reason) for r in out}
    assert len(out) == len(got) and got == exp
    return exp


def test_register_accounts_chain(spark):
    # made-up sign-ups: B loses to A, so C may take B's e-mail
    df = spark.createDataFrame(
        [(1, "a@x", "111", "h", 1), (2, "b@x", "111", "h", 2), (3, "b@x", "333", "h", 3),
         (4, None, None, "h", 4), (5, "z@x", None, None, 5)],
        "account_id long, email string, phone string, password_hash string, passenger_id long")
    got = {r.account_id: (r.accepted, r.reason) for r in identity.register_accounts(df).collect()}
    assert got == {1: (True, None), 2: (False, "contact_taken"), 3: (True, None),
                   4: (False, "no_contact"), 5: (False, "no_password")}


def test_earliest_arrival_brute_force(spark):
    from tests.compare import sf_dir

    root = sf_dir("sf0.1")
    stops = [r for r in spark.read.parquet(f"{root}/stationvisit.parquet").collect()
             if r.schedule_id is not None and r.station_id is not None and r.station_order is not None]
    start = dt.datetime(2025, 1, 1)
    limit = start + dt.timedelta(hours=48)
    runs = {}
    for s in stops:
        runs.setdefault(s.schedule_id, []).append(s)
    best = {1: start}
    rides = {1: 0}
    k = 0
    while True:
        k += 1
        cand = {}
        for run in runs.values():
            board = [s for s in run if s.departure_time is not None and s.station_id in best
                     and s.departure_time >= max(start, best[s.station_id])]
            for s in run:
                if s.arrival_time is None or s.arrival_time > limit:
                    continue
                if any(b.station_order < s.station_order and b.departure_time <= s.arrival_time for b in board):
                    cand[s.station_id] = min(s.arrival_time, cand.get(s.station_id, s.arrival_time))
        changed = False
        for st, t in cand.items():
            if st not in best or t < best[st]:
                best[st], rides[st], changed = t, k, True
        if not changed:
            break
    exp = {(s, best[s], rides[s]) for s in best}
    got = {tuple(r) for r in plans.earliest_arrival(spark, root).collect()}
    assert got == exp and len(exp) > 1
