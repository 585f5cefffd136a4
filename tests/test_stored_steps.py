import datetime as dt

from pyspark.sql import functions as F

from railspark.operators import evolve, integrity
from railspark.operators.identity import contact_clusters
from railspark.plans import people, ticketing
from railspark.schema import TABLES
from railspark.sources.tables import read_table


def test_accepted_sign_ups_become_accounts(spark, root, tmp_path):
    signups = read_table(spark, root, "accounts")
    decided = people.register_accounts(spark, root)
    stored = people.store_accounts(signups, decided, str(tmp_path / "accounts")).collect()
    last = signups.agg(F.max("account_id")).first()[0]
    n = decided.where("accepted").count()
    assert sorted(r.account_id for r in stored) == list(range(last + 1, last + n + 1))
    assert all(r.password_hash is not None for r in stored)


def test_seats_given_become_tickets(spark, root, tmp_path):
    given = ticketing.allocate_seats(spark, root)
    tickets = read_table(spark, root, "bookedseats")
    stored = ticketing.store_tickets(tickets, given, str(tmp_path / "tickets")).collect()
    last = tickets.agg(F.max("booked_seats_id")).first()[0]
    assert sorted(r.booked_seats_id for r in stored) == list(range(last + 1, last + len(stored) + 1))
    assert {(r.booking_id, r.seat_id) for r in stored} == {(r.booking_id, r.seat_id) for r in given.collect()}


def test_upgrade_is_recorded_and_finds_orphans(spark, tmp_path):
    bookings = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "booking_id long, schedule_id long")
    schedules = spark.createDataFrame([(10,)], "schedule_id long")
    log = evolve.record_upgrade(spark, str(tmp_path / "log"), "trains", 2, bookings, schedules).collect()
    assert {(r.version, r.violations) for r in log} == {(3, None), (5, 1)}


def test_new_version_and_copy_pass_validation(spark):
    # made-up feed: a newer version of booking 1, a copy of booking 2, and run 99 that does not exist
    day, at = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)
    row = lambda i, run, hour: (i, None, None, None, day, None, 1, run, at + dt.timedelta(hours=hour))
    stored = {
        "bookings": spark.createDataFrame([row(1, 5, 0), row(2, 5, 0)], TABLES["bookings"]),
        "schedules": spark.createDataFrame([(5, None, None, at, at)], TABLES["schedules"]),
    }
    batch = {"bookings": spark.createDataFrame([row(1, 5, 3), row(2, 5, 0), row(3, 99, 0)], TABLES["bookings"])}
    accepted, rejected = integrity.validate(stored, batch)["bookings"]
    assert {r.booking_id for r in accepted.collect()} == {1, 2}
    assert [(r.booking_id, r.failed_rules) for r in rejected.collect()] == [(3, ["foreign_key:schedule_id"])]


def test_long_chain_of_contacts_is_one_cluster(spark):
    # made-up accounts: each shares its e-mail with the one before and its phone with the one after
    n = 300
    rows = [(i, f"{i // 2}@x", str(1000 + (i + 1) // 2), i) for i in range(1, n + 1)]
    accounts = spark.createDataFrame(rows, "account_id long, email string, phone string, passenger_id long")
    got = {tuple(r) for r in contact_clusters(accounts).collect()}
    assert got == {(i, 1, n) for i in range(1, n + 1)}
