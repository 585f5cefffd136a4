"""Matching people and contacts: duplicate passengers, shared-contact
clusters and account sign-ups with unique contacts.

The graph jobs iterate DataFrame rounds until nothing changes; each round is
a pair of aggregations over edges, and the state is checkpointed to the
shared folder so that lineage stays short and a lost executor only costs the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.keys import email_key, name_key, phone_key
from railspark.operators.graph import connected_components
from railspark.operators.ids import append_with_ids
from railspark.session import ensure_checkpoint_dir


def duplicate_passengers(passengers: DataFrame) -> DataFrame:
    """Passenger records with the same normalised name and birth date; one
    row per member of a group of two or more, with the group's smallest id."""
    keyed = passengers.where(
        F.col("full_name").isNotNull() & F.col("date_of_birth").isNotNull()
    ).select("passenger_id", name_key("full_name").alias("_name"), "date_of_birth")
    groups = (
        keyed.groupBy("_name", "date_of_birth")
        .agg(F.min("passenger_id").alias("group_id"), F.count(F.lit(1)).alias("size"))
        .where(F.col("size") >= 2)
    )
    return keyed.join(groups, ["_name", "date_of_birth"]).select(
        "passenger_id", "group_id", "size"
    )


def match_imports(imports: DataFrame, passengers: DataFrame) -> DataFrame:
    """Recognise imported passenger records: ``import_id, passenger_id, outcome``.

    Records with equal name keys and birth dates are one person. A record
    without a name or birth date is ``rejected``. A person among ``passengers``
    is ``existing``, with the smallest id stored for them. Others are ``new``
    and get the ids after the largest stored one, in order of their first
    import; all imports of a new person share the id.
    """
    ensure_checkpoint_dir(imports.sparkSession)
    person = ["_name", "date_of_birth"]
    keyed = imports.select("import_id", name_key("full_name").alias("_name"), "date_of_birth")
    usable = F.coalesce(F.col("_name") != "", F.lit(False)) & F.col("date_of_birth").isNotNull()
    known = (
        passengers.select("passenger_id", name_key("full_name").alias("_name"), "date_of_birth")
        .groupBy(*person)
        .agg(F.min("passenger_id").alias("passenger_id"))
    )
    people = keyed.where(usable).groupBy(*person).agg(F.min("import_id").alias("first_import"))
    people = people.join(known, person, "left").checkpoint()
    new = append_with_ids(
        passengers, people.where("passenger_id IS NULL"), "passenger_id", [F.col("first_import")], F.floor(F.col("first_import") / 100_000)
    )
    found = people.where("passenger_id IS NOT NULL").withColumn("outcome", F.lit("existing"))
    found = found.unionByName(new.withColumn("outcome", F.lit("new"))).drop("first_import")
    return keyed.join(found, person, "left").select("import_id", "passenger_id", F.coalesce("outcome", F.lit("rejected")).alias("outcome"))


def contact_edges(accounts: DataFrame, owner: str = "passenger_id") -> DataFrame:
    """``owner, key`` pairs: the normalised e-mail and phone of each account,
    tagged by kind so an e-mail never equals a phone."""
    a = accounts.where(F.col(owner).isNotNull())
    email = a.select(owner, F.concat(F.lit("e:"), email_key("email")).alias("key"))
    phone = a.select(owner, F.concat(F.lit("p:"), phone_key("phone")).alias("key"))
    return email.unionByName(phone).where(F.col("key").isNotNull()).distinct()


def contact_clusters(accounts: DataFrame) -> DataFrame:
    """Passengers linked through accounts sharing an e-mail or phone, directly
    or through a chain; clusters of two or more, with their smallest id.

    Everyone with a contact is linked to its smallest passenger only, so a
    contact shared by many makes one edge each."""
    edges = contact_edges(accounts)
    first = edges.groupBy("key").agg(F.min("passenger_id").alias("first_id"))
    links = edges.join(first, "key").select("passenger_id", "first_id")
    comp = connected_components(links, "passenger_id", "first_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return comp.join(sizes, "component").select(
        F.col("node").alias("passenger_id"), F.col("component").alias("cluster_id"), "size"
    )


def register_accounts(signups: DataFrame) -> DataFrame:
    """Decide sign-ups in ``account_id`` order: rejected for a missing
    password (``no_password``) or contact (``no_contact``), or when a contact
    key was taken by an earlier *accepted* sign-up (``contact_taken``).

    Acceptance depends on earlier acceptances, so it is decided in rounds: a
    pending sign-up is rejected once an earlier accepted one shares a key,
    and accepted once every earlier sign-up sharing a key is rejected. The
    earliest pending sign-up is decided in every round; sign-ups that share
    no key with another are all accepted in the first.
    """
    spark = signups.sparkSession
    ensure_checkpoint_dir(spark)
    s = signups.select(
        "account_id", "password_hash", email_key("email").alias("ek"), phone_key("phone").alias("pk")
    )
    base = s.select(
        "account_id",
        F.when(F.col("password_hash").isNull(), "no_password")
        .when(F.col("ek").isNull() & F.col("pk").isNull(), "no_contact")
        .alias("reason"),
    )
    edges = (
        s.where(F.col("password_hash").isNotNull())
        .select("account_id", F.explode(F.array(
            F.concat(F.lit("e:"), F.col("ek")), F.concat(F.lit("p:"), F.col("pk"))
        )).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
        .checkpoint()
    )
    # state: P pending, A accepted, R rejected (contact taken)
    state = edges.select("account_id").distinct().withColumn("st", F.lit("P")).checkpoint()
    while True:
        e = edges.join(state, "account_id")
        per_key = e.groupBy("key").agg(
            F.min(F.when(F.col("st") == "A", F.col("account_id"))).alias("acc_min"),
            F.min(F.when(F.col("st") == "P", F.col("account_id"))).alias("pend_min"),
        )
        flags = (
            e.where(F.col("st") == "P")
            .join(per_key, "key")
            .groupBy("account_id")
            .agg(
                F.max(F.coalesce(F.col("acc_min") < F.col("account_id"), F.lit(False))).alias("taken"),
                F.max(F.col("pend_min") < F.col("account_id")).alias("waits"),
            )
        )
        decided = flags.select(
            "account_id",
            F.when(F.col("taken"), "R").when(~F.col("waits"), "A").otherwise("P").alias("new"),
        )
        new_state = (
            state.join(decided, "account_id", "left")
            .select("account_id", F.coalesce("new", "st").alias("st"))
            .checkpoint()
        )
        pending = new_state.where(F.col("st") == "P").limit(1).count()
        state = new_state
        if pending == 0:
            break
    out = base.join(state, "account_id", "left")
    return out.select(
        "account_id",
        (F.col("reason").isNull() & (F.col("st") == "A")).alias("accepted"),
        F.coalesce(
            "reason", F.when(F.col("st") == "R", F.lit("contact_taken"))
        ).alias("reason"),
    )
