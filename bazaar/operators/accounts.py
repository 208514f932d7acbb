"""Account changes: signups, admin additions, email verification, profile
edits and new addresses, each as a batch over the request log.

Uniqueness is checked against the tables before the batch and against the
requests accepted earlier in the same batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.parse import is_blank
from bazaar.functions.validation import STAFF_ROLES, password_reason, valid_email
from bazaar.operators.changes import (
    Change,
    claim_first,
    outcome,
    reason_chain,
    taken_by_other,
    with_new_ids,
)
from bazaar.session import cut
from bazaar.sources.tables import SCHEMAS, StoreTables, requests

# The store's delivery cities, the default allow-list for addresses and warehouses.
STORE_CITIES = [
    "Norvale", "Eastmere", "Kestrel Bay", "Port Alder", "Silverton Ridge",
    "Marrowfield", "Oakhollow", "Brindlecombe", "Lowen Cross",
]


def _f(name: str):
    return F.col(f"form.{name}")


def signup_reason() -> F.Column:
    """First failed rule of a signup or add_user request."""
    add_user = F.col("action") == "add_user"
    missing = (is_blank(_f("first_name")) | is_blank(_f("last_name")) | is_blank(_f("email"))
               | is_blank(_f("password")) | is_blank(_f("confirm_password"))
               | (add_user & is_blank(_f("role"))))
    pw = password_reason(_f("password"), _f("confirm_password"))
    return reason_chain([
        (missing, "missing_field"),
        (pw == "password_mismatch", "password_mismatch"),
        (pw == "weak_password", "weak_password"),
        (~valid_email(_f("email")), "bad_email"),
        (add_user & ~F.coalesce(_f("role").isin(STAFF_ROLES), F.lit(False)), "bad_role"),
    ])


def validate_signups(t: StoreTables) -> DataFrame:
    """One row per distinct signup or add_user request with its first failed rule."""
    return requests(t, ["signup", "add_user"]).select(
        "request_id", "action", signup_reason().alias("reason")).select(
        "request_id", "action", F.col("reason").isNull().alias("valid"), "reason")


def register_users(t: StoreTables, as_of: dt.date, actions=("signup", "add_user")) -> Change:
    """Create accounts from valid requests whose email nobody uses yet.

    Email is compared ignoring case against every person, archived ones
    included, and against requests accepted earlier in the batch.
    """
    reqs = requests(t, list(actions)).withColumn("_rule", signup_reason())
    email = F.lower(_f("email"))
    reqs = taken_by_other(reqs, email, t.person, F.lower("email"), "person_id", None, "_pre")
    reqs = reqs.withColumn("_ok", F.col("_rule").isNull() & ~F.col("_pre"))
    reqs = claim_first(reqs, email, "request_id")
    reason = F.coalesce(F.col("_rule"), F.when(~F.col("_won"), F.lit("email_taken")))
    decided = with_new_ids(outcome(reqs, reason), t.person, "person_id", "new_person_id")
    role = F.when(F.col("action") == "add_user", _f("role")).otherwise(F.lit("customer"))
    decided = decided.withColumn("role", F.when(F.col("applied"), role))
    new_people = decided.filter("applied").select(
        F.col("new_person_id").alias("person_id"), _f("first_name").alias("first_name"),
        _f("last_name").alias("last_name"), _f("email").alias("email"), F.col("role"),
        F.when(F.col("action") == "signup", _f("profile_picture")).alias("profile_picture"),
        F.lit(False).alias("email_verified"), F.lit(None).cast(T.StringType()).alias("email_verification_token"),
        F.lit(dt.datetime.combine(as_of, dt.time())).cast(T.TimestampNTZType()).alias("created_at"),
        F.lit(True).alias("is_active"))
    person = t.person.unionByName(new_people.select(*[c.name for c in SCHEMAS["person"].fields]),
                                  allowMissingColumns=True)
    report = decided.select("request_id", "applied", "reason", "new_person_id", "role")
    return Change({"person": person}, report)


def verify_emails(t: StoreTables) -> Change:
    """Verify the person whose token a request names; reused, unknown or
    empty tokens are rejected as bad_token."""
    reqs = requests(t, ["verify_email"]).select("request_id", _f("token").alias("token"))
    holders = t.person.filter(F.col("email_verification_token").isNotNull() & (F.col("email_verification_token") != "")) \
        .groupBy("email_verification_token").agg(F.min("person_id").alias("_pid"))
    joined = reqs.join(holders, reqs.token == holders.email_verification_token, "left")
    first = joined.filter(F.col("_pid").isNotNull()).groupBy("token").agg(F.min("request_id").alias("_first"))
    decided = joined.join(first, "token", "left").withColumn(
        "applied", F.coalesce(F.col("request_id") == F.col("_first"), F.lit(False)))
    report = decided.select("request_id", "applied",
                            F.when(~F.col("applied"), F.lit("bad_token")).alias("reason"),
                            F.when(F.col("applied"), F.col("_pid")).alias("person_id"))
    verified = report.filter("applied").select(F.col("person_id").alias("_v"))
    p = t.person.join(verified, F.col("person_id") == F.col("_v"), "left")
    hit = F.col("_v").isNotNull()
    person = p.select(*[
        F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "email_verified"
        else F.when(hit, F.lit(None).cast(T.StringType())).otherwise(F.col(c)).alias(c)
        if c == "email_verification_token" else F.col(c) for c in t.person.columns])
    return Change({"person": person}, report)


def _email_conflicts(reqs: DataFrame, person: DataFrame) -> DataFrame:
    """(request_id, _taken): whether another person holds the new email at that moment.

    Who holds an email depends on which earlier edits were accepted.  All are
    taken as accepted at first; each pass then judges every edit by the passes
    before, until nothing changes.  A pass settles at least the next edit of
    every chain, and chains of freed and reused emails are short.
    """
    start = F.lit(-(1 << 62))
    wanted = reqs.select("person_id", "_email").distinct()
    before = person.select("person_id", F.lower("email").alias("_email"), start.alias("at")).join(
        wanted.select("_email").distinct(), "_email", "left_semi")
    edits = cut(reqs.select("request_id", "person_id", "_email", "_ok", F.col("_ok").alias("_applied")), "emails")
    by_person = Window.partitionBy("person_id").orderBy("at")
    by_email = Window.partitionBy("_email").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    by_both = Window.partitionBy("_email", "person_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    while True:
        held = before.unionByName(edits.filter("_applied").select("person_id", "_email", F.col("request_id").alias("at")))
        held = held.withColumn("until", F.lead("at").over(by_person))
        steps = held.select("_email", "person_id", F.explode(F.array(
            F.struct("at", F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n")))).alias("s"))
        steps = steps.select("_email", "person_id", "s.*").filter("at is not null")
        asked = edits.withColumn("at", F.col("request_id")).withColumn("n", F.lit(0))
        others = F.coalesce(F.sum("n").over(by_email), F.lit(0)) - F.coalesce(F.sum("n").over(by_both), F.lit(0))
        judged = asked.unionByName(steps, allowMissingColumns=True).withColumn("_taken", others > 0)
        judged = judged.filter("request_id is not null").select(
            "request_id", "person_id", "_email", "_ok", "_taken", F.col("_applied").alias("_was"),
            (F.col("_ok") & ~F.col("_taken")).alias("_applied"))
        edits = cut(judged, "emails")
        if edits.filter("_was <> _applied").isEmpty():
            return edits.select("request_id", "_taken")


def update_profiles(t: StoreTables) -> Change:
    """Apply profile edits in request order.

    Rejected, first failing: unknown_person, email_taken (the new email is
    another person's at that moment; one that an earlier edit gave up is free),
    password_mismatch or weak_password (only when a new password is given).
    A non-empty picture is stored even when the rest is rejected.  The last
    applied non-empty value of each field wins.
    """
    reqs = requests(t, ["update_profile"]).select("request_id", "person_id", "form")
    known = t.person.select(F.col("person_id").alias("_known"))
    reqs = reqs.join(known, F.col("person_id") == F.col("_known"), "left")
    pw = F.when(~is_blank(_f("password")), password_reason(_f("password"), _f("confirm_password")))
    reqs = reqs.withColumn("_pw", pw).withColumn("_ok", F.col("_known").isNotNull() & F.col("_pw").isNull())
    reqs = reqs.withColumn("_email", F.when(~is_blank(_f("email")), F.lower(_f("email"))))
    conflicts = _email_conflicts(reqs.filter("_known is not null and _email is not null"), t.person)
    reqs = reqs.join(conflicts, "request_id", "left")
    reason = reason_chain([
        (F.col("_known").isNull(), "unknown_person"),
        (F.col("_taken"), "email_taken"),
        (F.col("_pw") == "password_mismatch", "password_mismatch"),
        (F.col("_pw") == "weak_password", "weak_password"),
    ])
    decided = outcome(reqs, reason)
    rejects = decided.filter(~F.col("applied")).select("request_id", "reason")

    def last_value(field: str, applied_only: bool = True):
        cond = ~is_blank(_f(field))
        if applied_only:
            cond = cond & F.col("applied")
        return F.max_by(F.when(cond, _f(field)), F.when(cond, F.col("request_id")))

    finals = decided.filter(F.col("_known").isNotNull()).groupBy("person_id").agg(
        last_value("first_name").alias("_fn"), last_value("last_name").alias("_ln"),
        last_value("email").alias("_em"), last_value("profile_picture", applied_only=False).alias("_pp"))
    merged = t.person.join(finals, "person_id", "left")
    new_cols = {
        "first_name": F.coalesce(F.col("_fn"), F.col("first_name")),
        "last_name": F.coalesce(F.col("_ln"), F.col("last_name")),
        "email": F.coalesce(F.col("_em"), F.col("email")),
        "profile_picture": F.coalesce(F.col("_pp"), F.col("profile_picture")),
    }
    person = merged.select(*[new_cols[c].alias(c) if c in new_cols else F.col(c) for c in t.person.columns])
    changed = merged.filter(
        ~(new_cols["first_name"].eqNullSafe(F.col("first_name"))
          & new_cols["last_name"].eqNullSafe(F.col("last_name"))
          & new_cols["email"].eqNullSafe(F.col("email"))
          & new_cols["profile_picture"].eqNullSafe(F.col("profile_picture")))
    ).select("person_id", *[new_cols[c].alias(c) for c in ["first_name", "last_name", "email", "profile_picture"]])
    return Change({"person": person}, changed, rejects)


def add_addresses(t: StoreTables, cities: list[str] | None = None) -> Change:
    """Add the addresses of requests with an allowed city and a street."""
    cities = STORE_CITIES if cities is None else list(cities)
    reqs = requests(t, ["add_address"])
    reason = reason_chain([
        (F.col("person_id").isNull(), "not_signed_in"),
        (is_blank(_f("city")) | is_blank(_f("street_address")), "missing_field"),
        (~_f("city").isin(cities), "bad_city"),
    ])
    decided = with_new_ids(outcome(reqs, reason), t.address, "address_id", "new_address_id")
    new_rows = decided.filter("applied").select(
        F.col("new_address_id").alias("address_id"), "person_id", _f("city").alias("city"),
        _f("street_address").alias("street_address"))
    address = t.address.unionByName(new_rows, allowMissingColumns=True)
    return Change({"address": address}, decided.select("request_id", "applied", "reason", "new_address_id"))


def _distinct_requests(action: str) -> str:
    return (f"(SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id) AS _n FROM request_log "
            f"WHERE action = '{action}') WHERE _n = 1)")


VERIFY_EMAILS_SQL = f"""
WITH r AS (SELECT request_id, form.token AS token FROM {_distinct_requests("verify_email")}),
h AS (SELECT email_verification_token AS token, MIN(person_id) AS pid FROM person
      WHERE email_verification_token IS NOT NULL AND email_verification_token <> '' GROUP BY 1),
f AS (SELECT r.token, MIN(r.request_id) AS first FROM r JOIN h ON h.token = r.token GROUP BY 1)
SELECT r.request_id, COALESCE(r.request_id = f.first, FALSE) AS applied,
       CASE WHEN NOT COALESCE(r.request_id = f.first, FALSE) THEN 'bad_token' END AS reason,
       CASE WHEN r.request_id = f.first THEN h.pid END AS person_id
FROM r LEFT JOIN h ON h.token = r.token LEFT JOIN f ON f.token = r.token
"""

ADD_ADDRESSES_SQL = f"""
WITH r AS (SELECT * FROM {_distinct_requests("add_address")}),
d AS (
  SELECT request_id,
         CASE WHEN person_id IS NULL THEN 'not_signed_in'
              WHEN form.city IS NULL OR form.city = '' OR form.street_address IS NULL OR form.street_address = ''
                THEN 'missing_field'
              WHEN form.city NOT IN ({", ".join("'" + c + "'" for c in STORE_CITIES)}) THEN 'bad_city' END AS reason
  FROM r)
SELECT request_id, reason IS NULL AS applied, reason,
       CASE WHEN reason IS NULL THEN (SELECT MAX(address_id) FROM address) + request_id END AS new_address_id
FROM d
"""
