"""Batch change jobs: one run applies a whole batch of requests from the log.

The steps run one after another, each on the tables the previous step left,
and the tables are written to the shared checkpoint folder between steps so
the lineage stays short.
Every request of the batch ends in one row of the outcome list
``(request_id, action, applied, reason)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import accounts, inorder, masterdata
from bazaar.operators.changes import Change
from bazaar.session import cut
from bazaar.sources.tables import StoreTables, requests

OUTCOME = "request_id long, applied boolean, reason string"


def _per_request(t: StoreTables, change: Change, actions: list[str]) -> DataFrame:
    """The change's outcome per request, whatever its report looks like."""
    rep = change.report
    cols = set(rep.columns)
    if {"request_id", "applied", "reason"} <= cols:
        return rep.select("request_id", "applied", "reason")
    if "outcome" in cols:
        return rep.select("request_id", (F.col("outcome") == "linked").alias("applied"),
                          F.when(F.col("outcome") != "linked", F.col("outcome")).alias("reason"))
    if {"request_id", "found"} <= cols:
        return rep.select("request_id", F.col("found").alias("applied"),
                          F.when(~F.col("found"), F.lit("unknown_target")).alias("reason"))
    ids = requests(t, actions).select("request_id")
    if change.rejects is None:
        return ids.select("request_id", F.lit(True).alias("applied"), F.lit(None).cast("string").alias("reason"))
    rej = change.rejects.select("request_id", "reason")
    return ids.join(rej, "request_id", "left").select(
        "request_id", F.col("reason").isNull().alias("applied"), "reason")


def _run(t: StoreTables, steps, checkpoint: bool) -> tuple[StoreTables, DataFrame]:
    outcomes = []
    for actions, step in steps:
        change = step(t)
        # Outcomes read only the step's input tables, which are already cut.
        outcomes.append(_per_request(t, change, actions))
        new = {n: (cut(df, f"batch-{n}") if checkpoint else df) for n, df in change.tables.items()}
        t = t.replace(**new)
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    return t, out


def apply_account_changes(t: StoreTables, as_of: dt.date, checkpoint: bool = True):
    """Signups, email verifications, profile edits and new addresses, in that order."""
    steps = [
        (["signup"], lambda s: accounts.register_users(s, as_of, actions=("signup",))),
        (["verify_email"], accounts.verify_emails),
        (["update_profile"], accounts.update_profiles),
        (["add_address"], accounts.add_addresses),
    ]
    return _run(t, steps, checkpoint)


def apply_admin_changes(t: StoreTables, as_of: dt.date, checkpoint: bool = True):
    """One batch of admin requests over products, categories, warehouses,
    stock, suppliers, links and people.

    Added and edited entities come first.  Then stock, supplier links, and archiving and
    restoring take effect in request order, whatever their types: see
    ``bazaar.operators.inorder``.
    """
    steps = [
        (["add_category"], masterdata.add_categories),
        (["update_category"], masterdata.update_categories),
        (["add_product"], lambda s: masterdata.add_products(s, as_of)),
        (["update_product"], masterdata.update_products),
        (["add_warehouse"], masterdata.add_warehouses),
        (["update_warehouse"], masterdata.update_warehouses),
        (["add_supplier"], masterdata.add_suppliers),
        (["update_supplier"], masterdata.update_suppliers),
        (["add_user"], lambda s: accounts.register_users(s, as_of, actions=("add_user",))),
    ]
    t, outcomes = _run(t, steps, checkpoint)
    tables, ordered = inorder.apply_in_order(t)
    return t.replace(**tables), outcomes.unionByName(ordered)


def with_actions(t: StoreTables, outcomes: DataFrame) -> DataFrame:
    acts = t.request_log.select("request_id", "action").dropDuplicates(["request_id"])
    return outcomes.join(acts, "request_id", "left").select("request_id", "action", "applied", "reason")
