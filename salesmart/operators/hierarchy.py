"""The management hierarchy: reporting chains and revenue rolled up to managers.

``reportsTo`` links each employee to a manager.  Chains are followed with
pointer doubling: in every round each employee's pointer jumps to its
pointer's pointer, so a chain of length L is resolved in about log2(L) rounds
of distributed self-joins rather than L.  Each round is checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor only
recomputes one round.

A chain ends at a NULL ``reportsTo`` (the top), at a number that is no
employee (broken), or when it returns to an employee already on it (a cycle).
The loops also stop as soon as a round changes nothing, so the number of
rounds follows the longest chain, not the number of employees.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import as_total, line_amount
from salesmart.session import checkpoint_root

# Holds sums of exact line amounts at any level.
WIDE = "decimal(38,2)"


def _links(employees: DataFrame) -> DataFrame:
    """(e, r): each employee and its manager when the manager is an employee, else NULL r.

    Also carries ``broken`` for a non-NULL manager number that is no employee.
    """
    emp = employees.select(F.col("employeeNumber").alias("e"), F.col("reportsTo").alias("r_raw"))
    known = employees.select(F.col("employeeNumber").alias("r_raw"), F.lit(True).alias("_known"))
    joined = emp.join(known, "r_raw", "left")
    return joined.select(
        "e",
        F.when(F.col("_known"), F.col("r_raw")).alias("r"),
        (F.col("r_raw").isNotNull() & F.col("_known").isNull()).alias("broken"),
        F.col("r_raw").isNull().alias("top"),
    )


def _rounds(employees: DataFrame) -> int:
    n = employees.count()
    return max(1, math.ceil(math.log2(n + 1)) + 1)


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Per employee: chain status (ok, broken, cycle), top manager and depth.

    ``top_manager`` and ``depth`` are set only for ``ok`` chains; an employee
    with no manager is its own top at depth 0.  Employees inside or leading
    into a cycle are ``cycle``.
    """
    checkpoint_root(employees.sparkSession)
    links = _links(employees)
    # state: e, done, status, top, depth (when done) / ptr, steps (while pending)
    state = links.select(
        "e",
        (F.col("top") | F.col("broken")).alias("done"),
        F.when(F.col("top"), F.lit("ok")).when(F.col("broken"), F.lit("broken")).alias("status"),
        F.when(F.col("top"), F.col("e")).alias("top_manager"),
        F.when(F.col("top"), F.lit(0)).alias("depth"),
        F.col("r").alias("ptr"),
        F.lit(1).alias("steps"),
    ).checkpoint()
    pending = state.where(~F.col("done")).count()
    for _ in range(_rounds(employees)):
        if pending == 0:
            break
        nxt = state.select(
            F.col("e").alias("ptr"),
            F.col("done").alias("n_done"),
            F.col("status").alias("n_status"),
            F.col("top_manager").alias("n_top"),
            F.col("depth").alias("n_depth"),
            F.col("ptr").alias("n_ptr"),
            F.col("steps").alias("n_steps"),
        )
        joined = state.join(nxt, "ptr", "left")
        state = joined.select(
            "e",
            (F.col("done") | F.col("n_done")).alias("done"),
            F.when(F.col("done"), F.col("status")).otherwise(F.col("n_status")).alias("status"),
            F.when(F.col("done"), F.col("top_manager")).otherwise(F.col("n_top")).alias("top_manager"),
            F.when(F.col("done"), F.col("depth"))
            .when(F.col("n_depth").isNotNull(), F.col("steps") + F.col("n_depth"))
            .alias("depth"),
            F.when(F.col("done"), F.lit(None)).otherwise(F.col("n_ptr")).alias("ptr"),
            F.when(F.col("done"), F.col("steps")).otherwise(F.col("steps") + F.col("n_steps")).alias("steps"),
        ).checkpoint()
        # Distances along a chain are contiguous, so a round in which no
        # pending employee reached the end of its chain leaves only cycles.
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    ok = F.col("status") == "ok"
    return state.select(
        F.col("e").alias("employeeNumber"),
        F.coalesce(F.col("status"), F.lit("cycle")).alias("chain_status"),
        F.when(ok, F.col("top_manager")).cast("bigint").alias("top_manager"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
    )


def _cycles(links: DataFrame) -> DataFrame:
    """Employees on a cycle (``e``), each with the smallest number on it (``node``).

    Pointers double and employees whose chain ends drop out.  A round in which
    nobody does leaves only chains that end in cycles; pointers that have gone
    as far as there are employees left then lead exactly to those on a cycle.
    """
    state = links.where("r is not null").select("e", F.col("r").alias("to"), F.col("e").alias("least")).checkpoint()
    reach, before = 1, None
    while (left := state.count()) and (left != before or reach < left):
        ahead = state.select(F.col("e").alias("to"), F.col("to").alias("next"), F.col("least").alias("other"))
        state = (
            state.join(ahead, "to")
            .select("e", F.col("next").alias("to"), F.least("least", "other").alias("least"))
            .checkpoint()
        )
        reach, before = reach * 2, left
    on_cycle = state.select(F.col("to").alias("e")).distinct()
    return state.join(on_cycle, "e", "left_semi").select("e", F.col("least").alias("node"))


def team_totals(employees: DataFrame, own: DataFrame) -> DataFrame:
    """Size and revenue of each employee's team, from each one's own (``employeeNumber``, ``own``).

    Everyone on a cycle has the same team, so a cycle counts as one node, which
    leaves a forest.  After k rounds a node's totals cover the levels nearer
    than 2^k below it, and it takes over those of the nodes 2^k below.  There is
    never more than one row per employee.
    """
    checkpoint_root(employees.sparkSession)
    links = _links(employees).select("e", "r").checkpoint()
    cycles = _cycles(links).checkpoint()
    above = cycles.select(F.col("e").alias("r"), F.col("node").alias("r_node"))
    placed = links.join(cycles, "e", "left").join(above, "r", "left").join(own.withColumnRenamed("employeeNumber", "e"), "e", "left")
    placed = placed.select(
        "e",
        F.coalesce("node", "e").alias("node"),
        F.when(F.col("node").isNull(), F.coalesce("r_node", "r")).alias("to"),
        F.coalesce("own", F.lit(0)).cast(WIDE).alias("own"),
    ).checkpoint()
    state = placed.groupBy("node").agg(
        F.max("to").alias("to"), F.count(F.lit(1)).alias("size"), F.sum("own").cast(WIDE).alias("amount")
    ).checkpoint()
    while not state.where("to is not null").isEmpty():
        below = state.where("to is not null").groupBy(F.col("to").alias("node")).agg(
            F.sum("size").alias("more"), F.sum("amount").alias("more_amount")
        )
        ahead = state.select(F.col("node").alias("to"), F.col("to").alias("next"))
        state = state.join(ahead, "to", "left").join(below, "node", "left").select(
            "node",
            F.col("next").alias("to"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
            (F.col("amount") + F.coalesce("more_amount", F.lit(0))).cast(WIDE).alias("amount"),
        ).checkpoint()
    return placed.select("e", "node").join(state, "node").select(
        F.col("e").alias("employeeNumber"),
        F.col("size").cast("bigint").alias("team_size"),
        as_total(F.col("amount")).alias("team_revenue"),
    )


def team_revenue(
    employees: DataFrame, customers: DataFrame, order_headers: DataFrame, orderdetails: DataFrame
) -> DataFrame:
    """Per employee: team size (itself included) and revenue of the team's customers.

    Revenue is first reduced to one row per sales rep (lines -> order ->
    customer -> rep, aggregating before each join), then added up the
    hierarchy.  Lines of unknown customers count for nobody.
    """
    lines = orderdetails.select(
        "orderNumber", line_amount("quantityOrdered", "priceEach").alias("amount")
    ).join(order_headers.select("orderNumber", "customerNumber"), "orderNumber")
    per_customer = lines.groupBy("customerNumber").agg(F.sum("amount").alias("amount"))
    per_rep = (
        per_customer.join(customers.select("customerNumber", "salesRepEmployeeNumber"), "customerNumber")
        .groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
        .agg(F.sum("amount").alias("own"))
    )
    return team_totals(employees, per_rep)
