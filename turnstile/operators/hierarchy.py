"""The team tree: closure, manager scope and roll-ups over whole subtrees.

The tree is an adjacency list of any depth with several roots. Its closure
(every ancestor-descendant pair with the distance) turns every subtree
question into one equi-join; the closure grows with teams times depth, never
with people or swipes. Facts are aggregated per team first and only then
joined to the closure, so the join input is tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.joins import bounded_broadcast


class TeamTreeError(ValueError):
    """The team table is not a forest: repeated team, unknown parent or a cycle."""


def _jumps(teams: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Each team's ancestor 1, 2, 4, ... levels up, one ``(team_id, up_id)`` table per distance.

    Every table is the one before joined to itself, so a tree of any depth takes
    as many steps as its depth has binary digits. No path is longer than there are
    teams unless it goes in circles; the teams on or under a circle are returned
    second, None if there are none.
    """
    t = teams.select("team_id", "parent_team_id").dropDuplicates(["team_id"])
    known = t.select(F.col("team_id").alias("up_id"))
    step = (t.where(F.col("parent_team_id").isNotNull()).select("team_id", F.col("parent_team_id").alias("up_id"))
            .join(known, "up_id", "left_semi").select("team_id", "up_id").checkpoint())
    jumps, distance, n = [], 1, t.count()
    while not step.isEmpty():
        if distance >= n:
            return jumps, step.select("team_id")
        jumps.append(step)
        onward = step.select(F.col("team_id").alias("up_id"), F.col("up_id").alias("_top"))
        step = step.join(onward, "up_id").select("team_id", F.col("_top").alias("up_id")).checkpoint()
        distance *= 2
    return jumps, None


def _problems(teams: DataFrame, circling: DataFrame | None) -> DataFrame:
    t = teams.select("team_id", "parent_team_id")
    repeated = (t.groupBy("team_id").count().where(F.col("count") > 1)
                .select("team_id", F.lit("repeated_team").alias("problem")))
    known = t.select(F.col("team_id").alias("parent_team_id")).distinct()
    unknown = (t.where(F.col("parent_team_id").isNotNull())
               .join(known, "parent_team_id", "left_anti")
               .select("team_id", F.lit("unknown_parent").alias("problem")))
    found = repeated.unionByName(unknown)
    return found if circling is None else found.unionByName(circling.select("team_id", F.lit("cycle").alias("problem")))


def tree_problems(teams: DataFrame) -> DataFrame:
    """``(team_id, problem)`` for every repeated team, unknown parent and team on or under a cycle."""
    return _problems(teams, _jumps(teams)[1])


def team_closure(teams: DataFrame) -> DataFrame:
    """Every ``(ancestor_id, descendant_id, depth)``, a team being its own ancestor at depth 0.

    The tree may have any depth and size. Repeated teams, unknown parents and
    cycles raise ``TeamTreeError``.
    """
    jumps, circling = _jumps(teams)
    bad = _problems(teams, circling).limit(20).collect()
    if bad:
        detail = ", ".join(f"{r.team_id}:{r.problem}" for r in bad)
        raise TeamTreeError(f"team table is not a forest ({detail})")
    pairs = teams.select(F.col("team_id").cast("bigint").alias("ancestor_id"),
                         F.col("team_id").cast("bigint").alias("descendant_id"), F.lit(0).alias("depth"))
    for i, jump in enumerate(jumps):
        # Pairs up to here span less than 2^i levels; from 2^i levels up, the same pairs go on.
        above = pairs.join(jump, pairs["descendant_id"] == jump["up_id"]).select(
            "ancestor_id", F.col("team_id").cast("bigint").alias("descendant_id"), (F.col("depth") + 2**i).alias("depth"))
        pairs = pairs.unionByName(above).checkpoint()
    return pairs


def team_levels(closure: DataFrame) -> DataFrame:
    """Each team's level: its distance from its root (0 for a root)."""
    return closure.groupBy(F.col("descendant_id").alias("team_id")).agg(F.max("depth").alias("level"))


def assigned(members: DataFrame) -> DataFrame:
    return members.where(F.col("team_id").isNotNull()).select("employee_id", "team_id")


def subtree_headcount(closure: DataFrame, members: DataFrame) -> DataFrame:
    """``(team_id, headcount)`` for every team of the closure: members of its whole subtree."""
    direct = assigned(members).groupBy("team_id").agg(F.count(F.lit(1)).alias("n"))
    return (closure.join(direct, closure.descendant_id == direct.team_id, "left")
            .groupBy(closure.ancestor_id.alias("team_id"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("headcount")))


def subtree_rollup(per_team: DataFrame, closure: DataFrame, measures: list[str],
                   keys: list[str]) -> DataFrame:
    """Sum additive ``measures`` of ``per_team`` rows up every ancestor's subtree, per ``keys``."""
    c = bounded_broadcast(closure.select("ancestor_id", F.col("descendant_id").alias("team_id")))
    return (per_team.join(c, "team_id")
            .groupBy(F.col("ancestor_id").alias("team_id"), *keys)
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))


def team_attendance_report(daily: DataFrame, closure: DataFrame, members: DataFrame) -> DataFrame:
    """Attendance per team and day over the team's whole subtree.

    headcount counts every subtree member, including those who never swiped;
    present counts members with a daily row that day; the rate is their ratio.
    One team per employee makes present additive, so daily rows are first
    aggregated per (team, day) and only those small rows meet the closure.
    """
    m = bounded_broadcast(assigned(members))
    per_team = (daily.join(m, "employee_id")
                .groupBy("team_id", "work_date")
                .agg(F.count(F.lit(1)).alias("present"), F.sum("onsite_us").alias("onsite_us")))
    rolled = subtree_rollup(per_team, closure, ["present", "onsite_us"], ["work_date"])
    heads = subtree_headcount(closure, members)
    return (rolled.join(heads, "team_id")
            .select("team_id", "work_date", "headcount", "present", "onsite_us",
                    (F.col("present") / F.col("headcount")).alias("attendance_rate")))


def managed_teams(teams: DataFrame, closure: DataFrame) -> DataFrame:
    """``(manager_id, team_id)``: every team a manager oversees, directly or below, once each."""
    direct = teams.where(F.col("manager_id").isNotNull()).select("manager_id", F.col("team_id").alias("ancestor_id"))
    return (direct.join(closure, "ancestor_id")
            .select("manager_id", F.col("descendant_id").alias("team_id")).distinct())


def manager_scope_pairs(teams: DataFrame, closure: DataFrame, members: DataFrame) -> DataFrame:
    """Every ``(manager_id, employee_id)`` a manager may see.

    Distinct (manager, team) pairs are formed first; as each employee has one
    team, joining members to them yields each pair once with no final distinct.
    """
    return (managed_teams(teams, closure)
            .join(assigned(members), "team_id")
            .select("manager_id", "employee_id"))


def viewer_teams(viewer_id, teams: DataFrame, closure: DataFrame) -> DataFrame:
    """The teams in one viewer's scope: those they manage and all descendants."""
    v = viewer_id if isinstance(viewer_id, Column) else F.lit(viewer_id)
    return (managed_teams(teams.where(F.col("manager_id") == v), closure)
            .select("team_id").distinct())


def manager_scope(df: DataFrame, viewer_id, teams: DataFrame, closure: DataFrame,
                  members: DataFrame | None = None, on: str = "team_id") -> DataFrame:
    """Keep the rows of ``df`` a viewer may see.

    ``on='team_id'`` filters rows by team; ``on='employee_id'`` filters rows by
    person through ``members``. Being staff or superuser grants nothing, and a
    viewer managing no team sees nothing. A semi join never duplicates rows.
    """
    scope = viewer_teams(viewer_id, teams, closure)
    if on == "team_id":
        return df.join(scope, "team_id", "left_semi")
    people = assigned(members).join(scope, "team_id", "left_semi").select("employee_id")
    return df.join(people, "employee_id", "left_semi")


def manager_chains(teams: DataFrame, closure: DataFrame, members: DataFrame) -> DataFrame:
    """Each assigned employee's managers from their own team up to the root.

    Vacant teams are skipped and a repeated manager is listed once, at the
    first (lowest) place. Chains are built per team and then joined to people.
    """
    mgr = teams.select(F.col("team_id").alias("ancestor_id"), "manager_id")
    per_team = (closure.join(mgr, "ancestor_id")
                .groupBy(F.col("descendant_id").alias("team_id"))
                .agg(F.array_sort(F.collect_list(F.struct("depth", "manager_id"))).alias("_c"))
                .select("team_id", F.array_distinct(F.filter(
                    F.transform("_c", lambda x: x["manager_id"]), lambda m: m.isNotNull())).alias("chain")))
    chains = bounded_broadcast(per_team)
    return (assigned(members).join(chains, "team_id", "left")
            .select("employee_id", "team_id",
                    F.coalesce("chain", F.array().cast("array<bigint>")).alias("chain")))


def span_of_control(teams: DataFrame, closure: DataFrame, members: DataFrame) -> DataFrame:
    """Per manager: teams managed, their direct members and everyone in scope."""
    m = assigned(members)
    direct_teams = teams.where(F.col("manager_id").isNotNull()).select("manager_id", "team_id")
    counts = direct_teams.groupBy("manager_id").agg(F.count(F.lit(1)).alias("teams_managed"))
    direct = (direct_teams.select("manager_id", "team_id").distinct().join(m, "team_id")
              .groupBy("manager_id").agg(F.count(F.lit(1)).alias("direct_members")))
    scope = (manager_scope_pairs(teams, closure, members)
             .groupBy("manager_id").agg(F.count(F.lit(1)).alias("scope_members")))
    return (counts.join(direct, "manager_id", "left").join(scope, "manager_id", "left")
            .select("manager_id", F.col("teams_managed").cast("bigint"),
                    F.coalesce("direct_members", F.lit(0)).cast("bigint").alias("direct_members"),
                    F.coalesce("scope_members", F.lit(0)).cast("bigint").alias("scope_members")))


def subtree_summary(closure: DataFrame, members: DataFrame) -> DataFrame:
    """Per team: level, direct members, subtree members and number of teams below."""
    direct = assigned(members).groupBy("team_id").agg(F.count(F.lit(1)).alias("direct_members"))
    below = closure.groupBy(F.col("ancestor_id").alias("team_id")).agg(
        (F.count(F.lit(1)) - 1).alias("subtree_teams"))
    return (team_levels(closure)
            .join(direct, "team_id", "left")
            .join(subtree_headcount(closure, members), "team_id")
            .join(below, "team_id")
            .select("team_id", F.col("level").cast("int"),
                    F.coalesce("direct_members", F.lit(0)).cast("bigint").alias("direct_members"),
                    F.col("headcount").alias("subtree_members"),
                    F.col("subtree_teams").cast("bigint")))


def lowest_rate_teams(report: DataFrame, levels: DataFrame, k: int = 5) -> DataFrame:
    """Each day, the ``k`` teams with the lowest attendance rate at each tree level."""
    w = Window.partitionBy("work_date", "level").orderBy(F.col("attendance_rate").asc(), F.col("team_id").asc())
    return (report.join(levels, "team_id")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("work_date", F.col("level").cast("int"), F.col("rank").cast("int"), "team_id",
                    "attendance_rate"))


def monthly_rollup(report: DataFrame) -> DataFrame:
    """Report rows per team and month: person-days, time on site, days and mean rate."""
    return (report.groupBy("team_id", F.trunc("work_date", "month").alias("month"))
            .agg(F.sum("present").cast("bigint").alias("person_days"),
                 F.sum("onsite_us").cast("bigint").alias("onsite_us"),
                 F.count(F.lit(1)).alias("report_days"),
                 F.avg("attendance_rate").alias("mean_rate")))
