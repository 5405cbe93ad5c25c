"""Groups of menu items that sell together, from the graph of items bought in one order."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from storeops.plans.menu import item_pair_association
from storeops.sources.tables import StoreTables


def divide(weights: dict[tuple[str, str], int]) -> dict[str, int]:
    """A division of a weighted graph into groups whose modularity no single step can raise.

    Steps move one item to another group or to one of its own, or join two groups; the best
    step is taken until none is left.  All numbers are whole, so equal gains stay equal.
    """
    near: dict[str, dict[str, int]] = defaultdict(dict)
    for (a, b), weight in weights.items():
        near[a][b] = near[b][a] = weight
    items = sorted(near)
    degree = {a: sum(near[a].values()) for a in items}
    double = sum(degree.values())
    group = {a: k for k, a in enumerate(items)}

    while True:
        total, between = defaultdict(int), defaultdict(int)
        to_group = {a: defaultdict(int) for a in items}
        for a in items:
            total[group[a]] += degree[a]
            for b, weight in near[a].items():
                to_group[a][group[b]] += weight
                if group[a] < group[b]:
                    between[group[a], group[b]] += weight
        unused = max(total) + 1
        # A step's gain in modularity, times double**2 / 2.
        best = (0, None, None, None)
        for a in items:
            own = group[a]
            stay = to_group[a][own] * double - degree[a] * (total[own] - degree[a])
            for other in (*sorted(total), unused):
                if other != own:
                    gain = to_group[a][other] * double - degree[a] * total[other] - stay
                    best = max(best, (gain, "move", a, other), key=lambda step: step[0])
        for (one, other), weight in sorted(between.items()):
            best = max(best, (weight * double - total[one] * total[other], "join", one, other), key=lambda step: step[0])
        gain, step, which, to = best
        if gain <= 0:
            return group
        if step == "move":
            group[which] = to
        else:
            group = {a: to if g == which else g for a, g in group.items()}


def item_groups_bought_together(t: StoreTables) -> DataFrame:
    """The group of each item that sells together with others, and how much of its pairings lie inside.

    Spark counts the pairs over all orders.  The graph that remains has one node per menu item,
    so the division itself runs on the driver.
    """
    spark = t.order_lines.sparkSession
    weights = {(r.item_a, r.item_b): r.together for r in item_pair_association(t).select("item_a", "item_b", "together").collect()}
    group = divide(weights) if weights else {}
    number: dict[int, int] = {}
    for item in sorted(group, key=str.encode):
        number.setdefault(group[item], len(number) + 1)
    inside, every = defaultdict(int), defaultdict(int)
    for pair, weight in weights.items():
        for item in pair:
            every[item] += weight
            inside[item] += weight if group[pair[0]] == group[pair[1]] else 0
    rows = [(item, number[g], inside[item] / every[item]) for item, g in group.items()]
    return spark.createDataFrame(rows, "item_id string, item_group int, inside_share double")
