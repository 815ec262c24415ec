import numpy as np

from cosmoseg.operators import dominance


def test_counts_equal_a_comparison_of_all_pairs():
    rng = np.random.default_rng(3)
    for n in (0, 1, 64, 1000):
        scores, prices = rng.integers(0, 9, (n, 4)), np.sort(rng.integers(1, 50, n)).astype(float)
        wishes, budgets = rng.integers(0, 9, (200, 4)).astype(float), rng.integers(0, 55, 200).astype(float)
        wishes[:20, 1], budgets[10:30] = -np.inf, np.inf
        counts, first = dominance.count_at_least(scores.astype(float), prices, wishes, budgets)
        for wish, budget, count, place in zip(wishes, budgets, counts, first):
            met = np.flatnonzero((scores >= wish).all(axis=1) & (prices <= budget))
            assert (count, place) == (len(met), met[0] if len(met) else -1)


def test_leaves_and_their_tasks_add_up_and_shoppers_are_not_multiplied(spark, monkeypatch):
    # Made-up products and wishes; without small leaves they would all meet in one task.
    rng = np.random.default_rng(4)
    names = ["a", "b"]

    def rows(n, prefix):
        return [(f"{prefix}{k:04d}", "xy"[k % 2], *map(float, rng.integers(0, 20, 2)), float(rng.integers(1, 30)))
                for k in range(n)]

    products, shoppers = rows(3000, "p"), rows(150, "s")
    monkeypatch.setattr(dominance, "SHOPPERS", 50)
    met = []
    leaf_counts = dominance._leaf_counts
    monkeypatch.setattr(dominance, "_leaf_counts", lambda *args: met.append(args[0].count()) or leaf_counts(*args))

    def counted():
        found = dominance.dominating_counts(
            spark.createDataFrame(shoppers, "user string, skin string, a double, b double, price double"),
            spark.createDataFrame(products, "id string, skin string, a double, b double, price double"),
            "skin", names, "price", "user", "id")
        return sorted(map(tuple, found.collect()))

    expected = []
    for user, skin, a, b, budget in shoppers:
        fit = [(p[4], p[0]) for p in products if p[1] == skin and p[2] >= a and p[3] >= b and p[4] <= budget]
        expected.append((user, len(fit), min(fit)[1] if fit else None))
    assert counted() == expected
    assert met.pop() <= len(shoppers)
    monkeypatch.setattr(dominance, "LEAF_ROWS", 200)
    assert counted() == expected
