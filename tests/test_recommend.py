"""Recommended products, against scoring every product for every customer and against the best sellers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from strata.plans.recommend import recommend_products
from strata.queries import reports

CUTOFF = dt.date(2024, 7, 1)


def history(rows):
    """{customer: products in the order they were taken up} and lines per product, before the cutoff."""
    first, lines = defaultdict(dict), Counter()
    for customer, day, product in rows:
        if day and day < CUTOFF and product is not None:
            product = product.rstrip(" ").upper()
            lines[product] += 1
            first[customer][product] = min(day, first[customer].get(product, day))
    return {c: sorted(p, key=lambda x: (p[x], x)) for c, p in first.items()}, lines


def test_equals_scoring_every_product(spark):
    """Made-up customers, one of whom has bought almost everything."""
    rng = random.Random(4)
    rows = [(rng.randrange(40), dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(250)), f"p{min(rng.randrange(30), rng.randrange(30))}")
            for _ in range(300)] + [(99, dt.date(2024, 2, 1), f"P{i} ") for i in range(26)] + [(1, None, "P1"), (2, CUTOFF, "NEW"), (3, dt.date(2024, 1, 1), None)]
    taken, lines = history(rows)
    times = Counter(pair for products in taken.values() for pair in zip(products, products[1:]))
    total = Counter()
    for (last, _), n in times.items():
        total[last] += n

    def score(last, product, prior=5.0):
        return (times[last, product] + prior * lines[product] / sum(lines.values())) / (total[last] + prior)

    found = defaultdict(dict)
    for r in recommend_products(spark.createDataFrame(rows, "customer_id long, order_date date, sls_prd_key string"), prior=5.0).collect():
        found[r.customer_id][r.rank] = r.product_number
    assert found.keys() == taken.keys() and len(found[99]) < 10
    for customer, products in taken.items():
        new = sorted((score(products[-1], p) for p in lines.keys() - set(products)), reverse=True)[:10]
        ranked = [found[customer][i + 1] for i in range(len(new))]
        assert len(found[customer]) == len(set(ranked)) == len(new) and not set(ranked) & set(products)
        assert [score(products[-1], p) for p in ranked] == pytest.approx(new)


def test_hits_later_purchases_about_as_often_as_best_sellers_or_more(spark, sf001):
    sales = reports._customer_sales(spark, sf001, keep=("sls_prd_key",)).select("customer_id", "order_date", "sls_prd_key").collect()
    taken, lines = history(sales)
    later = defaultdict(set)
    for customer, day, product in sales:
        if customer in taken and day and day >= CUTOFF and product and product.rstrip(" ").upper() not in taken[customer]:
            later[customer].add(product.rstrip(" ").upper())
    found = defaultdict(set)
    for r in reports.product_recommendations(spark, sf001).collect():
        found[r.customer_id].add(r.product_number)
    best = [p for p, _ in lines.most_common()]
    plain = sum(bool(later[c] & set([p for p in best if p not in taken[c]][:10])) for c in later)
    hits = sum(bool(later[c] & found[c]) for c in later)
    print(f"{hits} hits, {plain} by best sellers, of {len(later)}")
    assert hits >= 0.9 * plain > 0


def test_candidates_are_listed_per_product_not_per_customer(spark, monkeypatch):
    from strata.plans import recommend

    joined, join = [], recommend.lookup_join

    def record(big, *args, **kwargs):
        joined.append(big.columns)
        return join(big, *args, **kwargs)

    monkeypatch.setattr(recommend, "lookup_join", record)
    rows = [(c, dt.date(2024, 1, 1 + p), f"P{p}") for c in range(4) for p in range(c + 1)]
    sales = spark.createDataFrame(rows, "customer_id long, order_date date, sls_prd_key string")
    found = recommend.recommend_products(sales, top=2)
    assert {(r.customer_id, r["rank"], r.product_number) for r in found.collect()} == {
        (0, 1, "P1"), (0, 2, "P2"), (1, 1, "P2"), (1, 2, "P3"), (2, 1, "P3")}
    assert joined and not any("customer_id" in columns for columns in joined)
