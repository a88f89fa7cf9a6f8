"""Recommendations against scoring every person with every product."""


from starmart.plans import recommend
from starmart.sources.raw import Sources
from tests.conftest import data_dir


def test_top_k_equals_brute_force(spark):
    src = Sources(spark, data_dir("sf0.001"))
    k = 3
    got = {(r.customer_unique_id, r.rank): r.product_id
           for r in recommend.product_recommendations(src, k).collect()}
    bought = recommend.purchases(src).collect()
    buyers, cat, lines, owned = {}, {}, {}, {}
    for r in bought:
        buyers[r.product_id] = buyers.get(r.product_id, 0) + 1
        cat[r.product_id] = r.product_category
        lines.setdefault(r.customer_unique_id, {}).setdefault(r.product_category, 0)
        lines[r.customer_unique_id][r.product_category] += r.lines
        owned.setdefault(r.customer_unique_id, set()).add(r.product_id)
    expected = {}
    for person, per_cat in lines.items():
        total = sum(per_cat.values())
        scored = [(-(per_cat.get(cat[p], 0) / total) * buyers[p], p) for p in buyers
                  if p not in owned[person] and per_cat.get(cat[p], 0) > 0]
        for rank, (_s, p) in enumerate(sorted(scored)[:k], 1):
            expected[(person, rank)] = p
    assert got == expected
