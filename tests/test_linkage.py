"""Customer linkage: weights learned from counts, and links on made-up customers."""

from __future__ import annotations

import random

import pytest

from mendspark.operators.linkage import DIFFERS, EQUAL, MISSING, NEAR, link_customers, link_odds

SCHEMA = "id long, company_id int, name string, phone string, address string"


def frames(spark, delivered, master):
    return (spark.createDataFrame(delivered, SCHEMA).withColumnRenamed("id", "delivered_id"),
            spark.createDataFrame(master, SCHEMA).withColumnRenamed("id", "customer_id"))


def made_up_customers(n: int) -> list[tuple]:
    random.seed(n)

    def word(k):
        return "".join(random.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(k))

    return [(k, k % 3, f"{word(7)} ltd", f"+00 {random.randrange(10 ** 9)}", f"{word(8)} street") for k in range(n)]


def test_weights_follow_from_counts_alone():
    """Patterns drawn from known chances: of 10,000 pairs of strangers 1 in 100 shares an address, links mostly agree."""
    links, strangers = 100, 1_000_000
    counts = {(EQUAL, EQUAL, EQUAL): 0.9 * 0.8 * 0.9 * links, (EQUAL, DIFFERS, EQUAL): 0.9 * 0.2 * 0.9 * links,
              (EQUAL, EQUAL, DIFFERS): 0.9 * 0.8 * 0.1 * links, (NEAR, EQUAL, EQUAL): 0.1 * 0.8 * 0.9 * links,
              (DIFFERS, DIFFERS, DIFFERS): 0.99 * strangers, (DIFFERS, DIFFERS, EQUAL): 0.01 * strangers}
    odds = link_odds(counts, 500)
    assert odds[EQUAL, EQUAL, EQUAL] > 1000 and odds[EQUAL, MISSING, EQUAL] > 1 > odds[DIFFERS, DIFFERS, EQUAL]
    assert odds[MISSING, MISSING, MISSING] == pytest.approx(links / strangers, rel=0.3)


def test_links_damaged_records_and_leaves_strangers(spark):
    master = made_up_customers(400)
    delivered = [(1000 + k, c, name[1:] if k % 2 else name.upper(), None if k % 3 == 0 else phone, None if k % 3 == 1 else address)
                 for k, c, name, phone, address in master]
    strangers = [(2000 + k, 0, f"nobody {k * k} inc", f"+99 {k}", master[k][4]) for k in range(50)]  # an address in common says little
    left, right = frames(spark, delivered + strangers, [row for row in master if row[0] % 5])
    found = {row.delivered_id: row for row in link_customers(left, right).collect()}
    assert len(found) == 450
    for k in range(400):
        assert found[1000 + k].customer_id == (k if k % 5 else None)
    assert all(found[2000 + k].customer_id is None and found[2000 + k].match_probability is None for k in range(50))


def test_common_values_need_another_agreement(spark):
    """Half of all customers have the same name and phone, as placeholders do; only the address tells them apart."""
    common = [(k, 1, "Unknown", "000", f"{k} long road") for k in range(300)]
    master = common + [(k + 300, c, name, phone, address) for k, c, name, phone, address in made_up_customers(300)]
    delivered = [row for row in master if row[0] % 2] + [(900, 1, "unknown", "000", None), (901, None, None, None, None)]
    left, right = frames(spark, delivered, master)
    found = {row.delivered_id: row.customer_id for row in link_customers(left, right).collect()}
    assert found == {row[0]: row[0] if row[0] < 900 else None for row in delivered}


def test_empty_lists(spark):
    left, right = frames(spark, made_up_customers(3), made_up_customers(3))
    assert [row.customer_id for row in link_customers(left, right.limit(0)).collect()] == [None] * 3
    assert link_customers(left.limit(0), right).count() == 0
