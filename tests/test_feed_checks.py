"""Refinance chains on made-up links: a chain to an absent loan, a cycle and a self link."""

from loanpanel.operators.feed_checks import harp_refinance_chains


def test_chains_roots_depths_and_cycles(spark):
    rows = [
        ("A", "Y", "B"), ("B", "Y", "C"), ("B", "Y", "Z"),  # B names two targets; the smaller, C, counts
        ("D", "Y", "E"), ("E", "Y", "D"),
        ("F", "Y", "F"),
        ("G", "N", "A"),  # not a relief refinance
        ("H", "Y", ""),  # no earlier loan named
    ]
    static = spark.createDataFrame(rows, "lnId string, harp string, preHarpLnId string")
    got = {r.lnId: (r.root_id, r.depth, r.root_present) for r in harp_refinance_chains(spark, static).collect()}
    assert got == {
        "A": ("C", 2, False),
        "B": ("C", 1, False),
        "D": ("D", 2, True),
        "E": ("D", 2, True),
        "F": ("F", 1, True),
    }
