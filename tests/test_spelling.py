"""One spelling per text value: which spelling wins, and that a second pass has nothing to do."""

from __future__ import annotations

from tests.conftest import data_dir
from vitrine.functions.status import CANONICAL_STATUSES
from vitrine.plans.spelling import replacements, standardise_store
from vitrine.sources.store import open_store


def _replaced(spark, values, fixed=()):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return {(r.old_value, r.new_value, r.row_count) for r in replacements(df, "value", fixed).collect()}


def test_most_frequent_spelling_wins_and_ties_go_to_the_smallest(spark):
    # Invented spellings; one form of the last name carries combining accents.
    combining = "E\u0301te\u0301"
    values = ["Lyon", "Lyon", " lyon", "LYON", "nice", "Nice", "\u00c9t\u00e9", combining, "Ete", None]
    assert _replaced(spark, values) == {
        (" lyon", "Lyon", 1), ("LYON", "Lyon", 1), ("nice", "Nice", 1), (combining, "\u00c9t\u00e9", 1),
    }


def test_known_statuses_win_even_if_no_row_holds_them(spark):
    assert _replaced(spark, ["livrée", "livrée", "autre"], CANONICAL_STATUSES) == {("livrée", "Livrée", 2)}


def test_second_pass_changes_nothing_and_keeps_all_rows(spark):
    before = open_store(spark, data_dir("odd"))
    once, _ = standardise_store(before)
    _, again = standardise_store(once)
    assert again.count() == 0
    assert once.orders.count() == before.orders.count()
    assert once.customers.filter("city is null").count() == before.customers.filter("city is null").count()
