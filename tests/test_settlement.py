import datetime as dt
from decimal import Decimal as D

from cardledger.operators import settlement
from cardledger.operators.components import connected_components
from cardledger.operators.merchants import alike_names, merchant_groups

LEDGER = "entry_id BIGINT, account_id BIGINT, trans_date DATE, amount DECIMAL(18,2)"


def day(n):
    return dt.date(2024, 1, n)


def payoff(spark, charges, payments):
    def ledger(rows):
        return spark.createDataFrame([(i, a, d and day(d), x and D(x)) for i, a, d, x in rows], LEDGER)

    found = settlement.payoff_dates(ledger(charges), ledger(payments)).collect()
    return {r.entry_id: (r.paid_on and r.paid_on.day, r.days_carried, r.open_amount) for r in found}


def test_payments_go_to_the_oldest_charges(spark):
    charges = [(1, 1, 2, "10"), (2, 1, 2, "5"), (3, 1, 6, "20"), (4, 1, 9, "-3"), (5, 1, None, "9"), (6, 1, 7, None), (7, 1, 7, "0"), (8, 2, 1, "4")]
    payments = [(1, 1, 3, "12"), (2, 1, 8, "10"), (3, 1, None, "99")]
    assert payoff(spark, charges, payments) == {
        1: (3, 1, D("0.00")), 2: (8, 6, D("0.00")), 3: (None, None, D("10.00")), 8: (None, None, D("4.00")),
    }


def test_reversed_payments_are_debts_and_early_payments_wait(spark):
    charges, payments = [(1, 1, 5, "10"), (2, 1, 6, "10")], [(1, 1, 1, "15"), (2, 1, 5, "-5"), (3, 1, 9, "10")]
    assert payoff(spark, charges, payments) == {1: (5, 0, D("0.00")), 2: (9, 3, D("0.00"))}


def test_split_payments_change_nothing(spark):
    charges = [(n, n % 2, 1 + n % 20, str(1 + n * 7 % 13)) for n in range(200)]
    whole = [(n, n % 2, 1 + n * 3 % 28, "36") for n in range(30)]
    parts = [(n * 10 + k, a, d, x) for n, a, d, _ in whole for k, x in enumerate(("30", "5", "1"))]
    assert payoff(spark, charges, whole) == payoff(spark, charges, parts)
    assert payoff(spark, charges, []) == {n: (None, None, D(x)) for n, _, _, x in charges}
    assert payoff(spark, [], whole) == {}


def test_spellings_of_a_merchant_are_one_group(spark):
    rows = [
        (1, "Blue Heron Optical 12", D("5")), (2, "BLUE HERON OPTICAL #7 ", None), (2, "blue-heron optical", D("-1")),
        (1, "Blue Heron Opticals", D("2")), (1, "AB", None), (3, "ab 9", None), (1, "AC", D("1")), (1, None, D("1")), (1, "123", D("1")),
    ]
    found = merchant_groups(spark.createDataFrame(rows, "account_id BIGINT, description STRING, amount DECIMAL(18,2)")).collect()
    assert {r.merchant: (r.names, r.accounts, r.charges, r.total_spend) for r in found} == {
        "BLUE HERON OPTICAL": (["BLUE HERON OPTICAL", "BLUE HERON OPTICALS"], 2, 4, D("6.00")),
        "AB": (["AB"], 2, 2, D("0.00")), "AC": (["AC"], 1, 1, D("1.00")),
    }
    assert merchant_groups(spark.createDataFrame([], "account_id BIGINT, description STRING, amount DECIMAL(18,2)")).count() == 0


def test_alike_names_equal_a_comparison_of_all_pairs(spark):
    words = ["ARBOR", "ARBORS", "BAKERY", "BAKERS", "CAFE", "CAFES", "AAAAAA"]
    names = sorted({f"{a} {b}{c}" for a in words for b in words for c in ("", "S", " ON")})
    pieces = {n: {n[i : i + 3] for i in range(len(n) - 2)} for n in names}
    for share in (0.5, 0.75, 0.9):
        found = alike_names(spark.createDataFrame([(n,) for n in names], "name STRING"), share).collect()
        wanted = {(a, b) for a in names for b in names if a < b and len(pieces[a] & pieces[b]) >= share * len(pieces[a] | pieces[b])}
        assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_components_of_chains_and_repeats(spark):
    links = [("b", "a"), ("b", "c"), ("d", "c"), ("b", "a"), ("x", "y"), ("z", "z"), (None, "a")]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a STRING, b STRING")).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}
