"""A hand-written ledger that separates behaviours generated postings cannot.

Document 3 touches only the balance sheet, document 4 debits revenue, and
document 5 credits an expense and is one cent out of balance. The ledger is
made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledger_rows import journal, master
from ledgerspark.operators import kpis, reports

GOLDEN = [
    # doc, line, company, account, cost center, profit center, month, type, side, amount
    (1, 1, "0417", "104500", "CC0031", "PC017", 1, "BB", "D", "1000.00"),
    (1, 2, "0417", "702000", "CC0031", "PC017", 1, "BB", "C", "1000.00"),
    (2, 1, "0417", "845000", "CC0058", "PC017", 1, "PB", "D", "400.00"),
    (2, 2, "0417", "331000", "CC0058", "PC017", 1, "PB", "C", "400.00"),
    (3, 1, "0932", "130700", "CC0058", "PC044", 2, "WT", "D", "250.00"),
    (3, 2, "0932", "101200", "CC0058", "PC044", 2, "WT", "C", "250.00"),
    (4, 1, "0417", "702000", "CC0031", "PC017", 4, "BR", "D", "100.00"),
    (4, 2, "0417", "104500", "CC0031", "PC017", 4, "BR", "C", "100.00"),
    (5, 1, "0932", "811000", "CC0058", "PC044", 4, "HE", "D", "60.00"),
    (5, 2, "0932", "845000", "CC0058", "PC044", 4, "HE", "C", "59.99"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        dict(
            document_number=f"{doc:010d}", line_item=line, company_code=company, gl_account=account,
            cost_center=center, profit_center=profit, posting_date=dt.date(2024, month, 10),
            doc_type=doc_type, debit_credit=side, amount_local=amount,
        )
        for doc, line, company, account, center, profit, month, doc_type, side, amount in GOLDEN
    ]
    return journal(spark, rows), master(spark)


def values(df, *columns):
    return [tuple(row[c] for c in columns) for row in df.collect()]


def test_monthly_profit_and_loss(golden):
    lines, m = golden
    got = values(reports.revenue_by_period(lines, m.gl_accounts), "calendar_month", "revenue", "expenses", "net_amount")
    assert got == [(1, D("1000.00"), D("400.00"), D("600.00")), (4, D("59.99"), D("160.00"), D("-100.01"))]


def test_revenue_by_company_needs_type_and_side_to_agree(golden):
    lines, m = golden
    got = values(reports.revenue_by_company(lines, m.company_codes, m.gl_accounts), "company_code", "revenue", "expenses", "documents")
    assert got == [("0417", D("1000.00"), D("400.00"), 3), ("0932", D("0.00"), D("60.00"), 2)]


def test_expense_by_category(golden):
    lines, m = golden
    got = values(reports.expense_by_category(lines, m.gl_accounts), "fs_line_item", "amount", "documents")
    assert got == [("Wages", D("400.00"), 1), ("Parts used", D("60.00"), 1)]


def test_cost_center_spend_counts_every_debit(golden):
    lines, m = golden
    got = values(reports.cost_center_spend(lines, m.cost_centers), "cost_center", "total_spend", "documents")
    assert got == [("CC0031", D("1100.00"), 2), ("CC0058", D("710.00"), 3)]


def test_profit_center_performance(golden):
    lines, m = golden
    got = values(reports.profit_center_performance(lines, m.profit_centers, m.gl_accounts), "profit_center", "revenue", "expenses")
    assert got == [("PC017", D("1000.00"), D("400.00")), ("PC044", D("0.00"), D("60.00"))]


def test_document_type_summary_counts_both_sides(golden):
    lines, m = golden
    got = sorted(values(reports.document_type_summary(lines, m.document_types), "doc_type", "line_items", "documents", "total_amount"))
    assert got == [
        ("BB", 2, 1, D("2000.00")), ("BR", 2, 1, D("200.00")), ("HE", 2, 1, D("119.99")),
        ("PB", 2, 1, D("800.00")), ("WT", 2, 1, D("500.00")),
    ]


def test_monthly_balance_check(golden):
    lines, _ = golden
    got = values(reports.monthly_balance_check(lines), "calendar_month", "total_debits", "total_credits", "variance")
    assert got == [
        (1, D("1400.00"), D("1400.00"), D("0.00")),
        (2, D("250.00"), D("250.00"), D("0.00")),
        (4, D("160.00"), D("159.99"), D("0.01")),
    ]


def test_quarterly_revenue_keeps_zero_rows(golden):
    lines, m = golden
    got = values(reports.quarterly_revenue_by_segment(lines, m.profit_centers, m.gl_accounts), "calendar_quarter", "segment", "revenue")
    assert got == [(1, "Athletes", D("0.00")), (1, "Commuters", D("1000.00")), (2, "Athletes", D("0.00")), (2, "Commuters", D("0.00"))]


def test_kpis(golden):
    lines, m = golden
    pnl = reports.revenue_by_period(lines, m.gl_accounts)
    got = values(kpis.financial_kpis(pnl), "total_revenue", "total_expenses", "net_income", "margin")
    assert got == [(D("1059.99"), D("560.00"), D("499.99"), D("47.2"))]
    ranking = kpis.entity_revenue_ranking(reports.revenue_by_company(lines, m.company_codes, m.gl_accounts))
    assert values(ranking, "company_code", "revenue") == [("0417", D("1000.00"))]
    share = kpis.expense_share(reports.expense_by_category(lines, m.gl_accounts))
    assert values(share, "fs_line_item", "amount", "percent") == [
        ("Wages", D("400.00"), D("86.96")), ("Parts used", D("60.00"), D("13.04")),
    ]


def test_one_cent_is_an_imbalance(golden):
    lines, _ = golden
    assert values(reports.ledger_balance(lines), "debits", "credits", "balanced") == [(D("1810.00"), D("1809.99"), False)]


def test_empty_ledger(spark):
    m = master(spark)
    empty = journal(spark, []) if False else journal(spark, [{}]).limit(0)
    assert reports.revenue_by_period(empty, m.gl_accounts).count() == 0
    assert kpis.financial_kpis(reports.revenue_by_period(empty, m.gl_accounts)).count() == 0
    assert values(reports.ledger_balance(empty), "debits", "credits", "balanced") == [(D("0.00"), D("0.00"), True)]


def test_expenses_without_revenue_give_zero_margin(spark):
    m = master(spark)
    lines = journal(spark, [dict(gl_account="845000", debit_credit="D", amount_local=50)])
    got = values(kpis.financial_kpis(reports.revenue_by_period(lines, m.gl_accounts)), "margin")
    assert got == [(D("0.0"),)]


def test_odd_sides_lower_net_only(spark):
    m = master(spark)
    lines = journal(spark, [
        dict(line_id=1, gl_account="702000", debit_credit="C", amount_local=100),
        dict(line_id=2, gl_account="702000", debit_credit="X", amount_local=30),
        dict(line_id=3, gl_account="702000", debit_credit="d", amount_local=5),
    ])
    got = values(reports.revenue_by_period(lines, m.gl_accounts), "revenue", "expenses", "net_amount")
    assert got == [(D("100.00"), D("0.00"), D("65.00"))]


def test_unknown_account_drops_from_account_reports_only(spark):
    m = master(spark)
    lines = journal(spark, [
        dict(line_id=1, gl_account="999999", debit_credit="D", amount_local=70),
        dict(line_id=2, gl_account="845000", debit_credit="D", amount_local=30),
    ])
    assert values(reports.expense_by_category(lines, m.gl_accounts), "amount") == [(D("30.00"),)]
    assert values(reports.cost_center_spend(lines, m.cost_centers), "total_spend") == [(D("100.00"),)]
    assert values(reports.monthly_balance_check(lines), "total_debits") == [(D("100.00"),)]
    assert values(reports.ledger_balance(lines), "debits") == [(D("100.00"),)]


def test_statement_line_under_two_groups(spark):
    accounts = [
        ("811000", "Worn stands", "Expense", "Workshop", "Wear"),
        ("862000", "Worn shelves", "Expense", "Shop", "Wear"),
        ("101200", "Shop till", "Asset", "Money at hand", "Cash"),
    ]
    m = master(spark, accounts=accounts)
    lines = journal(spark, [
        dict(line_id=1, gl_account="811000", amount_local=10),
        dict(line_id=2, gl_account="862000", amount_local=30),
    ])
    assert reports.expense_by_category(lines, m.gl_accounts).count() == 2
    share = kpis.expense_share(reports.expense_by_category(lines, m.gl_accounts))
    assert values(share, "fs_line_item", "amount", "percent") == [("Wear", D("40.00"), D("100.00"))]


def test_repeated_deliveries_count_once(spark):
    from ledgerspark.operators.dedup import distinct_lines

    m = master(spark)
    row = dict(line_id=7, gl_account="702000", debit_credit="C", amount_local=25)
    lines = distinct_lines(journal(spark, [row, row, row]))
    assert values(reports.revenue_by_period(lines, m.gl_accounts), "revenue") == [(D("25.00"),)]
