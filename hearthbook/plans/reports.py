"""Report jobs over the stored tables (read-only)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import (
    balances, budgets, charts, cleaning, comparison, dashboard, defaults, forecast, goals, history, quality, recurring,
    reports, settings, statements, suggestions,
)
from hearthbook.plans import REPORT_DATE
from hearthbook.schemas import ALL_MARK, EXPENSE, INCOME
from hearthbook.sources.tables import Store


def _ledger(store: Store) -> DataFrame:
    return clean_ledger(store.transactions)


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ledger without undated rows, unreadable amounts as 0."""
    return _ledger(Store(spark, base_dir))


def clean_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored goals with unreadable amounts as 0; every row kept."""
    return cleaning.clean_goals(Store(spark, base_dir).goals)


def clean_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored accounts with an unreadable opening balance as 0."""
    return cleaning.clean_accounts(Store(spark, base_dir).accounts)


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance of every account row of every household (default cash account when none)."""
    s = Store(spark, base_dir)
    return balances.account_balances(s.households, s.accounts, _ledger(s))


def balance_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each account moved from its opening balance, and whether it fell."""
    return balances.balance_change(account_balances(spark, base_dir))


def overdrawn_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose current balance is below zero."""
    return balances.overdrawn_accounts(account_balances(spark, base_dir))


def household_net_worth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of account balances and of goal contributions per household."""
    s = Store(spark, base_dir)
    led = _ledger(s)
    return balances.household_net_worth(
        s.households, balances.account_balances(s.households, s.accounts, led), s.goals, led)


def goal_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every goal with its contribution recomputed from transfers to it."""
    s = Store(spark, base_dir)
    return goals.goal_progress(s.goals, _ledger(s))


def goal_status(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Percent, capped percent, days left and gap of every goal as of a day."""
    s = Store(spark, base_dir)
    return goals.goal_status(s.goals, _ledger(s), as_of)


def goals_at_risk(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE,
                  horizon_days: int = 30) -> DataFrame:
    """Unreached goals due within the horizon, with the amount missing."""
    s = Store(spark, base_dir)
    return goals.goals_at_risk(s.goals, _ledger(s), as_of, horizon_days)


def goal_contribution_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals whose stored contribution differs from the ledger's."""
    s = Store(spark, base_dir)
    return goals.goal_contribution_drift(s.goals, _ledger(s))


def budget_settings(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each household's decoded budget period and amount, defaults applied."""
    s = Store(spark, base_dir)
    return settings.budget_settings(s.households, s.config, as_of)


def category_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each household's category limits as rows."""
    return settings.category_limits(Store(spark, base_dir).config)


def config_lookup(spark: SparkSession, base_dir: str, key: str = "budget_config",
                  default: str | None = "{}") -> DataFrame:
    """One stored settings value per household for a key, or the default."""
    s = Store(spark, base_dir)
    return settings.config_lookup(s.households, s.config, key, default)


def daily_budget(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Remaining budget, days left and daily allowance per household as of a day."""
    s = Store(spark, base_dir)
    return budgets.daily_budget(s.households, s.config, _ledger(s), as_of)


def budget_vs_actual(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Period spend against every positive category limit."""
    s = Store(spark, base_dir)
    return budgets.budget_vs_actual(s.households, s.config, _ledger(s), as_of)


def budget_alerts(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Category limits exceeded in the current period."""
    s = Store(spark, base_dir)
    return budgets.budget_alerts(s.households, s.config, _ledger(s), as_of)


def budget_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense categories with their limit, or 0, per household."""
    s = Store(spark, base_dir)
    return budgets.budget_sheet(s.households, s.categories, s.config)


def net_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total income, expense and net per household."""
    s = Store(spark, base_dir)
    return reports.net_balance(s.households, _ledger(s))


def fixed_surplus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly recurring income, expense and surplus per household."""
    s = Store(spark, base_dir)
    return reports.fixed_surplus(s.households, _ledger(s))


def monthly_equivalents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring ledger rows with their monthly equivalent."""
    return reports.monthly_equivalents(_ledger(Store(spark, base_dir)))


def recurring_commitments_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly recurring amounts per household, kind and category."""
    return reports.recurring_commitments_by_category(_ledger(Store(spark, base_dir)))


def weekday_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean expense per expense row for each weekday, per household."""
    return reports.weekday_pattern(_ledger(Store(spark, base_dir)))


def daily_cash_flow(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Income, expense and net per household and day in an inclusive range."""
    return reports.daily_cash_flow(_ledger(Store(spark, base_dir)), start, end)


def cumulative_balance(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Running total of daily net per household, from 0 inside the range."""
    return reports.cumulative_balance(daily_cash_flow(spark, base_dir, start, end))


def monthly_cash_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income, expense and net per household and calendar month."""
    return reports.monthly_cash_flow(_ledger(Store(spark, base_dir)))


def monthly_category_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense total and rows per household, month and category."""
    return reports.monthly_category_spend(_ledger(Store(spark, base_dir)))


def expense_distribution(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Expense total and percent share per category in a range."""
    return reports.category_distribution(_ledger(Store(spark, base_dir)), EXPENSE, start, end)


def income_distribution(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Income total and percent share per category in a range."""
    return reports.category_distribution(_ledger(Store(spark, base_dir)), INCOME, start, end)


def top_expense_categories(spark: SparkSession, base_dir: str, k: int = 5, start: dt.date | None = None,
                           end: dt.date | None = None) -> DataFrame:
    """The k largest expense categories per household in a range."""
    return reports.top_expense_categories(_ledger(Store(spark, base_dir)), k, start, end)


def member_expense_breakdown(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Expense totals per household, member and category in a range."""
    return reports.member_expense_breakdown(_ledger(Store(spark, base_dir)), start, end)


def ledger_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole ledger newest first, numbered per household."""
    return history.ledger_history(_ledger(Store(spark, base_dir)))


def filtered_ledger(spark: SparkSession, base_dir: str, start: dt.date | None = dt.date(2024, 1, 1),
                    end: dt.date | None = dt.date(2024, 3, 31), kind: str = ALL_MARK,
                    member: str = ALL_MARK) -> DataFrame:
    """Ledger rows in a day range, optionally of one kind and one member."""
    return history.filtered_ledger(_ledger(Store(spark, base_dir)), start, end, kind, member)


def default_filter_window(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE,
                          full: bool = True) -> DataFrame:
    """Default report range per household."""
    s = Store(spark, base_dir)
    return history.default_filter_window(s.households, _ledger(s), as_of, full)


def kpi_summary(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Dashboard headline row per household."""
    s = Store(spark, base_dir)
    return dashboard.kpi_summary(s.households, s.config, _ledger(s), as_of)


def tenant_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered accounts per household, the default cash account when none."""
    s = Store(spark, base_dir)
    return defaults.tenant_accounts(s.households, s.accounts)


def tenant_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories per household, the defaults when none are stored."""
    s = Store(spark, base_dir)
    return defaults.tenant_categories(s.households, s.categories)


def tenant_category_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories per household as kind -> sorted names."""
    s = Store(spark, base_dir)
    return defaults.tenant_category_map(s.households, s.categories)


def tenant_member_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted member names per household."""
    s = Store(spark, base_dir)
    return defaults.tenant_member_list(s.households, s.members)


def category_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income then expense category choices per household, numbered."""
    s = Store(spark, base_dir)
    return defaults.category_options(s.households, s.categories)


def destination_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted transfer destinations per household, numbered."""
    s = Store(spark, base_dir)
    return defaults.destination_options(s.households, s.accounts, s.goals)


def unconfigured_tenants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households with no stored account and no ledger row."""
    s = Store(spark, base_dir)
    return defaults.unconfigured_tenants(s.households, s.accounts, s.transactions)


def ledger_quality_report(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Counts of stored ledger rows the reports skip or treat specially."""
    s = Store(spark, base_dir)
    return quality.ledger_quality_report(s.households, s.transactions, s.accounts, as_of)


def unregistered_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names the ledger uses that are not registered, with their use counts."""
    s = Store(spark, base_dir)
    return quality.unregistered_references(_ledger(s), s.accounts, s.goals, s.members, s.categories)


def category_spend_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly expense per category beside the previous month's."""
    return reports.category_spend_trend(_ledger(Store(spark, base_dir)))


def monthly_savings_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Savings and savings rate per household and month."""
    return reports.monthly_savings_rate(_ledger(Store(spark, base_dir)))


def budget_pace(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Expense so far in each budget period against a straight-line pace, as of a day."""
    s = Store(spark, base_dir)
    return budgets.budget_pace(s.households, s.config, _ledger(s), as_of)


def recurring_calendar(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every recurring ledger row with its next due date."""
    return recurring.recurring_calendar(_ledger(Store(spark, base_dir)), as_of)


def cash_forecast(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE, days: int = 90) -> DataFrame:
    """Each household's total balance on the coming days with recurring income or expense."""
    s = Store(spark, base_dir)
    return recurring.cash_forecast(s.households, s.accounts, _ledger(s), as_of, days)


def member_balance_share(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Each member's income and expense with their share of the household's."""
    return reports.member_balance_share(_ledger(Store(spark, base_dir)), start, end)


def period_dashboard(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Category and day charts of every household over its own default window."""
    return charts.period_dashboard(_ledger(Store(spark, base_dir)), as_of)


def category_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested categories for income and expense rows without one, and for check rows."""
    s = Store(spark, base_dir)
    return suggestions.category_suggestions(s.households, _ledger(s), s.categories)


def ledger_as_of(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Balance of every account at the end of each past month, for statements."""
    s = Store(spark, base_dir)
    return statements.month_end_balances(s.households, s.accounts, _ledger(s), as_of)


def spending_benchmark(spark: SparkSession, base_dir: str, start: dt.date | None = None, end: dt.date | None = None,
                       min_households: int = 5) -> DataFrame:
    """Every household's spending per category beside that of all households."""
    return comparison.spending_benchmark(Store(spark, base_dir).transactions, start, end, min_households)


def expense_forecast(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Expected expense per category this month, and the same forecast for past months beside what was spent."""
    return forecast.expense_forecast(Store(spark, base_dir).transactions, as_of)
