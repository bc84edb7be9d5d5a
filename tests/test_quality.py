import pytest

from tests.builders import fact, sale
from tests.comparison import assert_same_rows
from tillwatch.jobs.gate import GateError, enforce_gate, quarantine_rows
from tillwatch.operators.quality import QualityGateRules
from tillwatch.sources.inputs import InputTables


def make_distinct_sales(count: int) -> list[tuple]:
    return [sale(product=i + 2) for i in range(count)]


def get_first_failure(df, rules: QualityGateRules = QualityGateRules()) -> str | None:
    try:
        enforce_gate(df, rules)
    except GateError as error:
        return error.check_name
    return None


@pytest.mark.parametrize(
    ("rows", "failure"),
    [
        ([], "row_count"),
        (make_distinct_sales(999), "row_count"),
        (make_distinct_sales(1000), None),
        (make_distinct_sales(950) + make_distinct_sales(50), None),
        (make_distinct_sales(949) + make_distinct_sales(51), "duplicate_rate"),
        ([*make_distinct_sales(999), sale(store=None)], "null_store_id"),
        ([*make_distinct_sales(999), sale(transactions=None, hours=None)], None),
        ([*make_distinct_sales(999), sale(amount=0, units=0)], None),
        ([*make_distinct_sales(999), sale(amount=-0.01)], "min_net_sales"),
        ([*make_distinct_sales(999), sale(amount=None, units=-1)], "null_net_sales"),
    ],
)
def test_quality_gate_reports_first_failed_check(spark, rows, failure):
    assert get_first_failure(fact(spark, rows)) == failure


def test_strict_quality_gate_rejects_zero_sales(spark):
    assert (
        get_first_failure(
            fact(spark, [sale(amount=0)]),
            QualityGateRules(min_rows=1, allow_zero=False),
        )
        == "min_net_sales"
    )


def test_quality_gate_ignores_column_name_case(spark, set_conf):
    set_conf("spark.sql.caseSensitive", "true")
    df = fact(spark, [sale(units=-1)])
    assert (
        get_first_failure(
            df.toDF(*map(str.upper, df.columns)), QualityGateRules(min_rows=1)
        )
        == "min_units_sold"
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, warehouse, messy_dir
):
    inputs = InputTables(spark, messy_dir)
    rejected_df = quarantine_rows(
        warehouse, inputs.fact, inputs.calendar, inputs.stores, inputs.products
    )
    accepted_df = warehouse.table("accepted_sales").read()
    assert_same_rows(
        accepted_df.union(rejected_df.drop("reason")).collect(), inputs.fact.collect()
    )
