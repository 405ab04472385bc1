"""CDC reference implementation that replays random employee and sale edits sequentially."""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadloom.literals import create_literal_df
from loadloom.streaming.feed import EMPLOYEE_EDIT_SCHEMA, SALE_EDIT_SCHEMA
from tests.odd_data import generate_cdc_tables

EditPredicate = Callable[[dict], bool]


class Replay:
    """Provide base tables and CDC logs as DataFrames, along with the expected snapshots."""

    def __init__(self, rng: random.Random) -> None:
        self._rows = generate_cdc_tables(rng)
        edits = self._rows["sale_edits"] + self._rows["employee_edits"]
        self.commits = sorted({edit["commit_no"] for edit in edits})

    def employees(self, spark: SparkSession) -> DataFrame:
        schema_ddl = (
            "employee_id BIGINT, last_name STRING, dept STRING, job_title STRING"
        )
        return self._frame(spark, "employees", schema_ddl, bool)

    def sales(self, spark: SparkSession) -> DataFrame:
        schema_ddl = "sale_id BIGINT, employee_id BIGINT, sale_amount DECIMAL(10,2)"
        return self._frame(spark, "staff_sales", schema_ddl, bool)

    def employee_edits(
        self, spark: SparkSession, predicate: EditPredicate = bool
    ) -> DataFrame:
        return self._frame(spark, "employee_edits", EMPLOYEE_EDIT_SCHEMA, predicate)

    def sale_edits(
        self, spark: SparkSession, predicate: EditPredicate = bool
    ) -> DataFrame:
        return self._frame(spark, "sale_edits", SALE_EDIT_SCHEMA, predicate)

    def employees_after(self, commit: int) -> dict[int, dict]:
        employees = {row["employee_id"]: dict(row) for row in self._rows["employees"]}
        for edit in self._in_order("employee_edits", commit):
            if edit["op"] == "delete":
                employees.pop(edit["employee_id"], None)
            elif edit["op"] == "update" and edit["employee_id"] in employees:
                employees[edit["employee_id"]][edit["field_name"]] = edit["new_value"]
        return employees

    def sales_after(self, commit: int) -> set[tuple]:
        sales = {row["sale_id"]: row for row in self._rows["staff_sales"]}
        for edit in self._in_order("sale_edits", commit):
            if edit["op"] == "delete":
                sales.pop(edit["sale_id"], None)
            elif edit["op"] in ("insert", "update"):
                sales[edit["sale_id"]] = edit
        return {
            (sale_id, row["employee_id"], row["sale_amount"])
            for sale_id, row in sales.items()
        }

    def view(self, commit: int) -> set[tuple]:
        employees = self.employees_after(commit)
        return {
            (
                sale_id,
                seller_id,
                employees[seller_id]["last_name"],
                employees[seller_id]["dept"],
                amount,
            )
            for sale_id, seller_id, amount in self.sales_after(commit)
            if seller_id in employees
        }

    def view_changes(self, after: int, until: int) -> list[tuple]:
        return _diff_snapshots(self.view(after), self.view(until), key_length=2)

    def role_changes(self, after: int, until: int) -> list[tuple]:
        old, new = (
            {(key, row["dept"], row.get("job_title")) for key, row in employees.items()}
            for employees in map(self.employees_after, (after, until))
        )
        return _diff_snapshots(old, new, key_length=1)

    def _in_order(self, log_name: str, commit: int) -> list[dict]:
        edits = [edit for edit in self._rows[log_name] if edit["commit_no"] <= commit]
        return sorted(edits, key=lambda edit: (edit["commit_no"], edit["edit_id"]))

    def _frame(
        self, spark: SparkSession, name: str, schema_ddl: str, predicate: EditPredicate
    ) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        rows = [
            [*map(row.get, schema.names)] for row in self._rows[name] if predicate(row)
        ]
        return create_literal_df(spark, rows, schema)


def _diff_snapshots(old: set[tuple], new: set[tuple], key_length: int) -> list[tuple]:
    common_keys = {row[:key_length] for row in old} & {row[:key_length] for row in new}
    return [
        (*row, action, row[:key_length] in common_keys)
        for action, rows in (("DELETE", old - new), ("INSERT", new - old))
        for row in rows
    ]
