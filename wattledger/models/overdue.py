"""Predict the probability that an invoice becomes overdue to prioritise payment reminders."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from wattledger.functions import dates
from wattledger.operators.groups import SkewAwareGrouping
from wattledger.session import materialize
from wattledger.sources.tables import Tables

# Exclude the invoice itself from the client's payment history to avoid label leakage.
_FEATURES = """array(
    ln(0.5 + coalesce(client_overdue - int(trains AND is_overdue), 0)),
    ln(4.0 + coalesce(client_paid - int(trains AND NOT is_overdue), 0)),
    log1p(greatest(total_amount, 0)),
    double(total_amount IS NULL))"""


def predict_overdue_risk(
    tables: Tables, first_period: str, last_period: str
) -> DataFrame:
    """Return the ``risk`` and outcome of each invoice from ``first_period`` to ``last_period``.

    A logistic regression on the amount and the client's payment history is trained on the paid
    and overdue invoices of earlier periods. Later invoice statuses never affect the predictions.
    """
    period = col("billing_period")
    label = expr("CASE status WHEN 'overdue' THEN true WHEN 'paid' THEN false END")
    invoices = tables.invoices.withColumns(
        {
            "is_overdue": label,
            "trains": (period < first_period) & label.isNotNull(),
            "scored": period.isin(dates.periods_between(first_period, last_period)),
        }
    )
    examples = materialize(
        invoices.filter("trains OR scored")
        .join(
            _aggregate_payment_history(invoices.filter("trains"), tables.contracts),
            "contract_id",
            "left",
        )
        .selectExpr(
            "id AS invoice_id",
            "contract_id",
            "is_overdue",
            "trains",
            f"{_FEATURES} AS x",
        )
    ).withColumn("features", array_to_vector("x"))

    training = examples.filter("trains").selectExpr(
        "features", "double(is_overdue) AS label"
    )
    scored = examples.filter("NOT trains")
    overdue_count, total_count = training.agg(
        expr("count_if(label = 1)"), count("*")
    ).first()
    if 0 < overdue_count < total_count:
        scored = (
            LogisticRegression(regParam=1e-3, tol=1e-4).fit(training).transform(scored)
        )
        risk = vector_to_array("probability")[1]
    else:
        risk = lit((overdue_count + 1) / (total_count + 2))
    return scored.select("invoice_id", "contract_id", risk.alias("risk"), "is_overdue")


def _aggregate_payment_history(training: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return client-level counts of overdue and paid invoices for each contract."""
    contract_counts = training.groupBy("contract_id").agg(
        count_if("is_overdue").alias("overdue"),
        expr("count_if(NOT is_overdue) AS paid"),
    )
    contract_clients = contracts.selectExpr("id AS contract_id", "client_id")
    return SkewAwareGrouping(contract_clients, ["client_id"]).totals(
        contract_clients.join(contract_counts, "contract_id", "left"),
        client_overdue=F.sum("overdue"),
        client_paid=F.sum("paid"),
    )
