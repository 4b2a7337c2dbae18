"""The dashboard's figures don't depend on how the payment feed is cut into deliveries."""

import os

from pyspark.sql import functions as F

from collectra.plans import stream_jobs
from collectra.sources.tables import Inputs, read_table
from collectra.streaming.commission_dashboard import CommissionDashboard
from oracle import rows_of


def test_late_and_repeated_deliveries_give_the_same_figures(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    whole = rows_of(stream_jobs.commission_dashboard(spark, root, f"{scratch}/whole"))
    assert whole
    # Latest payments first, so that most matters see their first payment last.
    payments = read_table(spark, "payment_feed", root).distinct()
    dashboard = CommissionDashboard(spark, Inputs(spark, root), f"{scratch}/parts")
    cuts = ["2025-05-01", "2025-03-01", "2024-01-01"]
    later = "2100-01-01"
    for epoch, cut in enumerate(cuts):
        part = payments.where((F.col("payment_ts") >= cut) & (F.col("payment_ts") < later))
        dashboard.add(part, epoch)
        dashboard.add(part, epoch)
        later = cut
    assert rows_of(dashboard.figures()) == whole
    # Nothing new: a continued run keeps its figures.
    assert rows_of(stream_jobs.commission_dashboard(spark, root, f"{scratch}/whole")) == whole
