"""Run the customer study end to end, writing each step's result to a table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from marketloom.models.staging import Staging
from marketloom.quality import profiles
from marketloom.reports.customers import sample_by_segment, summarize_segments
from marketloom.session import run_concurrently
from marketloom.sources.tables import Warehouse
from marketloom.study import rfm
from marketloom.study.clusters import ELBOW_COUNTS, CustomerClusters, summarize_clusters


def run_study(staged: Staging, warehouse: Warehouse) -> DataFrame:
    """Profile the tables, compute RFM, compare cluster counts and summarize four named clusters.

    Writes the ``study_*`` tables to ``warehouse`` and returns a summary of the cluster assignments.
    """
    customers = warehouse.write("study_rfm", rfm.compute_study_rfm(staged))
    report_builders = {
        "study_profile": partial(profiles.table_profiles, staged),
        "study_statuses": partial(profiles.status_distribution, staged),
        "study_payment_types": partial(profiles.payment_type_share, staged),
        "study_coverage": partial(rfm.input_coverage, staged),
        "study_rfm_statistics": partial(rfm.rfm_statistics, customers),
        "study_rfm_histograms": partial(rfm.rfm_histograms, customers),
    }

    def write_report(name: str) -> DataFrame:
        return warehouse.write(name, report_builders[name]())

    def write_clusters() -> DataFrame:
        clusters = CustomerClusters(customers)
        fits = clusters.fit(ELBOW_COUNTS)
        warehouse.write("study_elbow", clusters.elbow(fits))
        segments = warehouse.write("study_segments", clusters.segments(fits))
        warehouse.write("study_segment_counts", summarize_segments(segments))
        warehouse.write("study_segment_sample", sample_by_segment(segments))
        return segments

    jobs = [write_clusters, *(partial(write_report, name) for name in report_builders)]
    segments, *_ = run_concurrently(warehouse.spark, jobs)
    return summarize_clusters(segments)
