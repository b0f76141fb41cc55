"""Tests for empty source tables: training jobs raise an error, and all other jobs return only their fixed rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from tests.support import write_tables
from tillworks.plans import get_all_jobs
from tillworks.sources.schemas import SOURCE_TABLE_SCHEMAS

NO_TRAINING_DATA_MESSAGE = "There are no complete, labelled visits to train on"
TRAINING_JOBS = (
    "cart_model_comparison",
    "cart_model_diagnostics",
    "cart_linear_coefficients",
    "cart_residual_histogram",
    "cart_forest_predictions",
    "cart_forest_out_of_bag",
    "cart_boosted_predictions",
    "cart_feature_importance",
    "cart_saved_model_scoring",
)
FIXED_ROW_COUNTS = {
    "build_all_tables": 13,
    "discount_windows": 3 * 366,
    "load_warehouse": 7,
    "catalog_warehouse": 7,
    "load_built_tables": 13,
    "cascade_delete": 6,
    "price_what_if": 8,
    "sales_report": 12 + 6 + 4,
    "day_flags": 366,
    "age_band_expansion": 106,
    "assortment_report": 1,
    "profile_numeric": 22,
    "profile_text": 42,
    "profile_nulls": 72,
    "profile_longest_values": 42,
    "audit_text_width": 37,
    "cart_correlation": 16,
}


def test_every_job_handles_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, **dict.fromkeys(SOURCE_TABLE_SCHEMAS, ()))

    def get_row_count_or_error(job):
        try:
            return len(job(spark, data_dir).collect())
        except Exception as error:
            return str(error)

    jobs = get_all_jobs()
    with ThreadPoolExecutor(5) as pool:
        results = dict(zip(jobs, pool.map(get_row_count_or_error, jobs.values())))
    assert results == {
        **dict.fromkeys(jobs, 0),
        **FIXED_ROW_COUNTS,
        **dict.fromkeys(TRAINING_JOBS, NO_TRAINING_DATA_MESSAGE),
    }
