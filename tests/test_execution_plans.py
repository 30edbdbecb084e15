"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.helpers import get_physical_plan
from tiercast.queries import evaluation, preparation, profiling, scoring
from tiercast.session import temporary_settings

# The JVM interprets methods whose bytecode exceeds this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@parametrize_jobs(
    scoring.score_table,
    preparation.align_features,
    preparation.standard_scale,
    evaluation.misclassified_phones,
)
def test_row_wise_jobs_scan_once_without_shuffles_or_python_udfs(spark, folder, job):
    plan = get_physical_plan(job(spark, folder))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python|Arrow", plan)


@parametrize_jobs(
    scoring.score_table,
    scoring.model_disagreement,
    evaluation.metrics_by_maker,
    evaluation.misclassified_phones,
)
def test_scoring_codegen_stays_below_jit_method_size_limit(spark, folder, job):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        codegen_output = spark._jvm.PythonSQLUtils.explainString(
            job(spark, folder)._jdf.queryExecution(), "codegen"
        )
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", codegen_output)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < MAX_COMPILED_METHOD_BYTES


@parametrize_jobs(
    profiling.null_counts,
    profiling.approx_describe,
    profiling.approx_distinct_counts,
    profiling.correlation_matrix,
    profiling.target_correlation_rank,
    evaluation.saved_model_leaderboard,
)
def test_all_columns_and_models_share_one_scan(spark, folder, job):
    plan = get_physical_plan(job(spark, folder))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Arrow") <= 1
        and not re.search("Cartesian|NestedLoop", plan)
    )


def test_multiple_linear_models_are_scored_without_arrow_udfs(spark, folder):
    assert "Arrow" not in get_physical_plan(
        evaluation.saved_model_leaderboard(spark, folder)
    )


def test_metrics_prune_unused_columns(spark, folder):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(evaluation.classification_report(spark, folder)),
    )
    assert sorted(read_schemas) == [
        "phone_id:bigint,model_name:string,predicted:bigint",
        "phone_id:bigint,price_range:bigint",
    ]


def test_keyed_table_scans_each_stored_part_once(spark, folder):
    assert (
        get_physical_plan(preparation.merge_phone_revisions(spark, folder)).count(
            "FileScan"
        )
        == 1
    )
    summary_df = preparation.restore_dataset_versions(spark, folder)
    assert get_physical_plan(summary_df).count("FileScan") == summary_df.count()
