"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import make_df
from threadtally.operators.lookup import build_range_filter
from threadtally.operators.skew import SaltedRows
from threadtally.operators.timeline import backfill
from threadtally.operators.versions import get_latest_rows
from threadtally.plans.catalog import get_named_queries
from threadtally.schemas import POST
from threadtally.sources.archive import Archive
from threadtally.sources.export import ExportReader
from threadtally.sources.tables import Table
from threadtally.streaming.outputs import ChangelogTable, LiveTable

QUERIES = get_named_queries()


def plan_text(df):
    """Return the ``explain()`` output, excluding initial plans replaced by adaptive execution."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    plan_lines, skip_indent = [], None
    for line in output.getvalue().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if skip_indent is None or indent < skip_indent:
            skip_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.fixture
def plans_of(spark, exports, monkeypatch, configure):
    """Return a function that captures a query's intermediate write plans, then its final plan."""
    configure("spark.sql.maxMetadataStringLength", "1000")
    original_write = DataFrameWriter.parquet

    def capture_plans(name):
        write_plans = []

        def record_and_write(writer, path):
            write_plans.append(plan_text(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        result = QUERIES[name](spark, str(exports / "sf0.001"))
        result.collect()
        return "\n".join([*write_plans, plan_text(result)])

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "responses_to_report",
        "resume_backfill",
        "activity_trend",
        "rolling_active_users",
        "replies_with_name_at_arrival",
        "reply_influence_rank",
        "recommend_authors",
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_no_python_udfs_cartesian_products_or_nested_loop_joins(plans_of, name):
    assert not re.findall(
        r"EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plans_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_activity_report",
        "monthly_activity",
        "monthly_totals",
        "monthly_leaders",
        "activity_matrix",
        "activity_trend",
        "cohort_retention",
        "rolling_active_users",
    ],
)
def test_reports_scan_replies_once_with_column_pruning(plans_of, name):
    scans = re.findall(r"replies\.parquet.*ReadSchema: (\S+)", plans_of(name))
    assert scans == ["struct<user_id:bigint,posted:timestamp>"]


def test_timeline_page_uses_top_k_and_pushes_down_both_bounds(plans_of):
    plan = plans_of("timeline_page")
    assert "TakeOrderedAndProject(limit=100" in plan
    assert re.search(
        r"PushedFilters: \[.*LessThan\(posted.*ReadSchema: \S+posted:timestamp>", plan
    )
    assert re.search(
        r"DataFilters: \[.*>= (Reused)?Subquery.*ReadSchema: \S+content", plan
    )


def test_latest_rows_deduplicates_before_shuffle_and_prunes_columns(spark, sample_dir):
    plan = plan_text(
        get_latest_rows(ExportReader(spark, sample_dir).log(POST), ["post_id"]).select(
            "lang"
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "content" not in plan


def test_compacted_rows_are_not_shuffled_even_after_small_append(
    spark, sample_dir, tmp_path
):
    archive = Archive.create(spark, str(tmp_path), base=sample_dir)
    archive.upsert(POST, ExportReader(spark, sample_dir).log(POST), source="logs")
    table = archive.table(POST)
    table.compact()
    assert "Exchange" not in plan_text(table.read())

    table.append(ExportReader(spark, sample_dir).log(POST))
    plan = plan_text(table.read())
    assert re.search(r"\n   \+- BroadcastHashJoin .*LeftAnti.*\n.*FileScan", plan)


@pytest.mark.usefixtures("as_if_large")
def test_cached_edges_are_not_shuffled_or_sorted_again(spark):
    edges = spark.range(0, 1_000, 1, 3).selectExpr(
        "if(id % 2 = 0, 0, id) AS src", "id AS dst"
    )
    with SaltedRows.of(edges, "src", spread_by="dst").pinned() as cached_edges:
        plan = plan_text(cached_edges.join(spark.range(500).toDF("src")))
    plan_above_scan = plan[: plan.index("InMemoryTableScan")]
    assert "SortMergeJoin" in plan_above_scan
    assert not re.findall(r"Exchange|Sort \[", plan_above_scan)


def test_small_batch_semi_joins_stored_rows_before_any_shuffle(spark, tmp_path):
    batch = spark.range(10).selectExpr("id", "id AS seq", "0 AS pos")
    live = LiveTable("live", "id bigint", ["id"])
    changelog = ChangelogTable("ledger", "id bigint", ["id"])
    live.update(batch, str(tmp_path), batch_id=0)
    changelog.book(batch, str(tmp_path), batch_id=0)
    for table in (live, changelog):
        plan = plan_text(table.touched_by(batch, str(tmp_path), before=1))
        assert "Exchange" not in plan[plan.index("LeftSemi") : plan.index("FileScan")]


@pytest.mark.parametrize(
    "keys", [range(7, 400_000, 20_000), [*range(500), *range(90_000, 90_500)]]
)
def test_range_filter_reads_only_parquet_pages_near_lookup_keys(spark, tmp_path, keys):
    table = Table(spark, str(tmp_path), "id bigint", sorted_by="id")
    table.append(
        table.in_ranges(spark.range(400_000).selectExpr("id * 7919 % 400000 AS id"))
    )
    result = table.read().where(
        build_range_filter(make_df(spark, zip(keys), "id bigint"), "id")
    )
    assert {row.id for row in result.collect()} >= set(keys)
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 25_000


def test_range_filter_uses_one_range_per_dense_key_cluster(spark):
    keys = spark.range(0, 30_000, 3).union(spark.range(70_000, 100_000, 3))
    range_filter = build_range_filter(keys, "id")
    assert str(range_filter).count(">=") == 2
    assert keys.where(~range_filter).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_backfill_filters_replies_before_deduplicating(spark, sample_dir):
    plan = plan_text(
        backfill(ExportReader(spark, sample_dir).logs(), cursor=None).replies
    )
    assert plan.rindex("Window") < plan.index("LeftSemi")


@pytest.mark.usefixtures("as_if_large")
def test_report_has_no_join_or_shuffle_after_gap_filling(plans_of):
    plan = plans_of("monthly_activity_report")
    plan_above_gap_fill = re.search(r"AS stack_bottom.*?Generate", plan, re.DOTALL)[0]
    assert not re.findall("Exchange|Join", plan_above_gap_fill)
    assert "Broadcast" not in plan
