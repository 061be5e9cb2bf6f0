"""Tests for tables registered in the Spark catalog under layer-qualified names."""

from pathlib import Path

from jobledger import schemas
from jobledger.jobs import build, ingest
from jobledger.queries import models, sql
from jobledger.storage import Warehouse
from jobledger.storage.warehouse import RAW_TABLE
from tests.support import (
    assert_same_rows,
    at,
    captures,
    make_df,
    write_parquet,
    run_sql,
    to_sorted_tuples,
)

SCHEMA = schemas.build_struct(k=schemas.TEXT, v=schemas.MONEY)


def rows(spark, *pairs):
    return make_df(spark, SCHEMA, [{"k": key, "v": value} for key, value in pairs])


def test_catalog_tables_reflect_builds_and_loads(spark, warehouse):
    def load_batch(day, **companies):
        fields = {
            "salary_min": 1.0,
            "salary_max": 2.0 * day,
            "loaded_at": at(f"2026-08-0{day}"),
        }
        batch = [
            {"posting_id": id_, "company": name} | fields
            for id_, name in companies.items()
        ]
        warehouse.buffer().append(captures(spark, *batch))
        ingest.merge_buffer(warehouse, ingest.MERGE_KEYS_BY_CAPTURE)

    load_batch(1, a="Acme", b="Zed", c="Gone")
    build.build(warehouse, at("2026-11-01"))
    previous_df = spark.table("marts.dim_companies")
    load_batch(2, c="Zed", d="New")
    assert spark.table("raw.postings").count() == 5
    build.build(warehouse, at("2026-11-02"))

    ordered_rows = spark.sql(
        "SELECT company, posting_count FROM marts.dim_companies"
    ).collect()
    assert ordered_rows == [("Zed", 2), ("Acme", 1), ("New", 1)]
    assert to_sorted_tuples(previous_df, "company") == [("Acme",), ("Gone",), ("Zed",)]
    for name in [RAW_TABLE, *build.RELATIONS]:
        catalog_df = spark.newSession().table(name)
        assert catalog_df.dtypes == warehouse.read(name).dtypes
        assert_same_rows(catalog_df, warehouse.read(name))


def test_catalog_table_starts_empty_and_reflects_attach_append_and_upsert(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    table = warehouse.table("test.pay", SCHEMA, ["k"]).create()
    warehouse.register("test.pay")
    assert (
        spark.table("test.pay").schema == SCHEMA and spark.table("test.pay").isEmpty()
    )
    table.attach(
        write_parquet(tmp_path / "one.parquet", SCHEMA, [{"k": "a", "v": 1.0}])
    )
    write_parquet(
        tmp_path / "old" / "nested" / "two.parquet", SCHEMA, [{"k": None, "v": 2.0}]
    )
    table.attach(str(tmp_path / "old")).append(rows(spark, ("b", 3.0)))
    assert to_sorted_tuples(spark.table("test.pay")) == [
        ("a", 1.0),
        ("b", 3.0),
        (None, 2.0),
    ]
    table.upsert(rows(spark, (None, 4.0), ("c", 5.0)))
    table.revise(table.read().filter("k IN ('a', 'c')"), rows(spark, ("c", 6.0)))
    assert to_sorted_tuples(spark.table("test.pay")) == [
        ("b", 3.0),
        ("c", 6.0),
        (None, 4.0),
    ]


def test_table_name_resolves_to_last_publisher_and_prefixes_isolate_namespaces(
    spark, tmp_path
):
    first, second = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    prefixed = Warehouse(spark, str(tmp_path / "trial"), prefix="trial_")
    for index, warehouse in enumerate((first, second, prefixed)):
        warehouse.publish("test.pay", rows(spark, ("a", float(index))))
    first.table("test.pay").append(rows(spark, ("b", 9.0)))
    assert to_sorted_tuples(spark.table("test.pay")) == [("a", 1.0)]
    assert to_sorted_tuples(spark.table("trial_test.pay")) == [("a", 2.0)]

    for database in ("trial_test", "trial_jobledger_files"):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    assert list(Path(tmp_path, "trial").glob("test/pay/data/*/*.parquet"))
    assert to_sorted_tuples(prefixed.dictionary(["test.pay"])) == [
        ("test.pay", "k", "string", 1, 0),
        ("test.pay", "v", "double", 1, 0),
    ]


def test_catalog_table_supports_predicate_pushdown_and_column_pruning(spark, warehouse):
    warehouse.publish("test.pay", rows(spark, ("a", 1.0)))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    filtered_df = spark.sql("SELECT v FROM test.pay WHERE v > 0")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(v,0.0)" in plan and "ReadSchema: struct<v:double>" in plan


def test_data_dictionary_reports_row_and_null_counts_for_all_relations(
    spark, messy_dir
):
    statements = {
        "raw.postings": "FROM raw_postings",
        "snapshots.snap_postings": "FROM snap_postings",
        "staging.stg_postings": sql.statement("staged_postings"),
        "intermediate.int_postings_deduplicated": sql.statement(
            "postings_deduplicated"
        ),
        "intermediate.int_postings_current": sql.statement("postings_current"),
        "intermediate.int_postings_enriched": sql.statement("fact_postings"),
        "marts.fct_postings": sql.statement("fact_postings"),
        "marts.agg_postings_by_category": sql.statement("category_salary_summary"),
        "marts.dim_companies": sql.statement("dim_companies"),
        "marts.dim_categories": sql.statement("dim_categories"),
        "marts.time_spine": "FROM range(3653) days (date_day)",
    }
    tables = {
        name: run_sql(messy_dir, statement) for name, statement in statements.items()
    }
    dictionary_df = models.warehouse_catalog(spark, messy_dir)
    assert to_sorted_tuples(dictionary_df.drop("data_type")) == sorted(
        (name, column, len(table), table[column].null_count)
        for name, table in tables.items()
        for column in table.column_names
    )
